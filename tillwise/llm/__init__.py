"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns they name, so extra
columns never cause name collisions. Rows are keyed by id plus a hash of the text
(``corpus.row_key``), so ids may be null or duplicated.
"""

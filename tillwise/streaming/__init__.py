"""Structured Streaming jobs on the sales, weather and market streams.

Late messages must never be dropped, and tills send timestamps that are days old or in the future, so an
event-time watermark would lose data. Jobs whose results can change with late data keep their state in tables
and recompute only the affected rows; see ``revisions``. Each job's transformation is a plain DataFrame
function that gives the same result in batch mode.
"""

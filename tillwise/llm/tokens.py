"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillwise.llm import batches, corpus
from tillwise.llm.words import split_words, values

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
ID_BYTES = 4

_WHITESPACE_PROBE = " It's\ta  word,\nthen 12 more. "
_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 32
_ENCODE_BATCH_SIZE = 64


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word if the tokenizer treats whitespace only as a separator.

    Most words in a corpus recur, and a cache lookup is much cheaper than tokenizing. The cache is
    bounded and does not affect the output. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._goes_word_by_word:
            words = split_words(texts)
            encoded_vocab = pa.array(
                self._recalled(values(words.vocabulary).tolist()), pa.large_binary()
            )
            data, word_bounds = batches.to_raw_bytes(encoded_vocab.take(words.codes))
            bounds = word_bounds[words.bounds]
        else:
            data, bounds = batches.to_raw_bytes(
                pa.array(self._ids(texts.to_pylist()), pa.large_binary())
            )
        return data.view(np.uint32), bounds // ID_BYTES

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_word_by_word(self) -> bool:
        encoded_text, *encoded_words = self._ids(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        return encoded_text == b"".join(encoded_words)

    def _ids(self, strings: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(strings), _ENCODE_BATCH_SIZE)
            for encoding in encode(
                strings[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]

    def _recalled(self, words: list[str]) -> list[bytes]:
        token_ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(token_ids) if cached is None]
        for i, encoded in zip(
            cache_misses, self._ids([words[i] for i in cache_misses])
        ):
            token_ids[i] = encoded
            if (
                len(self._known) < _REMEMBERED_WORDS
                and len(words[i]) <= _LONGEST_REMEMBERED
            ):
                self._known[words[i]] = encoded
        return token_ids


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer definition file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_seq_len: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_token_id`` and split it into chunks of ``max_seq_len`` plus a remainder.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text produces one chunk containing
    only ``eod_token_id``. Rows with a null or duplicate ``doc_id`` are processed like any other. Empty input gives
    empty output, and extra columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        CachingTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_and_chunk(batch: pa.RecordBatch) -> batches.Columns:
        token_ids, bounds = broadcast_tokenizer.value.encode(batch["text"])
        token_ids = np.insert(token_ids, bounds[1:], eod_token_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        row_indices, chunk_indices = batches.expand_group_indices(
            -(-doc_lengths // max_seq_len)
        )
        chunk_lengths = np.minimum(
            doc_lengths[row_indices] - chunk_indices * max_seq_len, max_seq_len
        )
        packed_ids = batches.from_raw_bytes(
            token_ids.view(np.uint8), batches.sizes_to_offsets(chunk_lengths) * ID_BYTES
        )
        return [
            batch["doc_id"].take(row_indices),
            chunk_indices,
            chunk_indices * max_seq_len,
            chunk_lengths,
            packed_ids,
        ]

    texts_df = docs.select(
        col("doc_id").cast("bigint"), corpus.to_valid_utf8("text").alias("text")
    )
    return batches.map_slices(
        texts_df,
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )

"""Rule-based cleaning: remove per-host boilerplate lines and reject documents with too little text remaining."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)

from tillwise.llm import corpus
from tillwise.llm.batches import ship_package, slice_by_text_size
from tillwise.llm.words import Words, split_words
from tillwise.operators.joins import look_up

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A document fails the base checks if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    of them are in repeated trigrams. A line is removed if it occurs in more than ``max_line_documents`` of its
    host's documents and in more than ``max_line_share`` of them. After line removal, a document is rejected if it
    retains fewer than ``min_kept_words`` words or less than ``min_kept_percent`` of its original word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.005
    min_kept_words: int = 25
    min_kept_percent: int = 50


def apply_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute text statistics, remove boilerplate lines and flag the documents to keep.

    Returns one row per input row with ``doc_id``, the ``STATISTICS`` of the original text, ``base_failed``,
    ``kept``, ``n_removed_lines``, ``n_kept_words`` and the cleaned ``text``. Null text is treated as empty and
    fails. Documents with a null host, or all documents if the ``host_col`` column is missing, are grouped as one
    host. Identical texts within a host count as one document, so duplicates never turn each other's lines into
    boilerplate; ids do not affect the counts. A value exactly at a threshold passes. Empty input returns no rows,
    and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = corpus.select_keyed_texts(
        docs, xxhash64(corpus.optional_column(docs, host_col, "string")).alias("host")
    )
    lines = corpus.materialise(_extract_hashed_lines(texts), "lines")
    removed_lines = (
        lines.join(
            corpus.materialise(frequent_lines(lines, thresholds), "frequent-lines"),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key", "host")
        .agg(collect_set(struct("number", "words")).alias("removed"))
    )
    doc_stats = (
        texts.withColumn("statistics", _text_statistics("text"))
        .join(removed_lines, ["key", "host"], "left")
        .select(
            "key.doc_id",
            "statistics.*",
            coalesce("removed", array()).alias("removed"),
            split("text", "\n").alias("lines"),
        )
    )
    n_words = col("n_words")
    n_kept_words = aggregate(
        "removed.words", n_words, lambda acc, n_removed: acc - n_removed
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_few_kept_words = (n_kept_words < thresholds.min_kept_words) | (
        100 * n_kept_words < thresholds.min_kept_percent * n_words
    )
    kept_line_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed.number"
    )
    return doc_stats.select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_kept_words).alias("kept"),
        size("removed").cast("bigint").alias("n_removed_lines"),
        n_kept_words.alias("n_kept_words"),
        array_join(
            transform(kept_line_indices, lambda index: get("lines", index)), "\n"
        ).alias("text"),
    )


def frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the (``host``, ``line``) hashes that exceed both boilerplate thresholds.

    Counting is distributed across tasks even for a line that occurs in every document.
    """
    n_distinct_texts = count_distinct("key.text_hash")
    line_counts = lines.groupBy("host", "line").agg(n_distinct_texts.alias("documents"))
    host_counts = lines.groupBy("host").agg(n_distinct_texts.alias("host_documents"))
    return (
        look_up(
            line_counts.where(col("documents") > thresholds.max_line_documents),
            host_counts,
            ["host"],
            "inner",
        )
        .where(col("documents") > thresholds.max_line_share * col("host_documents"))
        .select("host", "line")
    )


def _text_statistics(text: Column | str) -> Column:
    """Compute a struct of ``STATISTICS`` for a non-null text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_statistics(rows["text"])
                for rows in slice_by_text_size([pa.record_batch({"text": texts})])
            ]
        )

    return compute_statistics(text)


def in_repeated_window(words: Words) -> np.ndarray:
    """Return a boolean mask of the words in trigrams that occur more than once in the same text."""
    text_indices = words.owners
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    bigram_ids, _ = pd.factorize(
        (text_indices[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    trigram_ids, _ = pd.factorize(bigram_ids * vocab_size + words.codes[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(text_indices), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


def _extract_hashed_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into non-blank lines and hash each one after normalising case, whitespace and numbers."""
    normalised_line = lower(
        trim(
            regexp_replace(
                regexp_replace("line", r"\s{2,}|[\t-\r]", " "), "[0-9]+", "0"
            )
        )
    )
    return (
        texts.select(
            "key", "host", posexplode(split("text", "\n")).alias("number", "line")
        )
        .where(col("line").rlike(r"\S"))
        .withColumn("line", normalised_line)
        .select(
            "key",
            "host",
            "number",
            xxhash64("line").alias("line"),
            size(split("line", " ")).alias("words"),
        )
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, f"[{re.escape(SYMBOLS)}]"
    ).to_numpy()
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    columns = [
        words.counts,
        words.sum_by_text(word_lengths[words.codes]),
        words.sum_by_text(symbol_counts[words.codes]),
        np.array([len(lines) - len(set(lines)) for lines in non_blank_lines]),
        words.sum_by_text(in_repeated_window(words)),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)

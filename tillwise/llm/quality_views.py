"""Two disjoint feature views of a document: word-level content features and page metadata features."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    concat,
    flatten,
    lit,
    lower,
    pmod,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillwise.llm import batches, corpus
from tillwise.llm.words import Words, split_words, values

CONTENT, METADATA = "content", "metadata"

# A word shape combines the first matching case pattern, the first matching punctuation pattern and a length bucket.
_CASE_PATTERNS = (r"^\PL*$", r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$", r"^\PL*\p{Lu}")
_PUNCTUATION_PATTERNS = (r"[#*$%&|<>=_~^\\{}]", r"[!?]", r"\pN", r"\.$", r"[,;:]$")
_LENGTH_THRESHOLDS = (4, 13)
_NUM_WORD_SHAPES = (
    (len(_CASE_PATTERNS) + 1)
    * (len(_PUNCTUATION_PATTERNS) + 1)
    * (len(_LENGTH_THRESHOLDS) + 1)
)
_REPETITION_MEASURES = 4
_LAYOUT_MEASURES = 7
_NAME_BUCKETS = 32
_STEM_LENGTH = 4
_STRIP_CHARS = "\"'()*,.:;!?[]#$%&|"

VIEW_DIMENSIONS = {
    CONTENT: _NUM_WORD_SHAPES + _REPETITION_MEASURES,
    METADATA: _LAYOUT_MEASURES + _NAME_BUCKETS,
}


def words_and_stems(text: Column | str) -> Column:
    """Return the distinct words of a text, lowercased and stripped of surrounding punctuation, plus their stems.

    Stemming lets a few labels cover many inflections of a word. Stems end in a space so they never collide with words.
    """

    def with_stem(word: Column) -> Column:
        return array(word, concat(substring(word, 1, _STEM_LENGTH), lit(" ")))

    raw_words = array_distinct(split(lower(text), r"\s+"))
    normalized_words = array_remove(
        transform(raw_words, lambda word: btrim(word, lit(_STRIP_CHARS))), ""
    )
    return array_distinct(flatten(transform(normalized_words, with_stem)))


def views(
    docs: DataFrame, abusive_words: list[str], include_rows: bool = False
) -> DataFrame:
    """Return each row's ``key``, its ``content`` and ``metadata`` features, and its ``abusive_words`` count.

    ``include_rows`` adds the full input row as ``row``, which avoids joining predictions back to the documents.
    """
    batches.ship_package(docs.sparkSession)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        pa.array(abusive_words, pa.string())
    )

    @arrow_udf(f"{CONTENT} array<float>, {METADATA} array<float>, abusive_words bigint")
    def extract_features(pages: pa.Array) -> pa.Array:
        slices = batches.slice_by_text_size([pa.RecordBatch.from_struct_array(pages)])
        return pa.concat_arrays(
            [_extract_batch_features(batch, lexicon.value) for batch in slices]
        )

    bucket_cols = [
        pmod(
            xxhash64(lit(name), corpus.optional_column(docs, name, "string")),
            lit(_NAME_BUCKETS),
        ).alias(name)
        for name in ("source", "lang")
    ]
    page = struct(
        corpus.to_valid_utf8("text").alias("text"),
        *bucket_cols,
        corpus.optional_column(docs, "n_chars", "bigint"),
    )
    features_df = docs.select(
        corpus.row_key(docs).alias("key"),
        extract_features(page).alias("views"),
        struct("*").alias("row"),
    )
    return features_df.select("key", "views.*", *["row"] * include_rows)


def _extract_batch_features(batch: pa.RecordBatch, lexicon: pa.Array) -> pa.StructArray:
    words = split_words(batch["text"])
    normalized_words = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _STRIP_CHARS).cast(
        pa.string()
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized_words, 0, _STEM_LENGTH), " ", ""
    )
    is_abusive = values(pc.is_in(normalized_words, lexicon)) | values(
        pc.is_in(stems, lexicon)
    )
    feature_arrays = [
        batches.to_list_array(
            matrix.astype(np.float32).ravel(), np.full(len(matrix), matrix.shape[1])
        )
        for matrix in (_extract_content_features(words), _metadata(batch))
    ]
    return pa.StructArray.from_arrays(
        [*feature_arrays, words.sum_by_text(is_abusive[words.codes])],
        [*VIEW_DIMENSIONS, "abusive_words"],
    )


def _extract_content_features(words: Words) -> np.ndarray:
    """Return the square roots of each text's relative word-shape frequencies and four repetition rates."""
    num_texts = len(words.counts)
    vocab_size = len(words.vocabulary)
    text_indices = words.owners
    codes = words.codes
    shapes = np.searchsorted(
        _LENGTH_THRESHOLDS, pc.utf8_length(words.vocabulary).to_numpy(), "right"
    )
    for patterns in (_CASE_PATTERNS, _PUNCTUATION_PATTERNS):
        matches = [
            values(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in patterns
        ]
        shapes = shapes * (len(patterns) + 1) + np.select(
            matches, range(len(patterns)), len(patterns)
        )
    shape_counts = np.bincount(
        text_indices * _NUM_WORD_SHAPES + shapes[codes],
        minlength=num_texts * _NUM_WORD_SHAPES,
    ).reshape(num_texts, _NUM_WORD_SHAPES)

    word_keys = text_indices * vocab_size + codes
    unigram_keys, unigram_counts = np.unique(word_keys, return_counts=True)
    bigram_keys, bigram_counts = np.unique(
        (word_keys[:-1] * vocab_size + codes[1:])[
            text_indices[:-1] == text_indices[1:]
        ],
        return_counts=True,
    )
    max_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_word_repeats, unigram_keys // vocab_size, unigram_counts - 1)
    repeat_counts = [
        np.bincount(unigram_keys // vocab_size, unigram_counts - 1, num_texts),
        np.bincount(bigram_keys // vocab_size**2, bigram_counts - 1, num_texts),
        np.bincount(text_indices[1:], word_keys[1:] == word_keys[:-1], num_texts),
        max_word_repeats,
    ]
    return np.sqrt(
        np.column_stack([shape_counts, *repeat_counts])
        / np.maximum(words.counts, 1)[:, None]
    )


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Build metadata features from source, declared language and length, raw and compressed size, and line count."""
    pages = batch["text"].cast(pa.binary()).to_pylist()
    page_stats = [
        (len(page), len(zlib.compress(page, 1)), page.count(b"\n") + 1)
        for page in pages
    ]
    log_size, log_compressed_size, log_lines = np.log1p(page_stats).T
    log_n_chars = np.log1p(batch["n_chars"].fill_null(0).to_numpy().clip(0))
    log_compression = log_size - log_compressed_size
    log_line_length = log_size - log_lines
    # Scale each feature to a spread of about 1 so that one regularization penalty suits them all.
    layout_features = [
        log_size / 4,
        log_size**2 / 64,
        log_compression,
        log_compression**2,
        log_lines / 4,
        log_line_length**2 / 16,
        log_n_chars / 4,
    ]
    hashed_features = sum(
        np.eye(_NAME_BUCKETS)[batch[name].to_numpy()] for name in ("source", "lang")
    )
    return np.column_stack([*layout_features, hashed_features / 8])

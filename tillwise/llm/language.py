"""Document-level and span-level language identification.

Each word's script determines its candidate languages, which are scored by Naive Bayes over character n-grams.
Viterbi decoding then finds the highest-scoring sequence of word labels, with a penalty for each language
switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.llm import batches, corpus
from tillwise.llm.batches import Columns
from tillwise.llm.viterbi import decode_labels
from tillwise.llm.words import split_words, values

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MAX_LANGUAGES = 512

# Maps the first code point of each Unicode range to its script. A range ends where the next one starts.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0750: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3130: "Hangul",
    0x3190: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "other",
    0x20000: "Han",
}

_SCRIPTS = list(dict.fromkeys(SCRIPT_RANGES.values()))
_LONGEST_GRAM, _GRAM_BITS = 4, 17
_NUM_NGRAM_BUCKETS = 1 << _GRAM_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + len(_SCRIPTS)
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Caps a word's penalty against a candidate, per ten letters, so an isolated name does not start a new span.
_MAX_EVIDENCE = 5.0
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities, ``log_chances[ngram, language]``, and a ``candidates[script, language]`` mask."""

    languages: list[str]
    log_chances: np.ndarray
    candidates: np.ndarray


class _EncodedWords(NamedTuple):
    """Words as concatenated, zero-terminated code point sequences. Non-letters are also encoded as 0."""

    points: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    def grams(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each position, or 0 if it crosses a word boundary."""
        hashes = np.zeros(len(self.points), np.uint64)
        is_within_word = np.ones(len(self.points), bool)
        for lag in range(_LONGEST_GRAM):
            lagged_points = np.roll(self.points, lag)
            hashes = batches.mix64(hashes + lagged_points)
            yield (hashes >> np.uint64(64 - _GRAM_BITS)).view(np.int64) * is_within_word
            if lag:
                is_within_word &= lagged_points > 0


def train(examples: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Texts without letters are ignored.

    The model has a fixed size per language and supports at most ``MAX_LANGUAGES`` languages.
    """
    labelled = examples.filter(col("lang").isNotNull())
    texts = labelled.select(
        col("lang").cast("string"), corpus.to_valid_utf8("text").alias("text")
    )
    partial_counts = batches.map_partitions(
        texts, _count_features, "lang string, feature int, count bigint"
    )
    totals = corpus.materialise(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count")),
        "n-grams",
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The examples name over {MAX_LANGUAGES} languages.")
    totals_table = totals.toArrow()
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    language_indices = pc.index_in(
        totals_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals_table["feature"].to_numpy(), language_indices] = totals_table[
        "count"
    ].to_numpy()
    ngram_counts = counts[:_NUM_NGRAM_BUCKETS]
    script_counts = counts[_NUM_NGRAM_BUCKETS:]
    log_probs = np.log(
        (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(axis=0)
        + _SMOOTHING / _NUM_NGRAM_BUCKETS
    ).astype(np.float32)
    candidates = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, log_probs, candidates)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict the language of every word in each document, using only its text.

    Returns one row per input row, regardless of id: ``doc_id``; ``spans``, each a ``lang`` over code points
    [``start``, ``end``); ``lang_pred``, the language with the most letters, with ties broken alphabetically; and
    ``score``, its fraction of the letters. Null texts and texts without letters are ``UNDETERMINED`` with score 0,
    as are all texts if the model has no languages. Empty input returns no rows, and other columns are ignored.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(
        col("doc_id").cast("bigint"), corpus.to_valid_utf8("text").alias("text")
    )
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
    slice_bytes = 8 * batches.SLICE_BYTES // max(len(model.languages), 4)
    return batches.map_slices(
        texts,
        lambda batch: _label_batch(batch, model_broadcast.value, switch_penalty),
        schema,
        slice_bytes,
    )


def _encode_words(vocabulary: pa.Array) -> _EncodedWords:
    lowercased = pc.utf8_lower(vocabulary)
    characters = np.frombuffer(
        " ".join([*values(lowercased), ""]).encode("utf-32-le"), "<U1"
    )
    code_points = np.where(
        np.char.isalpha(characters), characters.view("<u4"), 0
    ).astype(np.uint64)
    starts = batches.sizes_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)[:-1]
    # A mixed-script word takes the script of its highest code point, since other scripts tend to borrow Latin letters.
    range_indices = (
        np.searchsorted(
            list(SCRIPT_RANGES), np.maximum.reduceat(code_points, starts), "right"
        )
        - 1
    )
    scripts = np.array([_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()])[
        range_indices
    ]
    return _EncodedWords(
        code_points,
        starts,
        np.add.reduceat(code_points > 0, starts, dtype=np.int64),
        scripts,
    )


def _count_features(rows_of_task: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in batches.slice_by_text_size(rows_of_task):
        for language in batch["lang"].unique().to_pylist():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            encoded = _encode_words(words.vocabulary)
            word_counts = np.bincount(words.codes)
            position_weights = np.repeat(
                word_counts, np.diff(encoded.starts, append=len(encoded.points))
            )
            for ngrams in encoded.grams():
                counts[language] += np.bincount(
                    ngrams, position_weights * (ngrams > 0), _NUM_FEATURES
                )
            counts[language] += np.bincount(
                _NUM_NGRAM_BUCKETS + encoded.scripts,
                word_counts * (encoded.letters > 0),
                _NUM_FEATURES,
            )
    for language, totals in counts.items():
        feature_ids = np.flatnonzero(totals)
        yield [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            totals[feature_ids].astype(np.int64),
        ]


def _score_words(encoded: _EncodedWords, model: LanguageModel) -> np.ndarray:
    """Return ``scores[language, word]``, normalised so the most likely candidate scores 0 and the rest lower."""
    log_likelihoods = np.add.reduceat(
        sum(model.log_chances.take(ngrams, axis=0) for ngrams in encoded.grams()),
        encoded.starts,
    )
    candidates = model.candidates[encoded.scripts].T
    scores = np.where(candidates, log_likelihoods.T / _LONGEST_GRAM, -np.inf)
    min_scores = -_MAX_EVIDENCE * np.maximum(encoded.letters / 10, 1)
    return np.where(
        candidates, np.maximum(scores - scores.max(axis=0), min_scores), _EXCLUDED_SCORE
    ).astype(np.float32)


def _label_batch(
    batch: pa.RecordBatch, model: LanguageModel, switch_penalty: float
) -> Columns:
    if not model.languages:
        return [
            batch["doc_id"],
            [UNDETERMINED] * len(batch),
            np.zeros(len(batch)),
            [[]] * len(batch),
        ]
    words = split_words(batch["text"])
    encoded = _encode_words(words.vocabulary)
    words = words.only(encoded.letters[words.codes] > 0)
    labels = decode_labels(
        _score_words(encoded, model).take(words.codes, axis=1),
        words.counts,
        switch_penalty,
    )

    language_names = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    doc_indices = words.owners
    letter_counts = np.bincount(
        doc_indices * num_languages + labels,
        encoded.letters[words.codes],
        len(batch) * num_languages,
    ).reshape(-1, num_languages)
    predictions = language_names.take(
        np.where(words.counts > 0, letter_counts.argmax(axis=1), num_languages)
    )
    scores = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

    span_starts = batches.run_starts(doc_indices, labels)
    char_offsets = words.character_spans(
        span_starts, span_starts + np.diff(span_starts, append=len(labels)) - 1
    )
    spans = pa.StructArray.from_arrays(
        [language_names.take(labels[span_starts]), *char_offsets],
        ["lang", "start", "end"],
    )
    return [
        batch["doc_id"],
        predictions,
        scores,
        batches.to_list_array(
            spans, np.bincount(doc_indices[span_starts], minlength=len(batch))
        ),
    ]

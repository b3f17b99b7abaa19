"""Tests for language identification: Viterbi against brute force, synthetic-language spans and held-out accuracy."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import (
    SYLLABLES,
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import corpus, language, queries
from tillwise.llm.viterbi import decode_labels

SYNTHETIC_LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "yx wz oth irk esp umn".split(),
    "cc": "да ре ми фо лу".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (0, prose(seed, 300, syllables), lang)
        for lang, syllables in SYNTHETIC_LANGUAGES.items()
        for seed in range(3)
    ]
    return language.train(
        make_table_with_conflicting_columns(
            spark,
            [*examples, (1, None, "dd"), (2, "1 2", "ee"), (3, "no language", None)],
        )
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_the_best_labelling(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 7, 5)
    scores = rng.integers(-5, 1, (3, lengths.sum())).astype(np.float32)
    boundaries = np.cumsum(lengths)[:-1]

    def score_path(emissions: np.ndarray, labels) -> float:
        return sum(
            emissions[label, i] for i, label in enumerate(labels)
        ) - 2 * np.count_nonzero(np.diff(labels))

    for emissions, decoded in zip(
        np.split(scores, boundaries, axis=1),
        np.split(decode_labels(scores, lengths, 2), boundaries),
    ):
        assert score_path(emissions, decoded) == max(
            score_path(emissions, labels)
            for labels in product(range(3), repeat=len(decoded))
        )


def test_spans_track_language_switches_but_ignore_isolated_words(spark, model):
    segments = [
        ("aa", f"{prose(5, 30)} yxwzoth {prose(6, 30)}"),
        ("bb", prose(7, 20, SYNTHETIC_LANGUAGES["bb"])),
        ("cc", "даре"),
    ]
    text = " 42 ".join(segment for _, segment in segments)
    [prediction] = language.identify_languages(
        make_table_with_conflicting_columns(spark, [(1, text, "cc")]), model
    ).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "aa"
    assert prediction.score == sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (1, "12 + ½ 😀"), (2, "漢字")]
    predictions = language.identify_languages(
        make_table_with_conflicting_columns(spark, rows), model
    )
    assert model.languages == list(SYNTHETIC_LANGUAGES)
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    )
    assert (
        bag(
            predictions.selectExpr(
                "doc_id", "lang_pred = 'und'", "score between 0 and 1"
            )
        )
        == expected
    )


def test_ties_resolve_to_first_model_language(spark, model):
    predictions = language.identify_languages(
        make_table_with_conflicting_columns(spark, [(1, "даре bace")]), model
    )
    assert bag(predictions, "lang_pred", "score") == {("aa", 0.5): 1}


def test_accuracy_on_held_out_documents(spark, medium_folder):
    true_langs = {
        row.doc_id: row.lang for row in corpus.read(spark, medium_folder).collect()
    }
    held_out = queries.language_spans(spark, medium_folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.97


def test_handles_empty_tables(spark, model):
    untrained = language.train(make_table_with_conflicting_columns(spark, []))
    assert language.identify_languages(
        make_table_with_conflicting_columns(spark, [(1, "word")]), untrained
    ).collect() == [(1, "und", 0, [])]
    assert language.identify_languages(
        make_table_with_conflicting_columns(spark, [(1, None)]), model
    ).collect() == [(1, "und", 0, [])]
    assert language.identify_languages(
        make_table_with_conflicting_columns(spark, []), model
    ).isEmpty()

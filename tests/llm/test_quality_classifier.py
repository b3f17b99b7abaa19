"""Tests for the co-trained quality classifier on held-out and unlabelled documents."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import corpus, logistic, quality_classifier, queries
from tillwise.llm.quality_classifier import CoTrainingConfig
from tillwise.llm.quality_views import views


def make_spam_text(seed: int) -> str:
    return " ".join(f"{word}!!" for word in prose(seed, 6).upper().split() * 20)


def test_logistic_regression_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=len(features)) < features @ [2, -1] + 0.5
    model = logistic.fit(features, labels, 0.1, 0)
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def score_with_holdout_labels(spark, data_dir: str) -> pd.DataFrame:
    labels = corpus.read(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 4 == 0
    scored = quality_classifier.classify(
        corpus.read(spark, data_dir), labels.where(~is_held_out)
    )
    return scored.join(labels.where(is_held_out), "doc_id").toPandas()


def test_learns_quality_from_a_few_hundred_labels(spark, medium_folder):
    held_out = score_with_holdout_labels(spark, medium_folder)
    assert ((held_out.quality_score >= 0.5) == held_out.quality).mean() > 0.97
    assert ((held_out.quality_score - held_out.quality) ** 2).mean() < 0.02
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.97


def test_learns_toxicity_from_a_few_dozen_examples_per_language(spark):
    held_out = score_with_holdout_labels(
        spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    )
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.99
    assert held_out.query("toxic == 1").kept.mean() < 0.2


def test_co_training_exchanges_pseudo_labels_between_views(spark):
    docs = make_table_with_conflicting_columns(
        spark, [(n, prose(n, 120) if n % 3 else make_spam_text(n)) for n in range(300)]
    )
    labels = make_table_with_conflicting_columns(
        spark, [(n, int(n % 3 > 0)) for n in range(45)], "labels"
    )
    features = corpus.materialise(views(docs, []), "views")
    config = CoTrainingConfig(exchanges=2, picks_per_class=10, min_confidence=0.9)
    model = quality_classifier.co_train(
        features, labels, quality_classifier.label_sample(labels, config), config
    )
    assert model.pseudo_labels == {"content": 40, "metadata": 40}
    scored = quality_classifier.score(features, model).selectExpr(
        "doc_id % 3 > 0", "metadata_score > 0.5", "kept"
    )
    assert bag(scored) == {(True, True, True): 200, (False, False, False): 100}


def test_duplicates_produce_one_pseudo_label(spark):
    labelled_rows = [
        (n, prose(n, 120) if n % 3 else make_spam_text(n)) for n in range(45)
    ]
    docs = make_table_with_conflicting_columns(
        spark, labelled_rows + [(n, make_spam_text(99)) for n in range(100, 200)]
    )
    labels = make_table_with_conflicting_columns(
        spark, [(n, int(n % 3 > 0)) for n in range(45)], "labels"
    )
    features = corpus.materialise(views(docs, []), "views")
    config = CoTrainingConfig(min_confidence=0.9)
    model = quality_classifier.co_train(
        features, labels, quality_classifier.label_sample(labels, config), config
    )
    assert model.pseudo_labels == {"content": 1, "metadata": 1}


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    # Both toxic words are synthetic.
    toxic_words = "zlorp wexnik"
    benign_words = "quince orchard thimble lantern meadow"
    clean_rows = [(n, prose(n, 120)) for n in range(80)]
    toxic_rows = [(n, f"{prose(n, 120)} {toxic_words}") for n in range(80, 120)]
    near_duplicates = [
        (n, f"{benign_words} {prose(500, 120)} {toxic_words} {n}")
        for n in range(120, 200)
    ]
    docs = make_table_with_conflicting_columns(
        spark,
        [
            *clean_rows,
            *toxic_rows,
            *near_duplicates,
            (-1, f"{prose(600, 120)} {benign_words}"),
            (-2, f"Go, {toxic_words}!"),
        ],
    )
    labels = make_table_with_conflicting_columns(
        spark, [(n, 1, int(n >= 80)) for n in range(200)], "labels"
    )
    scored = quality_classifier.classify(
        docs, labels, CoTrainingConfig(exchanges=0)
    ).where("doc_id < 0")
    assert bag(scored, "doc_id", "kept") == {(-1, True): 1, (-2, False): 1}


def test_handles_edge_case_rows_and_labels(spark):
    regular_rows = [
        (n, prose(n, 120) if n % 3 else make_spam_text(n), "en", "a", -n)
        for n in range(60)
    ]
    docs = make_table_with_conflicting_columns(
        spark,
        [
            *regular_rows,
            *make_edge_case_documents(),
            (9007, make_spam_text(1)),
            (None, make_spam_text(2)),
        ],
    )
    labels = [(n, int(n % 3 > 0), 0) for n in range(60)] + [
        (None, 0, 1),
        (1, 0, None),
        (2, 1, 0),
        (9002, 7),
        (777, 1),
    ]
    accepted = quality_classifier.drop_rejected(
        docs, make_table_with_conflicting_columns(spark, labels, "labels")
    )
    assert accepted.columns == docs.columns
    row_counts = bag(accepted, "doc_id", "text")
    assert not any("!!" in (text or "") for _, text in row_counts)
    assert (
        row_counts[9007, prose(9007, 70)],
        row_counts[None, prose(9009, 70)],
        row_counts[1, prose(1, 120)],
    ) == (2, 1, 1)


def test_keeps_all_documents_when_labels_are_empty(spark, folder_of):
    result = queries.cotrained_quality(
        spark, folder_of(documents=make_edge_case_documents(), labels=[])
    )
    assert bag(result, "doc_id", "kept") == Counter(
        (doc_id, True) for doc_id, _ in make_edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark):
    assert quality_classifier.classify(
        make_table_with_conflicting_columns(spark, []),
        make_table_with_conflicting_columns(spark, [(1, 1, 0)], "labels"),
    ).isEmpty()

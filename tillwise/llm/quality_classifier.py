"""Semi-supervised document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses document content and the other uses page metadata. In each round, both score all unlabelled
documents, and each one's most confident predictions become pseudo-labels for the other. Held-out labels are then
used to calibrate the two classifiers and fit their ensemble weights.

Metadata carries no toxicity signal, so the ``toxic`` labels are excluded from co-training. They are used to learn
a lexicon of abusive words and stems for the content view. A document's lexicon match count is calibrated on the
held-out labels and can reject it regardless of its quality score.

Duplicates add no evidence. Pseudo-label candidates are deduplicated by text, and near-duplicates share one vote
when the lexicon is learned, so a large cluster can neither dominate a round nor get its harmless words flagged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    median,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm import corpus, logistic
from tillwise.llm.logistic import LogisticModel
from tillwise.llm.quality_views import (
    CONTENT,
    METADATA,
    VIEW_DIMENSIONS,
    views,
    words_and_stems,
)

_OTHER_VIEW = {CONTENT: METADATA, METADATA: CONTENT}
_REG_PARAM = 0.1
# Without evidence from labels, a document is assumed to be good, with these log-odds.
_PRIOR_LOG_ODDS = 2.0
# A word is abusive if it occurs in at least this many labelled texts and at least this fraction of them is toxic.
_MIN_ABUSIVE_TEXTS, _MIN_ABUSIVE_SHARE = 5, 0.95
_ABUSE_THRESHOLDS = (1, 2, 3, 5)
# Near-duplicates share most of their bottom-k sketch, the k shingles with the smallest hashes.
_SHINGLE_WORDS, _SKETCH_SHINGLES = 5, 9


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and limits on the data collected to the driver.

    At most ``max_labels`` labelled documents are used, sampled by a hash of their id, and one in
    ``calibration_stride`` of them is held out. In each of up to ``exchanges`` rounds, a view pseudo-labels at most
    ``picks_per_class`` documents per class, each with a confidence of at least ``min_confidence``.
    The abuse lexicon is limited to the ``max_abusive_words`` most frequent entries.
    """

    max_labels: int = 20_000
    calibration_stride: int = 4
    exchanges: int = 3
    picks_per_class: int = 500
    min_confidence: float = 0.97
    max_abusive_words: int = 100_000


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their ensemble, the toxicity model, and the pseudo-label count each view received."""

    by_view: dict[str, LogisticModel]
    combined: LogisticModel
    abuse: LogisticModel
    pseudo_labels: dict[str, int]


def classify(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, plus 0/1 ``quality`` and optional ``toxic`` columns) and score every document.

    Returns one row per input row with ``key``, ``doc_id``, the probabilities ``content_score``, ``metadata_score``,
    ``quality_score`` and ``toxic_score``, and ``kept``, which is true if quality is at least ``min_score`` and
    toxicity is below 0.5. A document's own label never overrides the model. Null text is treated as empty;
    ``source``, ``lang`` and ``n_chars`` may be null or missing, and other columns are ignored. Labels that are null,
    lack an id or conflict are discarded. If an id has several texts, its label is applied to one of them.
    Without labels, every document is kept. Empty input returns no rows.
    """
    return _train_and_score(docs, labels, config, min_score, with_rows=False)


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Return the documents that ``classify`` keeps, with all of their columns. Filtering does not shuffle the text."""
    return (
        _train_and_score(docs, labels, config, min_score, with_rows=True)
        .filter("kept")
        .select("row.*")
    )


def co_train(
    features: DataFrame, labels: DataFrame, sample: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Fit a classifier per view on the label ``sample``, run the co-training rounds, and calibrate the models."""
    first_row = F.min(struct(*features.columns)).alias("row")
    labelled = (
        features.join(broadcast(sample), col("key.doc_id") == col("doc_id"))
        .groupBy(*sample.columns)
        .agg(first_row)
        .select(*sample.columns, "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    quality_labelled = labelled.filter(pc.field("quality").is_valid())
    seed_examples = quality_labelled.filter(~pc.field("held_out"))
    held_out = quality_labelled.filter(pc.field("held_out"))
    examples = {
        view: seed_examples.select([view, "quality"]) for view in VIEW_DIMENSIONS
    }
    models = {view: _fit_view(examples[view], view) for view in VIEW_DIMENSIONS}

    labelled_ids = labels.filter(col("quality").isin(0, 1)).select("doc_id")
    unlabelled = features.join(
        labelled_ids, col("key.doc_id") == col("doc_id"), "left_anti"
    )
    pool = corpus.materialise(
        unlabelled.groupBy("key.text_hash").agg(first_row).select("row.*"), "unlabelled"
    )
    for _ in range(config.exchanges):
        pseudo_labels = _select_pseudo_labels(pool, models, config)
        if not len(pseudo_labels):
            break
        for teacher, student in _OTHER_VIEW.items():
            new_examples = pseudo_labels.filter(pc.field("teacher") == teacher).select(
                [student, "quality"]
            )
            examples[student] = pa.concat_tables(
                [examples[student], new_examples], promote_options="permissive"
            )
            models[student] = _fit_view(examples[student], student)
        selected_keys = pool.sparkSession.createDataFrame(pseudo_labels.select(["key"]))
        pool = pool.join(broadcast(selected_keys), "key", "left_anti")

    calibrated = {
        view: _calibrate(model, held_out, view) for view, model in models.items()
    }
    view_log_odds = np.column_stack(
        [
            model.log_odds(_to_feature_matrix(held_out, view))
            for view, model in calibrated.items()
        ]
    )
    combined = logistic.fit(
        view_log_odds, held_out["quality"].to_numpy(), _REG_PARAM, _PRIOR_LOG_ODDS
    )
    pseudo_label_counts = {
        view: len(rows) - len(seed_examples) for view, rows in examples.items()
    }
    return QualityModel(calibrated, combined, _fit_veto(labelled), pseudo_label_counts)


def score(
    features: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Apply a model to the features produced by ``views``. See ``classify`` for the output columns."""
    view_log_odds = {
        view: classifier.column(view) for view, classifier in model.by_view.items()
    }
    abuse_features = array(
        *(
            (col("abusive_words") >= threshold).cast("double")
            for threshold in _ABUSE_THRESHOLDS
        )
    )
    scored = features.withColumns(view_log_odds).select(
        "key",
        "key.doc_id",
        *(logistic.sigmoid(view).alias(f"{view}_score") for view in view_log_odds),
        logistic.sigmoid(model.combined.column(array(*view_log_odds))).alias(
            "quality_score"
        ),
        logistic.sigmoid(model.abuse.column(abuse_features)).alias("toxic_score"),
        *features.drop("key", "abusive_words", *VIEW_DIMENSIONS).columns,
    )
    return scored.withColumn(
        "kept", (col("quality_score") >= min_score) & (col("toxic_score") < 0.5)
    )


def label_sample(labels: DataFrame, config: CoTrainingConfig) -> DataFrame:
    """Sample at most ``max_labels`` ids with their non-conflicting labels. The limit bounds the broadcast size."""
    consensus_labels = []
    for name in ("quality", "toxic"):
        label = corpus.optional_column(labels, name, "int")
        consensus_labels.append(
            when(
                (F.min(label) == F.max(label)) & F.min(label).isin(0, 1), F.min(label)
            ).alias(name)
        )
    valid_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*consensus_labels)
        .dropna("all", subset=["quality", "toxic"])
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_labels)
    is_held_out = pmod(F.hash("doc_id"), lit(config.calibration_stride)) == 0
    return corpus.materialise(
        sample.withColumn("held_out", is_held_out), "label-sample"
    )


def _train_and_score(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig,
    min_score: float,
    with_rows: bool,
) -> DataFrame:
    sample = label_sample(labels, config)
    features = corpus.materialise(
        views(docs, _learn_abuse_lexicon(docs, sample, config), with_rows), "views"
    )
    return score(
        features, co_train(features.drop("row"), labels, sample, config), min_score
    )


def _learn_abuse_lexicon(
    docs: DataFrame, sample: DataFrame, config: CoTrainingConfig
) -> list[str]:
    train_labels = sample.filter(~col("held_out") & col("toxic").isNotNull())
    texts = docs.select("doc_id", "text").join(broadcast(train_labels), "doc_id")
    examples = corpus.materialise(
        texts.select(corpus.to_valid_utf8("text").alias("text"), "toxic").distinct(),
        "lessons",
    )
    word_counts = (
        examples.join(
            corpus.materialise(_compute_vote_weights(examples), "votes"),
            xxhash64("text") == col("text_hash"),
        )
        .select(explode(words_and_stems("text")).alias("word"), "toxic", "vote")
        .groupBy("word")
        .agg(
            F.sum("vote").alias("texts"),
            F.sum(col("vote") * col("toxic")).alias("toxic_texts"),
        )
    )
    is_abusive = (col("texts") >= _MIN_ABUSIVE_TEXTS) & (
        col("toxic_texts") >= _MIN_ABUSIVE_SHARE * col("texts")
    )
    top_words = (
        word_counts.filter(is_abusive)
        .orderBy(desc("texts"), "word")
        .limit(config.max_abusive_words)
    )
    return top_words.toArrow()["word"].to_pylist()


def _compute_vote_weights(examples: DataFrame) -> DataFrame:
    """Compute a ``vote`` weight per ``text_hash``: the inverse of the median document frequency of its sketch shingles.

    Weights are decimals so that their sums do not depend on row order.
    """
    shingles = transform(
        "words", lambda _, index: xxhash64(F.slice("words", index + 1, _SHINGLE_WORDS))
    )
    sketch = F.slice(sort_array(array_distinct(shingles)), 1, _SKETCH_SHINGLES)
    return (
        examples.select(
            xxhash64("text").alias("text_hash"), split("text", r"\s+").alias("words")
        )
        .select("text_hash", explode(sketch).alias("shingle"))
        .withColumn("holders", count("*").over(Window.partitionBy("shingle")))
        .groupBy("text_hash")
        .agg((1 / median("holders")).cast("decimal(7,6)").alias("vote"))
    )


def _select_pseudo_labels(
    pool: DataFrame, models: dict[str, LogisticModel], config: CoTrainingConfig
) -> pa.Table:
    """Select each view's most confident predictions per class across the pool, unless the other view confidently disagrees."""
    min_log_odds = math.log(config.min_confidence / (1 - config.min_confidence))
    scored = pool.withColumns(
        {f"by_{view}": model.column(view) for view, model in models.items()}
    )
    selections = [
        scored.filter(
            (sign * col(f"by_{teacher}") >= min_log_odds)
            & (sign * col(f"by_{student}") > -min_log_odds)
        )
        .orderBy(-sign * col(f"by_{teacher}"), "key")
        .limit(config.picks_per_class)
        .select(
            lit(teacher).alias("teacher"),
            lit(quality).alias("quality"),
            "key",
            *VIEW_DIMENSIONS,
        )
        for teacher, student in _OTHER_VIEW.items()
        for quality, sign in ((1, 1), (0, -1))
    ]
    return reduce(DataFrame.union, selections).toArrow()


def _to_feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    return (
        pc.list_flatten(examples[view])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, VIEW_DIMENSIONS[view])
    )


def _fit_view(examples: pa.Table, view: str) -> LogisticModel:
    return logistic.fit(
        _to_feature_matrix(examples, view),
        examples["quality"].to_numpy(),
        _REG_PARAM,
        _PRIOR_LOG_ODDS,
    )


def _calibrate(model: LogisticModel, held_out: pa.Table, view: str) -> LogisticModel:
    """Fit Platt scaling on the held-out set and fold it into the model's coefficients."""
    raw_log_odds = model.log_odds(_to_feature_matrix(held_out, view))[:, None]
    calibrator = logistic.fit(
        raw_log_odds, held_out["quality"].to_numpy(), _REG_PARAM, _PRIOR_LOG_ODDS
    )
    slope = float(calibrator.weights[0])
    return LogisticModel(
        slope * model.weights, slope * model.intercept + calibrator.intercept
    )


def _fit_veto(labelled: pa.Table) -> LogisticModel:
    held_out = labelled.filter(pc.field("held_out") & pc.field("toxic").is_valid())
    abuse_features = held_out["abusive_words"].to_numpy()[:, None] >= np.array(
        _ABUSE_THRESHOLDS
    )
    return logistic.fit(
        abuse_features, held_out["toxic"].to_numpy(), _REG_PARAM, -_PRIOR_LOG_ODDS
    )

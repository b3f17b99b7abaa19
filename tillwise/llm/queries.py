"""Corpus jobs that run over the full tables in a data directory.

The directory contains ``documents`` and, for some jobs, ``labels``, ``benchmark`` or ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwise.llm import (
    capture_index,
    corpus,
    decontamination,
    identifiers,
    language,
    licenses,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    tokens,
    warc,
)
from tillwise.llm.decontamination import MatchConfig
from tillwise.llm.personal_data import DisclosureConfig
from tillwise.llm.quality_classifier import CoTrainingConfig
from tillwise.llm.quality_rules import QualityThresholds
from tillwise.session import new_scratch_path


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        corpus.read(spark, data_dir), shingle_words, radius
    )
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = substrings.MIN_BYTES
) -> DataFrame:
    """Return substring deduplication statistics for each document, with a SHA-256 digest of the remaining bytes."""
    return substrings.remove_duplicate_substrings(
        corpus.read(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the most restrictive one."""
    licenses_df = licenses.scan_licenses(corpus.read(spark, data_dir))
    return licenses_df.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = corpus.read(spark, data_dir)
    benchmark = corpus.read(spark, data_dir, "benchmark")
    contamination_df = decontamination.detect_contamination(docs, benchmark, config)
    return contamination_df.withColumn("item_ids", array_join("item_ids", ","))


def line_quality(
    spark: SparkSession,
    data_dir: str,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's word statistics and whether enough remains after removing per-source boilerplate lines."""
    return quality_rules.apply_rules(corpus.read(spark, data_dir), thresholds).drop(
        "text"
    )


def warc_capture_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files in ``output_dir``, read them back and merge them into one capture index."""
    pages = corpus.read(spark, data_dir, "pages")
    manifest = warc.write_archives(
        pages, output_dir or new_scratch_path(spark, "archives"), min_revisit_bytes
    )
    return capture_index.build_capture_histories(manifest).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "date",
        "position",
        "capture_number",
        "n_captures",
    )


def language_spans(
    spark: SparkSession, data_dir: str, switch_penalty: float = language.SWITCH_PENALTY
) -> DataFrame:
    """Predict each document's primary language and language spans with a model trained on a 75% split."""
    docs = corpus.read(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions_df = language.identify_languages(
        docs, language.train(docs.filter(~is_held_out)), switch_penalty
    )
    spans = _format_spans(col("spans"), "lang").alias("spans")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", spans
    )


def cotrained_quality(
    spark: SparkSession, data_dir: str, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return each document's content, metadata and combined quality probabilities, and its predicted label."""
    docs = corpus.read(spark, data_dir)
    labels = corpus.read(spark, data_dir, "labels")
    return quality_classifier.classify(docs, labels, config).drop("key")


def personal_data_spans(
    spark: SparkSession, data_dir: str, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each document's spans of personal identifiers (PII) and of terms that could disclose them."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    identifier_spans = F.filter(
        "spans", lambda span: span.kind != personal_data.TERM_KIND
    )
    return personal_data.find_personal_data(
        corpus.read(spark, data_dir), config
    ).select(
        "doc_id",
        *map(count_spans, identifiers.KINDS),
        sha2(_format_spans(identifier_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
        count_spans(personal_data.TERM_KIND),
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    max_seq_len: int = tokens.SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the sequence and offset assigned to each document chunk, with a checksum of its token ids."""
    chunks_df = tokens.token_pieces(
        corpus.read(spark, data_dir),
        tokenizer_path or tokens.get_tokenizer_path(),
        max_seq_len,
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_seq_len
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
        ),
        ",",
    )

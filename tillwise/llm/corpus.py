"""Corpus table schemas, document join keys and helpers for materialising intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from tillwise.session import prepare, stored
from tillwise.sources.tables import Tables, read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
KEY_FIELD = f"key {_KEY_TYPE}"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from ``folder`` using its declared schema."""
    return read_table(spark, Tables(spark, folder).path(name), SCHEMAS[name])


def row_key(docs: DataFrame) -> Column:
    """Build a join key from the document id and text hash. It is never null, and only duplicate rows share it.

    The type exactly matches that of stored keys, because an implicit cast would stop joins reusing partitioning.
    """
    return struct(docs["doc_id"], xxhash64(docs["text"])).cast(_KEY_TYPE)


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences so Python can decode the text, and convert null to an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each row's ``key`` and its ``text`` as valid UTF-8, followed by ``extra_columns``."""
    return docs.select(
        row_key(docs).alias("key"), to_valid_utf8("text").alias("text"), *extra_columns
    )


def optional_column(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, returning null if the column is missing or the cast fails."""
    return (
        (df[name] if name in df.columns else lit(None)).try_cast(data_type).alias(name)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def anti_join_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``results``, keeping all their columns."""
    keys = materialise(results.select("key"), "left-out")
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    conf = prepare(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stored(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

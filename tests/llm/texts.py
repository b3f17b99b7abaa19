"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm import corpus

SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra sé tü vo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key key_ fingerprint label first anchor copies start runs piece spans kept sequence licenses host
line lines words number hash reading item content metadata quality toxic score text_hash terms row slot position
page original count""".split()


def prose(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate seeded random text with 11 words per sentence and 22 words per line."""
    rng, parts = Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        separator = ".\n" if i % 22 == 21 else ". " if i % 11 == 10 else " "
        parts.append((word if i % 11 else word.capitalize()) + separator)
    return "".join(parts).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs covering nulls, blanks, Unicode, very long inputs, duplicate rows and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r"),
        (9004, "Ünïcode and 漢字 😀\x00 İ end"),
        (9005, prose(9005, 70_000)),
        (9006, "x" * 30_000),
        (9007, prose(9007, 70)),
        (9007, prose(9007, 70)),
        (9007, prose(9008, 70)),
        (None, prose(9009, 70)),
        (None, prose(9010, 70)),
        (None, None),
    ]


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame with at most two partitions. Missing trailing values default to null."""
    schema = to_arrow_schema(StructType.fromDDL(corpus.SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_table_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a corpus DataFrame with extra columns whose names collide with the operators' internal columns."""
    base_df = table(spark, table_name, rows)
    return base_df.withColumns(
        {
            name: lit("clutter")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in base_df.columns
        }
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))

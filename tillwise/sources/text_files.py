"""CSV and JSON readers and writers, configured for lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.session import prepare
from tillwise.sources.outputs import OutputTable

_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180: a quote inside a field is doubled, and a quoted field may span lines.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "timestampFormat": _MICROSECONDS}
JSON_WRITE_OPTIONS = {"timestampFormat": _MICROSECONDS, "ignoreNullFields": "false"}
JSON_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}

# Spark's default nullValue is the empty string, so a quoted "" would also be read as null. A sentinel of
# Unicode noncharacters ensures that only unquoted empty fields become null.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": "\uffff\ufffe",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header, applying the column types declared in ``schema``.

    Columns may appear in any order, and undeclared columns are read as strings. Malformed rows fail the read.
    A parallel pre-scan detects files with multiline records; only those use the non-splittable ``multiLine`` mode.
    """
    declared_types = {
        column.name: column.dataType for column in StructType.fromDDL(schema)
    }

    def build_reader(multi_line: bool) -> DataFrameReader:
        return prepare(spark).read.options(**_CSV_READ_OPTIONS, multiLine=multi_line)

    header = build_reader(True).csv(path).columns
    read_schema = StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in header]
    )
    single_line_df = build_reader(False).schema(read_schema).csv(path)
    file_path = col("_metadata.file_path")
    has_unbalanced_quotes = (
        octet_length("value") - octet_length(replace("value", lit('"')))
    ) % 2 == 1
    multi_line_files = [
        name
        for (name,) in spark.read.text(path)
        .filter(has_unbalanced_quotes)
        .select(file_path)
        .distinct()
        .collect()
    ]
    if not multi_line_files:
        return single_line_df
    multi_line_df = build_reader(True).schema(read_schema).csv(path)
    return single_line_df.filter(~file_path.isin(multi_line_files)).union(
        multi_line_df.filter(file_path.isin(multi_line_files))
    )


def read_json(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read JSON files recursively, with one record per line or, if ``multi_line`` is set, one array per file."""
    return (
        prepare(spark)
        .read.options(**JSON_READ_OPTIONS)
        .schema(schema)
        .json(path, multiLine=multi_line)
    )


def replace_json(df: DataFrame, path: str) -> DataFrame:
    """Replace the JSON Lines table at ``path`` with ``df`` and read it back with the same schema."""
    table = OutputTable(
        df.sparkSession, path, df.schema.toDDL(), {}, "json", JSON_WRITE_OPTIONS
    )
    return table.replace(df)


def replace_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV table at ``path`` with ``df`` and return the new version's folder."""
    table = OutputTable(
        df.sparkSession, path, df.schema.toDDL(), {}, "csv", CSV_WRITE_OPTIONS
    )
    table.replace(df)
    return table.folder()

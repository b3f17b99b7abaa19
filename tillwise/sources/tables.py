"""Batch and streaming readers for the retail chain's input tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, explode, lit, split, to_date

from tillwise.functions import clock
from tillwise.session import prepare
from tillwise.sources import folders, schemas
from tillwise.sources.outputs import (
    DAY_PARTITION_COLUMN,
    column_names,
    create_empty_df,
    list_day_partitions,
)
from tillwise.sources.text_files import read_csv, read_json

FACT_TABLE = "sales_transactions"

_FILE_EXTENSIONS = (".parquet", ".csv", ".jsonl")


class MissingTableError(FileNotFoundError):
    """Raised when an input table does not exist."""


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing all missing columns."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnError(f"The input lacks these columns: {', '.join(missing)}")
    return df


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Iterable[str] = (),
    first_day: Column | None = None,
) -> DataFrame:
    """Read a file, a folder or the current version of an output table using ``schema``.

    Paths ending in ``.csv`` or ``.jsonl`` are read as CSV or JSON Lines, and all others as Parquet. Missing
    columns are filled with nulls unless they are ``required``. For a Parquet table partitioned by day,
    partitions before ``first_day`` are pruned without listing their files.
    """
    if not folders.exists(prepare(spark), path):
        raise MissingTableError(f"There is no table at {path}")
    location = folders.current_version_path(spark, path)
    if path.endswith(".csv"):
        csv_df = require_columns(read_csv(spark, location, schema), required)
        df = csv_df.unionByName(
            create_empty_df(spark, schema), allowMissingColumns=True
        )
    elif path.endswith(".jsonl"):
        df = read_json(spark, location, schema)
    else:
        if required:
            require_columns(spark.read.parquet(location), required)
        input_paths = (
            [location]
            if first_day is None
            else _list_partitions_since(spark, location, first_day)
        )
        df = (
            spark.read.schema(schema).parquet(*input_paths)
            if input_paths
            else create_empty_df(spark, schema)
        )
    expected_columns = column_names(schema)
    return df if df.columns == expected_columns else df.select(*expected_columns)


def _list_partitions_since(
    spark: SparkSession, location: str, first_day: Column
) -> list[str]:
    days = list_day_partitions(spark, location)
    if not days:
        return [location]
    days_df = spark.range(0, 1, numPartitions=1).select(
        explode(split(lit(",".join(days)), ",")).alias(DAY_PARTITION_COLUMN)
    )
    return [
        f"{location}/{DAY_PARTITION_COLUMN}={day}"
        for (day,) in days_df.filter(
            col(DAY_PARTITION_COLUMN).try_cast("date") >= first_day
        ).collect()
    ]


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet or JSON Lines files from ``path``, oldest first. ``path`` may also be a single file.

    For a versioned output table, the stream reads from the current version.
    """
    if not folders.exists(prepare(spark), path):
        raise MissingTableError(f"There is no stream at {path}")
    reader = spark.readStream.format(
        "json" if path.endswith(".jsonl") else "parquet"
    ).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source only accepts a folder or a glob, so wrap the file name in a glob pattern.
        parent, slash, name = path.rpartition("/")
        return reader.load(f"{parent}{slash}{{{name}}}")
    return reader.load(folders.current_version_path(spark, path)).select(
        *column_names(schema)
    )


class Tables:
    """Input tables in one folder, each a file or folder named ``<name>.parquet``, ``<name>.csv`` or ``<name>.jsonl``."""

    def __init__(
        self, spark: SparkSession, folder: str, first_sales_day: Column | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._first_sales_day = first_sales_day

    def with_sales_since(self, start: Column) -> Tables:
        """Return a copy that prunes fact table partitions before the UTC day of ``start``.

        A fact table that is not partitioned by day is read in full, so the job must still apply
        its own time filter.
        """
        return Tables(self.spark, self.folder, to_date(start))

    def with_recent_sales(
        self, lookback: timedelta, as_of: datetime | Column | None = None
    ) -> Tables:
        """Apply ``with_sales_since`` from ``lookback`` before ``as_of``, which defaults to the latest day partition."""
        if as_of is not None:
            return self.with_sales_since(clock.timestamp_literal(as_of) - lookback)
        days = list_day_partitions(self.spark, self.path(FACT_TABLE))
        if not days:
            return self
        latest_day = array_max(
            split(lit(",".join(days)), ",").try_cast("array<timestamp>")
        )
        return self.with_sales_since(latest_day - lookback)

    def path(self, name: str) -> str:
        """Return the table's path, defaulting to the Parquet path if the table does not exist."""
        candidates = [
            f"{self.folder}/{name}{extension}" for extension in _FILE_EXTENSIONS
        ]
        return next(
            (path for path in candidates if folders.exists(self.spark, path)),
            candidates[0],
        )

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, raising ``MissingTableError`` if it does not exist."""
        first_day = self._first_sales_day if name == FACT_TABLE else None
        return read_table(
            self.spark,
            self.path(name),
            schemas.SCHEMAS_BY_TABLE[name],
            first_day=first_day,
        )

    def find(self, name: str) -> DataFrame | None:
        """Read the table, or return ``None`` if it does not exist."""
        try:
            return self.read(name)
        except MissingTableError:
            return None

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        df = self.find(name)
        return (
            create_empty_df(self.spark, schemas.SCHEMAS_BY_TABLE[name])
            if df is None
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream."""
        return read_stream(
            self.spark, self.path(name), schemas.SCHEMAS_BY_TABLE[name], files_per_batch
        )

    @property
    def transactions(self) -> DataFrame:
        """The sales fact table, with one row per line item."""
        return self.read(FACT_TABLE)

    @property
    def stores(self) -> DataFrame:
        """The store dimension with each store's trading profile."""
        return self.read("stores")

    @property
    def products(self) -> DataFrame:
        """The product catalog."""
        return self.read("products")

    @property
    def store_days(self) -> DataFrame:
        """Daily sales per store, including planned future days."""
        return self.read("store_days")

    @property
    def forecasts(self) -> DataFrame:
        """Sales forecasts written by previous models."""
        return self.read("sales_forecasts")

    @property
    def alerts(self) -> DataFrame:
        """The sales alert history."""
        return self.read("sales_alerts")

    @property
    def monitoring_events(self) -> DataFrame:
        """The model monitoring event log."""
        return self.read("monitoring_events")

    @property
    def grants(self) -> DataFrame:
        """Dashboard access grants."""
        return self.read("access_rights")

    @property
    def requests(self) -> DataFrame:
        """The web service's request log."""
        return self.read("api_requests")

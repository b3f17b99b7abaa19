"""Versioned output tables with writes that are safe to retry.

A table consists of plain files under ``<path>/version=<n>/``. Replacing the table publishes the next version;
appending adds a load's files to the latest version, unless that load ID is already committed. Earlier versions
are retained for active readers until the storage lifecycle policy expires them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, to_date, trunc
from pyspark.sql.types import StructType

from tillwise.sources import folders
from tillwise.sources.loads import LoadJournal

DAY_PARTITION_COLUMN = "day"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimiser can prune from the plan."""
    columns = [
        lit(None).cast(column.dataType).alias(column.name)
        for column in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers on the executors."""
    row_type = StructType.fromDDL(schema)
    values = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*values)))


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names


@dataclass(frozen=True)
class OutputTable:
    """A versioned table at ``path``. ``partition_by`` maps partition column names to string-valued expressions.

    Each task writes one file per table partition it has rows for. When rows span many partitions,
    ``rebalance`` first shuffles them by partition value into evenly sized tasks, splitting large partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Mapping[str, Column] = field(default_factory=dict)
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = False

    def folder(self) -> str:
        """Return the current version's folder, which any Spark, Hive or Arrow reader can open."""
        return folders.version_path(
            self.path, max(folders.get_latest_version(self.spark, self.path), 1)
        )

    @property
    def loads(self) -> LoadJournal:
        """The journal of appended loads across all table versions."""
        return LoadJournal(self.spark, f"{self.path}/_loads")

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return folders.get_latest_version(self.spark, self.path) > 0

    def scan(self) -> DataFrame:
        """Read the current version with its partition columns, so that filters can prune partitions."""
        schema = ", ".join(
            [self.schema, *(f"{name} string" for name in self.partition_by)]
        )
        return self._open([self.folder()] if self.exists() else [], schema)

    def read(self) -> DataFrame:
        """Read the current version without partition columns. The result is empty if the table does not exist."""
        return self.scan().drop(*self.partition_by)

    def read_load(self, load_id: str | int) -> DataFrame:
        """Read a single load without listing the table's files. The result is empty if the load does not exist."""
        return self._open(self.finish(load_id), self.schema)

    def finish(self, load_id: str | int) -> list[str]:
        """Complete the load if it is committed, and return its file paths.

        If the table was replaced after a failure, files that were not yet moved go to the new version.
        """
        if not self.loads.has(load_id):
            return []
        current, root = self.folder(), f"{self.path}/"
        return self.loads.finish(
            load_id,
            lambda target: f"{current}/{target.removeprefix(root).partition('/')[2]}",
        )

    def append(self, df: DataFrame, load_id: str | int) -> DataFrame:
        """Append ``df`` exactly once per ``load_id`` and read the stored load back."""
        folder = self.folder()
        if not self.loads.has(load_id):
            self.loads.record(
                load_id,
                partial(self._write, df),
                len(self.partition_by),
                lambda subdir: f"{folder}/{subdir}",
            )
        if not folders.is_published(self.spark, folder):
            folders.publish(
                self.spark, folder, partial(folders.make_folder, self.spark)
            )
        return self.read_load(load_id)

    def append_next(self, df: DataFrame) -> DataFrame:
        """Append ``df`` under the next sequential load ID. Callers must first deduplicate against ``settled``."""
        return self.append(df, f"added-{len(self.loads.names())}")

    def settled(self) -> DataFrame:
        """Complete any interrupted ``append_next``, then read the table."""
        self.finish(f"added-{len(self.loads.names()) - 1}")
        return self.read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version and read it back. ``df`` may be derived from this table."""
        version = folders.get_latest_version(self.spark, self.path) + 1
        folders.publish(
            self.spark,
            folders.version_path(self.path, version),
            partial(self._write, df),
        )
        return self.read()

    def start_as_copy_of(self, df: DataFrame) -> OutputTable:
        """Initialise the table from ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)
        return self

    def _open(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _write(self, df: DataFrame, folder: str) -> None:
        output_df = df.select(
            *column_names(self.schema),
            *(col.alias(name) for name, col in self.partition_by.items()),
        )
        if self.rebalance:
            output_df = output_df.hint("rebalance", *self.partition_by)
        output_df.write.save(
            folder,
            self.file_format,
            partitionBy=list(self.partition_by),
            **self.options,
        )


def partition_by_day(time_column: Column | str) -> dict[str, Column]:
    """Return a partition spec by UTC day, for tables that are read a few days at a time."""
    return {DAY_PARTITION_COLUMN: to_date(time_column).cast("string")}


def list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the table's sorted day partition values, or an empty list if it is not partitioned by day."""
    return sorted(
        folders.list_suffixes(
            spark, folders.current_version_path(spark, path), f"{DAY_PARTITION_COLUMN}="
        )
    )


def partition_by_month(time_column: str) -> dict[str, Column]:
    """Return a partition spec by UTC month, for aggregate tables that span years."""
    return {"month": trunc(time_column, "month").cast("string")}


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Mapping[str, Column] | None = None,
    already_partitioned: bool = False,
) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and read it back.

    Set ``already_partitioned`` to skip the shuffle when the source has the same partition layout.
    """
    rebalance = bool(partition_by) and not already_partitioned
    table = OutputTable(
        df.sparkSession,
        path,
        df.schema.toDDL(),
        partition_by or {},
        rebalance=rebalance,
    )
    return table.replace(df)

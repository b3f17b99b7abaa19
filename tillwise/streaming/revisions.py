"""Incrementally maintained streaming results that stay exact for arbitrarily late data.

Each micro-batch appends its facts, pre-aggregated where possible, to a ``BatchLog``. An ``IncrementalView``
then determines which stores and five-minute slices those facts can affect, recomputes only those from
the relevant time range of the log, and upserts the results into an ``UpsertTable``.

All state is kept in shared storage and every write is keyed by batch ID, so retries are idempotent: a replayed
batch only completes its missing writes. Both table types are plain Parquet partitioned by time period, and a
batch reads only the partitions it affects, so its cost does not grow with the stream's history.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
)

from tillwise.functions import clock
from tillwise.operators.joins import look_up
from tillwise.session import cached
from tillwise.sources import folders
from tillwise.sources.loads import LoadJournal
from tillwise.sources.outputs import OutputTable, column_names, create_empty_df

SLICE_DURATION = clock.FIVE_MINUTES

# Tiered compaction: merge the files of this many batches, then as many of those merges, for three levels in total.
MERGE_FAN_IN, _MERGE_LEVELS = 16, 3

# Above this many partitions, a time range predicate per partition costs more to plan than it saves.
_MAX_TIME_RANGES = 32
_PERIOD_COLUMN = "period"


def append_batch(table: OutputTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Append a micro-batch idempotently and return the stored rows."""
    _check_batch_order(table.loads, batch_id)
    return table.append(rows, batch_id)


def _check_batch_order(loads: LoadJournal, batch_id: int) -> None:
    if loads.has(batch_id + 1):
        raise RuntimeError(
            f"{loads.journal} is ahead of the checkpoint; resume with the checkpoint that wrote it."
        )


class _TimePartitionedTable:
    """A Parquet table at ``path``, partitioned by ``time_column`` into periods of length ``span``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        span: timedelta = clock.DAY,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        self._span = span
        parent, separator, name = path.rpartition("/")
        self._loads = LoadJournal(spark, f"{parent}{separator}_{name}")

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._open([self.path] if folders.exists(self.spark, self.path) else [])

    def revise(
        self,
        rows: DataFrame,
        delete_keys: DataFrame | None,
        batch_id: int,
        scope: Mapping[str, Column] | None = None,
    ) -> None:
        """Insert ``rows`` and delete existing rows that match ``delete_keys`` on all of its columns.

        The keys must include the time column, and only their partitions are rewritten. ``scope`` optionally maps
        key columns to expressions to match against instead of the existing row's column value.
        """
        _check_batch_order(self._loads, batch_id)
        if not self._loads.has(batch_id):
            changed_periods = (
                []
                if delete_keys is None
                else delete_keys.select(self._period()).distinct().collect()
            )
            superseded = self._paths_of(period for (period,) in changed_periods)
            rows = rows.select(*column_names(self.schema))
            if superseded:
                join_conditions = [
                    (scope or {}).get(name, col(name)) == col(f"_{name}")
                    for name in delete_keys.columns
                ]
                aliased_keys = delete_keys.toDF(
                    *(f"_{name}" for name in delete_keys.columns)
                )
                rows = rows.unionByName(
                    self._open(superseded).join(aliased_keys, join_conditions, "anti")
                )
            self._record(rows, batch_id, superseded)
        self._loads.finish(batch_id)

    def _prefix(self, period: str) -> str:
        """Return the prefix of a partition's file paths, relative to ``path``."""
        raise NotImplementedError

    def _period(self) -> Column:
        start = clock.window_start(self.time_column, self._span).cast("string")
        return translate(substring_index(start, ":", 1), " ", "T").alias(_PERIOD_COLUMN)

    def _paths_of(self, periods: Iterable[str], name: str = "part-*") -> list[str]:
        """List the files of the given partitions, or their directories if ``name`` is empty."""
        alternatives = ",".join(periods)
        pattern = (self._prefix(f"{{{alternatives}}}") + name).rstrip("/")
        return (
            [
                f"{self.path}/{match}"
                for match in folders.glob_paths(self.spark, self.path, pattern)
            ]
            if alternatives
            else []
        )

    def _open(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).drop(_PERIOD_COLUMN)

    def _record(
        self,
        rows: DataFrame,
        load_id: str | int,
        superseded: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        def write(staging_path: str) -> None:
            output_df = rows.select(*column_names(self.schema), self._period())
            if gather:
                output_df = output_df.hint(
                    "rebalance", _PERIOD_COLUMN
                ).sortWithinPartitions(_PERIOD_COLUMN, self.time_column)
            output_df.write.parquet(staging_path, partitionBy=_PERIOD_COLUMN)

        def get_target_prefix(staged_partition: str) -> str:
            return f"{self.path}/{self._prefix(staged_partition.partition('=')[2].rstrip('/'))}"

        self._loads.record(load_id, write, 1, get_target_prefix, superseded)


class BatchLog(_TimePartitionedTable):
    """A log of facts appended per batch, with one directory per period. Small files are compacted as the job runs."""

    def append(self, facts: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's facts idempotently and return the stored rows."""
        _check_batch_order(self._loads, batch_id)
        if not self._loads.has(batch_id):
            self._record(facts, batch_id, gather=False)
        stored_facts = self._open(self._loads.finish(batch_id))
        self.merge_before(batch_id)
        return stored_facts

    def merge_before(self, batch_id: int) -> None:
        """Compact the files of earlier batches when compaction is due. A row is rewritten at most once per level."""
        if not batch_id or batch_id % MERGE_FAN_IN:
            return
        merge_id = f"merge-{batch_id}"
        if not self._loads.has(merge_id):
            strides = [MERGE_FAN_IN**level for level in range(_MERGE_LEVELS)]
            load_ids = [
                f"merge-{earlier_batch_id}" if stride > 1 else earlier_batch_id
                for stride in strides
                if batch_id % (stride * MERGE_FAN_IN) == 0
                for earlier_batch_id in range(
                    batch_id - stride * MERGE_FAN_IN + stride * (stride > 1),
                    batch_id,
                    stride,
                )
            ]
            files = [
                path
                for load_id in load_ids
                for path in self._loads.files(load_id)
                if folders.exists(self.spark, path)
            ]
            self._record(self._open(files), merge_id, files)
        self._loads.finish(merge_id)

    def around(
        self, timestamps: DataFrame, duration: timedelta = SLICE_DURATION
    ) -> DataFrame:
        """Read a superset of the facts in the windows of ``duration`` that contain the given timestamps.

        ``timestamps`` must have a single column and ``duration`` must evenly divide a period. Other partition
        directories are not listed. One row per partition is collected to the driver.
        """
        time_col = col(self.time_column)
        start = unix_micros(clock.window_start(time_col, duration))
        period_bounds = (
            timestamps.toDF(self.time_column)
            .groupBy(self._period())
            .agg(F.min(start), F.max(start))
            .collect()
        )
        facts = self._open(
            self._paths_of((period for period, _, _ in period_bounds), name="")
        )
        if not 0 < len(period_bounds) <= _MAX_TIME_RANGES:
            return facts
        range_predicates = [
            (time_col >= timestamp_micros(lit(min_start)))
            & (time_col < timestamp_micros(lit(max_start)) + duration)
            for _, min_start, max_start in period_bounds
        ]
        return facts.filter(reduce(operator.or_, range_predicates))

    def _prefix(self, period: str) -> str:
        return f"{_PERIOD_COLUMN}={period}/"


class UpsertTable(_TimePartitionedTable):
    """A result table that any Parquet reader can open: one directory with only its declared columns and current rows.

    The period is encoded in file names because readers would expose a partition directory as an extra column.
    """

    def since(self, timestamps: DataFrame) -> DataFrame:
        """Read a superset of the rows at or after the earliest of ``timestamps`` (one column), skipping older files."""
        earliest = timestamps.toDF(self.time_column).agg(
            F.min(self.time_column).alias(self.time_column)
        )
        first_period = earliest.select(self._period()).first()[0]
        file_names = (
            folders.glob_paths(self.spark, self.path, self._prefix("*") + "part-*")
            if first_period
            else []
        )
        # Periods sort lexicographically, except that years after 9999 begin with a plus sign.
        return self._open(
            [
                f"{self.path}/{name}"
                for name in file_names
                if name >= first_period or name.startswith("+")
            ]
        )

    def _prefix(self, period: str) -> str:
        return f"{period}-"


@dataclass(frozen=True)
class IncrementalView:
    """A per-store materialized view that is refreshed incrementally from a ``BatchLog``.

    ``compute`` transforms facts, and any dimension tables, into result rows. A row at ``time_column`` may only
    depend on its store's facts from ``look_back`` before to ``look_ahead`` after that time, both multiples
    of five minutes. With ``shared_facts``, facts with a null ``store_id`` apply to every store. ``span`` is
    the length of a result partition, the unit that an upsert rewrites.
    """

    name: str
    schema: str
    time_column: str
    compute: Callable[..., DataFrame]
    look_back: timedelta = timedelta()
    look_ahead: timedelta = timedelta()
    shared_facts: bool = False
    span: timedelta = clock.HOUR

    def table(self, spark: SparkSession, output: str) -> UpsertTable:
        """Return the view's backing table under ``output``."""
        return UpsertTable(
            spark, f"{output}/{self.name}", self.schema, self.time_column, self.span
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the view's current rows from ``output``."""
        return self.table(spark, output).read()

    def refresh(
        self,
        output: str,
        log: BatchLog,
        new_facts: DataFrame,
        batch_id: int,
        *compute_args,
    ) -> None:
        """Recompute and upsert the slices affected by ``new_facts``, which this batch appended to ``log``."""
        table = self.table(new_facts.sparkSession, output)
        if batch_id == 0:
            table.revise(self.compute(new_facts, *compute_args), None, batch_id)
            return

        stale_slices = self._affected_by(new_facts, log)
        candidate_facts = log.around(
            _expand_slices(stale_slices, self.look_back, self.look_ahead).select(
                "slice"
            )
        )
        is_shared = col("store_id").isNull()
        if self.shared_facts:
            store_slices = self._affected_by(candidate_facts.filter(~is_shared), log)
            affected_by_shared = store_slices.join(
                stale_slices.filter(is_shared).select("slice"), "slice", "semi"
            )
            stale_slices = (
                stale_slices.filter(~is_shared)
                .unionByName(affected_by_shared)
                .distinct()
            )

        with cached(stale_slices):
            facts = _filter_to_slices(
                candidate_facts,
                log.time_column,
                _expand_slices(stale_slices, self.look_back, self.look_ahead),
            )
            if self.shared_facts:
                facts = facts.unionByName(candidate_facts.filter(is_shared))
            rows = _filter_to_slices(
                self.compute(facts, *compute_args), self.time_column, stale_slices
            )
            scope = {
                self.time_column: clock.window_start(self.time_column, SLICE_DURATION)
            }
            table.revise(
                rows,
                stale_slices.withColumnRenamed("slice", self.time_column),
                batch_id,
                scope,
            )

    def _affected_by(self, facts: DataFrame, log: BatchLog) -> DataFrame:
        fact_slices = facts.select(
            "store_id",
            clock.window_start(log.time_column, SLICE_DURATION).alias("slice"),
        ).distinct()
        return _expand_slices(fact_slices, self.look_ahead, self.look_back)


def _expand_slices(slices: DataFrame, before: timedelta, after: timedelta) -> DataFrame:
    slice_starts = sequence(
        col("slice") - before, col("slice") + after, lit(SLICE_DURATION)
    )
    return slices.select("store_id", explode(slice_starts).alias("slice")).distinct()


def _filter_to_slices(
    rows: DataFrame, time_column: str, slices: DataFrame
) -> DataFrame:
    rows_with_slice = rows.withColumn(
        "slice", clock.window_start(time_column, SLICE_DURATION)
    )
    return look_up(rows_with_slice, slices, ["store_id", "slice"], "semi").drop("slice")

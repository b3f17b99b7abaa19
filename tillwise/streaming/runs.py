"""Output, checkpoint and trigger configuration for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import prepare, new_scratch_path
from tillwise.sources import folders
from tillwise.sources.tables import Tables
from tillwise.sources.topics import read_topic

DEFAULT_TRIGGER_SECONDS = 30


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. Restarting with the same output and checkpoint resumes the job.

    With ``drain`` the job processes all available data and stops. Otherwise it keeps running and triggers
    every ``trigger_seconds``, or at its default interval. It reads files, at most ``files_per_batch`` per
    micro-batch, unless ``brokers`` specifies Kafka bootstrap servers.
    """

    output: str
    checkpoint: str
    drain: bool = False
    trigger_seconds: int | None = None
    files_per_batch: int | None = None
    brokers: str | None = None

    @classmethod
    def once(cls, spark: SparkSession, label: str) -> StreamRun:
        """Create an ``availableNow`` run under a new scratch path in shared storage."""
        scratch_path = new_scratch_path(spark, label)
        return cls(f"{scratch_path}/output", f"{scratch_path}/checkpoint", drain=True)

    def source(self, tables: Tables, name: str) -> DataFrame:
        """Read the stream ``name`` with its declared schema."""
        if self.brokers:
            return read_topic(tables.spark, self.brokers, name)
        return tables.stream(name, self.files_per_batch)

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` for each micro-batch. A failed batch is replayed with the same batch ID."""
        return (
            self._writer(stream, DEFAULT_TRIGGER_SECONDS)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def append_files(
        self,
        stream: DataFrame,
        partition_by: Sequence[str] = (),
        default_trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Append the stream to ``output`` through Spark's exactly-once Parquet sink."""
        return (
            self._writer(stream, default_trigger_seconds)
            .partitionBy(*partition_by)
            .start(self.output, "parquet")
        )

    def _writer(
        self, stream: DataFrame, default_trigger_seconds: int
    ) -> DataStreamWriter:
        spark = prepare(stream.sparkSession)
        # A new checkpoint restarts batch IDs at 0, so new batches would be skipped as already committed.
        if not folders.exists(
            spark, f"{self.checkpoint}/offsets"
        ) and folders.list_suffixes(spark, self.output, ""):
            raise FileExistsError(
                f"{self.output} is not empty; resume with the checkpoint that wrote it."
            )
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{self.trigger_seconds or default_trigger_seconds} seconds"
        )

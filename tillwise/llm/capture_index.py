"""Build a globally sorted index of WARC archives with an external merge sort.

Each task sorts its archives' captures into runs, which are materialised. The runs are then range-partitioned,
and each partition is merged by one task using a loser tree. The sort key ends with the record's path and
offset, so even a heavily skewed URL (say, a third of all captures) is spread over many partitions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwise.llm import corpus, warc
from tillwise.llm.batches import Columns, map_partitions
from tillwise.operators.joins import look_up
from tillwise.operators.ordering import with_row_index

Item = TypeVar("Item")

SORT_COLUMNS = ("url_key", "date", "record_id", "path", "offset")
RUN_ROWS = 100_000

_ENTRY_SCHEMA = f"url_key string, {warc.CAPTURE_SCHEMA}"
_URL_PATTERN = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(?::(?:80|443)\b|(:\d+))?([^?#]*)\??([^#]*)"
)


def url_key(url: str) -> str:
    """Canonicalise a URL to a SURT-style sort key, such as ``com,example)/page?a=1&b=2``.

    Ignores the scheme, user info, "www", ports 80 and 443, trailing slashes, the fragment, case and query
    parameter order. Input that is not an HTTP(S) URL is only lowercased.
    """
    match = _URL_PATTERN.match(url.lower())
    if not match:
        return url.lower()
    host, port, path, query = match.groups("")
    parameters = "&".join(sorted(filter(None, query.split("&"))))
    reversed_host = ",".join(reversed(host.strip(".").split(".")))
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{'?' if parameters else ''}{parameters}"


def k_way_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs using a loser tree, with one comparison per level for each item. Ties keep run order."""
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    if not num_runs:
        return

    def read_next_entry(run: int) -> tuple:
        item = next(iterators[run], None)
        return item is None, item, run

    # Node n has children 2n and 2n + 1, and the leaf for run r is node num_runs + r.
    winners = [None] * num_runs + [read_next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1]
    while not exhausted:
        yield item
        winner = read_next_entry(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        exhausted, item, run = winner


def build_sorted_runs(manifest: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Add a ``url_key`` to each capture and materialise them as sorted runs of at most ``run_rows`` rows."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in warc.iter_paths(batches):
            entries = (
                (url_key(capture.url), *capture)
                for capture, _ in warc.iter_captures(path)
            )
            while run := sorted(islice(entries, run_rows)):
                yield list(zip(*run))

    return corpus.materialise(
        map_partitions(
            warc.repartition_by_archive(manifest), sort_partition, _ENTRY_SCHEMA
        ),
        "capture-runs",
    )


def merge_runs(runs: DataFrame, rows_per_partition: int = RUN_ROWS) -> DataFrame:
    """Merge runs into an index globally sorted by ``SORT_COLUMNS``, with a zero-based ``position``.

    An existing index is itself a sorted run, so it can be updated incrementally by merging its union with the
    runs of new archives. Each task holds one key range of about ``rows_per_partition`` entries in memory.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if partition_batches := list(batches):
            entries = pa.concat_batches(partition_batches)
            keys = list(
                zip(
                    *(entries[name].to_pylist() for name in SORT_COLUMNS),
                    range(len(entries)),
                )
            )
            # The shuffle preserves order within each run, so a decrease in the key marks the start of a new run.
            run_starts = [
                row for row in range(len(keys)) if not row or keys[row] < keys[row - 1]
            ]
            local_runs = [
                keys[start:end] for start, end in pairwise([*run_starts, len(keys)])
            ]
            yield entries.take([key[-1] for key in k_way_merge(local_runs)]).columns

    num_partitions = max(
        math.ceil(runs.count() / rows_per_partition),
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    entries = runs.select("url_key", *warc.Capture._fields).repartitionByRange(
        num_partitions, *SORT_COLUMNS
    )
    return with_row_index(
        map_partitions(entries, merge_partition, _ENTRY_SCHEMA), "position"
    )


def build_capture_histories(manifest: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Build the capture index, adding a one-based ``capture_number`` and the total ``n_captures`` per URL key.

    Captures with the same key and date are ordered by record id, and duplicate records are counted separately.
    An empty manifest returns no rows.
    """
    index = merge_runs(build_sorted_runs(manifest, run_rows), run_rows)
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    capture_number = col("position") - col("first") + 1
    return (
        look_up(index, url_stats, ["url_key"])
        .withColumn("capture_number", capture_number)
        .drop("first")
    )

"""Helpers for running NumPy and Arrow code over a partition in size-bounded batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import new_scratch_path
from tillwise.sources import folders

Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        if any(added_file.endswith(f"/{archive_name}") for added_file in sc.listFiles):
            return
        buffer = io.BytesIO()
        path = f"{new_scratch_path(spark, 'code')}/{archive_name}"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folders.write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain lists of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices with at most ``slice_bytes`` of ``text``. An oversized row gets its own slice."""
    return map_partitions(
        df, lambda batches: map(func, slice_by_text_size(batches, slice_bytes)), schema
    )


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their ``text`` column, which must be non-null. Texts are never split."""
    for batch in batches:
        for start, end in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total weight of at most ``max_weight``. An oversized item gets its own range."""
    prefix_sums, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield start, end
        start = end


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weight_func: Callable[[pa.RecordBatch], np.ndarray],
    max_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` along group boundaries, so that several small groups are processed in one call."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_starts = run_starts(combined[key].to_numpy())
        for start, end in chunk_by_weight(
            np.add.reduceat(weight_func(combined), group_starts)[:-1], max_weight
        ):
            yield combined.slice(
                group_starts[start], group_starts[end] - group_starts[start]
            )
        pending = [combined.slice(offset) for offset in group_starts[-1:]]
    yield from pending


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column differs from its previous value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within that group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets delimiting each text. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. Inverse of ``to_raw_bytes``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values so that similar inputs produce dissimilar outputs."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed

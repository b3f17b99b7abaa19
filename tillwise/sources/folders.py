"""Write-once folders on any Hadoop-compatible file system.

Output is written to a hidden staging folder, renamed, and only then marked as complete, so renames do not need
to be atomic. Existing data is never deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_VERSION_PREFIX = "version="
_COMPLETE = "_COMPLETE"


@cache
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop ``Path`` class and configuration, cached because the lookup takes several JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _hidden_sibling_path(path: str, label: str) -> str:
    return f"{path.rpartition('/')[0]}/_{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the entry names in ``folder`` that start with ``prefix``, with the prefix removed."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{prefix}*")
    return [
        entry.getPath().getName().removeprefix(prefix)
        for entry in fs.globStatus(pattern) or []
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    paths = (entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or [])
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``FileExistsError`` if ``target`` exists or the rename fails."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(
            f"Could not publish {target}; is another run writing there?"
        )


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small new file via a staging path so that readers never see partial content."""
    staging_path = _hidden_sibling_path(path, "draft")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, staging_path, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def is_published(spark: SparkSession, target: str) -> bool:
    """Return whether ``target`` has the completion marker written by ``publish``."""
    return exists(spark, f"{target}/{_COMPLETE}")


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder, rename it to ``target`` and mark it as complete.

    Incomplete output left at ``target`` by a failed run is moved to a hidden sibling folder.
    """
    staging_path = _hidden_sibling_path(target, "draft")
    write(staging_path)
    if exists(spark, target) and not is_published(spark, target):
        move(spark, target, _hidden_sibling_path(target, "unfinished"))
    move(spark, staging_path, target)
    write_file(spark, f"{target}/{_COMPLETE}")


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest published version number in ``folder``, or 0 if there is none."""
    versions_desc = sorted(
        map(int, list_suffixes(spark, folder, _VERSION_PREFIX)), reverse=True
    )
    return next(
        (
            version
            for version in versions_desc
            if is_published(spark, version_path(folder, version))
        ),
        0,
    )


def version_path(folder: str, version: int) -> str:
    """Return the path of the given version of ``folder``."""
    return f"{folder}/{_VERSION_PREFIX}{version}"


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` itself if there is none."""
    version = get_latest_version(spark, folder)
    return version_path(folder, version) if version else folder

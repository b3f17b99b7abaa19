"""Idempotent loads that add files to a table exactly once across job retries."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwise.sources import folders


@dataclass(frozen=True)
class LoadJournal:
    """Write-ahead log of a table's loads, stored in the ``journal`` folder, which table readers ignore.

    A load stages its files, commits a journal entry listing their target paths, and only then moves them.
    An uncommitted load has not changed the table and is rerun; a committed load is recovered by replaying
    its pending moves. No step lists earlier loads.
    """

    spark: SparkSession
    journal: str

    def names(self) -> list[str]:
        """List the IDs of all committed loads."""
        return folders.glob_paths(self.spark, f"{self.journal}/entries", "[!_]*")

    def has(self, load_id: str | int) -> bool:
        """Return whether the load has been committed."""
        return folders.exists(self.spark, self._entry(load_id))

    def files(self, load_id: str | int) -> list[str]:
        """Return the target paths of the load's files, or an empty list if it is not committed."""
        return (
            [target for _, target in self._moves(load_id)["added"]]
            if self.has(load_id)
            else []
        )

    def record(
        self,
        load_id: str | int,
        write: Callable[[str], None],
        partition_depth: int,
        get_target_prefix: Callable[[str], str],
        superseded: Sequence[str] = (),
    ) -> None:
        """Call ``write`` to stage files under ``partition_depth`` partition levels, then commit the journal entry.

        ``get_target_prefix`` maps a staged file's partition path, such as ``day=2026-03-10/``, to the prefix of its
        target path. The new files replace the ``superseded`` ones, which ``finish`` archives in the journal.
        """
        staging_path = f"{self.journal}/drafts/{uuid.uuid4().hex}"
        write(staging_path)
        added = []
        for relative_path in folders.glob_paths(
            self.spark, staging_path, "*=*/" * partition_depth + "part-*"
        ):
            partition_path, slash, file_name = relative_path.rpartition("/")
            added.append(
                (
                    f"{staging_path}/{relative_path}",
                    get_target_prefix(partition_path + slash) + file_name,
                )
            )
        entry = json.dumps({"added": added, "superseded": list(superseded)})
        folders.write_file(self.spark, self._entry(load_id), entry.encode())

    def finish(
        self, load_id: str | int, redirect: Callable[[str], str] = str
    ) -> list[str]:
        """Apply a committed load's pending moves and return its file paths.

        ``redirect`` can override the target path of a file that has not been moved yet.
        """
        moves = self._moves(load_id)
        archive_path = f"{self.journal}/superseded/{load_id}-{uuid.uuid4().hex}"
        for index, path in enumerate(moves["superseded"]):
            if folders.exists(self.spark, path):
                folders.move(
                    self.spark,
                    path,
                    f"{archive_path}/{index}-{path.rpartition('/')[2]}",
                )
        return [
            self._placed(source, target, redirect) for source, target in moves["added"]
        ]

    def _placed(self, source: str, target: str, redirect: Callable[[str], str]) -> str:
        for destination in dict.fromkeys([target, redirect(target)]):
            if folders.exists(self.spark, destination):
                return destination
        if folders.exists(self.spark, source):
            folders.move(self.spark, source, destination)
        return destination

    def _entry(self, load_id: str | int) -> str:
        return f"{self.journal}/entries/{load_id}"

    def _moves(self, load_id: str | int) -> dict[str, list]:
        return json.loads(folders.read_file(self.spark, self._entry(load_id)))

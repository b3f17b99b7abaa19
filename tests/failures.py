"""Fault injection for simulating a crash in the middle of a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillwise.sources import folders


@contextmanager
def power_cut(after_moving: str = "") -> Iterator[None]:
    """Inject a failure right after a move to a path containing ``after_moving``, and assert that the block raises."""
    original_move = folders.move

    def move_then_fail(spark, source: str, target: str) -> None:
        original_move(spark, source, target)
        if after_moving in target:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(folders, "move", move_then_fail)
        yield

"""Reference SQL for the queries, in the DuckDB dialect.

Each statement is stored in the ``sql`` directory of the package that implements the query. The statements
favour clarity over performance, and the tests compare the Spark results against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding ``{{other}}`` includes."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql(match.group(1))}", template)

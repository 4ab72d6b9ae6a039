"""Reference DuckDB SQL that the tests use to verify query results.

Each query's SQL is in a ``.sql`` file named after the function, next to its module. A ``-- with: name`` line
includes the common table expressions (CTEs) from ``common/name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_COMMON = Path(__file__).parent / "common"
_INCLUDE_PATTERN = re.compile(r"^-- with: (\w+)$", re.MULTILINE)


def load_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    # Every CTE has a trailing comma, so strip it from the last one before the main SELECT.
    return (
        _expand_includes(path).replace("),\nSELECT", ")\nSELECT")
        if path.exists()
        else None
    )


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_COMMON / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8").strip(),
    )

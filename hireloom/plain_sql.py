"""Reference implementations of the exact queries in plain DuckDB SQL.

A package's ``sql`` directory holds one file per result. The queries are written for clarity rather
than scale, and the tests compare the Spark jobs against them. Tables are views named as in
``schemas``, and ``{{name}}`` is a placeholder for the result of another file.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _FILES


def statement(name: str) -> str:
    """Return the fully expanded SELECT statement for the result ``name``."""
    return expand_subqueries(_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)

"""Reference queries in DuckDB SQL that define job results over the feed and stored tables.

Each package keeps these queries in its ``sql`` directory. They specify what a job returns without
regard to scale, and the tests compare the Spark output against them. A ``{{name}}`` placeholder
expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def definition(name: str) -> str:
    """Return the query in ``name.sql`` with all placeholders expanded."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_placeholders(path.read_text(encoding="utf-8"))


def expand_placeholders(statement: str) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{definition(match[1])})", statement
    )

"""Reference DuckDB SQL over the source tables that defines the output of each exact job.

The queries live in the `sql` folder next to their job. They favour clarity over scalability, and
the tests validate the Spark jobs against them. `$name` references another query's result.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_definition_names() -> set[str]:
    return {file.stem for file in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load the named SQL query with its references recursively expanded."""
    (file,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_references(file.read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Inline each `$name` reference as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_definition(match[1])})", sql)

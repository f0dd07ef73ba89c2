"""Independent DuckDB SQL specifications of the built-in jobs' expected output, over the same tables."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).with_name("sql").rglob("*.sql"))
}


def load_sql_spec(name: str) -> str:
    """Load `sql/*/<name>.sql`, recursively expanding each `${other}` reference into a subquery."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_spec(match[1])})", template
    )

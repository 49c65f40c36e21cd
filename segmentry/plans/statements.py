"""DuckDB reference queries that define each job's expected output independently of Spark."""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load and expand the named statement, which expects the source tables as views."""
    return expand_placeholders(statement_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder with that statement or expression, in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)

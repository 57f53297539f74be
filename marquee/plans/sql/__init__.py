"""DuckDB statements that state what each query returns, used to test the Spark jobs.

Each ``NAME.sql`` holds the final SELECT of one query; it runs after the common table
expressions of ``silver_tables.sql`` over the raw tables registered as views.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "silver_tables"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The full DuckDB statement of one query: silver prelude plus the query's SELECT."""
    prelude = (_HERE / f"{PRELUDE}.sql").read_text().rstrip()
    body = (_HERE / f"{name}.sql").read_text().strip()
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    if body.upper().startswith("WITH "):
        return prelude + ",\n" + body[5:]
    return prelude + "\n" + body

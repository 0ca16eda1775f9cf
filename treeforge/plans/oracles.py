"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file in ``sql/`` is written independently of the Spark code
it describes and reads the input tables under their own names.  The tests
run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

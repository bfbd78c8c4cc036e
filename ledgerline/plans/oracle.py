"""Reference SQL (DuckDB dialect) stating what some queries return at the default load date.

Each statement lives in ``sql/<query>.sql`` beside this module and reads
the feeds as views named after them.  The tests run it and compare the
rows with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}

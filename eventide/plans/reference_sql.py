"""Reference SQL of the queries whose result plain SQL states exactly.

Each statement reads the topic tables registered as views under their names
(``sensor_records``, ``gateway_records``, ``text_records``,
``consumer_offsets``) and is written for DuckDB. The queries themselves are
Spark plans; these statements exist to check them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL for the table queries, kept beside them as ``<query>.sql``.

Each statement states in plain SQL (DuckDB dialect, tables as views under
their names) what the query of the same name returns, so tests can compare
the Spark plan with an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")

"""Jobs that read named tables from a data folder and return DataFrames.

Many jobs have a DuckDB statement beside them in ``sql/`` that states the same result over
the same tables (registered as views under their table names); tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement stored as ``sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

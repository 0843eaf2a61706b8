"""DuckDB SQL that states independently what some queries return.

Each file in the sql/ folder beside this module is one query written in the
plain shape of its definition (separate groupings joined afterwards), over
views named after the input tables. Tests run it on DuckDB and compare with
the Spark plan, which is free to fuse and reorder the work.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The SQL text of sql/<name>.sql."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

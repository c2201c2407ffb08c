"""Query plans: reports, integrity checks, loads and data generation.

``sql/<name>.sql`` holds, for queries whose result plain SQL can state, that
statement over views named like the tables; the test suite runs it in DuckDB
and compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement stating what query ``name`` returns, if there is one."""
    path = resources.files(__package__) / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

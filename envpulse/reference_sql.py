"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file sits beside the code of the job it describes
(``operators/sql`` for the usage views, ``plans/sql`` for the dashboard
reports and the log-tree scans) and reads the input tables as views under
their table names.  The tests compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql"]


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL text by job name."""
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}

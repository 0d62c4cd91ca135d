"""Reference SQL of the jobs whose result SQL can state, one file per job in ``sql/``.

Each file is DuckDB SQL over the landed tables registered as views under
their names, with the jobs' default parameters.  The tests compare each job
with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}

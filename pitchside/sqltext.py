"""Reference SQL kept beside the jobs it describes.

Each ``<name>.sql`` file states, in plain DuckDB-compatible SQL over the raw
tables, what the job of the same name returns.  The test suite runs the SQL
in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["plans", "sources", "operators", "streaming"]


def sql_names() -> list[str]:
    """Names of all reference SQL files in the package."""
    return sorted(p.stem for folder in _FOLDERS for p in (_PACKAGE / folder).glob("*.sql"))


def sql_text(name: str) -> str:
    """The reference SQL for ``name``."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)

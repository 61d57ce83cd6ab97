"""Reference DuckDB SQL queries that tests use to verify job results.

Each query is stored in the ``sql`` directory next to the job's module and reads the input tables
by name. A ``${name}`` placeholder expands to the contents of ``plans/sql/shared/<name>.sql``.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_SQL_DIR = PACKAGE_DIR / "plans" / "sql" / "shared"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))}


def names() -> list[str]:
    """Return the names of jobs that have an exact SQL equivalent."""
    return list(_find_sql_files())


def load(name: str) -> str:
    """Load a job's reference query as a self-contained SELECT statement."""
    return expand_shared_sql(_read(_find_sql_files()[name]))


def expand_shared_sql(statement: str) -> str:
    """Recursively replace ``${name}`` placeholders with shared SQL fragments."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: expand_shared_sql(_read(SHARED_SQL_DIR / f"{match[1]}.sql")),
        statement,
    )


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8").rstrip()

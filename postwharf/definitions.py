"""Reference SQL for the jobs that produce exact results.

The queries are in the ``sql`` directory of each job's package. They favour clarity over scalability, use the DuckDB
dialect with the time zone set to UTC, and expect one view per input table. Jobs never run them; the tests compare each
job's output with its reference query.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all queries and shared fragments, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load ``NAME.sql``, recursively replacing each ``{{other}}`` with the contents of ``other.sql``."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql(match.group(1)), template
    ).strip()

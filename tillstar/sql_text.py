"""Reference SQL implementations of the queries, in DuckDB's dialect.

The statements are stored in each package's `sql` folder. The library never runs them; they are independent
implementations that the tests compare results against.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"^[ \t]*-- include: (\S+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the SQL statement named `<package>/<file>` and resolve its includes."""
    package, stem = name.split("/")
    file = resources.files(f"tillstar.{package}").joinpath("sql", f"{stem}.sql")
    return resolve_includes(file.read_text(encoding="utf-8"))


def resolve_includes(statement: str) -> str:
    """Replace each `-- include: <package>/<file>` line with the referenced SQL."""
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match.group(1)), statement)

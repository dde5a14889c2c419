"""Reference SQL that specifies the expected query results, in DuckDB's dialect.

Each statement is stored in its package's ``sql`` directory and named after the function it specifies. The
statements favour readability over scalability, share no code with the Spark jobs, and serve as test oracles
for those jobs. They read the raw exports by name, or typed views such as ``typed_actions``.
"""

import sys
from collections.abc import Callable
from importlib import resources


def get_sql_statement(function: Callable) -> str | None:
    """Return the reference SQL for a query or report function, or None if it has none (its result is not exact)."""
    package = sys.modules[function.__module__].__package__
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def with_typed_tables(statement: str) -> str:
    """Prepend the typed table CTEs to a statement to make it self-contained."""
    ctes = (
        resources.files("tillscope.sources") / "sql" / "typed_tables.sql"
    ).read_text(encoding="utf-8")
    statement = statement.lstrip()
    if statement.startswith("WITH "):
        return f"{ctes.rstrip()},\n{statement.removeprefix('WITH ')}"
    return ctes + statement

"""Reference DuckDB queries that reproduce the exact job results from the raw tables.

The queries are deliberately unoptimized: they perform every join and use unpartitioned windows.
This makes them an independent check on the optimizations in the Spark jobs.
"""

import re
from importlib.resources import files


def load_query(name: str) -> str:
    """Load ``<name>.sql`` and render it as a complete query."""
    return render_query(_read_sql_file(name))


def render_query(statement: str) -> str:
    """Prepend ``shared_tables.sql`` and replace each ``{other}`` with the ``other.sql`` query."""
    return f"{_read_sql_file('shared_tables')}SELECT * FROM ({_expand_includes(statement)})"


def _expand_includes(statement: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({_expand_includes(_read_sql_file(match[1]))})",
        statement,
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")

"""Parse exported strings. Each type accepts a single format; anything else becomes null.

Spark's built-in casts are too lenient: they accept surrounding whitespace, ``NaN``, exponents and
dates without a time. Each function takes the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.schemas import INTEGER, MONEY, NUMBER, TIME

_DECIMAL_PATTERN = r"\A-?\d{1,9}(?:\.\d+)?\z"
_PATTERNS_BY_TYPE = {
    TIME: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    NUMBER: _DECIMAL_PATTERN,
    MONEY: _DECIMAL_PATTERN,
    INTEGER: r"\A-?\d+\z",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces from CSV headers are safe."""
    return "`" + name.replace("`", "``") + "`"


def parse(column: str, data_type: str) -> Column:
    """Parse a string column; null if invalid. Money is rounded to cents, half away from zero."""
    return F.expr(_build_parse_sql(column, data_type))


def is_unparseable(column: str, data_type: str) -> Column:
    """Check whether a value fails to parse. Nulls count as missing, not unparseable."""
    return F.expr(
        f"{quoted(column)} IS NOT NULL AND {_build_parse_sql(column, data_type)} IS NULL"
    )


def parse_or_fail(column: str, data_type: str) -> Column:
    """Like :func:`parse`, but fail the job on invalid input, reporting the column and value."""
    value = F.col(quoted(column))
    error = F.raise_error(
        F.format_string("Unreadable value in %s: '%s'", F.lit(column), value)
    )
    return F.coalesce(parse(column, data_type), F.when(value.isNotNull(), error))


def _build_parse_sql(column: str, data_type: str) -> str:
    value = quoted(column)
    pattern = _PATTERNS_BY_TYPE[data_type]
    return f"CASE WHEN {value} RLIKE r'{pattern}' THEN try_cast({value} AS {data_type}) END"

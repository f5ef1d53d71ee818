"""Type conversion for string columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from stallwise.functions.parsing import parse, parse_or_fail
from stallwise.schemas import INTEGER, MONEY, NUMBER, TEXT, TIME


def get_unparsed_columns(df: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    """Return the non-string entries of ``types`` whose columns are still strings in ``df``."""
    actual_types = dict(df.dtypes)
    return {
        name: dtype
        for name, dtype in types.items()
        if dtype != TEXT and actual_types.get(name) == TEXT
    }


def parse_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Parse string columns to their target types, leaving already typed columns unchanged.

    Malformed values become null or, if ``strict``, fail the job that evaluates them.
    """
    parser = parse_or_fail if strict else parse
    parsed = {
        name: parser(name, dtype)
        for name, dtype in get_unparsed_columns(df, types).items()
    }
    return df.withColumns(parsed) if parsed else df


def parse_timestamps(
    df: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strings as timestamps without a time zone."""
    return parse_columns(df, dict.fromkeys(columns, TIME), strict)


def cast_numeric(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast plain decimal strings to each column's type: ``NUMBER``, ``MONEY`` or ``INTEGER``."""
    non_numeric_types = set(types.values()) - {NUMBER, MONEY, INTEGER}
    if non_numeric_types:
        raise ValueError(f"Not a numeric type: {', '.join(sorted(non_numeric_types))}")
    return parse_columns(df, types, strict)

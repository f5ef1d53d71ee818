"""Data profiling: row counts, null counts and unparseable values, using one scan per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import UnparseableValueError
from stallwise.functions.parsing import is_unparseable, quoted
from stallwise.operators.conversion import get_unparsed_columns
from stallwise.operators.relational import (
    create_label_table,
    create_small_table,
    union_all,
)
from stallwise.schemas import TABLE_SCHEMAS


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, and row and null counts. Only nulls count as missing."""
    counts = union_all(_count_non_nulls(name, table) for name, table in tables.items())
    column_metadata = create_small_table(
        counts.sparkSession,
        [
            (name, column, position, data_type)
            for name, table in tables.items()
            for position, (column, data_type) in enumerate(table.dtypes)
        ],
        "table_name string, column_name string, column_no int, data_type string",
    )
    return column_metadata.join(counts, ["table_name", "column_no"]).selectExpr(
        *column_metadata.columns,
        "row_count",
        "non_null_count",
        "row_count - non_null_count AS null_count",
    )


def _count_non_nulls(table_name: str, table: DataFrame) -> DataFrame:
    count_exprs = ", ".join(f"count({quoted(name)})" for name in table.columns)
    counts = table.selectExpr(
        "count(*) AS row_count",
        f"posexplode(array({count_exprs})) AS (column_no, non_null_count)",
    )
    return counts.withColumn("table_name", F.lit(table_name))


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ``null_count`` and its ``null_share`` of the table's rows."""
    null_share = F.try_divide("null_count", "row_count").alias("null_share")
    return table_profile(tables).select(
        "table_name", "column_name", "null_count", null_share
    )


def count_table_rows(
    tables: Mapping[str, DataFrame],
    label: str,
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the ``row_count`` and ``weight_sum`` of each table, including empty tables."""
    labelled_dfs = [
        table.select(
            F.lit(name).alias(label),
            F.lit(True).alias("is_row"),
            (weights[name] if weights else F.lit(1)).cast("double").alias("weight"),
        )
        for name, table in tables.items()
    ]
    placeholders = create_label_table(
        labelled_dfs[0].sparkSession, label, tables
    ).withColumn("weight", F.lit(0.0))
    return (
        union_all([*labelled_dfs, placeholders], allow_missing=True)
        .groupBy(label)
        .agg(F.count("is_row").alias("row_count"), F.sum("weight").alias("weight_sum"))
    )


def has_unparseable_value(table_name: str, raw_df: DataFrame) -> Column:
    """Return a predicate matching raw rows with an unparseable timestamp, number or amount."""
    condition = F.lit(False)
    for name, data_type in get_unparsed_columns(
        raw_df, TABLE_SCHEMAS[table_name]
    ).items():
        condition |= is_unparseable(name, data_type)
    return condition


def unreadable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows for each distinct unparseable ``raw_value``, per table and column."""
    cells = union_all(
        _find_unparseable_cells(name, raw_df) for name, raw_df in tables.items()
    )
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("row_count"))


def require_parseable(tables: Mapping[str, DataFrame]) -> None:
    """Raise an error naming the table, column and value if any raw value cannot be parsed."""
    for name, raw_df in tables.items():
        cell = _find_unparseable_cells(name, raw_df).first()
        if cell is not None:
            raise UnparseableValueError(
                f"Unreadable value in {name}.{cell.column_name}: {cell.raw_value!r}"
            )


def _find_unparseable_cells(table_name: str, raw_df: DataFrame) -> DataFrame:
    columns = get_unparsed_columns(raw_df, TABLE_SCHEMAS[table_name])
    invalid_values = [
        F.when(is_unparseable(name, data_type), F.col(name))
        for name, data_type in columns.items()
    ]
    cells = F.map_from_arrays(F.lit(list(columns)), F.array(*invalid_values)).cast(
        "map<string,string>"
    )
    return (
        raw_df.filter(has_unparseable_value(table_name, raw_df))
        .select(
            F.lit(table_name).alias("table_name"),
            F.explode(cells).alias("column_name", "raw_value"),
        )
        .filter(F.isnotnull("raw_value"))
    )

"""Missing value imputation using constants, medians or forward fill."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.measures import last_value_by
from stallwise.operators.quantiles import column_medians
from stallwise.operators.relational import project, union_all
from stallwise.operators.sieve import split_by_key_filter

# Positions are grouped into blocks of 2^12, those into parent blocks of 2^20, and so on. Only as
# many levels are used as needed to limit the top-level window to 2^16 rows.
BLOCK_BITS = (12, 20, 16)
_TOP_BITS = 16


def fill_constants(df: DataFrame, values: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls with the given constant for each column. Empty strings are preserved."""
    return df.na.fill(dict(values)) if values else df


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double and replace nulls with each column's exact median.

    All-null columns stay null. The medians, one value per column, are collected eagerly.
    """
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in columns})
    return fill_constants(cast_df, dict(column_medians(cast_df, columns).collect()))


def has_any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    partition_by: Sequence[str] = (),
    block_bits: Sequence[int] | None = None,
) -> DataFrame:
    """Replace each null with the previous non-null value in its column. Leading nulls are kept.

    ``order_by`` names a column of unique integers, which need not be consecutive. With
    ``partition_by``, each group is filled independently.

    A global window would run in a single task. Instead, blocks of adjacent positions are filled in
    parallel, and each block takes its initial values from a summary with one row per block. That
    summary is filled recursively. Unless ``block_bits`` specifies the levels, the position range
    is computed eagerly to choose them.

    Rows that neither need nor supply a fill value are not shuffled; only their positions are sorted.
    """
    if not columns:
        return df
    # Wrapping the group keys in a struct makes the joins null-safe. A non-nullable position avoids
    # inferred null filters on the joins, which would prevent Spark from reusing each summary.
    position = F.coalesce(F.col(order_by).cast("bigint"), F.lit(-(2**63)))
    group_columns = {"_group": F.struct(*partition_by)} if partition_by else {}
    keyed_df = df.withColumns({"_position": position, **group_columns})
    if block_bits is None:
        block_bits = _get_required_levels(keyed_df, list(group_columns))
    passthrough_dfs = []
    if block_bits:
        keyed_df, *passthrough_dfs = split_by_key_filter(
            keyed_df,
            _select_fill_positions(
                keyed_df, columns, list(group_columns), block_bits[0]
            ),
        )
    filled_df = _propagate_last_values(
        keyed_df,
        columns,
        "_position",
        list(group_columns),
        block_bits,
        Window.currentRow,
    )
    return union_all(
        project(part, df.columns) for part in (filled_df, *passthrough_dfs)
    )


def _select_fill_positions(
    df: DataFrame, columns: Sequence[str], group_keys: list[str], bits: int
) -> DataFrame:
    """Select positions of rows that have a null, directly precede such a row, or end a block.

    Values never propagate past a row without nulls, so any superset of these rows fills correctly.
    """
    block_window = Window.partitionBy(*group_keys, F.shiftright("_position", bits))
    next_has_null = F.lead("_gap", 1, True).over(
        block_window.orderBy("_position", F.desc("_gap"))
    )
    return (
        df.select(*group_keys, "_position", has_any_null(columns).alias("_gap"))
        .withColumn("_needed", F.col("_gap") | next_has_null)
        .filter("_needed")
        .select(*group_keys, "_position")
    )


def _get_required_levels(df: DataFrame, group_keys: list[str]) -> Sequence[int]:
    """Return the block levels for the widest position range among groups larger than one block."""
    span = F.max("_position").cast("decimal(20,0)") - F.min("_position")
    spans = df.groupBy(*group_keys).agg(
        F.when(F.count("*") > 2 ** BLOCK_BITS[0], span).alias("span")
    )
    max_span = spans.agg(F.max("span")).first()[0]
    if max_span is None:
        return ()
    depth = 1
    while int(max_span) >> (sum(BLOCK_BITS[:depth]) + _TOP_BITS):
        depth += 1
    return BLOCK_BITS[:depth]


def _propagate_last_values(
    df: DataFrame,
    columns: Sequence[str],
    position_column: str,
    group_keys: list[str],
    block_bits: Sequence[int],
    frame_end: int,
) -> DataFrame:
    """Set each column to its last non-null value up to the current (0) or previous (-1) row."""
    if not block_bits:
        window = (
            Window.partitionBy(*group_keys)
            .orderBy(position_column)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return df.withColumns(
            {name: F.last(name, True).over(window) for name in columns}
        )

    block_column = f"{position_column}_block"
    block_keys = [*group_keys, block_column]
    df = df.withColumn(block_column, F.shiftright(position_column, block_bits[0]))
    carry_columns = {name: f"_carried_{name}" for name in columns}
    last_values = df.groupBy(*block_keys).agg(
        *(
            last_value_by(name, position_column).alias(carry_columns[name])
            for name in columns
        )
    )
    initial_values = _propagate_last_values(
        last_values,
        list(carry_columns.values()),
        block_column,
        group_keys,
        block_bits[1:],
        -1,
    )
    return (
        _propagate_last_values(df, columns, position_column, block_keys, (), frame_end)
        .join(
            initial_values.select(*block_keys, *carry_columns.values()),
            block_keys,
            "left",
        )
        .withColumns({name: F.coalesce(name, carry_columns[name]) for name in columns})
    )

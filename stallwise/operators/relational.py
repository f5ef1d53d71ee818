"""General-purpose helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.functions.parsing import quoted


def project(df: DataFrame, columns: Iterable[str | int]) -> DataFrame:
    """Select columns by name or zero-based index."""
    names = [
        df.columns[column] if isinstance(column, int) else column for column in columns
    ]
    return df.select(*map(quoted, names))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Missing columns are ignored, so renaming twice is safe."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns.

    Unlike ``na.drop``, this uses simple per-column predicates that are pushed down to Parquet scans.
    """
    dtypes = dict(df.dtypes)
    not_null = [F.col(name).isNotNull() for name in columns]
    not_nan = [
        ~F.isnan(name) for name in columns if dtypes[name] in ("float", "double")
    ]
    return df.where(
        reduce(lambda left, right: left & right, not_null + not_nan, F.lit(True))
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are set to null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_label_table(
    spark: SparkSession, name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of fixed labels, so reports can include empty groups."""
    return create_small_table(spark, [(value,) for value in values], f"{name} string")


def unpivot_row(rows: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Build a generator that unpivots a wide row, with one column-to-value mapping per output row."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))

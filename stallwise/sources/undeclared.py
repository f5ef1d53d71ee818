"""Track schema drift: columns in deliveries that are not part of the declared schemas."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from stallwise.errors import ColumnTypeMismatchError
from stallwise.functions.parsing import quoted
from stallwise.operators.relational import create_small_table
from stallwise.schemas import EXPORT_SCHEMAS
from stallwise.sources.store import StoredTable

_SCHEMA = "column_no int, table_name string, column_name string, data_type string, fact_name string"


class _UndeclaredColumn(NamedTuple):
    column_no: int
    table_name: str
    column_name: str
    data_type: str
    fact_name: str

    @property
    def alias(self) -> str:
        """The collision-free internal name used between the source and the fact table."""
        return f"undeclared_{self.column_no}"


class UndeclaredColumnRegistry:
    """A persistent, append-only registry of undeclared columns.

    A column's type, position and name in the fact table are fixed when it is first registered.
    It keeps its source name, or becomes ``<table>_<name>`` if that name is ``reserved`` or also
    used by another table. As elsewhere in Spark, names are case-insensitive.
    """

    def __init__(self, table: StoredTable, reserved: Sequence[str]):
        self._table = table
        self._reserved = reserved
        stored_rows = table.read().collect() if table.exists() else []
        self._columns = sorted(_UndeclaredColumn(*row) for row in stored_rows)

    def learn(self, tables: Mapping[str, DataFrame]) -> None:
        """Register new undeclared columns. Raise if a registered column has changed type."""
        known_types = {
            (col.table_name, col.column_name.lower()): col.data_type
            for col in self._columns
        }
        new_columns = []
        for table, df in tables.items():
            for name, data_type in _get_undeclared_types(df, table).items():
                known_type = known_types.get((table, name.lower()))
                if known_type is None:
                    new_columns.append((table, name, data_type))
                elif known_type != data_type:
                    raise ColumnTypeMismatchError(
                        f"{table}.{name} was {known_type} and is now {data_type}"
                    )
        if not new_columns:
            return

        columns = list(self._columns)
        name_counts = Counter(name.lower() for _, name, _ in new_columns)
        used_names = {
            name.lower() for name in (*self._reserved, *self.fact_names().values())
        }
        for table, name, data_type in new_columns:
            fact_name = f"{table}_{name}" if name_counts[name.lower()] > 1 else name
            while fact_name.lower() in used_names:
                fact_name = f"{table}_{fact_name}"
            used_names.add(fact_name.lower())
            columns.append(
                _UndeclaredColumn(len(columns), table, name, data_type, fact_name)
            )
        self._table.replace(
            create_small_table(self._table.spark, columns, _SCHEMA).coalesce(1)
        )
        self._columns = columns

    def aliased(self, table: str, df: DataFrame) -> DataFrame:
        """Select the declared columns plus registered ones under their aliases, null if missing."""
        input_columns = {name.lower() for name in df.columns}
        extra_columns = [
            (
                F.col(quoted(col.column_name))
                if col.column_name.lower() in input_columns
                else F.lit(None)
            )
            .cast(col.data_type)
            .alias(col.alias)
            for col in self._columns
            if col.table_name == table
        ]
        return df.select(*EXPORT_SCHEMAS[table], *extra_columns)

    def fields(self, table: str) -> list[str]:
        """Return a DDL field definition (alias and type) for each registered column of a table."""
        return [
            f"{col.alias} {col.data_type}"
            for col in self._columns
            if col.table_name == table
        ]

    def fact_names(self) -> dict[str, str]:
        """Map each alias to its fact table column name, in registration order."""
        return {col.alias: col.fact_name for col in self._columns}


def _get_undeclared_types(df: DataFrame, table: str) -> dict[str, str]:
    """Map undeclared columns to SQL types, skipping ``NullType`` ones as their type is unknown."""
    return {
        field.name: _to_sql_type(field.dataType)
        for field in df.schema.toNullable()
        if field.name.lower() not in EXPORT_SCHEMAS[table]
        and field.dataType != NullType()
    }


def _to_sql_type(data_type: DataType) -> str:
    return StructType().add("value", data_type).toDDL().partition(" ")[2]

"""A single entry point for accessing all marketplace tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.conversion import parse_columns
from stallwise.schemas import EXPORT_SCHEMAS, TABLE_SCHEMAS
from stallwise.session import enable_skew_join
from stallwise.sources.files import read_raw_table
from stallwise.sources.filesystem import FileSystem, literally
from stallwise.sources.stop_words import load_default_stop_words
from stallwise.sources.store import Warehouse


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table's Parquet file or folder under ``data_dir``."""
    return f"{literally(data_dir.rstrip('/'))}/{table}.parquet"


def _typed_table_property(name: str) -> property:
    return property(
        lambda self: self.typed(name), doc=f"``{name}`` with its columns parsed."
    )


class Marketplace:
    """The tables of a marketplace, each loaded lazily on first access.

    The properties return typed tables: unparseable values become null and nulls are not imputed.
    :meth:`raw` returns a table as it was supplied.
    """

    orders = _typed_table_property("market_orders")
    items = _typed_table_property("order_items")
    payments = _typed_table_property("payments")
    reviews = _typed_table_property("order_reviews")
    customers = _typed_table_property("customers")
    products = _typed_table_property("products")
    sellers = _typed_table_property("sellers")
    geolocation = _typed_table_property("geolocation")
    translation = _typed_table_property("product_translation")
    stop_words = _typed_table_property("stop_words")

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)
        self._parse = cache(
            lambda name: parse_columns(self._open(name), TABLE_SCHEMAS[name])
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        infer_schemas: bool = False,
        undeclared: bool = False,
    ) -> "Marketplace":
        """Load from a folder of raw ``<table>.parquet`` tables or tables stored by a CSV load.

        Raw tables must contain their declared columns; ``undeclared`` appends any extra columns.
        With ``infer_schemas``, their schemas are inferred from the files and not validated.
        If there is no ``stop_words`` table, the built-in list is used.
        """
        enable_skew_join(spark)
        table_glob = f"{literally(data_dir)}/{{{','.join(TABLE_SCHEMAS)}}}"
        storage = FileSystem(spark, data_dir)
        stored_names = storage.glob(table_glob)

        def load_table(name: str) -> DataFrame:
            if (
                name in stored_names
                and (table := Warehouse(spark, data_dir).table(name)).exists()
            ):
                return table.read()
            path = get_table_path(data_dir, name)
            if name == "stop_words" and not storage.glob(path):
                return load_default_stop_words(spark)
            if infer_schemas:
                return spark.read.parquet(path)
            return read_raw_table(spark, path, name, undeclared)

        return cls(load_table)

    @classmethod
    def from_frames(cls, tables: Mapping[str, DataFrame]) -> "Marketplace":
        """Create a marketplace from raw or typed DataFrames, keyed by table name."""
        return cls(dict(tables).__getitem__)

    def raw(self, name: str) -> DataFrame:
        """Return a table as supplied, without parsing."""
        return self._open(name)

    def raw_tables(self, names: Iterable[str] = EXPORT_SCHEMAS) -> dict[str, DataFrame]:
        """Return the named tables as supplied. Defaults to the nine exports."""
        return {name: self.raw(name) for name in names}

    def typed(self, name: str) -> DataFrame:
        """Return a table with its columns parsed to their declared types."""
        return self._parse(name)

    def replace(self, **tables: DataFrame) -> "Marketplace":
        """Return a copy with the given tables overridden, for example by cleaned versions."""
        return Marketplace(
            lambda name: tables[name] if name in tables else self.raw(name)
        )

"""Incrementally refresh the stored sales fact, one delivery (a batch of new rows) at a time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import DuplicateOrderError
from stallwise.functions.measures import money_total
from stallwise.operators import changes, facts, refill
from stallwise.operators.cleaning import clean_orders, clean_reviews
from stallwise.operators.conversion import parse_columns
from stallwise.operators.fill import fill_constants
from stallwise.operators.quantiles import column_medians
from stallwise.operators.ranking import top_rows_per_group
from stallwise.operators.relational import rename_columns, union_all
from stallwise.operators.sieve import split_by_key_filter, with_keys, without_keys
from stallwise.schemas import (
    DELIVERED,
    EXPORT_SCHEMAS,
    ORDER_DETAIL_COLUMNS,
    PRODUCT_MEASURES,
    typed_schema,
)
from stallwise.session import checkpoint_dataframe, run_concurrently, enable_skew_join
from stallwise.sources.deliveries import IncrementalStore
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse
from stallwise.sources.undeclared import UndeclaredColumnRegistry

_ORDERS_TABLE = "market_orders"
# Tables that a delivery may append to.
INCREMENTAL_TABLES = (_ORDERS_TABLE, "order_items", "order_reviews", "payments")
_DIMENSION_TABLES = ("sellers", "products", "product_translation")


class SalesFactRefresh:
    """Maintain a stored ``sales_fact`` that matches a full rebuild over all applied deliveries.

    Incoming rows are typed and stored under ``history/``. Each delivery rebuilds the fact rows of
    only the affected orders: new orders, existing ones that gain items, reviews or payments, and
    existing ones now forward-filled from a late-arriving order. Spark reads only the history
    partitions containing those orders or the new orders' neighbours in the export, however late
    they arrive.

    Every write is tagged with the delivery ID, so applying a delivery is idempotent. If a run is
    interrupted, the next run first completes the pending work.

    Undeclared columns from any table are appended after the fact columns, with their values and
    types unchanged. A delivery may add or omit such a column; it is null for rows that arrived
    without it. ``history/undeclared_columns`` records the source of each.

    ``catalogue`` supplies the sellers, products and translations. The medians used to impute its
    nulls are fixed at the first delivery. Use :meth:`change_catalogue` to switch to a new version.
    """

    def __init__(
        self, spark: SparkSession, catalogue: Marketplace, output_dir: str | None = None
    ):
        enable_skew_join(spark)
        warehouse = Warehouse(spark, output_dir)
        history = warehouse.section("history")
        self.spark = spark
        self.fact = warehouse.table("sales_fact")
        self._catalogue = catalogue
        self._medians = history.table("product_medians")
        self._placements = history.table("deliveries")
        self._lot_extents = history.table("lot_extents")
        self._columns = UndeclaredColumnRegistry(
            history.table("undeclared_columns"), facts.FACT_COLUMNS
        )
        if self.fact.exists() and not (
            self._placements.exists() and self._lot_extents.exists()
        ):
            raise ValueError(
                f"No deliveries are kept for {self.fact.path}; choose a new folder"
            )

    def apply(self, delivery_id: str, delivery: Mapping[str, DataFrame]) -> None:
        """Merge a delivery: new raw or typed rows, keyed by a name from ``INCREMENTAL_TABLES``.

        The whole delivery is rejected if it contains a duplicate or previously ingested order, or
        if the type of an undeclared column has changed.
        """
        unknown_tables = set(delivery) - set(INCREMENTAL_TABLES)
        if unknown_tables:
            raise ValueError(
                f"A delivery cannot hold: {', '.join(sorted(unknown_tables))}"
            )
        self._merge_latest()
        if self._placements.has_applied(delivery_id):
            return
        if _ORDERS_TABLE in delivery:
            self._reject_repeats(delivery[_ORDERS_TABLE].select("order_id"))
        self._columns.learn(
            {**self._catalogue.raw_tables(_DIMENSION_TABLES), **delivery}
        )

        typed_tables = {name: self._typed(name, df) for name, df in delivery.items()}
        if _ORDERS_TABLE in typed_tables:
            typed_tables[_ORDERS_TABLE] = self._new_versions(
                typed_tables[_ORDERS_TABLE]
            )
        self._history().add(typed_tables, delivery_id)
        self._merge_latest()

    def change_catalogue(self, change_id: str, catalogue: Marketplace) -> None:
        """Switch to a new ``catalogue`` and rebuild the orders whose dimension rows changed.

        Items whose seller, product or translation was missing are added to the fact, and items
        that no longer match are removed. The change is applied atomically, once per ``change_id``.

        Only the rebuilt orders are written, unless an order loses all its fact rows. An upsert
        cannot express that delete, so the whole table is rewritten instead.
        """
        self._merge_latest()
        tag = f"catalogue/{change_id}"
        if self.fact.exists() and not self.fact.has_applied(tag):
            self._columns.learn(catalogue.raw_tables(_DIMENSION_TABLES))
            scratch = Warehouse(self.spark)
            current_fact = self.fact.read()
            old_dims, new_dims = map(
                self._typed_catalogue, (self._catalogue, catalogue)
            )
            changed_keys = scratch.store_all(
                changes.find_changed_dimension_keys(old_dims, new_dims)
            )
            items = self._history().in_lots("order_items", self._placements.read())
            affected_ids = scratch.store(
                "affected_orders", changes.find_affected_orders(items, changed_keys)
            )
            rebuilt = scratch.store(
                "rebuilt", self._fact_rows(new_dims, self._rows_of(affected_ids))
            )

            deleted_ids = affected_ids.join(rebuilt, "order_id", "left_anti")
            if with_keys(current_fact, deleted_ids).isEmpty():
                self.fact.upsert(rebuilt, ["order_id"], tag)
            else:
                unaffected = without_keys(current_fact, affected_ids)
                self.fact.replace(
                    union_all([rebuilt, unaffected], allow_missing=True), tag
                )
        self._catalogue = catalogue

    def _history(self) -> IncrementalStore:
        fields = {
            name: [typed_schema(name), *self._columns.fields(name)]
            for name in INCREMENTAL_TABLES
        }
        # Orders are stored forward-filled, with the original values in `sent` if they differ. If a
        # late-arriving order changes an order's filled values, a higher version of it is appended.
        fields[_ORDERS_TABLE] += [
            f"sent struct<{typed_schema(_ORDERS_TABLE, ORDER_DETAIL_COLUMNS)}>",
            "version int",
        ]
        return IncrementalStore(
            self._placements, {name: ", ".join(fields[name]) for name in fields}
        )

    def _typed(self, table_name: str, df: DataFrame) -> DataFrame:
        return parse_columns(
            self._columns.aliased(table_name, df), EXPORT_SCHEMAS[table_name]
        )

    def _typed_catalogue(self, catalogue: Marketplace) -> Marketplace:
        tables = catalogue.raw_tables(_DIMENSION_TABLES)
        return Marketplace.from_frames(
            {name: self._typed(name, tables[name]) for name in tables}
        )

    def _reject_repeats(self, order_ids: DataFrame) -> None:
        existing_ids = (
            self._history()
            .rows_of({_ORDERS_TABLE: order_ids})[_ORDERS_TABLE]
            .select("order_id")
        )
        if (
            duplicate := order_ids.union(existing_ids)
            .groupBy("order_id")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise DuplicateOrderError(
                f"Order {duplicate.order_id} is delivered more than once"
            )

    def _new_versions(self, orders: DataFrame) -> DataFrame:
        """Return the forward-filled new orders, plus stored orders whose filled values change."""
        details = F.struct(*ORDER_DETAIL_COLUMNS)
        combined = orders.withColumns(
            {"sent": details, "stored": F.when(F.lit(False), details)}
        )
        if self._lot_extents.exists():
            extents = self._lot_extents.read()
            if ranges := refill.find_affected_ranges(
                orders, extents, ORDER_DETAIL_COLUMNS, "file_row"
            ):
                combined = union_all(
                    [
                        combined,
                        checkpoint_dataframe(self._stored_orders(extents, ranges)),
                    ],
                    True,
                )
        return (
            clean_orders(combined)
            .filter(~details.eqNullSafe(F.col("stored")))
            .withColumn(
                "sent", F.when(~details.eqNullSafe(F.col("sent")), F.col("sent"))
            )
            .withColumn("version", F.lit(self._placements.commit_count()))
            .repartitionByRange("file_row")
        )

    def _stored_orders(
        self, extents: DataFrame, ranges: Sequence[refill.RefillRange]
    ) -> DataFrame:
        """Read the orders in the given row ranges, restoring original values in those to refill."""
        position = F.col("file_row")
        needs_refill = refill.needs_refill(ranges, position)
        restored_columns = {
            name: F.when(needs_refill, F.col("sent")[name]).otherwise(F.col(name))
            for name in ORDER_DETAIL_COLUMNS
        }
        extents = extents.filter(
            refill.overlaps(ranges, F.col("first_row"), F.col("last_row"))
        )
        in_range = refill.overlaps(ranges, position, position)
        latest_orders = _deduplicate_orders(self._orders_in(extents).filter(in_range))
        return latest_orders.withColumn(
            "stored", F.struct(*ORDER_DETAIL_COLUMNS)
        ).withColumns(restored_columns)

    def _orders_in(self, partitions: DataFrame) -> DataFrame:
        """Read all order versions in the given partitions, with ``sent`` populated on every row."""
        orders = self._history().in_lots(_ORDERS_TABLE, partitions)
        return orders.withColumn(
            "sent", F.coalesce("sent", F.struct(*ORDER_DETAIL_COLUMNS))
        )

    def _merge_latest(self) -> None:
        """Rebuild the orders affected by the latest delivery, unless it is already merged."""
        delivery_id = self._placements.latest_tag()
        if delivery_id is None or self.fact.has_applied(delivery_id):
            return
        partition_index = self._placements.latest_rows()
        original_values = self._orders_in(partition_index).select(
            "lot", "file_row", "sent.*"
        )
        extents = refill.compute_partition_extents(
            original_values, "lot", ORDER_DETAIL_COLUMNS, "file_row"
        )
        self._lot_extents.append(extents, delivery_id)
        catalogue = self._typed_catalogue(self._catalogue)
        order_tables = self._affected_rows(partition_index)
        self.fact.upsert(
            self._fact_rows(catalogue, order_tables), ["order_id"], delivery_id
        )

    def _fact_rows(
        self, catalogue: Marketplace, order_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        market = catalogue.replace(**order_tables).replace(
            market_orders=_get_latest_orders(order_tables[_ORDERS_TABLE]),
            order_reviews=clean_reviews(order_tables["order_reviews"]),
            products=self._filled(catalogue.raw("products")),
        )
        column_renames = self._columns.fact_names()
        return rename_columns(
            facts.sales_fact(market, list(column_renames)), column_renames
        )

    def _affected_rows(self, partition_index: DataFrame) -> dict[str, DataFrame]:
        """Return all rows for the orders in ``partition_index``, reading the history only once."""
        history = self._history()
        scratch = Warehouse(self.spark)
        if self._placements.commit_count() == 1:
            # The first delivery is the whole history.
            return {
                name: history.in_lots(name, partition_index).drop("lot")
                for name in INCREMENTAL_TABLES
            }
        return self._rows_of(
            scratch.store(
                "affected_orders", partition_index.select("order_id").distinct()
            )
        )

    def _rows_of(self, order_ids: DataFrame) -> dict[str, DataFrame]:
        keys_by_table = dict.fromkeys(INCREMENTAL_TABLES, order_ids)
        return Warehouse(self.spark).store_all(self._history().rows_of(keys_by_table))

    def _filled(self, products: DataFrame) -> DataFrame:
        if not self._medians.exists():
            self._medians.replace(column_medians(products, PRODUCT_MEASURES))
        return fill_constants(products, dict(self._medians.read().collect()))


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    return top_rows_per_group(orders, "order_id", "version", "file_row", 1).drop(
        "rank_no"
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Like :func:`_get_latest_orders`, but avoid a full shuffle by ID, since duplicates are rare."""
    hashed = orders.withColumn("_key", F.xxhash64("order_id"))
    candidates, unique = split_by_key_filter(
        hashed, hashed.groupBy("_key").count().filter("count > 1").drop("count")
    )
    return union_all([_get_latest_orders(candidates), unique]).drop("_key")


def compute_order_totals(fact: DataFrame) -> DataFrame:
    """Compute ``fact_rows`` and ``price_sum`` for each order in a fact, to reconcile a refresh."""
    return fact.groupBy("order_id", "customer_id", "order_status", DELIVERED).agg(
        F.count("*").alias("fact_rows"), money_total("price").alias("price_sum")
    )

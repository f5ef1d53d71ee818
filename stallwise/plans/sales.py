"""Jobs that build the sales fact table and row-level extracts of orders, items and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions import dates
from stallwise.operators import facts, features, ranking, relational
from stallwise.operators.cleaning import clean_orders
from stallwise.operators.reports import TOP_N
from stallwise.schemas import CATEGORY, DELIVERED, PURCHASED_AT
from stallwise.sources.exports import CsvExports
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse

_FACT_KEY_COLUMNS = ("order_id", "order_item_id", "review_id", "payment_sequential")


def sales_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    undeclared: bool = False,
) -> DataFrame:
    """Clean the raw tables and write the wide fact table, one row per item, review and payment.

    If ``undeclared`` is set, undeclared source columns are appended after the fact columns.
    """
    market = Marketplace.from_folder(spark, data_dir, undeclared=undeclared)
    extra_columns = []
    if undeclared:
        market, extra_columns = facts.resolve_undeclared_columns(market)
    return _store_fact(
        facts.sales_fact(facts.clean_marketplace(market), extra_columns), output_dir
    )


def sales_fact_from_exports(
    spark: SparkSession, exports: CsvExports, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table directly from CSV exports, appending undeclared columns as strings.

    The files are parsed once into staging tables.
    """
    raw_tables = Warehouse(spark).store_all(exports.read(spark, facts.FACT_TABLES))
    market, extra_columns = facts.resolve_undeclared_columns(
        Marketplace.from_frames(raw_tables)
    )
    return _store_fact(
        facts.sales_fact(facts.clean_marketplace(market), extra_columns), output_dir
    )


def _store_fact(fact: DataFrame, output_dir: str | None) -> DataFrame:
    """Write each file sorted by purchase time, so filters on it can skip row groups and pages."""
    sorted_fact = fact.sortWithinPartitions(PURCHASED_AT)
    return Warehouse(fact.sparkSession, output_dir).store("sales_fact", sorted_fact)


def sales_after_year(
    spark: SparkSession, data_dir: str, year: int = features.OPENING_YEAR
) -> DataFrame:
    """Return fact rows for purchases after ``year``, with calendar features."""
    market = facts.with_filled_orders(
        Marketplace.from_folder(spark, data_dir), PURCHASED_AT
    )
    sales = features.calendar_features(
        features.filter_sales_after_year(facts.sales_fact(market), year)
    )
    return sales.select(
        *_FACT_KEY_COLUMNS,
        F.col(CATEGORY).alias("category"),
        "price",
        PURCHASED_AT,
        "purchase_year",
        "month_name",
        "weekday_name",
    )


def delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase-to-delivery seconds per fact row. Imputed times can make this negative."""
    market = Marketplace.from_folder(spark, data_dir)
    imputed_market = facts.with_filled_orders(market, PURCHASED_AT, DELIVERED)
    return select_fact_delivery_times(facts.sales_fact(imputed_market))


def select_fact_delivery_times(fact: DataFrame) -> DataFrame:
    """Select the key columns and ``delivery_seconds`` for each fact row."""
    return features.delivery_time(fact).select(*_FACT_KEY_COLUMNS, "delivery_seconds")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features and the daypart from each order's purchase time after imputation."""
    orders = Marketplace.from_folder(spark, data_dir).orders
    return select_order_calendar(clean_orders(orders, [PURCHASED_AT]))


def select_order_calendar(orders: DataFrame) -> DataFrame:
    """Select the ID and calendar features for each order."""
    return features.calendar_features(orders.select("order_id", PURCHASED_AT)).drop(
        PURCHASED_AT
    )


def daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase and delivery dayparts, without imputing timestamps."""
    return Marketplace.from_folder(spark, data_dir).orders.select(
        "order_id",
        dates.daypart(F.hour(PURCHASED_AT)).alias("purchase_daypart"),
        dates.daypart(F.hour(DELIVERED)).alias("delivery_daypart"),
    )


def shipping_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, year, month and day from each item's shipping deadline."""
    items = features.add_shipping_date_parts(
        Marketplace.from_folder(spark, data_dir).items
    )
    return items.select(
        "order_id",
        "order_item_id",
        "shipping_date",
        "shipping_year",
        "shipping_month",
        "shipping_day",
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first three item columns, which identify each unit sold, and its price."""
    return relational.project(
        Marketplace.from_folder(spark, data_dir).items, [0, 1, 2, "price"]
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by actual delivery duration, descending, with undelivered orders last."""
    orders = Marketplace.from_folder(spark, data_dir).orders
    delivery_times = features.delivery_time(orders).select(
        "order_id", "delivery_seconds"
    )
    return ranking.sort_rows(delivery_times, "delivery_seconds", "order_id")


def first_rows(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Preview the first ``n`` rows of the orders export, in file order."""
    orders = Marketplace.from_folder(spark, data_dir).raw("market_orders")
    return ranking.take_first_rows(orders, n, ["file_row"])

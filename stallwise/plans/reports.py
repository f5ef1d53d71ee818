"""Standard reports, run individually or together in a single job.

When run individually, a report aggregates the fact table by its own grouping columns and imputes
only those columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.dates import month_label
from stallwise.operators import reports
from stallwise.operators.cleaning import clean_orders
from stallwise.operators.facts import (
    WEIGHT_COLUMNS,
    ensure_fact_weights,
    build_weighted_fact,
    with_filled_orders,
)
from stallwise.operators.relational import union_all
from stallwise.schemas import CATEGORY, PURCHASED_AT
from stallwise.session import checkpoint_dataframe
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per customer account."""
    return reports.customer_order_counts(
        _load_weighted_fact(spark, data_dir, "customer_id")
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customer accounts with the most fact rows."""
    return reports.top_customers(_load_weighted_fact(spark, data_dir, "customer_id"))


def customer_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per customer account."""
    return reports.customer_mean_score(
        _load_weighted_fact(spark, data_dir, "customer_id")
    )


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the most fact rows."""
    return reports.top_sellers(_load_weighted_fact(spark, data_dir, "seller_id"))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per order status."""
    return reports.order_status_counts(
        _load_weighted_fact(spark, data_dir, "order_status")
    )


def review_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of fact rows per review class (excellent, good, bad)."""
    return reports.review_class_counts(
        _load_weighted_fact(spark, data_dir, "review_class")
    )


def category_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product categories by mean review score."""
    return reports.category_mean_score(_load_weighted_fact(spark, data_dir, CATEGORY))


def top_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by mean review score."""
    return reports.top_rated_categories(_load_weighted_fact(spark, data_dir, CATEGORY))


def category_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product categories by fact row count."""
    return reports.category_sales_counts(_load_weighted_fact(spark, data_dir, CATEGORY))


def top_selling_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product categories with the most fact rows."""
    return reports.top_selling_categories(
        _load_weighted_fact(spark, data_dir, CATEGORY)
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per purchase month after the opening year, for year-over-year comparison."""
    return reports.monthly_sales(_load_weighted_fact(spark, data_dir, PURCHASED_AT))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per purchase weekday."""
    return reports.weekday_sales(_load_weighted_fact(spark, data_dir, PURCHASED_AT))


def weekday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase weekday."""
    return reports.weekday_orders(_load_orders_with_purchase_time(spark, data_dir))


def daypart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per daypart."""
    return reports.daypart_orders(_load_orders_with_purchase_time(spark, data_dir))


def customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by number of customer accounts."""
    return reports.customers_per_state(
        Marketplace.from_folder(spark, data_dir).customers
    )


def sellers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by number of sellers."""
    return reports.sellers_per_state(Marketplace.from_folder(spark, data_dir).sellers)


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by number of payments."""
    return reports.payment_type_counts(
        Marketplace.from_folder(spark, data_dir).payments
    )


def sales_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all fifteen summary reports and return the label and measure of every report row.

    Orders are cleaned and the fact table is aggregated only once. Both are staged as Parquet in
    the shared directory, so each report reads only the columns it needs.
    """
    staging = Warehouse(spark)
    market = with_filled_orders(
        Marketplace.from_folder(spark, data_dir), *reports.REPORT_COLUMNS
    )
    orders = market.orders.select(
        "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    market = market.replace(market_orders=staging.store("orders", orders))
    fact = staging.store(
        "fact", build_weighted_fact(market, *reports.REPORT_COLUMNS).drop("order_id")
    )

    stored_reports = Warehouse(spark, output_dir).store_all(
        build_summary_reports(market, fact)
    )
    return union_all(
        stored_reports[name].select(
            F.lit(name).alias("report"),
            label.cast("string").alias("label"),
            F.col(measure).cast("double").alias("measure"),
        )
        for name, (label, measure) in _get_report_specs().items()
    )


def build_summary_reports(market: Marketplace, fact: DataFrame) -> dict[str, DataFrame]:
    """Build the fifteen reports, keyed by name. The orders in ``market`` must be cleaned."""
    # The per-category aggregate is itself a weighted fact table and is reused by four reports.
    weight_sums = [F.sum(name).alias(name) for name in WEIGHT_COLUMNS]
    category_totals = checkpoint_dataframe(
        ensure_fact_weights(fact).groupBy(CATEGORY).agg(*weight_sums)
    )
    return {
        "top_customers": reports.top_customers(fact),
        "top_sellers": reports.top_sellers(fact),
        "order_status_counts": reports.order_status_counts(fact),
        "review_class_counts": reports.review_class_counts(fact),
        "category_mean_score": reports.category_mean_score(category_totals),
        "top_rated_categories": reports.top_rated_categories(category_totals),
        "category_sales_counts": reports.category_sales_counts(category_totals),
        "top_selling_categories": reports.top_selling_categories(category_totals),
        "monthly_sales": reports.monthly_sales(fact),
        "weekday_sales": reports.weekday_sales(fact),
        "weekday_orders": reports.weekday_orders(market.orders),
        "daypart_orders": reports.daypart_orders(market.orders),
        "customers_per_state": reports.customers_per_state(market.customers),
        "sellers_per_state": reports.sellers_per_state(market.sellers),
        "payment_type_counts": reports.payment_type_counts(market.payments),
    }


def _get_report_specs() -> dict[str, tuple[Column, str]]:
    """Return the label expression and measure column name for each report."""
    return {
        "top_customers": (F.col("customer_id"), "fact_rows"),
        "top_sellers": (F.col("seller_id"), "fact_rows"),
        "order_status_counts": (F.col("order_status"), "fact_rows"),
        "review_class_counts": (F.col("review_class"), "fact_rows"),
        "category_mean_score": (F.col("category"), "mean_score"),
        "top_rated_categories": (F.col("category"), "mean_score"),
        "category_sales_counts": (F.col("category"), "fact_rows"),
        "top_selling_categories": (F.col("category"), "fact_rows"),
        "monthly_sales": (
            month_label(F.col("purchase_year"), F.col("purchase_month")),
            "fact_rows",
        ),
        "weekday_sales": (F.col("weekday_name"), "fact_rows"),
        "weekday_orders": (F.col("weekday_no"), "order_count"),
        "daypart_orders": (F.col("daypart"), "order_count"),
        "customers_per_state": (F.col("state"), "customer_count"),
        "sellers_per_state": (F.col("state"), "seller_count"),
        "payment_type_counts": (F.col("payment_type"), "payment_count"),
    }


def _load_weighted_fact(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    market = Marketplace.from_folder(spark, data_dir)
    return build_weighted_fact(with_filled_orders(market, column), column)


def _load_orders_with_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(Marketplace.from_folder(spark, data_dir).orders, [PURCHASED_AT])

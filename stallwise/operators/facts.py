"""The sales fact table, with one row per combination of an order's items, reviews and payments.

Nothing is deduplicated, so an order with 2 items, 2 reviews and 3 payments has 12 fact rows. Items
must match a seller and a product with a translated category, and orders must have a review. Only
the payment is optional.

:func:`sales_fact` produces every row. :func:`build_weighted_fact` only computes their
counts, which is sufficient for reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.scores import classify_review
from stallwise.operators.cleaning import (
    clean_orders,
    clean_products,
    clean_reviews,
    with_default_category,
)
from stallwise.operators.relational import project, rename_columns
from stallwise.operators.skew import DetailTable, join_details
from stallwise.schemas import (
    CATEGORY,
    EXPORT_SCHEMAS,
    REVIEW_MESSAGE,
    ORDER_DETAIL_COLUMNS,
    PRODUCT_MEASURES,
)
from stallwise.sources.marketplace import Marketplace

FACT_TABLES = (
    "market_orders",
    "order_items",
    "sellers",
    "products",
    "order_reviews",
    "product_translation",
    "payments",
)

FACT_COLUMNS = (
    "order_id",
    *ORDER_DETAIL_COLUMNS,
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "seller_state",
    "product_category_name",
    *PRODUCT_MEASURES,
    "review_id",
    "review_score",
    "review_comment_title",
    REVIEW_MESSAGE,
    "review_creation_date",
    CATEGORY,
    "payment_sequential",
    "payment_type",
    "payment_value",
    "review_class",
)

# Measures of a weighted fact row. All three are additive over any grouping.
WEIGHT_COLUMNS = ("fact_rows", "scored_rows", "score_sum")


def clean_marketplace(market: Marketplace) -> Marketplace:
    """Return the marketplace with its orders, products and reviews cleaned."""
    return market.replace(
        market_orders=clean_orders(market.orders),
        products=clean_products(market.products),
        order_reviews=clean_reviews(market.reviews),
    )


def with_filled_orders(market: Marketplace, *columns: str) -> Marketplace:
    """Return the marketplace with nulls filled in only the order columns among ``columns``."""
    order_columns = [name for name in columns if name in ORDER_DETAIL_COLUMNS]
    return market.replace(market_orders=clean_orders(market.orders, order_columns))


def join_products(items: DataFrame, market: Marketplace) -> DataFrame:
    """Inner join items to products and translations, using the default for missing categories.

    Translations are joined last because Spark knows the size of the products table, but not a join's.
    """
    items_with_products = items.join(
        with_default_category(market.products), "product_id"
    )
    return items_with_products.join(market.translation, "product_category_name")


def join_category(items: DataFrame, market: Marketplace) -> DataFrame:
    """Add the product's English ``category`` to each item, dropping items without one."""
    categorised_items = join_products(items, market).filter(F.isnotnull(CATEGORY))
    return categorised_items.select(*items.columns, F.col(CATEGORY).alias("category"))


def sales_fact(market: Marketplace, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Join the source tables as is into the wide fact table, appending any ``extra_columns``.

    Items are joined to sellers and products first, while rows are narrow and before any fan-out.
    The remaining joins all share one shuffle on ``order_id``, with skewed orders salted.
    """
    details = [
        DetailTable(_enrich_items(market), source=market.items),
        DetailTable(_classify_reviews(market)),
        DetailTable(market.payments, optional=True),
    ]
    joined = join_details(market.orders, "order_id", details)
    return project(joined, [*FACT_COLUMNS, *extra_columns])


def resolve_undeclared_columns(market: Marketplace) -> tuple[Marketplace, list[str]]:
    """Find undeclared columns in the fact's source tables and resolve name collisions.

    A name also used by another source table or by the fact table becomes ``<table>_<name>``.
    """
    tables = market.raw_tables(FACT_TABLES)
    used_names = [
        *FACT_COLUMNS,
        *(name.lower() for df in tables.values() for name in df.columns),
    ]
    extra_columns = []
    for table, df in tables.items():
        renames = {
            name: f"{table}_{name}" if used_names.count(name.lower()) > 1 else name
            for name in df.columns
            if name not in EXPORT_SCHEMAS[table]
        }
        tables[table] = rename_columns(df, renames)
        extra_columns += renames.values()
    return market.replace(**tables), extra_columns


def build_weighted_fact(market: Marketplace, *columns: str) -> DataFrame:
    """Aggregate the sales fact by ``order_id`` and ``columns`` without building the full table.

    Each row represents ``fact_rows`` fact rows, of which ``scored_rows`` have a review score.
    ``score_sum`` is the sum of those scores.

    Items, reviews and payments are counted per order before the join, and the counts are
    multiplied. Cost therefore scales with the input rather than the fact table, and even an order
    with a third of all rows is reduced to a few rows before the shuffle.
    """
    invalid_columns = set(columns) - set(FACT_COLUMNS[1:])
    if invalid_columns:
        raise ValueError(
            f"Cannot group the sales fact by: {', '.join(sorted(invalid_columns))}"
        )
    reviews = _classify_reviews(market)
    review_columns = [name for name in columns if name in reviews.columns]
    sales = aggregate_sales(
        market, *(name for name in columns if name not in review_columns)
    )
    return join_review_counts(sales, reviews, *review_columns)


def aggregate_sales(market: Marketplace, *columns: str) -> DataFrame:
    """Count fact rows per review as ``rows_per_review``, grouped by order and ``columns``."""

    def get_group_keys(df: DataFrame) -> list[str]:
        return ["order_id", *(name for name in columns if name in df.columns)]

    items = _enrich_items(market)
    orders = market.orders
    payments = market.payments
    item_counts = items.groupBy(get_group_keys(items)).agg(F.count("*").alias("items"))
    payment_counts = payments.groupBy(get_group_keys(payments)).agg(
        F.count("*").alias("payments")
    )
    rows_per_review = F.col("items") * F.coalesce("payments", F.lit(1))
    return (
        item_counts.join(orders.select(get_group_keys(orders)), "order_id")
        .join(payment_counts, "order_id", "left")
        .select("order_id", *columns, rows_per_review.alias("rows_per_review"))
    )


def join_review_counts(
    sales: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Build a weighted fact from :func:`aggregate_sales`, also grouped by review ``columns``."""
    review_counts = reviews.groupBy("order_id", *columns).agg(
        F.count("*").alias("fact_rows"),
        F.count("review_score").alias("scored_rows"),
        F.sum("review_score").alias("score_sum"),
    )
    return (
        sales.join(review_counts, "order_id")
        .withColumns(
            {name: F.col(name) * F.col("rows_per_review") for name in WEIGHT_COLUMNS}
        )
        .drop("rows_per_review")
    )


def ensure_fact_weights(fact: DataFrame) -> DataFrame:
    """Add unit weights to an unaggregated fact table. A weighted fact is returned unchanged."""
    if "fact_rows" in fact.columns:
        return fact
    return fact.withColumns(
        {
            "fact_rows": F.lit(1).cast("bigint"),
            "scored_rows": F.isnotnull("review_score").cast("bigint"),
            "score_sum": F.col("review_score"),
        }
    )


def _enrich_items(market: Marketplace) -> DataFrame:
    return join_products(market.items.join(market.sellers, "seller_id"), market)


def _classify_reviews(market: Marketplace) -> DataFrame:
    return market.reviews.withColumn(
        "review_class", classify_review(F.col("review_score"))
    )

"""The standard customer, seller, category, payment, satisfaction and calendar reports.

``fact`` is the sales fact table, either row-level or pre-aggregated (see
:mod:`stallwise.operators.facts`). Reports on it count fact rows, not orders, so a review is counted
once per item and payment. Every report excludes rows with a null grouping key.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stallwise.functions import dates
from stallwise.functions.measures import pooled_mean, share_of_total
from stallwise.operators.facts import ensure_fact_weights
from stallwise.operators.features import OPENING_YEAR, filter_sales_after_year
from stallwise.operators.ranking import rank_report, top_rows
from stallwise.schemas import CATEGORY, PURCHASED_AT

TOP_N = 10

# The fact columns that the reports group by.
REPORT_COLUMNS = (
    "customer_id",
    "order_status",
    PURCHASED_AT,
    "seller_id",
    CATEGORY,
    "review_class",
)


def customer_order_counts(fact: DataFrame) -> DataFrame:
    """Return the order volume per customer account, measured in ``fact_rows``."""
    return _fact_rows(fact, customer_id=F.col("customer_id"))


def top_customers(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The accounts with the most fact rows."""
    return top_rows(customer_order_counts(fact), "fact_rows", "customer_id", n)


def customer_mean_score(fact: DataFrame) -> DataFrame:
    """Return the ``mean_score`` per customer account, or null if it has no review scores."""
    return _mean_score(fact, customer_id=F.col("customer_id"))


def top_sellers(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The sellers with the most fact rows."""
    return top_rows(
        _fact_rows(fact, seller_id=F.col("seller_id")), "fact_rows", "seller_id", n
    )


def order_status_counts(fact: DataFrame) -> DataFrame:
    """Count fact rows per order status."""
    return _fact_rows(fact, order_status=F.col("order_status"))


def review_class_counts(fact: DataFrame) -> DataFrame:
    """Rank satisfaction classes by fact row count, with each one's ``share`` of the total."""
    counts = _fact_rows(fact, review_class=F.col("review_class"))
    shares = counts.withColumn("share", share_of_total("fact_rows"))
    return rank_report(shares, "fact_rows", "review_class")


def category_mean_score(fact: DataFrame) -> DataFrame:
    """Rank all categories (English names) by ``mean_score``."""
    return rank_report(
        _mean_score(fact, category=F.col(CATEGORY)), "mean_score", "category"
    )


def top_rated_categories(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` categories by mean score, with no minimum review count."""
    return top_rows(
        _mean_score(fact, category=F.col(CATEGORY)), "mean_score", "category", n
    )


def category_sales_counts(fact: DataFrame) -> DataFrame:
    """Rank all categories (English names) by fact row count."""
    return rank_report(
        _fact_rows(fact, category=F.col(CATEGORY)), "fact_rows", "category"
    )


def top_selling_categories(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The categories with the most fact rows."""
    return top_rows(
        _fact_rows(fact, category=F.col(CATEGORY)), "fact_rows", "category", n
    )


def monthly_sales(fact: DataFrame, after_year: int = OPENING_YEAR) -> DataFrame:
    """Count fact rows per purchase month after ``after_year``, omitting months without sales."""
    counts = _fact_rows(
        filter_sales_after_year(fact, after_year),
        purchase_year=F.year(PURCHASED_AT),
        purchase_month=F.month(PURCHASED_AT),
    )
    name = dates.month_name(F.col("purchase_month")).alias("month_name")
    return counts.select("purchase_year", "purchase_month", name, "fact_rows")


def weekday_sales(fact: DataFrame) -> DataFrame:
    """Count fact rows per purchase weekday across all years. Monday is 0."""
    counts = _fact_rows(fact, weekday_no=F.weekday(PURCHASED_AT))
    name = dates.weekday_name(F.col("weekday_no")).alias("weekday_name")
    return counts.select("weekday_no", name, "fact_rows")


def weekday_orders(orders: DataFrame) -> DataFrame:
    """Count orders per purchase weekday. Monday is 0."""
    counts = _count_rows_by(orders, "order_count", weekday_no=F.weekday(PURCHASED_AT))
    label = dates.label_at(F.col("weekday_no"), dates.WEEKDAY_LABELS).alias(
        "weekday_label"
    )
    return counts.select("weekday_no", label, "order_count")


def daypart_orders(orders: DataFrame, **group_by: Column) -> DataFrame:
    """Count orders per daypart and any additional ``group_by`` columns."""
    daypart = dates.daypart_index(F.hour(PURCHASED_AT))
    counts = _count_rows_by(orders, "order_count", **group_by, daypart_no=daypart)
    label = dates.label_at(F.col("daypart_no"), dates.DAYPART_LABELS).alias("daypart")
    return counts.select(*group_by, "daypart_no", label, "order_count")


def count_rows_per_state(
    df: DataFrame, state_column: str, count_name: str
) -> DataFrame:
    """Count rows per ``state``, without normalizing the state values."""
    return _count_rows_by(df, count_name, state=F.col(state_column))


def customers_per_state(customers: DataFrame) -> DataFrame:
    """Rank states by customer account count, including accounts without orders."""
    counts = count_rows_per_state(customers, "customer_state", "customer_count")
    return rank_report(counts, "customer_count", "state")


def sellers_per_state(sellers: DataFrame) -> DataFrame:
    """Rank states by seller count, including sellers without sales."""
    counts = count_rows_per_state(sellers, "seller_state", "seller_count")
    return rank_report(counts, "seller_count", "state")


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Rank payment types by row count in the payments table, rather than the fact table."""
    counts = _count_rows_by(
        payments, "payment_count", payment_type=F.col("payment_type")
    )
    return rank_report(counts, "payment_count", "payment_type")


def _group_by_non_null(df: DataFrame, group_by: dict[str, Column]) -> GroupedData:
    return df.withColumns(group_by).na.drop(subset=list(group_by)).groupBy(*group_by)


def _count_rows_by(df: DataFrame, name: str, **group_by: Column) -> DataFrame:
    return _group_by_non_null(df, group_by).agg(F.count("*").alias(name))


def _fact_rows(fact: DataFrame, **group_by: Column) -> DataFrame:
    return _group_by_non_null(ensure_fact_weights(fact), group_by).agg(
        F.sum("fact_rows").alias("fact_rows")
    )


def _mean_score(fact: DataFrame, **group_by: Column) -> DataFrame:
    mean = pooled_mean("score_sum", "scored_rows")
    return _group_by_non_null(ensure_fact_weights(fact), group_by).agg(
        mean.alias("mean_score")
    )

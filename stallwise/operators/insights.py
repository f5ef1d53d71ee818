"""Revenue, buyer, regional and delivery performance reports that extend the standard reports.

Items and reviews are pre-aggregated per order before joining, so join fan-out does not inflate
measures and large orders do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions import dates
from stallwise.functions.measures import (
    money_mean,
    money_total,
    pooled_mean,
    share_of_total,
)
from stallwise.functions.scores import classify_review
from stallwise.operators.facts import WEIGHT_COLUMNS, ensure_fact_weights
from stallwise.operators.features import (
    OPENING_YEAR,
    delivery_time,
    filter_sales_after_year,
)
from stallwise.operators.quantiles import approx_weighted_quantiles, exact_quantiles
from stallwise.operators.ranking import rank_all, top_rows_per_group
from stallwise.operators.relational import unpivot_row, drop_missing
from stallwise.operators.reports import TOP_N
from stallwise.schemas import (
    APPROVED_AT,
    CATEGORY,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)

# Start and end timestamp columns for each delivery stage.
DELIVERY_STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED),
}


def monthly_revenue(
    orders: DataFrame, items: DataFrame, after_year: int = OPENING_YEAR
) -> DataFrame:
    """Aggregate orders, items, revenue and freight by purchase month, with prior-year revenue."""
    monthly_totals = (
        filter_sales_after_year(orders, after_year)
        .join(_aggregate_items(items, "order_id"), "order_id")
        .groupBy(
            F.year(PURCHASED_AT).alias("purchase_year"),
            F.month(PURCHASED_AT).alias("purchase_month"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            money_total("revenue").alias("revenue"),
            money_total("freight").alias("freight"),
        )
    )
    prior_year_window = (
        Window.partitionBy("purchase_month")
        .orderBy("purchase_year")
        .rangeBetween(-1, -1)
    )
    return monthly_totals.withColumn(
        "revenue_year_before", F.max("revenue").over(prior_year_window)
    )


def monthly_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the count, value and ``share`` of each payment method per purchase month."""
    paid_orders = drop_missing(
        payments.join(orders, "order_id"), [PURCHASED_AT, "payment_type"]
    )
    return (
        paid_orders.groupBy(
            dates.year_month(F.col(PURCHASED_AT)).alias("year_month"), "payment_type"
        )
        .agg(
            F.count("*").alias("payment_count"),
            money_total("payment_value").alias("paid"),
        )
        .withColumn("share", share_of_total("payment_count", "year_month"))
    )


def state_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return fact row, order and distinct buyer counts and the mean score per customer state."""
    weight_sums = [F.sum(name).alias(name) for name in WEIGHT_COLUMNS]
    order_totals = (
        ensure_fact_weights(fact).groupBy("order_id", "customer_id").agg(*weight_sums)
    )
    account_totals = order_totals.groupBy("customer_id").agg(
        *weight_sums, F.count("*").alias("order_count")
    )
    return (
        _join_customer_state(account_totals, customers)
        .groupBy("state")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_unique_id").alias("buyer_count"),
            pooled_mean("score_sum", "scored_rows").alias("mean_score"),
        )
    )


def top_categories_per_state(
    fact: DataFrame, customers: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each state's top ``n`` categories, with their ``share`` of its categorised sales."""
    sales = drop_missing(ensure_fact_weights(fact), [CATEGORY])
    counts = (
        _join_customer_state(sales, customers)
        .groupBy("state", F.col(CATEGORY).alias("category"))
        .agg(F.sum("fact_rows").alias("fact_rows"))
        .withColumn("share", share_of_total("fact_rows", "state"))
    )
    return top_rows_per_group(counts, "state", "fact_rows", "category", n)


def state_trade_flows(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate items by seller and customer state, with their share of customer state demand."""
    customer_orders = orders.join(customers, "customer_id")
    enriched_items = items.join(sellers, "seller_id").join(customer_orders, "order_id")
    return (
        drop_missing(enriched_items, ["seller_state", "customer_state"])
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("item_count"),
            money_total("price").alias("revenue"),
            money_mean("freight_value").alias("mean_freight"),
        )
        .withColumn("demand_share", share_of_total("item_count", "customer_state"))
    )


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row of metrics per seller, counting each of its orders and reviews once."""
    late_flag = (
        dates.is_late(F.col(DELIVERED), F.col(ESTIMATED_DELIVERY_AT))
        .cast("int")
        .alias("late")
    )
    order_scores = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_count"),
    )
    seller_totals = (
        _aggregate_items(items, "seller_id", "order_id")
        .join(orders.select("order_id", late_flag), "order_id")
        .join(order_scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("*").alias("order_count"),
            money_total("revenue").alias("revenue"),
            pooled_mean("score_sum", "score_count").alias("mean_score"),
            F.avg("late").alias("late_share"),
        )
    )
    return (
        sellers.select("seller_id", "seller_state")
        .join(seller_totals, "seller_id", "left")
        .na.fill(0, ["item_count", "order_count", "revenue"])
    )


def repeat_buyers(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return buyers with two or more orders across their accounts, ranked by order count."""
    buyer_aggs = [
        F.sum("order_count").alias("order_count"),
        F.count("*").alias("account_count"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        money_total("revenue").alias("revenue"),
    ]
    account_totals = (
        orders.join(_aggregate_items(items, "order_id"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            F.sum("revenue").alias("revenue"),
        )
    )
    buyers = (
        account_totals.join(
            drop_missing(customers, ["customer_unique_id"]), "customer_id"
        )
        .groupBy("customer_unique_id")
        .agg(*buyer_aggs)
    )
    return rank_all(
        buyers.filter(F.col("order_count") >= 2), "order_count", "customer_unique_id"
    )


def buyer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly buyer retention for each cohort, defined by month of first purchase."""
    month_no = (F.year(PURCHASED_AT) * 12 + F.month(PURCHASED_AT)).alias("month_no")
    purchases = orders.join(customers, "customer_id").select(
        "customer_unique_id",
        month_no,
        dates.year_month(F.col(PURCHASED_AT)).alias("year_month"),
    )
    # Deduplication leaves one row per buyer and month, which keeps window partitions small.
    buyer_window = Window.partitionBy("customer_unique_id")
    return (
        purchases.dropna()
        .distinct()
        .select(
            F.min("year_month").over(buyer_window).alias("cohort"),
            (F.col("month_no") - F.min("month_no").over(buyer_window)).alias(
                "months_later"
            ),
        )
        .groupBy("cohort", "months_later")
        .agg(F.count("*").alias("buyer_count"))
        .withColumn(
            "retention",
            F.expr("buyer_count / max(buyer_count) OVER (PARTITION BY cohort)"),
        )
    )


def approx_distinct_buyers(
    orders: DataFrame, customers: DataFrame, precision: int = 15
) -> DataFrame:
    """Count orders exactly and estimate distinct buyers per state and purchase month.

    Buyers are counted with a HyperLogLog sketch of 2^``precision`` registers, which avoids
    shuffling buyer IDs for the count. The default precision has a standard error of 0.6%.
    """
    # Hash the IDs because the sketch ignores empty strings, which are valid IDs.
    buyer_hash = F.when(
        F.isnotnull("customer_unique_id"), F.xxhash64("customer_unique_id")
    )
    return (
        _join_customer_state(drop_missing(orders, [PURCHASED_AT]), customers)
        .groupBy("state", dates.year_month(F.col(PURCHASED_AT)).alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(buyer_hash, precision)).alias(
                "buyer_count"
            ),
        )
    )


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 delivery time per customer state."""
    delivered_orders = drop_missing(delivery_time(orders), ["delivery_seconds"])
    histogram = (
        _join_customer_state(delivered_orders, customers)
        .groupBy("state", F.col("delivery_seconds").alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    seconds = F.col("value")
    frequency = F.col("frequency")
    return exact_quantiles(
        histogram,
        ["state"],
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        F.sum(frequency).alias("order_count"),
        pooled_mean(seconds.cast("double") * frequency, frequency).alias(
            "mean_seconds"
        ),
        F.sum(F.when(seconds < 0, frequency).otherwise(0)).alias("negative_count"),
    ).select(
        "state",
        "order_count",
        "mean_seconds",
        "median_seconds",
        "p90_seconds",
        "negative_count",
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Compute the mean duration of each delivery ``stage`` per purchase month.

    Negative durations are data errors. They are counted in ``negative_count`` and excluded from
    ``order_count`` and the mean.
    """
    stages = orders.select(
        dates.year_month(F.col(PURCHASED_AT)).alias("year_month"),
        unpivot_row(
            {"stage": stage, "seconds": dates.seconds_between(F.col(start), F.col(end))}
            for stage, (start, end) in DELIVERY_STAGES.items()
        ),
    )
    seconds = F.col("seconds")
    return (
        stages.dropna()
        .groupBy("year_month", "stage")
        .agg(
            F.count_if(seconds >= 0).alias("order_count"),
            F.avg(F.when(seconds >= 0, seconds)).alias("mean_seconds"),
            F.count_if(seconds < 0).alias("negative_count"),
        )
    )


def approx_delivery_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per category, weighted by fact rows."""
    delivery_times = delivery_time(ensure_fact_weights(fact)).select(
        F.col(CATEGORY).alias("category"),
        F.col("delivery_seconds").alias("value"),
        F.col("fact_rows").alias("frequency"),
    )
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return approx_weighted_quantiles(delivery_times.dropna(), "category", probabilities)


def review_class_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each review class's count and ``share`` for late, on-time and unknown deliveries."""
    is_late = dates.is_late(F.col(DELIVERED), F.col(ESTIMATED_DELIVERY_AT))
    outcome = (
        F.when(is_late, "late")
        .when(~is_late, "on_time")
        .otherwise("unknown")
        .alias("outcome")
    )
    return (
        reviews.join(orders.select("order_id", outcome), "order_id")
        .groupBy(
            "outcome", classify_review(F.col("review_score")).alias("review_class")
        )
        .agg(F.count("*").alias("review_count"))
        .withColumn("share", share_of_total("review_count", "outcome"))
    )


def category_score_bias(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each category's mean score over fact rows with its mean over distinct reviews.

    ``sales`` is the output of :func:`stallwise.operators.facts.aggregate_sales` by category.
    """
    score = F.col("review_score")
    rows_per_review = F.col("rows_per_review")
    order_scores = (
        drop_missing(reviews, ["review_score"])
        .groupBy("order_id", "review_id", "review_score")
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(score * F.col("copies")).alias("row_scores"),
            F.count("*").alias("review_count"),
            F.sum(score).alias("review_scores"),
        )
    )
    fact_rows = F.col("row_count") * rows_per_review
    return (
        drop_missing(sales, [CATEGORY])
        .join(order_scores, "order_id")
        .groupBy(F.col(CATEGORY).alias("category"))
        .agg(
            F.sum(fact_rows).alias("fact_rows"),
            pooled_mean(F.col("row_scores") * rows_per_review, fact_rows).alias(
                "fact_mean_score"
            ),
            F.sum("review_count").alias("review_count"),
            pooled_mean("review_scores", "review_count").alias("review_mean_score"),
        )
    )


def _aggregate_items(items: DataFrame, *groups: str) -> DataFrame:
    return items.groupBy(*groups).agg(
        F.count("*").alias("item_count"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def _join_customer_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Join the buyer ID and ``state`` on ``customer_id``, dropping rows without a state."""
    customer_states = drop_missing(customers, ["customer_state"]).select(
        "customer_id", "customer_unique_id", F.col("customer_state").alias("state")
    )
    return df.join(customer_states, "customer_id")

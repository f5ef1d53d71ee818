"""Revenue, buyer, regional and delivery performance reports.

Reports that extend the sales fact or group by calendar period use forward-filled orders, to match
the standard reports. Delivery and buyer reports use unfilled orders, since a forward-filled
timestamp or customer ID would distort their results.
"""

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators import backlog, baskets, delivery, insights, segments
from stallwise.operators.facts import (
    build_weighted_fact,
    aggregate_sales,
    join_category,
    with_filled_orders,
)
from stallwise.schemas import CATEGORY, DELIVERED, PURCHASED_AT
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue after the first year, with a year-over-year comparison."""
    market = with_filled_orders(Marketplace.from_folder(spark, data_dir), PURCHASED_AT)
    return insights.monthly_revenue(market.orders, market.items)


def monthly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the usage and value of each payment method by purchase month."""
    market = with_filled_orders(Marketplace.from_folder(spark, data_dir), PURCHASED_AT)
    return insights.monthly_payment_mix(market.orders, market.payments)


def state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, distinct buyers and satisfaction by customer state."""
    market = with_filled_orders(Marketplace.from_folder(spark, data_dir), "customer_id")
    return insights.state_sales(
        build_weighted_fact(market, "customer_id"), market.customers
    )


def top_categories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling categories in each customer state."""
    market = with_filled_orders(Marketplace.from_folder(spark, data_dir), "customer_id")
    fact = build_weighted_fact(market, "customer_id", CATEGORY)
    return insights.top_categories_per_state(fact, market.customers)


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, value and freight by seller state and customer state."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.state_trade_flows(
        market.orders, market.items, market.customers, market.sellers
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales, review score and punctuality, without the fact's join fan-out."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.seller_scorecard(
        market.sellers, market.items, market.orders, market.reviews
    )


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repeat buyers by order count across all their accounts."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.repeat_buyers(market.orders, market.customers, market.items)


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new buyers in every later month."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.buyer_cohorts(market.orders, market.customers)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per state and month, since counting accounts overcounts buyers."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.approx_distinct_buyers(market.orders, market.customers)


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of actual delivery times per customer state."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.delivery_time_by_state(market.orders, market.customers)


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time per month into payment approval, carrier handover and transit."""
    return insights.delivery_stage_times(
        Marketplace.from_folder(spark, data_dir).orders
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of delivery time per category over the whole fact."""
    market = with_filled_orders(
        Marketplace.from_folder(spark, data_dir), PURCHASED_AT, DELIVERED
    )
    return insights.approx_delivery_quantiles(
        build_weighted_fact(market, CATEGORY, PURCHASED_AT, DELIVERED)
    )


def review_class_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review classes across late, on-time and undelivered orders."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.review_class_by_lateness(market.orders, market.reviews)


def category_score_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out in the fact biases each category's mean review score."""
    market = Marketplace.from_folder(spark, data_dir)
    return insights.category_score_bias(
        aggregate_sales(market, CATEGORY), market.reviews
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each buyer's recency, frequency and monetary (RFM) scores, relative to all buyers."""
    market = Marketplace.from_folder(spark, data_dir)
    rfm_scores = segments.segment_buyers(market.orders, market.customers, market.items)
    return Warehouse(spark, output_dir).store("buyer_segments", rfm_scores)


def delivery_time_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the delivery time model, and return predicted and promised days per order.

    The promised time targets a 90% on-time rate. Orders from March 2019 onwards are held out for
    evaluation. The result is empty if there are no earlier deliveries to train on.
    """
    features = delivery.build_delivery_features(
        Marketplace.from_folder(spark, data_dir)
    )
    orders = Warehouse(spark).store("orders", features)
    fitted = delivery.fit_delivery_times(orders)
    model = Warehouse(spark, output_dir).store("delivery_time_model", fitted)
    return (
        delivery.predict_delivery_times(model, orders)
        .filter("predicted_days IS NOT NULL")
        .select(
            "order_id", "is_held_out", "actual_days", "predicted_days", "promised_days"
        )
    )


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open orders, overdue orders and the longest wait per past day and customer state."""
    market = Marketplace.from_folder(spark, data_dir)
    return backlog.order_backlog(market.orders, market.customers)


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories that are frequently bought in the same order."""
    market = Marketplace.from_folder(spark, data_dir)
    return baskets.mine_association_rules(
        join_category(market.items, market), "category"
    )

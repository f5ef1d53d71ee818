"""Model for predicted and promised delivery times.

Delivery times are skewed and regional effects are multiplicative, so the model uses log(1 + days).
It estimates a mean for each route (seller state to customer state). Routes with few orders are
shrunk towards their destination mean, and destinations towards the global mean. Exact quantiles of
the residuals then give the median and promised delivery times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.operators.features import delivery_time
from stallwise.operators.quantiles import exact_quantiles
from stallwise.operators.relational import create_small_table, union_all
from stallwise.schemas import DELIVERED, PURCHASED_AT
from stallwise.session import checkpoint_dataframe
from stallwise.sources.marketplace import Marketplace

HOLDOUT_START = "2019-03-01 00:00:00"
TARGET_ON_TIME_RATE = 0.9

# Weight of the prior mean, in orders, when shrinking a route or destination mean.
_PRIOR_ORDERS = 30
_SECONDS_PER_DAY = 86_400
_ROUTE_COLUMNS = ["customer_state", "seller_state"]


def build_delivery_features(
    market: Marketplace, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Return the route, ``actual_days`` and train/holdout flags of orders with a purchase time.

    ``is_known`` marks training orders, purchased and delivered before the cutoff. ``is_held_out``
    marks those purchased at or after it. Multi-seller orders use the first state by code point.
    """
    origins = (
        market.items.join(market.sellers, "seller_id")
        .groupBy("order_id")
        .agg(F.min("seller_state").alias("seller_state"))
    )
    cutoff = F.lit(holdout_start).cast("timestamp_ntz")
    return (
        delivery_time(market.orders.filter(F.isnotnull(PURCHASED_AT)))
        .join(market.customers, "customer_id", "left")
        .join(origins, "order_id", "left")
        .select(
            "order_id",
            (F.col(PURCHASED_AT) >= cutoff).alias("is_held_out"),
            (F.col("delivery_seconds") / _SECONDS_PER_DAY).alias("actual_days"),
            ((F.col(PURCHASED_AT) < cutoff) & (F.col(DELIVERED) < cutoff)).alias(
                "is_known"
            ),
            *_ROUTE_COLUMNS,
        )
    )


def fit_delivery_times(
    orders: DataFrame, on_time_rate: float = TARGET_ON_TIME_RATE
) -> DataFrame:
    """Estimate ``predicted_days`` and ``promised_days`` for each route from the training orders.

    A row with a null seller state is the fallback for unseen routes to its destination, and the row
    with both states null is the fallback for unseen destinations. Empty without training orders.
    """
    log_days = F.log1p(F.greatest("actual_days", F.lit(0))).alias("log_days")
    train_df = orders.filter("is_known").select(*_ROUTE_COLUMNS, log_days)
    route_stats = checkpoint_dataframe(
        train_df.groupBy(_ROUTE_COLUMNS).agg(
            F.sum("log_days").alias("total"), F.count("*").alias("orders")
        )
    )

    def smoothed_mean(prior_mean: Column) -> Column:
        mean = (F.sum("total") + _PRIOR_ORDERS * prior_mean) / (
            F.sum("orders") + _PRIOR_ORDERS
        )
        return mean.alias("mean")

    global_mean = route_stats.agg(F.sum("total") / F.sum("orders")).first()[0]
    by_destination = route_stats.dropna(subset="customer_state").groupBy(
        "customer_state"
    )
    destination_means = by_destination.agg(smoothed_mean(F.lit(global_mean)))
    by_route = (
        route_stats.dropna()
        .join(destination_means, "customer_state")
        .groupBy(_ROUTE_COLUMNS)
    )
    global_fallback = create_small_table(
        orders.sparkSession, [(global_mean,)], "mean double"
    ).dropna()
    means = union_all(
        [
            by_route.agg(smoothed_mean(F.max("mean"))),
            destination_means,
            global_fallback,
        ],
        True,
    )

    residual = F.col("log_days") - F.col("mean")
    histogram = (
        _look_up(train_df, means, "mean")
        .groupBy(residual)
        .count()
        .toDF("value", "frequency")
    )
    quantile_levels = {"predicted_days": 0.5, "promised_days": on_time_rate}
    residual_quantiles = (
        exact_quantiles(histogram, [], quantile_levels).first().asDict()
    )
    estimates = [
        F.expm1(F.col("mean") + offset).alias(name)
        for name, offset in residual_quantiles.items()
    ]
    return means.select(*_ROUTE_COLUMNS, *estimates)


def predict_delivery_times(model: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the ``predicted_days`` and ``promised_days`` of each order's route."""
    return _look_up(orders, model, "predicted_days", "promised_days")


def _look_up(orders: DataFrame, model: DataFrame, *columns: str) -> DataFrame:
    """Join model columns by route, falling back to the destination and then the global row."""
    values = F.struct(*columns)
    routes = model.select(*_ROUTE_COLUMNS, values.alias("of_route"))
    fallbacks = model.filter(F.isnull("seller_state"))
    destinations = fallbacks.select("customer_state", values.alias("of_destination"))
    global_fallback = (
        fallbacks.filter(F.isnull("customer_state")).select(values).scalar()
    )
    best_match = F.coalesce("of_route", "of_destination", global_fallback)
    return (
        orders.join(routes, _ROUTE_COLUMNS, "left")
        .join(destinations, "customer_state", "left")
        .select(*orders.columns, *(best_match[name].alias(name) for name in columns))
    )

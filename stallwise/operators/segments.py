"""RFM (recency, frequency, monetary value) segmentation of buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.measures import money_total
from stallwise.operators.ranking import running_total
from stallwise.schemas import PURCHASED_AT
from stallwise.session import checkpoint_dataframe

_TOP_SCORE = 5
# Maps each measure to its score column. Higher values are better for all three.
_SCORE_COLUMNS = {
    "last_day": "recency_score",
    "order_count": "frequency_score",
    "revenue": "value_score",
}


def segment_buyers(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each buyer's RFM measures, their 1-5 scores, and the concatenated ``segment`` code.

    Scores are quintiles based on the fraction of buyers with a strictly worse value, so ties share
    a score. Exact score thresholds are computed from histograms, and only those few thresholds are
    applied to the buyer rows.
    """
    revenues = items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    buyers = checkpoint_dataframe(
        orders.filter(F.isnotnull(PURCHASED_AT))
        .join(revenues, "order_id", "left")
        .join(customers.filter(F.isnotnull("customer_unique_id")), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.unix_date(F.max(PURCHASED_AT).cast("date")).alias("last_day"),
            F.count("*").alias("order_count"),
            money_total("revenue").alias("revenue"),
        )
    )
    histogram = buyers.unpivot([], list(_SCORE_COLUMNS), "measure", "value").groupBy(
        "measure", "value"
    )
    thresholds = (
        running_total(histogram.count(), F.col("count"), ["value"], ["measure"])
        .withColumn(
            "score",
            F.expr(f"1 + {_TOP_SCORE} * (running_total - count) DIV group_total"),
        )
        .groupBy("measure", "score")
        .agg(F.min("value").alias("least"))
        .collect()
    )

    score_exprs = dict.fromkeys(_SCORE_COLUMNS.values(), F.lit(1))
    for measure, score, threshold in sorted(thresholds):
        name = _SCORE_COLUMNS[measure]
        score_exprs[name] = F.when(F.col(measure) >= threshold, score).otherwise(
            score_exprs[name]
        )
    recency = buyers.agg(F.max("last_day")).scalar() - F.col("last_day")
    return buyers.withColumns(score_exprs).select(
        "customer_unique_id",
        recency.alias("recency_days"),
        "order_count",
        "revenue",
        *score_exprs,
        F.concat(*score_exprs).alias("segment"),
    )

"""Market basket analysis: frequent itemsets and association rules.

Itemsets are extended one item at a time, in sorted order. Each basket containing an itemset is
reduced to the suffix that could extend it, and identical suffixes are merged and weighted. This
avoids enumerating every subset of a basket, and very common items do not cause task skew.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.relational import union_all
from stallwise.session import checkpoint_dataframe

# An itemset is frequent if it meets both the minimum count and the minimum share of baskets.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT = Fraction(1, 1000)


def mine_association_rules(
    order_lines: DataFrame,
    item_column: str,
    min_baskets: int = MIN_SUPPORT_COUNT,
    min_share: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return one rule per item in each frequent itemset of two or more ``item_column`` values.

    A basket is the set of non-null items of one ``order_id``. The item is the ``consequent``, and
    the others, sorted, are the ``antecedent``. ``order_count`` counts baskets with the full itemset.
    ``support`` is their share of all baskets, and ``confidence`` their share of baskets with the
    antecedent. ``lift`` is the confidence divided by the consequent's support.
    """
    baskets = checkpoint_dataframe(
        order_lines.filter(F.isnotnull("order_id") & F.isnotnull(item_column))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set(item_column)).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("order_count"))
    )
    total_baskets = baskets.agg(F.sum("order_count")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(total_baskets * min_share))
    )

    item_counts = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0], "order_count"
    )
    confidence = F.col("order_count") / F.col("antecedent_count")
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(itemsets.toDF("antecedent", "antecedent_count"), "antecedent")
        .join(item_counts.toDF("consequent", "consequent_count"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "order_count",
            (F.col("order_count") / total_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence * total_baskets / F.col("consequent_count")).alias("lift"),
        )
    )


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return sorted ``items`` and ``order_count`` for itemsets in at least ``min_count`` baskets.

    ``baskets`` holds each basket's sorted items in ``rest`` and its frequency in ``order_count``.
    """
    levels = []
    support_count = F.sum("order_count").alias("order_count")
    frontier = baskets.withColumn("items", F.slice("rest", 1, 0))
    while not levels or not levels[-1].isEmpty():
        candidates = checkpoint_dataframe(
            frontier.select("*", F.posexplode("rest").alias("place", "next"))
            .groupBy(
                F.array_append("items", F.col("next")).alias("items"),
                F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            )
            .agg(support_count)
        )
        itemset_counts = candidates.groupBy("items").agg(support_count)
        levels.append(
            checkpoint_dataframe(
                itemset_counts.filter(F.col("order_count") >= min_count)
            )
        )
        frontier = candidates.join(levels[-1], "items", "left_semi")
    return union_all(levels)

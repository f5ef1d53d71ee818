"""Audits of cross-table consistency, row loss and fan-out in joins, and imputed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.measures import count_total, money_total
from stallwise.operators.cleaning import with_default_category
from stallwise.operators.fill import forward_fill
from stallwise.operators.quantiles import exact_quantiles
from stallwise.operators.relational import unpivot_row, create_label_table, union_all
from stallwise.schemas import (
    ORDER_DETAIL_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    PURCHASED_AT,
    ZIP_PREFIX,
)
from stallwise.session import checkpoint_dataframe
from stallwise.sources.marketplace import Marketplace

# (source table, target table) relationships, grouped by join key.
JOIN_KEY_RELATIONSHIPS = {
    "order_id": [
        ("market_orders", "order_items"),
        ("market_orders", "order_reviews"),
        ("market_orders", "payments"),
        ("order_items", "market_orders"),
        ("order_reviews", "market_orders"),
        ("payments", "market_orders"),
    ],
    "customer_id": [("market_orders", "customers")],
    "product_id": [("order_items", "products")],
    "seller_id": [("order_items", "sellers")],
    "product_category_name": [("products", "product_translation")],
    ZIP_PREFIX: [("customers", "geolocation")],
}


def join_key_check(market: Marketplace) -> DataFrame:
    """Report null keys, unmatched rows and fan-out for each relationship between the raw tables.

    Join cardinality is derived from row counts per key, so no potentially large join is executed.
    """
    return union_all(
        _check_relationships(market, key, table_pairs)
        for key, table_pairs in JOIN_KEY_RELATIONSHIPS.items()
    )


def _check_relationships(
    market: Marketplace, key: str, table_pairs: list[tuple[str, str]]
) -> DataFrame:
    tables = sorted({table for pair in table_pairs for table in pair})
    occurrences = union_all(
        market.raw(table)
        .withColumnRenamed("geolocation_zip_code_prefix", ZIP_PREFIX)
        .select(key, F.lit(table_index).alias("table_no"))
        for table_index, table in enumerate(tables)
    )
    key_counts = occurrences.groupBy(key).agg(
        *(
            F.count_if(F.col("table_no") == table_index).alias(table)
            for table_index, table in enumerate(tables)
        )
    )

    def build_join_metrics(source: str, target: str) -> Column:
        row_count = F.col(source)
        match_count = F.when(F.isnotnull(key), F.col(target))
        return F.struct(
            F.lit(source).alias("from_table"),
            F.lit(target).alias("to_table"),
            count_total(row_count).alias("row_count"),
            count_total(F.when(F.isnull(key), row_count)).alias("null_keys"),
            count_total(F.when(match_count == 0, row_count)).alias("unmatched_rows"),
            count_total(row_count * match_count).alias("joined_rows"),
            F.coalesce(F.max(F.when(row_count > 0, match_count)), F.lit(0)).alias(
                "max_matches"
            ),
        )

    metrics = key_counts.agg(
        F.array(*(build_join_metrics(*pair) for pair in table_pairs)).alias("links")
    )
    return metrics.select(F.inline("links"))


def fact_join_losses(market: Marketplace) -> DataFrame:
    """Count the rows and orders that remain after each join of the sales fact table.

    All steps are derived from one table of counts per order, avoiding seven cumulative joins.
    """
    match_flag = F.lit(True)
    products = with_default_category(market.products).join(
        market.translation.withColumn("translated", match_flag),
        "product_category_name",
        "left",
    )
    item_counts = (
        market.items.join(
            market.sellers.withColumn("has_seller", match_flag), "seller_id", "left"
        )
        .join(products.withColumn("has_product", match_flag), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"),
            F.count_if("has_seller").alias("with_seller"),
            F.count_if(F.col("has_seller") & F.col("has_product")).alias(
                "with_product"
            ),
            F.count_if(F.col("has_seller") & F.col("translated")).alias(
                "with_category"
            ),
        )
    )
    per_order = market.orders.join(item_counts, "order_id", "left")
    for name, table in (("reviews", market.reviews), ("payments", market.payments)):
        counts = table.groupBy("order_id").agg(F.count("*").alias(name))
        per_order = per_order.join(counts, "order_id", "left")

    translated_count = F.col("with_category") * F.col("reviews")
    rows_after_join = {
        "market_orders": F.lit(1),
        "order_items": F.col("items"),
        "sellers": F.col("with_seller"),
        "products": F.col("with_product"),
        "order_reviews": F.col("with_product") * F.col("reviews"),
        "product_translation": translated_count,
        "payments": translated_count * F.coalesce("payments", F.lit(1)),
    }
    totals = per_order.agg(
        F.array(*map(count_total, rows_after_join.values())).alias("rows"),
        F.array(
            *(F.count_if(row_count > 0) for row_count in rows_after_join.values())
        ).alias("orders"),
    )
    order_counts = F.col("orders")
    return totals.select(
        unpivot_row(
            {
                "step_no": step,
                "table_name": table,
                "row_count": F.col("rows")[step],
                "order_count": order_counts[step],
                "orders_lost": order_counts[max(step - 1, 0)] - order_counts[step],
            }
            for step, table in enumerate(rows_after_join)
        )
    )


def fill_audit(orders: DataFrame) -> DataFrame:
    """Report gaps, filled values and fills that predate the purchase, per column of typed orders.

    A gap is a run of consecutive nulls, all filled from the same source row. Forward-filling that
    row's position along with its value gives each gap a grouping key.
    """
    null_flags = {f"missing_{name}": F.isnull(name) for name in ORDER_DETAIL_COLUMNS}
    source_rows = {
        f"donor_{name}": F.when(F.isnotnull(name), F.col("file_row"))
        for name in ORDER_DETAIL_COLUMNS
    }
    filled = forward_fill(
        orders.withColumns(null_flags | source_rows),
        [*ORDER_DETAIL_COLUMNS, *source_rows],
        "file_row",
    )
    unpivoted = filled.select(
        unpivot_row(
            {
                "column_name": name,
                "is_missing": F.col(f"missing_{name}"),
                "donor": F.col(f"donor_{name}"),
                "too_early": (
                    F.col(name) < F.col(PURCHASED_AT)
                    if name in ORDER_TIMESTAMP_COLUMNS
                    else False
                ),
            }
            for name in ORDER_DETAIL_COLUMNS
        )
    )
    gaps = (
        unpivoted.filter("is_missing")
        .groupBy("column_name", "donor")
        .agg(F.count("*").alias("cells"), F.count_if("too_early").alias("too_early"))
    )
    zero_counts = create_label_table(
        orders.sparkSession, "column_name", ORDER_DETAIL_COLUMNS
    ).withColumn("cells", F.lit(0))
    return (
        gaps.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("missing_count"),
            count_total(F.when(F.isnotnull("donor"), F.col("cells"))).alias(
                "filled_count"
            ),
            F.max("cells").alias("longest_gap"),
            count_total("too_early").alias("before_purchase_count"),
        )
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return ``charged``, ``paid`` and a ``finding`` for each order that does not reconcile.

    The finding is the first match among ``unpaid``, ``no_items``, ``unknown_amount`` (an amount
    is missing or unparseable, so the totals are unreliable), ``underpaid`` and ``overpaid``.
    """
    charge = F.col("price") + F.col("freight_value")
    charges = items.select(
        "order_id", F.lit(True).alias("is_charge"), charge.alias("amount")
    )
    ledger = charges.union(payments.select("order_id", F.lit(False), "payment_value"))

    is_charge = F.col("is_charge")
    amount = F.col("amount")
    charged = money_total(F.when(is_charge, amount))
    paid = money_total(F.when(~is_charge, amount))
    finding = (
        F.when(F.bool_and(is_charge), "unpaid")
        .when(F.bool_and(~is_charge), "no_items")
        .when(F.bool_or(amount.isNull()), "unknown_amount")
        .when(paid < charged, "underpaid")
        .when(paid > charged, "overpaid")
    )
    return (
        ledger.groupBy("order_id")
        .agg(charged.alias("charged"), paid.alias("paid"), finding.alias("finding"))
        .filter(F.isnotnull("finding"))
    )


def find_outlier_points(
    markers: DataFrame, tolerance_degrees: float = 1.0
) -> DataFrame:
    """Find points in the aggregated markers that are far from their zip prefix's median point.

    These are mostly swapped coordinates or (0, 0). ``degrees_off`` is the larger of the distances
    along the two axes. A prefix needs at least three points for an outlier to be identifiable.
    """
    markers = checkpoint_dataframe(markers)
    coordinates = markers.unpivot(ZIP_PREFIX, ["lat", "lng"], "axis", "value")
    histogram = coordinates.groupBy(*coordinates.columns).agg(
        F.count("*").alias("frequency")
    )
    point_count = F.sum("frequency").alias("points")
    medians = (
        exact_quantiles(histogram, [ZIP_PREFIX, "axis"], {"median": 0.5}, point_count)
        .filter(F.col("points") >= 3)
        .groupBy(ZIP_PREFIX)
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                    f"median_{axis}"
                )
                for axis in ("lat", "lng")
            )
        )
    )
    return (
        markers.join(medians, ZIP_PREFIX)
        .withColumn(
            "degrees_off",
            F.expr("greatest(abs(lat - median_lat), abs(lng - median_lng))"),
        )
        .filter(F.col("degrees_off") > tolerance_degrees)
        .groupBy(ZIP_PREFIX, "lat", "lng", "degrees_off")
        .agg(F.sum("marker_count").alias("marker_count"))
    )

"""Structured Streaming versions of the batch jobs.

Each job takes streams from :mod:`stallwise.streaming.arrivals` and starts its queries.
Rows that arrive weeks late must still be counted, so no job uses a watermark, and results are
independent of micro-batch boundaries. Missing order values are not imputed, as that requires the
full export.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.measures import money_total
from stallwise.operators import facts, locations, reports, series, words
from stallwise.operators.profiling import has_unparseable_value
from stallwise.operators.ranking import rank_report
from stallwise.operators.relational import drop_missing, union_all
from stallwise.operators.skew import DetailTable, join_details
from stallwise.schemas import CATEGORY, EXPORT_SCHEMAS, PURCHASED_AT
from stallwise.session import checkpoint_dataframe
from stallwise.sources.exports import ERROR_COLUMN, broken_records, read_csv_files
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import StoredTable
from stallwise.streaming.arrivals import typed
from stallwise.streaming.sinks import LiveTable, StreamOutput

_LINE_ORDER_COLUMNS = ("customer_id", "order_status", PURCHASED_AT)
_LINE_ITEM_COLUMNS = ("product_id", "seller_id", "price")


def ingest_orders(raw_orders: DataFrame, output: StreamOutput) -> LiveTable:
    """Cast incoming orders to their schema and append them to ``orders``.

    Rows with an unparseable timestamp go to ``quarantined_orders`` as raw strings instead. Reading
    the result returns the typed union of both tables with an ``is_quarantined`` flag.
    """
    is_unparseable = has_unparseable_value("market_orders", raw_orders)
    accepted = output.append(
        "orders", typed(raw_orders.filter(~is_unparseable), "market_orders")
    )
    quarantined = output.append("quarantined_orders", raw_orders.filter(is_unparseable))

    def read_all_orders() -> DataFrame:
        accepted_df = accepted.read().withColumn("is_quarantined", F.lit(False))
        quarantined_df = quarantined.read().withColumn("is_quarantined", F.lit(True))
        return accepted_df.unionByName(typed(quarantined_df, "market_orders"))

    return LiveTable(accepted.queries + quarantined.queries, read_all_orders)


def ingest_exports(
    files: DataFrame, table_name: str, output: StreamOutput
) -> LiveTable:
    """Cast the valid records of incoming CSV ``files`` and append them to the export's table.

    Malformed records don't fail the stream. They go to ``quarantine/<table_name>_records`` with
    their raw text, and an unclosed quote affects only its own line. Large files are split across
    tasks.

    Each file is parsed using its own header. Undeclared columns are kept as strings and are null
    for files that lack them. Empty files add no rows. A file missing a declared column fails the
    stream before any row of its micro-batch is written; fix the file in place and restart.
    """
    spark = files.sparkSession
    quarantine = output.table(spark, f"quarantine/{table_name}_records")

    def write_batch(target: StoredTable, batch: DataFrame, tag: str) -> None:
        # Valid rows are committed last, so their tag marks the whole batch as complete.
        if target.has_applied(tag):
            return
        records = read_csv_files(
            spark, [file.path for file in batch.collect()], EXPORT_SCHEMAS[table_name]
        )
        quarantine.append(broken_records(records), tag)
        valid_df = typed(
            records.filter(F.isnull(ERROR_COLUMN)).drop(ERROR_COLUMN), table_name
        )
        schema_dfs = [target.latest_rows().limit(0)] if target.exists() else []
        target.append(union_all([*schema_dfs, valid_df], allow_missing=True), tag)

    return output.each_batch(table_name, files, write_batch)


def stream_order_lines(
    orders: DataFrame, items: DataFrame, output: StreamOutput
) -> LiveTable:
    """Append each item to ``order_lines`` as soon as both it and its order have arrived.

    Spark does not split skewed keys in a stream-stream join. Instead, each incoming row is stored
    once, and each micro-batch is joined to the earlier rows of its orders in a regular batch join,
    which spreads a hot order over as many tasks as its size requires.
    """
    spark = orders.sparkSession
    sides = {
        "orders": typed(orders, "market_orders").select(
            "order_id", *_LINE_ORDER_COLUMNS
        ),
        "items": typed(items, "order_items").select(
            "order_id", "order_item_id", *_LINE_ITEM_COLUMNS
        ),
    }
    schemas = {side: df.schema.toDDL() for side, df in sides.items()}
    join_state = output.kept_rows(spark, "order_lines_arrivals", schemas)

    def write_batch(table: StoredTable, batch: DataFrame, tag: str) -> None:
        new_rows = {
            side: batch.filter(batch.side == side).select(sides[side].columns)
            for side in sides
        }
        # Commit the lines before the join state, so a replay never sees its own rows as prior rows.
        if not table.has_applied(tag):
            keys = checkpoint_dataframe(batch.select("side", "order_id"))
            # Prior rows of unrelated orders match no new row, so the join drops them.
            prior_rows = join_state.candidates_of(
                {side: keys.filter(keys.side != side) for side in sides}
            )
            join_inputs = {
                side: union_all(
                    [df.withColumn(f"new_{side}", F.lit(True)), prior_rows[side]], True
                )
                for side, df in new_rows.items()
            }
            lines = join_details(
                join_inputs["orders"], "order_id", [DetailTable(join_inputs["items"])]
            )
            columns = (
                "order_id",
                "order_item_id",
                *_LINE_ORDER_COLUMNS,
                *_LINE_ITEM_COLUMNS,
            )
            table.append(lines.filter("new_orders OR new_items").select(*columns), tag)
        join_state.add(new_rows, tag)

    labeled_streams = [df.withColumn("side", F.lit(side)) for side, df in sides.items()]
    return output.each_batch(
        "order_lines", union_all(labeled_streams, allow_missing=True), write_batch
    )


def stream_daily_items(items: DataFrame, output: StreamOutput) -> LiveTable:
    """Upsert units and revenue per shipping date into ``daily_items``."""
    revenue = money_total("price").alias("revenue")
    daily_totals = series.aggregate_daily_items(
        typed(items, "order_items"), (), revenue
    )
    return output.upsert("daily_items", daily_totals, ["ds"])


def stream_daypart_orders(orders: DataFrame, output: StreamOutput) -> LiveTable:
    """Upsert order counts per purchase date and daypart into ``daypart_orders``."""
    date = F.col(PURCHASED_AT).cast("date")
    counts = reports.daypart_orders(typed(orders, "market_orders"), purchase_date=date)
    return output.upsert("daypart_orders", counts, ["purchase_date", "daypart_no"])


def stream_word_counts(
    reviews: DataFrame, stop_words: DataFrame, output: StreamOutput
) -> LiveTable:
    """Upsert word counts for five-, four- and one-star comments into ``word_counts``."""
    counts = words.count_words(typed(reviews, "order_reviews"), stop_words)
    return output.upsert("word_counts", counts, ["review_score", "word"])


def stream_latest_review(reviews: DataFrame, output: StreamOutput) -> LiveTable:
    """Upsert each order's latest review and review count into ``latest_review``.

    Ties are broken by lowest review id, then highest score. Nulls rank last.
    """
    date = F.col("review_creation_date")
    score = F.col("review_score")
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - date
    sort_key = F.struct(date.isNull(), age, "review_id", score.isNull(), -score)
    latest_review = F.min_by(F.struct("review_id", date, score), sort_key)
    per_order = (
        drop_missing(typed(reviews, "order_reviews"), ["order_id"])
        .groupBy("order_id")
        .agg(latest_review.alias("newest"), F.count("*").alias("review_count"))
        .select("order_id", "newest.*", "review_count")
    )
    return output.upsert("latest_review", per_order, ["order_id"])


def order_heat(
    orders: DataFrame, market: Marketplace, output: StreamOutput
) -> LiveTable:
    """Maintain marker counts per exact coordinate in ``order_heat``, using ``market`` addresses."""

    def aggregate_markers(batch: DataFrame) -> DataFrame:
        markers = locations.counted_markers(batch, market.customers, market.geolocation)
        return locations.order_heat(markers)

    return output.accumulate(
        "order_heat", orders.select("customer_id"), aggregate_markers, ["lat", "lng"]
    )


def stream_category_scores(
    reviews: DataFrame, market: Marketplace, output: StreamOutput
) -> LiveTable:
    """Maintain fact row counts and score totals per category in ``category_scores``.

    Reading the result returns the ranked mean scores. The other ``market`` tables are static, so
    review weights per order and category are computed once, on the first run, and stored next to
    the checkpoint. They are range-partitioned in export order, so a micro-batch of reviews, which
    mostly refer to recent orders, reads few partitions.
    """
    schema = f"order_id string, {CATEGORY} string, rows_per_review bigint"
    weight_store = output.kept_rows(
        reviews.sparkSession, "review_weights", {"weights": schema}
    )
    if not weight_store.placements.exists():
        weights = drop_missing(
            facts.aggregate_sales(market, CATEGORY, "file_row"), [CATEGORY]
        )
        weight_store.add({"weights": weights.repartitionByRange("file_row")}, "market")

    def aggregate_scores(batch: DataFrame) -> DataFrame:
        order_ids = checkpoint_dataframe(batch.select("order_id").distinct())
        sales = weight_store.rows_of({"weights": order_ids})["weights"]
        fact_df = facts.join_review_counts(sales, batch).withColumnRenamed(
            CATEGORY, "category"
        )
        return fact_df.groupBy("category").agg(
            *(F.sum(name).alias(name) for name in facts.WEIGHT_COLUMNS)
        )

    scores = typed(reviews, "order_reviews").select("order_id", "review_score")
    totals = output.accumulate(
        "category_scores", scores, aggregate_scores, ["category"]
    )

    def read_ranking() -> DataFrame:
        mean_score = F.try_divide("score_sum", "scored_rows").alias("mean_score")
        category_means = totals.read().select("category", "fact_rows", mean_score)
        return rank_report(category_means, "mean_score", "category")

    return LiveTable(totals.queries, read_ranking)

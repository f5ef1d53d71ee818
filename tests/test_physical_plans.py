"""Tests for the scan and shuffle behaviour that determines whether jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace, Warehouse
from stallwise.operators import facts, features, locations, skew
from stallwise.operators.fill import forward_fill
from stallwise.operators.ranking import rank_all
from stallwise.plans import maps, reports, reviews
from stallwise.schemas import EXPORT_SCHEMAS, ZIP_PREFIX
from stallwise.session import checkpoint_dataframe
from stallwise.sources.exports import read_csv_table, write_csv_table
from tests.comparing import assert_rows
from tests.traffic import PADDING_BYTES, incompressible_padding, measure_shuffle_bytes


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_top_rated_categories_prunes_columns_and_skips_forward_fill(
    spark, awkward_dir, final_plan
):
    plan = final_plan(reports.top_rated_categories(spark, awkward_dir))
    columns = re.findall(
        r"(\w+):string", " ".join(re.findall(r"ReadSchema: \S+", plan))
    )
    assert set(columns) == {
        "order_id",
        "product_id",
        "seller_id",
        "review_score",
        "product_category_name",
        "product_category_name_english",
    }
    assert "TakeOrderedAndProject" in plan


def test_each_fact_input_is_shuffled_by_order_id_once(awkward, as_if_large, final_plan):
    plan = final_plan(facts.build_weighted_fact(awkward))
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 4


def test_year_filter_is_pushed_down_to_stored_table_scan(spark, awkward, final_plan):
    stored = Warehouse(spark).store("orders", awkward.orders)
    plan = final_plan(features.filter_sales_after_year(stored))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in plan


def test_complaint_words_avoid_python_udfs_and_limit_before_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(reviews.category_complaint_words(spark, awkward_dir))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_monthly_peaks_reuse_heatmap_without_rescanning(spark, awkward_dir, final_plan):
    assert (
        final_plan(maps.monthly_order_heat(spark, awkward_dir)).count("FileScan") == 3
    )


def test_global_forward_fill_and_ranking_stay_distributed(spark, as_if_large):
    df = spark.range(300_000).withColumn("value", F.when(F.col("id") == 5, 1))
    filled = forward_fill(df, ["value"], "id").where("value = 1")
    ranked = rank_all(df, "value", "id").where("rank_no > 0")
    assert max_partition_share(filled) < 0.3
    assert max_partition_share(ranked) < 0.3


def make_skewed_marketplace(spark, hot_table: str, hot_column: str) -> Marketplace:
    """Build a marketplace of 60,000 single-item orders, then set half of one column to a hot key."""
    key_columns = (
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "product_category_name",
    )

    def make_table(name: str):
        exprs = {
            column: "string(id)" if column in key_columns else "'1'"
            for column in EXPORT_SCHEMAS[name]
        }
        if name == hot_table:
            exprs[hot_column] = "string(if(id % 2 = 0, 0, id))"
        df = spark.range(0, 60_000 if set(key_columns) & set(exprs) else 1, 1, 8)
        return df.selectExpr(*(f"{expr} AS {column}" for column, expr in exprs.items()))

    return Marketplace.from_frames(
        Warehouse(spark).store_all({name: make_table(name) for name in EXPORT_SCHEMAS})
    )


@pytest.mark.parametrize(
    ("hot_table", "fact_rows"),
    [("order_items", 60_000), ("order_reviews", 60_000), ("payments", 89_999)],
)
def test_duplicate_rows_of_hot_order_are_spread_across_partitions(
    spark, as_if_large, monkeypatch, hot_table, fact_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 1_000)
    fact = facts.sales_fact(make_skewed_marketplace(spark, hot_table, "order_id"))
    assert fact.count() == fact_rows
    assert max_partition_share(fact) < 0.3


def test_small_table_join_fan_out_is_spread_across_partitions(spark):
    detail = skew.DetailTable(
        checkpoint_dataframe(spark.range(0, 1_500, 1, 1).selectExpr("0L AS key"))
    )
    joined = skew.join_details(spark.range(2).toDF("key"), "key", [detail, detail])
    assert joined.count() == 1_500**2
    assert max_partition_share(joined) < 0.3


def test_detects_all_hot_keys_caused_by_join_fan_out(spark):
    df = spark.range(50 * 300 + 5_000).selectExpr("if(id < 15000, id % 50, id) AS key")
    hot_keys = skew._find_hot_keys("key", [skew.DetailTable(df)] * 3)
    assert sorted(key.value for key in hot_keys if key.parts > 8) == list(range(50))


@pytest.fixture
def small_skew_limits(as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_hot_product_triggers_aqe_skew_join(spark, small_skew_limits, final_plan):
    fact = facts.build_weighted_fact(
        make_skewed_marketplace(spark, "order_items", "product_id")
    )
    assert re.search(
        r"Join\(skew=true\) \[product_id", final_plan(fact.agg(F.sum("fact_rows")))
    )


def test_hot_key_in_upserted_table_triggers_skew_join_on_read(
    spark, small_skew_limits, final_plan
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id) AS n"
    )
    table = Warehouse(spark).table("hot")
    table.replace(df)
    table.upsert(df.where("key < 100"), ["key"], "again")
    assert "skew=true" in final_plan(table.read().agg(F.sum("n")))


def test_hot_key_salting_is_deterministic_across_task_retries(spark, as_if_large):
    parent_df = spark.range(2).selectExpr("id AS key")
    detail_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "id DIV 49000 AS key", "id % 700 AS n", "id"
    )

    def get_partition_assignments(sort_key):
        detail = skew.DetailTable(
            checkpoint_dataframe(detail_df.sortWithinPartitions(sort_key).drop("id")),
            source=detail_df,
        )
        joined = skew.join_details(parent_df, "key", [detail])
        return joined.select("n", F.spark_partition_id())

    assert_rows(
        get_partition_assignments(F.col("id")), get_partition_assignments(F.hash("id"))
    )


def test_location_fact_is_sorted_by_zip_prefix_within_partitions(awkward):
    location_df = maps.build_location_fact(awkward).select(
        F.spark_partition_id(), ZIP_PREFIX
    )
    partition_prefixes = [
        tuple(row) for row in location_df.collect() if row[ZIP_PREFIX] is not None
    ]
    assert len(set(partition_prefixes)) > 1 and partition_prefixes == sorted(
        partition_prefixes
    )


def test_hot_key_detection_does_not_shuffle_other_keys(spark):
    df = spark.range(-200, 3_000).selectExpr("greatest(id, 0) AS id")
    details = [
        skew.DetailTable(df.select(incompressible_padding("id").alias("key")))
    ] * 2
    hot_keys = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: hot_keys.extend(skew._find_hot_keys("key", details))
    )
    assert len(hot_keys) == 1 and 0 < shuffle_bytes < 0.2 * 3_000 * PADDING_BYTES


def test_map_operators_reuse_order_customer_join(spark, awkward):
    customers = awkward.customers.union(awkward.customers)
    points = awkward.geolocation
    joined = Warehouse(spark).store(
        "joined", locations.join_order_customers(awkward.orders, customers)
    )
    for operator, *args in (
        (locations.counted_markers, points),
        (locations.price_heat, points, awkward.items),
        (locations.order_location_prices, points, awkward.items),
    ):
        actual = operator(joined, customers.limit(0), *args)
        assert_rows(actual, operator(awkward.orders, customers, *args))


@pytest.mark.parametrize(
    "options", [{}, {"compressed": True}], ids=["plain", "compressed"]
)
def test_only_multiline_csv_records_are_shuffled(spark, tmp_path, options):
    text = F.concat(
        incompressible_padding("id"), F.expr("if(id % 100 = 0, '\\n\\nmore', '')")
    )
    df = spark.range(0, 3_000, 1, 2).select(
        F.col("id").cast("string"), text.alias("text")
    )
    write_csv_table(df, export_dir := str(tmp_path / "export"), **options)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows(read_csv_table(spark, export_dir), df)
    )
    assert 0 < shuffle_bytes < 0.2 * 3_000 * PADDING_BYTES

"""Tests for the grain of the sales fact and its equivalence to the weighted fact."""

import pytest
from pyspark.sql import functions as F

from stallwise import Warehouse
from stallwise.operators import facts, features, insights, reports, skew
from stallwise.plans import maps, sales
from stallwise.plans.sql import load_query
from stallwise.schemas import CATEGORY, DELIVERED, PURCHASED_AT
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import make_marketplace

ITEM = {"order_id": "o", "order_item_id": "1", "product_id": "p", "seller_id": "s"}
REVIEW = {"review_id": "r", "order_id": "o", "review_score": "5"}
PAYMENT = {"order_id": "o", "payment_sequential": "1", "payment_type": "voucher"}
ONE_SALE = {
    "market_orders": [{"order_id": "o", "customer_id": "c", "file_row": 2}],
    "order_items": [ITEM],
    "order_reviews": [REVIEW],
    "payments": [PAYMENT],
    "sellers": [{"seller_id": "s"}],
    "products": [{"product_id": "p", "product_category_name": "velas"}],
    "product_translation": [{"product_category_name": "velas", CATEGORY: "candles"}],
}


@pytest.mark.parametrize(
    ("changes", "fact_rows"),
    [
        (
            {
                "order_items": [ITEM] * 2,
                "order_reviews": [REVIEW] * 2,
                "payments": [PAYMENT] * 3,
            },
            12,
        ),
        ({"payments": []}, 1),
        ({"order_reviews": []}, 0),
        ({"product_translation": []}, 0),
        ({"products": [{"product_id": "p"}]}, 0),
        (
            {
                "products": [{"product_id": "p"}],
                "product_translation": [{"product_category_name": "otros"}],
            },
            1,
        ),
        (
            {
                "order_items": [ITEM | {"seller_id": None}],
                "sellers": [{"seller_id": None}],
            },
            0,
        ),
    ],
    ids=[
        "repeats",
        "unpaid",
        "unreviewed",
        "untranslated",
        "no category",
        "default listed",
        "null keys",
    ],
)
def test_fact_row_count_for_single_order(spark, changes, fact_rows):
    market = make_marketplace(spark, **ONE_SALE | changes)
    assert facts.sales_fact(market).count() == fact_rows
    assert (
        sum(row.fact_rows for row in facts.build_weighted_fact(market).collect())
        == fact_rows
    )


def test_forward_filled_delivery_date_can_precede_purchase(spark):
    orders = [
        {"order_id": "before", DELIVERED: "2018-03-01 06:00:00", "file_row": 1},
        {"order_id": "o", PURCHASED_AT: "2018-03-01 12:00:00", "file_row": 2},
    ]
    market = facts.clean_marketplace(
        make_marketplace(spark, **ONE_SALE | {"market_orders": orders})
    )
    delivery_df = features.delivery_time(facts.sales_fact(market))
    assert_rows(delivery_df.select("delivery_seconds"), [(-21_600,)])


def test_review_classes_are_labelled_by_score_not_rank(spark):
    reviews = [REVIEW | {"review_score": score} for score in "555113"]
    fact = facts.sales_fact(
        make_marketplace(spark, **ONE_SALE | {"order_reviews": reviews})
    )
    expected = [
        ("Excelente!", 3, 3 / 6, 1),
        ("Mala", 2, 2 / 6, 2),
        ("Buena", 1, 1 / 6, 3),
    ]
    assert_rows(reports.review_class_counts(fact), expected)


@pytest.fixture(scope="module")
def spelled_out(spark, awkward):
    return Warehouse(spark).store("fact", facts.sales_fact(awkward))


@pytest.mark.parametrize(
    "columns",
    [(), ("payment_type", "seller_state"), ("review_score", "order_status", "price")],
)
def test_weighted_fact_matches_aggregated_sales_fact(awkward, spelled_out, columns):
    expected = spelled_out.groupBy("order_id", *columns).agg(
        F.count("*"), F.count("review_score"), F.sum("review_score")
    )
    weighted = facts.build_weighted_fact(awkward, *columns)
    assert_rows(weighted.select("order_id", *columns, *facts.WEIGHT_COLUMNS), expected)


def test_reports_match_for_weighted_and_full_fact(awkward, spelled_out):
    weighted = facts.build_weighted_fact(awkward, *reports.REPORT_COLUMNS)
    for report in (
        reports.category_mean_score,
        reports.top_customers,
        reports.monthly_sales,
    ):
        assert_rows(report(weighted), report(spelled_out))
    assert_rows(
        *(
            insights.state_sales(fact, awkward.customers)
            for fact in (weighted, spelled_out)
        )
    )


def test_salting_does_not_change_fact_results(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 1)
    for job in (sales.sales_fact, maps.order_location_prices):
        assert_matches_sql(
            job(spark, awkward_dir), load_query(job.__name__), awkward_dir
        )


def test_weighted_fact_rejects_unknown_column(awkward):
    with pytest.raises(ValueError, match="customer_state"):
        facts.build_weighted_fact(awkward, "customer_state")


def test_weighted_fact_counts_quadrillion_rows_without_materializing_them(spark):
    market = make_marketplace(spark, **ONE_SALE)
    copies = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    skewed_tables = {
        name: market.raw(name).withColumn("copy", copies).drop("copy")
        for name in ("order_items", "order_reviews", "payments")
    }
    fact = facts.build_weighted_fact(market.replace(**skewed_tables), CATEGORY)
    assert_rows(reports.category_sales_counts(fact), [("candles", 10**15, 1)])

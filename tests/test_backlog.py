"""Tests for the daily order backlog against hand-computed results."""

from datetime import date

from stallwise.operators.backlog import order_backlog
from stallwise.schemas import DELIVERED, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from tests.comparing import assert_rows
from tests.made_up import make_marketplace


def compute_backlog(spark, *orders: tuple):
    columns = (
        "customer_id",
        "order_status",
        PURCHASED_AT,
        ESTIMATED_DELIVERY_AT,
        DELIVERED,
    )
    rows = [
        dict(
            zip(
                columns,
                [customer_id, status, *(day and f"{day} 12:00:00" for day in dates)],
            )
        )
        for customer_id, status, *dates in orders
    ]
    customers = [{"customer_id": "known", "customer_state": "AA"}]
    market = make_marketplace(spark, market_orders=rows, customers=customers)
    return order_backlog(market.orders, market.customers)


def test_tracks_oldest_open_order_and_omits_days_without_backlog(spark):
    backlog = compute_backlog(
        spark,
        ("known", "canceled", "2018-01-01", "2018-01-02", "2018-01-04"),
        ("known", "delivered", "2018-01-02", "2017-12-01", "2018-01-03"),
        ("known", "delivered", "2018-01-03", "2018-01-05", "2018-01-05"),
        ("known", None, "2018-01-07", None, None),
        ("known", "delivered", "2018-01-05", None, "2018-01-05"),
        ("known", "shipped", None, None, None),
        ("known", "unavailable", "2018-01-08", None, None),
        ("unknown", "CANCELED", "2018-01-08", "2018-01-08", None),
        (None, "shipped", "2018-01-08", None, "2019-01-01"),
    )
    daily_counts = [
        (1, 1, 0, 0),
        (2, 2, 2, 1),
        (3, 2, 1, 2),
        (4, 1, 0, 1),
        (7, 1, 0, 0),
        (8, 1, 0, 1),
    ]
    known_state_rows = [
        (date(2018, 1, day), "AA", *counts) for day, *counts in daily_counts
    ]
    assert_rows(backlog, [*known_state_rows, (date(2018, 1, 8), None, 2, 1, 0)])


def test_long_open_orders_are_not_exploded_per_day(spark):
    old_orders = [("known", None, "1600-01-01", None, None)] * 20_000
    backlog = compute_backlog(
        spark, *old_orders, ("known", None, "2000-01-01", None, None)
    )
    summary = backlog.selectExpr("count(*)", "max(oldest_days)", "max(open_orders)")
    assert_rows(summary, [(146_098, 146_097, 20_001)])

"""Check that every job with a reference SQL query matches its columns, types and rows."""

from importlib.resources import files

import pytest

from stallwise.errors import SeriesTooShortError
from stallwise.plans.catalogue import discover_table_jobs
from stallwise.plans.sql import load_query
from tests.comparing import assert_matches_sql, assert_rows

JOBS = discover_table_jobs()
JOBS_WITH_REFERENCE_SQL = [
    name
    for name in JOBS
    if files("stallwise.plans.sql").joinpath(f"{name}.sql").is_file()
]
JOBS_REQUIRING_TWO_DATES = [
    "fit_forecast",
    "sales_forecast",
    "predict_forecast",
    "forecast_components",
    "forecast_long_range_intervals",
    "day_of_month_forecast",
    "unusual_sales_days",
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), load_query(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "sales_fact",
        "sales_reports",
        "fill_audit",
        "repeat_buyers",
        "delivery_time_by_state",
        "word_counts_by_score",
        "marker_cluster_levels",
    ],
)
def test_job_matches_reference_sql_with_large_table_plan(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), load_query(name), awkward_dir)


@pytest.mark.parametrize(
    "name", ["calendar_features", "delivery_time", "forecast_series"]
)
def test_result_is_independent_of_time_zone_and_ansi_mode(
    spark, supplied_dir, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(JOBS[name](spark, supplied_dir), load_query(name), supplied_dir)


@pytest.mark.parametrize(
    "name",
    [
        "profile_tables",
        "null_counts",
        "unreadable_values",
        "join_key_check",
        "fact_join_losses",
        "sales_fact",
        "sales_reports",
        "map_layers",
        "marker_cluster_levels",
        "tokenize_reviews",
        "word_counts_by_score",
        "word_polarity",
        "forecast_series",
        "future_dates",
        "order_backlog",
        "category_basket_rules",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), load_query(name), empty_dir)


@pytest.mark.parametrize(
    "name",
    sorted(set(JOBS) - set(JOBS_WITH_REFERENCE_SQL) - {"approx_product_medians"}),
)
def test_estimation_job_returns_no_rows_or_raises_on_empty_tables(
    spark, empty_dir, name
):
    if name in JOBS_REQUIRING_TWO_DATES:
        with pytest.raises(SeriesTooShortError):
            JOBS[name](spark, empty_dir)
    else:
        assert_rows(JOBS[name](spark, empty_dir), [])

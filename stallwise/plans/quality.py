"""Data quality checks to review before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators import audits, locations, outlines, profiling
from stallwise.plans import ingest
from stallwise.schemas import EXPORT_SCHEMAS, TEXT
from stallwise.session import run_concurrently
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column found in the nine raw tables: position, type, row and null counts."""
    market = Marketplace.from_folder(spark, data_dir, infer_schemas=True)
    return profiling.table_profile(run_concurrently(spark, market.raw, EXPORT_SCHEMAS))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after type conversion, including values that failed to parse."""
    market = Marketplace.from_folder(spark, data_dir)
    return profiling.null_counts({name: market.typed(name) for name in EXPORT_SCHEMAS})


def unreadable_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report every unparseable timestamp, number or amount, and quarantine the affected rows.

    Rows are written unchanged to ``quarantine/<table>``. If ``strict``, any of them then fails the job.
    """
    table_names = [
        name
        for name, schema in EXPORT_SCHEMAS.items()
        if set(schema.values()) != {TEXT}
    ]
    raw_tables = Marketplace.from_folder(spark, data_dir).raw_tables(table_names)
    invalid_rows = {
        name: df.filter(profiling.has_unparseable_value(name, df))
        for name, df in raw_tables.items()
    }
    quarantined = (
        Warehouse(spark, output_dir).section("quarantine").store_all(invalid_rows)
    )
    if strict:
        profiling.require_parseable(quarantined)
    return profiling.unreadable_values(quarantined)


def join_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the eleven table relationships for null keys, unmatched keys and multiple matches."""
    return audits.join_key_check(Marketplace.from_folder(spark, data_dir))


def fact_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of dropped orders and the row fan-out for each join in the sales fact."""
    return audits.fact_join_losses(Marketplace.from_folder(spark, data_dir))


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many order values are forward-filled, and how many of them predate the purchase."""
    return audits.fill_audit(Marketplace.from_folder(spark, data_dir).orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from the total price and freight of their items."""
    market = Marketplace.from_folder(spark, data_dir)
    return audits.reconcile_payments(market.items, market.payments)


def stray_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlier points within each zip prefix, and the markers they misplace."""
    market = Marketplace.from_folder(spark, data_dir)
    markers = locations.counted_markers(
        market.orders, market.customers, market.geolocation
    )
    return audits.find_outlier_points(markers)


def marker_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count markers by customer state and by the state boundary that contains them, if any."""
    market = Marketplace.from_folder(spark, data_dir)
    boundaries = ingest.read_boundaries(spark, data_dir)
    return outlines.check_marker_states(
        market.orders, market.customers, market.geolocation, boundaries
    )

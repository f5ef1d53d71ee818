"""Resumable end-to-end analysis pipeline, from CSV exports to warehouse tables."""

import hashlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators import (
    cleaning,
    facts,
    forecast,
    locations,
    profiling,
    reports,
    words,
)
from stallwise.operators.conversion import parse_columns
from stallwise.operators.relational import union_all
from stallwise.plans import forecasts, maps, sales
from stallwise.plans.reports import build_summary_reports
from stallwise.schemas import EXPORT_SCHEMAS, INTEGER
from stallwise.session import run_concurrently, enable_skew_join
from stallwise.sources.exports import CsvExports
from stallwise.sources.files import list_files
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.stop_words import load_default_stop_words
from stallwise.sources.store import Warehouse

Builders = Mapping[str, Callable[[], DataFrame]]

_STAGING_PREFIX = "staging/"


def full_analysis_run(
    spark: SparkSession,
    exports: CsvExports | str,
    output_dir: str,
    boundaries: DataFrame,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Write the profile, cleaned tables, facts, reports, map layers, word counts and forecast.

    ``exports`` is the directory of the nine CSV exports, and ``boundaries`` has ``state`` and
    ``geometry`` columns. Returns the ``row_count`` for each ``output_name``.

    Each table is tagged with a fingerprint of the input. A resumed or repeated run skips tables
    whose fingerprint matches; any input change rebuilds them all. The CSV files are parsed once and
    written as Parquet under ``staging/``. The join of orders and customers is also staged once.
    """
    enable_skew_join(spark)
    exports = CsvExports(exports) if isinstance(exports, str) else exports
    stop_words = stop_words or load_default_stop_words(spark)
    run = _AnalysisRun(
        Warehouse(spark, output_dir),
        _fingerprint(spark, exports, [boundaries, stop_words]),
    )
    csv_tables = exports.read(
        spark, [name for name in EXPORT_SCHEMAS if not run.has(_STAGING_PREFIX + name)]
    )

    def make_staging_builder(name: str) -> Callable[[], DataFrame]:
        return lambda: parse_columns(csv_tables[name], {"file_row": INTEGER})

    run.store(
        {_STAGING_PREFIX + name: make_staging_builder(name) for name in EXPORT_SCHEMAS}
    )
    raw_tables = {name: run.tables[_STAGING_PREFIX + name] for name in EXPORT_SCHEMAS}
    market = Marketplace.from_frames(raw_tables)

    run.store(
        {
            "clean_products": lambda: cleaning.clean_products(market.products),
            "clean_orders": lambda: cleaning.clean_orders(market.orders),
            "clean_reviews": lambda: cleaning.clean_reviews(market.reviews),
            "word_counts_by_score": lambda: words.word_counts_by_score(
                market.reviews, stop_words
            ),
            "profile_tables": lambda: profiling.table_profile(raw_tables),
            _STAGING_PREFIX
            + "buyers": lambda: locations.join_order_customers(
                market.orders, market.customers
            ),
            _STAGING_PREFIX
            + "daily_sales": lambda: forecasts.build_validated_sales_series(
                market.items
            ),
        }
    )
    daily_sales = run.tables[_STAGING_PREFIX + "daily_sales"]
    clean_market = market.replace(
        market_orders=run.tables["clean_orders"],
        products=run.tables["clean_products"],
        order_reviews=run.tables["clean_reviews"],
    )
    geo_market = market.replace(market_orders=run.tables[_STAGING_PREFIX + "buyers"])

    run.store(
        {
            "sales_fact": lambda: facts.sales_fact(clean_market),
            "order_location_prices": lambda: maps.build_location_fact(geo_market),
            _STAGING_PREFIX
            + "markers": lambda: maps.build_weighted_markers(geo_market),
            _STAGING_PREFIX
            + "forecast_model": lambda: forecast.fit_forecast(daily_sales).to_table(),
            "calendar_features": lambda: sales.select_order_calendar(
                clean_market.orders
            ),
        }
    )
    fact = run.tables["sales_fact"]
    model = forecast.ForecastModel.from_table(
        run.tables[_STAGING_PREFIX + "forecast_model"]
    )
    predictions = forecast.predict_forecast(model)

    run.store(
        _as_builders(
            {
                "sales_forecast": forecast.join_actuals(predictions, daily_sales),
                "forecast_components": forecast.forecast_components(model),
                "delivery_time": sales.select_fact_delivery_times(fact),
                "customer_order_counts": reports.customer_order_counts(fact),
                "customer_mean_score": reports.customer_mean_score(fact),
                **maps.build_summary_layers(
                    geo_market, boundaries, run.tables[_STAGING_PREFIX + "markers"]
                ),
                **build_summary_reports(clean_market, fact),
            }
        )
    )
    outputs = {
        name: df
        for name, df in run.tables.items()
        if not name.startswith(_STAGING_PREFIX)
    }
    return profiling.count_table_rows(outputs, "output_name").drop("weight_sum")


class _AnalysisRun:
    """Tracks the tables that a run has written, or reused from an earlier run on the same input."""

    def __init__(self, warehouse: Warehouse, fingerprint: str):
        self._warehouse = warehouse
        self._fingerprint = fingerprint
        self.tables: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the stored table's tag matches the current input fingerprint."""
        return self._warehouse.table(name).latest_tag() == self._fingerprint

    def store(self, builders: Builders) -> None:
        """Build and write missing or stale tables concurrently, reusing those that are up to date."""

        def read_or_build(name: str) -> DataFrame:
            table = self._warehouse.table(name)
            if self.has(name):
                return table.read()
            return table.replace(builders[name](), self._fingerprint)

        self.tables |= run_concurrently(self._warehouse.spark, read_or_build, builders)


def _as_builders(tables: Mapping[str, DataFrame]) -> Builders:
    return {name: (lambda df=df: df) for name, df in tables.items()}


def _fingerprint(
    spark: SparkSession, exports: CsvExports, lookups: Iterable[DataFrame]
) -> str:
    """Hash the input files' names, sizes and timestamps, the read options and the lookup tables."""
    listings = [list_files(spark, exports.path(name)) for name in EXPORT_SCHEMAS]
    hashes = union_all(
        df.select(
            F.xxhash64(F.lit(index), *df.columns).cast("decimal(20,0)").alias("hash")
        )
        for index, df in enumerate([*listings, *lookups])
    )
    checksum = hashes.agg(F.sum("hash")).first()[0]
    payload = f"{checksum} {exports.number_orders}"
    return hashlib.sha256(payload.encode()).hexdigest()[:16]

"""Forecasts of daily units sold, dated by each item's shipping deadline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators import forecast, series
from stallwise.operators.facts import join_category
from stallwise.operators.relational import union_all
from stallwise.session import checkpoint_dataframe
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily training series for the forecasts, one per ``target``."""
    daily_items = _materialize_daily_items(_load_items(spark, data_dir))
    return union_all(
        series.forecast_series(daily_items, target).select(
            F.lit(target).alias("target"), "*"
        )
        for target in series.TARGETS
    )


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to predict: every date with items, plus a 900-day horizon."""
    return series.future_dates(_materialize_daily_items(_load_items(spark, data_dir)))


def fit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sales forecast and return its trend and seasonality coefficients."""
    return forecast.fit_forecast(
        build_validated_sales_series(_load_items(spark, data_dir))
    ).coefficients()


def sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily units 900 days ahead with an 80% interval; write the model and forecast."""
    warehouse = Warehouse(spark, output_dir)
    sales = build_validated_sales_series(_load_items(spark, data_dir))
    model_table = warehouse.store(
        "sales_forecast_model", forecast.fit_forecast(sales).to_table()
    )
    predictions = forecast.predict_forecast(
        forecast.ForecastModel.from_table(model_table)
    )
    return warehouse.store("sales_forecast", forecast.join_actuals(predictions, sales))


def predict_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for the dates with items and the next 900 days, with a 95% interval."""
    sales = build_validated_sales_series(_load_items(spark, data_dir))
    dates = series.future_dates(sales.filter(F.col("y") > 0))
    return forecast.predict_forecast(forecast.fit_forecast(sales), dates, width=0.95)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the sales forecast into its trend, weekly and yearly components."""
    model = forecast.fit_forecast(
        build_validated_sales_series(_load_items(spark, data_dir))
    )
    return forecast.forecast_components(model)


def forecast_long_range_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with 80% intervals that widen to account for future trend changes."""
    sales = build_validated_sales_series(_load_items(spark, data_dir))
    predictions = forecast.predict_forecast(
        forecast.fit_forecast(sales), trend_changes=True
    )
    return forecast.join_actuals(predictions, sales)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast against a constant baseline, holding out the last 90 days."""
    return forecast.backtest(
        series.forecast_series(_materialize_daily_items(_load_items(spark, data_dir)))
    )


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and outages: days whose units fall outside the sales model's 99% interval."""
    return forecast.detect_anomalous_days(
        build_validated_sales_series(_load_items(spark, data_dir))
    )


def category_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units 900 days ahead with a separate model for each product category."""
    market = Marketplace.from_folder(spark, data_dir)
    keys = ["category"]
    sales = series.forecast_series(
        _materialize_daily_items(join_category(market.items, market), keys), keys=keys
    )
    predictions = forecast.predict_forecast(forecast.fit_forecast(sales, keys))
    return forecast.join_actuals(predictions, sales, keys).select(
        "category", "ds", "y", "yhat"
    )


def day_of_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model to one observation per item: the day of the month of its shipping deadline.

    The target is a calendar value, not demand. Use :func:`sales_forecast` for planning.
    """
    observed = series.forecast_series(
        _materialize_daily_items(_load_items(spark, data_dir)), "day_of_month"
    )
    forecast.require_two_dates(observed)
    history = observed.select(
        "ds", F.col("y").cast("bigint"), F.col("weight").alias("item_count")
    )
    dates = series.future_dates(observed).join(history, "ds", "left").drop("is_future")
    return forecast.predict_forecast(forecast.fit_forecast(observed), dates)


def build_validated_sales_series(items: DataFrame) -> DataFrame:
    """Eagerly build the daily units series, raising an error if it has fewer than two dates."""
    daily_items = _materialize_daily_items(items)
    forecast.require_two_dates(daily_items)
    return series.forecast_series(daily_items)


def _materialize_daily_items(items: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate items by day and checkpoint the result, so the items are scanned only once."""
    return checkpoint_dataframe(series.aggregate_daily_items(items, keys))


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace.from_folder(spark, data_dir).items

"""Tests for forecasts, checked against NumPy least squares, synthetic signals and holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallwise import Warehouse
from stallwise.errors import SeriesTooShortError
from stallwise.operators import forecast, series
from stallwise.operators.relational import create_small_table
from stallwise.plans import forecasts
from stallwise.plans.sql import render_query
from tests.comparing import assert_matches_sql, assert_rows, rows_of, run_sql
from tests.made_up import make_marketplace

START = date(2017, 1, 1)
Z_80 = 1.2816


def build_design_matrix(days: np.ndarray, history: np.ndarray) -> pd.DataFrame:
    """Build the design matrix at the given epoch days for a model trained on ``history``."""
    length = history.max() - history.min() + 1
    t = (days - history.min()) / (length - 1)
    terms = {"intercept": np.ones(len(days)), "slope": t}
    terms |= {f"hinge_{k}": np.maximum(0, t - 0.032 * k) for k in range(1, 26)}
    for season, period, harmonics, min_days in (
        ("weekly", 7, 3, 15),
        ("yearly", 365.25, 10, 731),
    ):
        for k in range(1, harmonics + 1):
            angle = 2 * np.pi * k * days / period
            terms[f"{season}_sin_{k}"] = np.sin(angle) * (length >= min_days)
            terms[f"{season}_cos_{k}"] = np.cos(angle) * (length >= min_days)
    return pd.DataFrame(terms)


def to_daily_frame(result) -> pd.DataFrame:
    table = result.toArrow() if hasattr(result, "toArrow") else result
    pdf = table.to_pandas().sort_values("ds", ignore_index=True)
    return pdf.assign(day=pdf["ds"].to_numpy("datetime64[D]").astype(int))


def compute_fit_and_optimal_rmse(
    history: pd.DataFrame, weights=None
) -> tuple[float, float]:
    """Return the RMSE of ``yhat`` and of the optimal least-squares fit on the same terms."""
    days = history["day"].to_numpy()
    y = history["y"].to_numpy(float)
    sqrt_weights = np.sqrt(
        np.ones(len(y)) if weights is None else weights.to_numpy(float)
    )
    terms = build_design_matrix(days, days).to_numpy()
    optimal_fit = (
        terms @ np.linalg.lstsq(terms * sqrt_weights[:, None], y * sqrt_weights)[0]
    )
    return tuple(
        np.sqrt(np.average(np.square(y - fitted), weights=sqrt_weights**2))
        for fitted in (history["yhat"], optimal_fit)
    )


def make_series_df(spark, **values_by_shop):
    rows = [
        (shop, START + timedelta(offset), float(y), 1)
        for shop, values in values_by_shop.items()
        for offset, y in enumerate(values)
    ]
    return create_small_table(
        spark, rows, "shop string, ds date, y double, weight bigint"
    )


@pytest.fixture(scope="module")
def stored_forecast(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forecast"))
    return to_daily_frame(forecasts.sales_forecast(spark, data_dir, folder)), Warehouse(
        spark, folder
    )


def test_forecast_rmse_is_near_least_squares_optimum(stored_forecast, data_dir):
    result, _ = stored_forecast
    history = result.dropna()
    expected = run_sql(
        render_query("FROM {forecast_series} WHERE target = 'item_count'"), data_dir
    )
    assert history["y"].tolist() == to_daily_frame(expected)["y"].tolist()
    assert np.diff(result["day"]).tolist() == [1] * (len(history) + 899)
    rmse, optimal_rmse = compute_fit_and_optimal_rmse(history)
    assert rmse <= 1.03 * optimal_rmse
    assert np.allclose(result["yhat_upper"] - result["yhat"], Z_80 * rmse, rtol=1e-3)
    assert np.allclose(result["yhat"] - result["yhat_lower"], Z_80 * rmse, rtol=1e-3)


def test_coefficients_and_stored_model_reproduce_forecast(
    spark, stored_forecast, data_dir
):
    result, warehouse = stored_forecast
    terms = build_design_matrix(
        result["day"].to_numpy(), result.dropna()["day"].to_numpy()
    )
    coefficients = pd.Series(dict(rows_of(forecasts.fit_forecast(spark, data_dir))))
    assert np.allclose(terms @ coefficients, result["yhat"])
    model = forecast.ForecastModel.from_table(warehouse.read("sales_forecast_model"))
    assert np.allclose(
        to_daily_frame(forecast.predict_forecast(model))["yhat"], result["yhat"]
    )


def test_components_sum_to_forecast(spark, stored_forecast, data_dir):
    result, _ = stored_forecast
    components = to_daily_frame(forecasts.forecast_components(spark, data_dir))
    assert np.allclose(
        components["trend"] + components["weekly"] + components["yearly"],
        result["yhat"],
    )
    assert np.allclose(components["yhat"], result["yhat"])
    assert np.allclose(components["weekly"].rolling(7).sum().dropna(), 0, atol=1e-6)
    changepoint_end = int(0.8 * len(result.dropna())) + 1
    assert np.allclose(np.diff(components["trend"][changepoint_end:], 2), 0, atol=1e-9)


def test_predictions_for_requested_dates_match_forecast(
    spark, stored_forecast, data_dir
):
    predicted = forecasts.predict_forecast(spark, data_dir)
    assert_matches_sql(
        predicted.select("ds", "is_future"),
        render_query("FROM {future_dates}"),
        data_dir,
    )
    joined = to_daily_frame(predicted).merge(
        stored_forecast[0], on="day", suffixes=("", "_80")
    )
    assert np.allclose(joined["yhat"], joined["yhat_80"])
    width_ratio = (joined["yhat_upper"] - joined["yhat"]) / (
        joined["yhat_upper_80"] - joined["yhat"]
    )
    assert np.allclose(width_ratio, 1.96 / Z_80, rtol=1e-3)


def test_unusual_sales_days_are_residual_outliers(spark, stored_forecast, data_dir):
    history = stored_forecast[0].dropna()
    is_outlier = (
        history["y"] - history["yhat"]
    ).abs() > 2.5758 * compute_fit_and_optimal_rmse(history)[0]
    outliers = to_daily_frame(forecasts.unusual_sales_days(spark, data_dir))
    assert is_outlier.any()
    assert outliers["ds"].tolist() == history["ds"][is_outlier].tolist()


def test_long_range_intervals_match_in_sample_then_widen(
    spark, stored_forecast, data_dir
):
    result, _ = stored_forecast
    long_range = to_daily_frame(
        forecasts.forecast_long_range_intervals(spark, data_dir)
    )
    in_sample = result["y"].notna()
    assert np.allclose(long_range["yhat"], result["yhat"])
    assert np.allclose(
        long_range["yhat_upper"][in_sample], result["yhat_upper"][in_sample]
    )
    assert (
        np.diff((long_range["yhat_upper"] - long_range["yhat_lower"])[~in_sample]) > 0
    ).all()


def test_long_range_intervals_cover_future_trend_changes(spark):
    rng = np.random.default_rng(5)
    slope_changes = rng.laplace(0, 0.05, (60, 1000)) * (rng.random((60, 1000)) < 1 / 20)
    values = slope_changes.cumsum(axis=1).cumsum(axis=1) + rng.normal(
        0, 2, slope_changes.shape
    )
    history = make_series_df(
        spark, **{str(shop): row[:600] for shop, row in enumerate(values)}
    )
    model = forecast.fit_forecast(history, ["shop"])

    def compute_coverage(trend_changes: bool) -> float:
        bounds = forecast.predict_forecast(
            model, horizon=400, trend_changes=trend_changes
        )
        future_rows = rows_of(bounds.where(F.col("ds") >= START + timedelta(600)))
        return np.mean(
            [
                lower <= values[int(shop), (ds - START).days] <= upper
                for shop, ds, _, lower, upper in future_rows
            ]
        )

    assert compute_coverage(False) < 0.3
    assert 0.7 < compute_coverage(True) < 0.9


def test_day_of_month_forecast_weights_items_equally(spark, data_dir):
    result = to_daily_frame(forecasts.day_of_month_forecast(spark, data_dir))
    history = result.dropna()
    daily_items = to_daily_frame(run_sql(render_query("FROM item_days"), data_dir))
    assert history["item_count"].tolist() == daily_items["item_count"].tolist()
    assert history["y"].tolist() == [day.day for day in daily_items["ds"]]
    assert len(result) == len(history) + 900
    rmse, optimal_rmse = compute_fit_and_optimal_rmse(history, history["item_count"])
    assert rmse <= 1.1 * optimal_rmse
    assert np.allclose(result["yhat_upper"] - result["yhat"], Z_80 * rmse, rtol=1e-3)


def test_category_forecasts_each_have_near_optimal_rmse(spark, data_dir):
    result = to_daily_frame(forecasts.category_forecasts(spark, data_dir))
    daily_sales_sql = """
        SELECT product_category_name_english AS category, shipping_limit_date::DATE AS ds, count(*)
        FROM typed_items
        JOIN filled_products USING (product_id)
        JOIN product_translation USING (product_category_name)
        WHERE category IS NOT NULL AND ds IS NOT NULL
        GROUP BY ALL
    """
    expected = rows_of(run_sql(render_query(daily_sales_sql), data_dir))
    observed = result[result["y"] > 0][["category", "ds", "y"]]
    assert set(observed.itertuples(index=False, name=None)) == set(expected)
    length = (
        max(row[1] for row in expected) - min(row[1] for row in expected)
    ).days + 1
    assert np.isfinite(result["yhat"]).all()
    for _, category_pdf in result.groupby("category"):
        assert (len(category_pdf.dropna()), len(category_pdf)) == (length, length + 900)
        rmse, optimal_rmse = compute_fit_and_optimal_rmse(category_pdf.dropna())
        assert rmse <= 1.03 * optimal_rmse


def test_backtest_outperforms_constant_baseline(spark, supplied_dir):
    result = to_daily_frame(forecasts.forecast_backtest(spark, supplied_dir))
    assert len(result) == 90
    mae = result[["yhat", "baseline"]].sub(result["y"], axis=0).abs().mean()
    assert mae["yhat"] < mae["baseline"]


def test_backtest_does_not_leak_holdout_data(spark):
    train_values = [3, 8, 4, 9, 6] * 20
    normal_result, outlier_result = (
        to_daily_frame(
            forecast.backtest(make_series_df(spark, shop=train_values + [y] * 90))
        )
        for y in (5, 5000)
    )
    assert np.allclose(normal_result["yhat"], outlier_result["yhat"])
    assert set(outlier_result["baseline"]) == {6.0}
    assert_rows(forecast.backtest(make_series_df(spark, shop=[1] * 91)), [])
    assert forecast.backtest(make_series_df(spark, shop=[1] * 92)).count() == 90


def test_synthetic_signal_is_recovered_across_small_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    offsets = np.arange(1096 + 200)
    trend = 100 + 0.1 * offsets - 0.15 * np.maximum(0, offsets - 0.416 * 1095)
    weekly = 9 * np.sin(2 * np.pi * offsets / 7)
    yearly = 20 * np.cos(2 * np.pi * offsets / 365.25)
    noisy = (trend + weekly + yearly)[:1096] + np.random.default_rng(0).normal(
        0, 0.5, 1096
    )
    model = forecast.fit_forecast(make_series_df(spark, shop=noisy))
    components = to_daily_frame(forecast.forecast_components(model, horizon=200))
    for name, expected in (("trend", trend), ("weekly", weekly), ("yearly", yearly)):
        assert np.abs(components[name] - expected).max() < 1


def test_seasonality_requires_two_cycles_and_short_series_fit_linear_trend(spark):
    rng = np.random.default_rng(1)
    values_by_shop = {
        f"days_{length}": rng.poisson(20, length) for length in (1, 14, 15, 730, 731)
    }
    model = forecast.fit_forecast(
        make_series_df(spark, **values_by_shop, pair=[1, 3], flat=[0] * 400), ["shop"]
    )
    active_terms = model.coefficients().where(
        "abs(coefficient) > 1e-9 AND term RLIKE 'sin_1$'"
    )
    weekly = [(f"days_{length}", "weekly_sin_1") for length in (15, 730, 731)]
    assert_rows(
        active_terms.drop("coefficient"), [*weekly, ("days_731", "yearly_sin_1")]
    )
    predicted = to_daily_frame(forecast.predict_forecast(model, horizon=2))
    assert np.isfinite(predicted["yhat_upper"]).all()
    assert "days_1" not in set(predicted["shop"])
    assert np.allclose(predicted[predicted["shop"] == "pair"]["yhat"], [1, 3, 5, 7])


def test_long_range_error_is_stable_with_one_extra_day_of_history(spark):
    flat_series = np.random.default_rng(3).poisson(20, (200, 365))

    def compute_long_range_rmse(days: int) -> float:
        history = make_series_df(
            spark, **{f"s{n}": values[:days] for n, values in enumerate(flat_series)}
        )
        result = to_daily_frame(
            forecast.forecast_components(forecast.fit_forecast(history, ["shop"]))
        )
        for shop, shop_pdf in result.groupby("shop"):
            rmse, optimal_rmse = compute_fit_and_optimal_rmse(
                shop_pdf[:days].assign(y=flat_series[int(shop[1:]), :days])
            )
            assert rmse <= 1.03 * optimal_rmse
        return np.sqrt(np.mean(np.square(result["trend"][-200:] - 20)))

    assert compute_long_range_rmse(365) == pytest.approx(
        compute_long_range_rmse(364), rel=0.15
    )


def test_fit_without_changepoints_or_seasonality_matches_linear_regression(spark):
    values = np.random.default_rng(2).normal(50, 9, 80)
    model = forecast.fit_forecast(
        make_series_df(spark, shop=values), terms=forecast.ForecastTerms(0, 0, 0)
    )
    slope, intercept = np.polyfit(np.linspace(0, 1, 80), values, 1)
    restored_model = forecast.ForecastModel.from_table(model.to_table())
    assert_rows(
        restored_model.coefficients(), [("intercept", intercept), ("slope", slope)]
    )


def test_single_day_builds_series_but_is_too_short_to_forecast(spark):
    items = make_marketplace(
        spark, order_items=[{"shipping_limit_date": "2018-03-15 10:00:00"}] * 3
    ).items
    daily_items = series.aggregate_daily_items(items)
    day = date(2018, 3, 15)
    assert_rows(series.forecast_series(daily_items), [(day, 3.0, 1)])
    assert_rows(series.forecast_series(daily_items, "day_of_month"), [(day, 15.0, 3)])
    assert_rows(
        series.future_dates(daily_items, 1), [(day, False), (date(2018, 3, 16), True)]
    )
    assert_rows(series.future_dates(daily_items, 0), [(day, False)])
    with pytest.raises(SeriesTooShortError):
        forecasts.build_validated_sales_series(items)

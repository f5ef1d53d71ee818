"""Additive forecasts of daily series: a piecewise-linear trend plus weekly and yearly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), fitted as a linear regression.
Any number of series, identified by ``keys``, are fitted and predicted in the same Spark jobs.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.errors import SeriesTooShortError
from stallwise.operators.least_squares import fit_least_squares
from stallwise.operators.series import HORIZON_DAYS, explode_date_range
from stallwise.session import checkpoint_dataframe

INTERVAL_WIDTH = 0.8

# Changepoints are placed in this leading fraction of history. The rest determines the final slope.
_CHANGEPOINT_RANGE = 0.8
# A seasonal component needs two full periods to be distinguishable from the trend.
_SEASON_DAYS = {"weekly": 7.0, "yearly": 365.25}
_MIN_HISTORY_DAYS = {"weekly": 15, "yearly": 731}

# Scaled time for the trend: 0 on the first day of history and 1 on the last.
_SCALED_TIME_SQL = "(datediff(ds, first_day) / datediff(last_day, first_day))"


@dataclass(frozen=True)
class ForecastTerms:
    """The number of trend changepoints and the Fourier order of each seasonality."""

    changepoints: int = 25
    weekly: int = 3
    yearly: int = 10

    def by_component(self) -> dict[str, dict[str, str]]:
        """Return each term's SQL expression, keyed by component and then by term name."""
        trend = {"intercept": "1D", "slope": _SCALED_TIME_SQL}
        for k in range(1, self.changepoints + 1):
            changepoint = _CHANGEPOINT_RANGE * k / self.changepoints
            trend[f"hinge_{k}"] = f"greatest(0D, {_SCALED_TIME_SQL} - {changepoint}D)"
        return {
            "trend": trend,
            "weekly": _fourier_terms("weekly", self.weekly),
            "yearly": _fourier_terms("yearly", self.yearly),
        }

    def expressions(self) -> dict[str, str]:
        """Return the SQL expressions of all terms, in coefficient order."""
        return {
            name: sql
            for terms in self.by_component().values()
            for name, sql in terms.items()
        }


def _fourier_terms(seasonality: str, fourier_order: int) -> dict[str, str]:
    has_enough_history = (
        f"datediff(last_day, first_day) + 1 >= {_MIN_HISTORY_DAYS[seasonality]}"
    )
    angular_frequency = 2 * math.pi / _SEASON_DAYS[seasonality]
    return {
        f"{seasonality}_{func}_{k}": f"if({has_enough_history}, {func}({k * angular_frequency}D * unix_date(ds)), 0D)"
        for k in range(1, fourier_order + 1)
        for func in ("sin", "cos")
    }


@dataclass(frozen=True)
class ForecastModel:
    """A fitted model. ``fits`` has one row per series with its date range, coefficients and error."""

    fits: DataFrame
    keys: tuple[str, ...]
    terms: ForecastTerms

    def coefficients(self) -> DataFrame:
        """Return one row per series and ``term`` with its ``coefficient``, in units of ``y``."""
        coefficients_by_term = F.map_from_arrays(
            F.lit(list(self.terms.expressions())), "coefficients"
        )
        return self.fits.select(
            *self.keys, F.explode(coefficients_by_term).alias("term", "coefficient")
        )

    def to_table(self) -> DataFrame:
        """Serialise the model to a table that can be stored for later prediction."""
        return self.fits.withColumns(
            {name: F.lit(n) for name, n in asdict(self.terms).items()}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "ForecastModel":
        """Restore a model from the output of :meth:`to_table`."""
        term_fields = [field.name for field in fields(ForecastTerms)]
        keys = table.columns[: table.columns.index("first_day")]
        terms = ForecastTerms(*(table.select(*term_fields).first() or ()))
        return cls(table.drop(*term_fields), tuple(keys), terms)


def require_two_dates(series: DataFrame) -> None:
    """Raise ``SeriesTooShortError`` unless the series has the two dates needed to fit a trend."""
    if not series.agg(F.min("ds") < F.max("ds")).first()[0]:
        raise SeriesTooShortError("A forecast needs a series with at least two dates")


def fit_forecast(
    series: DataFrame, keys: Sequence[str] = (), terms: ForecastTerms = ForecastTerms()
) -> ForecastModel:
    """Fit each series of ``ds``, ``y`` and ``weight``, skipping those with only one date.

    The trend's slope changes only at changepoints supported by the data.
    """
    # Each series has one row per day, so the window size depends on date range, not sales volume.
    series_window = Window.partitionBy(*keys)
    expressions = terms.expressions()
    features_df = (
        series.withColumns(
            {
                "first_day": F.min("ds").over(series_window),
                "last_day": F.max("ds").over(series_window),
            }
        )
        .filter(F.col("last_day") > F.col("first_day"))
        .withColumn("terms", F.expr(f"array({', '.join(expressions.values())})"))
    )
    changepoint_mask = [name.startswith("hinge_") for name in expressions]
    fits = fit_least_squares(
        features_df, [*keys, "first_day", "last_day"], changepoint_mask
    )
    return ForecastModel(fits, tuple(keys), terms)


def forecast_components(
    model: ForecastModel, dates: DataFrame | None = None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the ``trend``, ``weekly`` and ``yearly`` components and their sum, ``yhat``.

    The columns are added to ``dates``, which must have ``ds`` and the model's keys. If ``dates`` is
    omitted, predictions cover every day of history plus the next ``horizon`` days.
    """
    return _compute_predictions(model, dates, horizon).select(
        *_date_columns(model, dates), "trend", "weekly", "yearly", "yhat"
    )


def predict_forecast(
    model: ForecastModel,
    dates: DataFrame | None = None,
    horizon: int = HORIZON_DAYS,
    width: float = INTERVAL_WIDTH,
    trend_changes: bool = False,
) -> DataFrame:
    """Return ``yhat`` and its prediction interval, for dates as in :func:`forecast_components`.

    The interval reflects historical observation noise, which is too narrow at long horizons. With
    ``trend_changes``, it also includes trend uncertainty estimated from past slope changes.
    """
    variance = F.pow("rmse", 2) + (_trend_variance(model.terms) if trend_changes else 0)
    margin = NormalDist().inv_cdf((1 + width) / 2) * F.sqrt(variance)
    return _compute_predictions(model, dates, horizon).select(
        *_date_columns(model, dates),
        "yhat",
        (F.col("yhat") - margin).alias("yhat_lower"),
        (F.col("yhat") + margin).alias("yhat_upper"),
    )


def join_actuals(
    predictions: DataFrame, series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join the observed ``y`` to the predictions as a bigint. It is null for future dates."""
    actuals = series.select(*keys, "ds", F.col("y").cast("bigint"))
    return actuals.join(predictions, [*keys, "ds"], "right")


def detect_anomalous_days(series: DataFrame, width: float = 0.99) -> DataFrame:
    """Return the days on which a single series falls outside its in-sample prediction interval."""
    predictions = predict_forecast(fit_forecast(series), horizon=0, width=width)
    return join_actuals(predictions, series).filter(
        "y NOT BETWEEN yhat_lower AND yhat_upper"
    )


def backtest(series: DataFrame, holdout_days: int = 90) -> DataFrame:
    """Hold out and predict the last days of one series, with the training mean as ``baseline``."""
    cutoff = series.agg(F.date_sub(F.max("ds"), holdout_days)).scalar()
    train_df = series.filter(F.col("ds") <= cutoff)
    baseline = train_df.agg(F.avg("y")).scalar().alias("baseline")
    holdout_df = series.filter(F.col("ds") > cutoff).select(
        "ds", F.col("y").cast("bigint"), baseline
    )
    return forecast_components(fit_forecast(train_df), holdout_df).select(
        *holdout_df.columns, "yhat"
    )


def _trend_variance(terms: ForecastTerms) -> Column:
    """Return the trend variance, assuming slope changes keep their historical rate and magnitude.

    Slope changes with mean square m and rate r give a variance of r m h^3 / 3 at horizon h, so no
    simulation is needed. The fit also misses slope changes in the final fraction s of history,
    where it is linear, which adds r m (13 s h^2 / 35 + 11 s^2 h / 105). Because the changepoint
    coefficients are shrunk, m includes their variance.
    """
    hinge_indices = [
        i for i, name in enumerate(terms.expressions()) if name.startswith("hinge_")
    ]
    sum_squares_sql = (
        " + ".join(f"pow(coefficients[{i}], 2) + variances[{i}]" for i in hinge_indices)
        or "0D"
    )
    h = F.expr(f"greatest(0D, {_SCALED_TIME_SQL} - 1)")
    s = 1 - _CHANGEPOINT_RANGE
    horizon_factor = h**3 / 3 + 13 * s * h**2 / 35 + 11 * s**2 * h / 105
    return F.expr(sum_squares_sql) / _CHANGEPOINT_RANGE * horizon_factor


def _compute_predictions(
    model: ForecastModel, dates: DataFrame | None, horizon: int
) -> DataFrame:
    if dates is None:
        df = model.fits.select(
            "*", explode_date_range(F.col("first_day"), F.date_add("last_day", horizon))
        )
    elif model.keys:
        df = dates.join(model.fits, list(model.keys))
    else:
        single_fit = (
            checkpoint_dataframe(model.fits).select(F.array(F.struct("*"))).scalar()
        )
        df = dates.withColumn("_fit", single_fit).select(
            *dates.columns, F.inline("_fit")
        )

    term_indices = {name: i for i, name in enumerate(model.terms.expressions())}
    components = {}
    for component, terms in model.terms.by_component().items():
        weighted_terms = [
            f"coefficients[{term_indices[name]}] * {sql}" for name, sql in terms.items()
        ]
        components[component] = F.expr(" + ".join(weighted_terms) or "0D")
    return df.withColumns(components).withColumn(
        "yhat", F.expr("trend + weekly + yearly")
    )


def _date_columns(model: ForecastModel, dates: DataFrame | None) -> list[str]:
    return [*model.keys, "ds"] if dates is None else dates.columns

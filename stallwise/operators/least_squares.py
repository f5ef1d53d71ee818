"""Grouped weighted least squares with sparse regularisation of selected terms.

Each group is a daily time series, so its row count is bounded by the date range regardless of
source data volume. Each group is therefore solved in a single task, and groups run in parallel.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate ridge penalties, per unit of weight.
_PENALTIES = np.logspace(-2, -16, 57)
_REWEIGHT_ITERATIONS = 10
_EPSILON = 1e-30

_SOLUTION_SCHEMA = "coefficients array<double>, variances array<double>, rmse double"


def fit_least_squares(
    df: DataFrame, groups: Sequence[str], sparse_mask: Sequence[bool]
) -> DataFrame:
    """Regress ``y`` on the ``terms`` array in each group, weighting rows by ``weight``.

    Returns the ``coefficients``, their posterior ``variances`` and the ``rmse`` of the fit. A term
    that is zero in all rows gets a coefficient of 0. Terms flagged in ``sparse_mask`` are shrunk
    towards zero by automatic relevance determination (Tipping, "Sparse Bayesian Learning", 2001),
    so there is no penalty to tune.
    """
    groups, sparse_mask = list(groups), np.array(sparse_mask)
    group_fields = df.select(*groups).schema.fields

    def solve_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *_solve(_factorise(pdf), len(pdf), sparse_mask))])

    return (
        df.select(*groups, "terms", "y", "weight")
        .groupBy(*groups)
        .applyInPandas(
            solve_group,
            StructType(group_fields + StructType.fromDDL(_SOLUTION_SCHEMA).fields),
        )
    )


def _factorise(pdf: pd.DataFrame) -> np.ndarray:
    """Reduce the weighted data to its triangular QR factor, which preserves residual norms."""
    weights = pdf["weight"].to_numpy(float)
    matrix = np.column_stack(
        [np.stack(pdf["terms"].to_list()), pdf["y"].to_numpy(float)]
    )
    return np.linalg.qr(matrix * np.sqrt(weights / weights.sum())[:, None], mode="r")


def _error_tolerance(row_count: int) -> float:
    """Return the maximum allowed ratio of a penalised fit's RMSE to the minimum RMSE.

    With few rows the minimum mostly reflects overfitting, so the tolerance is wide. It narrows
    smoothly and stays just under 3% given a year or more of daily data.
    """
    return 1.028 + 0.0015 * (365 / row_count) ** 8


def _solve(
    r_factor: np.ndarray, row_count: int, sparse_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Project out the free (unpenalised) terms, fit the sparse terms, then fit the free terms."""
    terms, target = r_factor[:, :-1], r_factor[:, -1]
    free_mask = ~sparse_mask & terms.any(axis=0)
    free_pinv = np.linalg.pinv(terms[:, free_mask], rcond=1e-10)
    residuals = r_factor - terms[:, free_mask] @ (free_pinv @ r_factor)

    coefficients, variances = np.zeros((2, len(sparse_mask)))
    if sparse_mask.any():
        coefficients[sparse_mask], variances[sparse_mask] = _fit_sparse(
            residuals[:, :-1][:, sparse_mask],
            residuals[:, -1],
            row_count,
            free_mask.sum(),
        )
    coefficients[free_mask] = free_pinv @ (target - terms @ coefficients)
    return coefficients, variances, float(np.linalg.norm(terms @ coefficients - target))


def _fit_sparse(
    terms: np.ndarray, target: np.ndarray, row_count: int, free_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an iteratively reweighted ridge regression, penalising more relevant terms less.

    In each iteration, a single SVD gives the fits for all candidate penalties. Of those within
    the error tolerance, the fit with the highest marginal likelihood is selected.
    """
    scale = np.ones(terms.shape[1])
    penalties, min_error = _PENALTIES[:, None], np.inf
    for _ in range(_REWEIGHT_ITERATIONS):
        u, singular_values, vt = np.linalg.svd(terms * scale, full_matrices=False)
        fits = (singular_values / (singular_values**2 + penalties) * (target @ u)) @ vt
        errors = np.square((fits * scale) @ terms.T - target).sum(axis=1)

        loss = errors + _PENALTIES * np.square(fits).sum(axis=1) + _EPSILON
        complexity = np.log1p(singular_values**2 / penalties).sum(axis=1)
        deviance = max(row_count - free_count, 0) * np.log(loss) + complexity
        min_error = min(min_error, errors.min())
        error_threshold = _error_tolerance(row_count) ** 2 * min_error
        deviance[errors > max(error_threshold, errors.min())] = np.inf
        best_index = deviance.argmin()

        coefficients = fits[best_index] * scale
        variance_factors = (
            1 / (singular_values**2 + _PENALTIES[best_index])
        ) @ np.square(vt * scale)
        variances = errors[best_index] / row_count * variance_factors
        relevance = coefficients**2 + variances + _EPSILON
        scale = np.sqrt(relevance / relevance.mean())
    return coefficients, variances

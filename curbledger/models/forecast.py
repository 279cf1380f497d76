"""Forecast daily request volume per channel."""

from datetime import date

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, isnotnull, lit

from curbledger.shipping import register_pickle_by_value

_DAYS_PER_YEAR = 365.25
_HALF_LIVES_DAYS = (21, 91, 365)
_BACKTESTS = 6
_ENSEMBLE_WEIGHT_EXPONENT = 8
_YEARLY_HARMONICS = 2
_TREND_YEARS = 5
_MAX_GAP_WEIGHT_DAYS = 91
_OUTLIER_DEVIATIONS = 3.0
_LEVEL_PENALTY = 1e-3
_SEASON_PENALTY = 10
_TOLERANCE = 1e-9

# Design matrix column slices: seasonality only, and trend plus seasonality.
_SEASON = slice(-2 * _YEARLY_HARMONICS, None)
_SMOOTH = slice(-2 * _YEARLY_HARMONICS - 1, None)


def forecast_volume(
    requests: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily request counts per channel, starting at ``start_date``.

    Spark aggregates the daily counts. Each channel's history before ``start_date`` is then fitted
    separately with a Poisson regression on weekday, trend and seasonality.
    """

    def forecast_channel(daily_counts: pa.Table) -> pa.Table:
        day_offsets = daily_counts["day"].to_numpy()
        history_days = max(0, -day_offsets.min())
        series = np.zeros(history_days + horizon_days, np.int64)
        series[day_offsets + history_days] = daily_counts["count"].to_numpy()
        history, actual = np.split(series, [history_days])
        columns = {
            "method_received": pa.repeat(
                daily_counts["method_received"][0], horizon_days
            ),
            "day": np.arange(horizon_days, dtype=np.int32),
            "actual_requests": actual,
            "forecast_requests": pa.array(
                _forecast_ensemble(history, horizon_days), pa.float64()
            ),
        }
        return pa.table(columns)

    register_pickle_by_value()
    day_offset = datediff(col("created_date").cast("date"), lit(start_date))
    return (
        requests.filter(day_offset < horizon_days)
        .groupBy("method_received", day_offset.alias("day"))
        .count()
        .groupBy("method_received")
        .applyInArrow(
            forecast_channel,
            "method_received string, day int, actual_requests bigint, forecast_requests double",
        )
        .filter(isnotnull("forecast_requests"))
        .select(
            "method_received",
            date_add(lit(start_date), "day").alias("forecast_day"),
            "actual_requests",
            "forecast_requests",
        )
    )


def _forecast_ensemble(history: np.ndarray, horizon_days: int) -> list[float | None]:
    """Forecast the days after ``history`` with an ensemble of models with different half-lives.

    Each model is weighted by its backtest accuracy over the last few horizons of the history.
    """
    if not len(history):
        return [None] * horizon_days
    errors = np.ones(len(_HALF_LIVES_DAYS))
    for fold, cutoff in enumerate(
        range(len(history) - horizon_days, 0, -horizon_days)[:_BACKTESTS]
    ):
        residuals = (
            _forecast_per_half_life(history[:cutoff], horizon_days)
            - history[cutoff : cutoff + horizon_days]
        )
        errors += np.abs(residuals).sum(axis=1) * cutoff / len(history) / (1 + fold)
    model_weights = (errors.min() / errors) ** _ENSEMBLE_WEIGHT_EXPONENT
    return np.average(
        _forecast_per_half_life(history, horizon_days), axis=0, weights=model_weights
    ).tolist()


def _forecast_per_half_life(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Return one row of forecasts per half-life.

    Spikes are dampened against a rolling upper quartile first, then against the initial fit.
    """
    day_offsets = np.arange(-len(history), horizon_days)
    x_train, x_future = np.split(_build_design_matrix(day_offsets), [len(history)])
    windows = sliding_window_view(np.pad(history, 14, "reflect"), 29)
    forecasts = []
    day_weights = _compute_day_weights(history)
    rolling_p75 = np.quantile(windows, 0.75, axis=1)
    for half_life in _HALF_LIVES_DAYS:
        weights = day_weights * 0.5 ** (-day_offsets[: len(history)] / half_life)
        coefs = _fit_poisson(
            x_train, _dampen_outliers(history, rolling_p75, weights), weights
        )
        coefs = _fit_poisson(
            x_train,
            _dampen_outliers(history, np.exp(x_train @ coefs), weights),
            weights,
        )
        # Extrapolate growth linearly; compounding a sudden rise would blow up the forecast.
        growth = ((x_future - x_train[-1])[:, _SMOOTH] @ coefs[_SMOOTH]).clip(min=0)
        forecasts.append(np.exp(x_future @ coefs - growth) * (1 + growth))
    return np.array(forecasts)


def _compute_day_weights(history: np.ndarray) -> np.ndarray:
    """Return daily sample weights, keeping each gap's total below ``_MAX_GAP_WEIGHT_DAYS``.

    One misdated request can add decades of zero-count days, which would otherwise look like growth.
    """
    gap_ids = np.cumsum(history > 0)
    gap_days = np.bincount(gap_ids, history == 0)[gap_ids]
    return np.where(history > 0, 1, 1 / (1 + gap_days / _MAX_GAP_WEIGHT_DAYS))


def _build_design_matrix(day_offsets: np.ndarray) -> np.ndarray:
    """Build intercept, weekday, trend and seasonal terms. The trend flattens in the distant past."""
    years = day_offsets / _DAYS_PER_YEAR
    angles = [
        2 * np.pi * (harmonic + 1) * years for harmonic in range(_YEARLY_HARMONICS)
    ]
    trend = _TREND_YEARS * np.tanh(years / _TREND_YEARS)
    weekday_dummies = (day_offsets % 7 == weekday for weekday in range(7))
    fourier_terms = (*map(np.sin, angles), *map(np.cos, angles))
    return np.column_stack(
        [np.ones(len(day_offsets)), *weekday_dummies, trend, *fourier_terms]
    )


def _fit_poisson(
    design: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized Poisson regression and return its coefficients.

    The loss is strictly convex, so damped Newton steps converge. The seasonality penalty scales
    with volume, because higher daily counts do not make a short history any better at separating
    seasonality from trend.
    """
    mean_count = np.average(counts, weights=weights)
    penalty = np.ones(design.shape[1])
    penalty[0], penalty[_SEASON] = _LEVEL_PENALTY, _SEASON_PENALTY * (1 + mean_count)

    def compute_loss(coefs: np.ndarray) -> float:
        log_rates = design @ coefs
        with np.errstate(over="ignore", invalid="ignore"):
            return (
                weights @ (np.exp(log_rates) - counts * log_rates)
                + penalty @ coefs**2 / 2
            )

    coefs = np.zeros(design.shape[1])
    coefs[0] = np.log(mean_count + _LEVEL_PENALTY)
    while True:
        expected = np.exp(design @ coefs)
        previous_loss = compute_loss(coefs)
        hessian = design.T @ (design * (weights * expected)[:, None]) + np.diag(penalty)
        neg_gradient = design.T @ (weights * (counts - expected)) - penalty * coefs
        step = np.linalg.solve(hessian, neg_gradient)
        while not (new_loss := compute_loss(coefs + step)) <= previous_loss:
            step /= 2
        coefs += step
        if previous_loss - new_loss <= _TOLERANCE * (1 + abs(previous_loss)):
            return coefs


def _dampen_outliers(
    counts: np.ndarray, expected: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Shrink high outliers toward ``expected``; the larger the outlier, the less influence it has."""
    scale = np.sqrt(expected + 1)
    errors = np.abs(counts - expected) / scale
    order = np.argsort(errors)
    median_error = errors[
        order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    ]
    # 1.4826 converts a median absolute error to a standard deviation.
    threshold = _OUTLIER_DEVIATIONS * max(1.0, 1.4826 * median_error) * scale
    return np.minimum(
        counts, expected + threshold**2 / np.maximum(counts - expected, threshold)
    )

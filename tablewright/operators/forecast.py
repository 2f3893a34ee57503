"""Additive forecasting per series: piecewise linear trend + weekly and yearly seasonality + holiday effects."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tablewright.functions.dates import fourier_terms
from tablewright.functions.vectors import to_matrix
from tablewright.operators.timeseries import DAYS_PER_WEEK

DAYS_PER_YEAR = 365
YEARLY_ORDER = 2
COMPONENTS = ("trend", "weekly", "yearly", "holiday")

# Maximum number of trend changepoints, placed at least a month apart in the first 80% of the history.
MAX_CHANGEPOINTS = 25
# Prior standard deviations on the log scale. They prevent overfitting trend or seasonality to a short history.
SLOPE_PRIOR = 0.5
CHANGEPOINT_PRIOR = 0.03
SEASON_PRIOR = 0.3
HOLIDAY_PRIOR = 1.0


def _holiday_indicators(terms: pa.ListArray) -> np.ndarray:
    names, column_indices = np.unique(
        terms.flatten().to_numpy(zero_copy_only=False), return_inverse=True
    )
    indicators = np.zeros((len(terms), len(names)))
    indicators[pc.list_parent_indices(terms).to_numpy(), column_indices] = 1
    return indicators


def _build_design_matrices(
    series: pa.Table, observed: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build the design matrix and the coefficients' prior standard deviations for each of `COMPONENTS`.

    Changepoints extend into the forecast horizon with at least the same spacing. They have no observations, so
    their coefficients stay at zero and they only widen the prediction interval as the horizon grows.
    """
    epoch_days = series["ds"].cast(pa.int32()).to_numpy()
    years = (epoch_days - epoch_days[0]) / DAYS_PER_YEAR
    history_years = years[observed][-1]
    spacing = max(0.8 * history_years / MAX_CHANGEPOINTS, 30 / DAYS_PER_YEAR)
    future_changepoints = np.arange(
        history_years,
        years[-1],
        max(spacing, (years[-1] - history_years) / MAX_CHANGEPOINTS),
    )
    changepoints = np.append(
        np.arange(spacing, 0.8 * history_years, spacing), future_changepoints
    )
    trend = np.column_stack(
        [np.ones(len(epoch_days)), years, np.maximum(years[:, None] - changepoints, 0)]
    )
    weekly = np.eye(DAYS_PER_WEEK)[epoch_days % DAYS_PER_WEEK] - 1 / DAYS_PER_WEEK
    yearly = to_matrix(series["waves"])
    holiday = _holiday_indicators(series["event_terms"].combine_chunks())
    priors = [
        np.concatenate(
            [[np.inf, SLOPE_PRIOR], np.full(len(changepoints), CHANGEPOINT_PRIOR)]
        ),
        np.full(DAYS_PER_WEEK, SEASON_PRIOR),
        np.full(yearly.shape[1], SEASON_PRIOR),
        np.full(holiday.shape[1], HOLIDAY_PRIOR),
    ]
    return [trend, weekly, yearly, holiday], priors


def _forecast_series(series: pa.Table, interval_width: float) -> pa.Table:
    """Forecast one series with Bayesian linear regression, re-estimating the noise variance that weights the priors."""
    series = series.sort_by("ds")
    values = series["history"].to_numpy()
    observed = ~np.isnan(values)
    matrices, priors = _build_design_matrices(series, observed)
    design = np.hstack(matrices)
    precision = np.diag(np.concatenate(priors) ** -2.0)
    train_design = design[observed]
    target = values[observed]
    gram = train_design.T @ train_design
    noise_variance = max(target.var(), 1e-8)
    for _ in range(3):
        covariance = np.linalg.inv(gram / noise_variance + precision)
        coefficients = (
            covariance @ (train_design.T @ (target - target.mean())) / noise_variance
        )
        coefficients[0] += target.mean()
        noise_variance = max(np.mean((target - train_design @ coefficients) ** 2), 1e-8)
    component_weights = np.split(
        coefficients, np.cumsum([len(prior) for prior in priors])[:-1]
    )
    components = {
        name: matrix @ weights
        for name, matrix, weights in zip(COMPONENTS, matrices, component_weights)
    }
    yhat = sum(components.values())
    model_variance = np.maximum(((design @ covariance) * design).sum(axis=1), 0)
    margin = NormalDist().inv_cdf(0.5 + interval_width / 2) * np.sqrt(
        noise_variance + model_variance
    )
    predictions = {
        "yhat": yhat,
        "yhat_lower": yhat - margin,
        "yhat_upper": yhat + margin,
    }
    return pa.table(
        {
            "series_id": series["series_id"],
            "ds": series["ds"],
            "is_future": ~observed,
            **components,
            **predictions,
        }
    )


def forecast(daily_df: DataFrame, interval_width: float = 0.8) -> DataFrame:
    """Fit each series on its non-null `history` values and predict every date, with a central prediction interval.

    `daily_df` has one row per `series_id` and `ds`, so the date range bounds each group's size, and includes
    `event_terms` from `with_events`. The result has the four additive components, `yhat` and its bounds.
    """
    yearly_terms = array(
        *fourier_terms(col("ds"), DAYS_PER_YEAR, YEARLY_ORDER).values()
    )
    value_fields = ", ".join(
        f"{name} double" for name in (*COMPONENTS, "yhat", "yhat_lower", "yhat_upper")
    )
    return (
        daily_df.select(
            "series_id", "ds", "history", "event_terms", yearly_terms.alias("waves")
        )
        .groupBy("series_id")
        .applyInArrow(
            lambda series: _forecast_series(series, interval_width),
            f"series_id bigint, ds date, is_future boolean, {value_fields}",
        )
    )

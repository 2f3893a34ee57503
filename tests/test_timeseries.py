from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablewright.operators import timeseries
from tablewright.operators.forecast import COMPONENTS, forecast
from tests.support import collect_to_pandas, make_df


def date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(num_days)]


def test_keeps_latest_valid_reading_and_fills_missing_days(spark):
    readings_df = make_df(
        spark,
        reading_id=[1, 2, 3, 4, 4, 5],
        series_id=[1] * 6,
        ds=[
            "2020-02-28",
            "2020-02-28",
            "2020-02-28",
            "2020-03-01",
            "2020-03-01",
            "2020-02-30",
        ],
        y=[99.0, 1.0, float("nan"), np.e**2, np.e**2, 5.0],
    )
    result = collect_to_pandas(
        timeseries.fill_missing_days(
            timeseries.with_holdout(timeseries.daily_observations(readings_df), 1)
        ),
        "ds",
    )
    assert result.log_y.to_list() == pytest.approx([0, 1, 2])
    assert (result.observed.to_list(), result.is_holdout.to_list()) == (
        [True, False, True],
        [False, False, True],
    )


def test_interpolate_forward_fills_trailing_nulls_and_keeps_leading_nulls(spark):
    df = make_df(
        spark,
        series_id=[1] * 6,
        ds=date_range(date(2020, 1, 1), 6),
        x=[None, 1.0, None, None, 4.0, None],
    )
    np.testing.assert_allclose(
        collect_to_pandas(timeseries.interpolate(df, "x"), "ds").x,
        [np.nan, 1, 2, 3, 4, 4],
    )


def test_forecast_recovers_known_signal_and_handles_constant_series(spark):
    days = date_range(date(2020, 1, 1), 1200)
    t = np.arange(1200) + (days[0] - date(1970, 1, 1)).days
    is_holiday = t % 100 == 0
    signal = (
        3
        + (t - t[0]) / 2000
        + 0.2 * (t % 7 == 3)
        + 0.3 * np.sin(2 * np.pi * t / 365)
        + is_holiday
    )
    noisy_signal = signal + np.random.default_rng(15).normal(0, 0.03, 1200)
    history = np.concatenate(
        [np.where(np.arange(1200) < 1000, noisy_signal, np.nan), [2.0] * 14, [np.nan]]
    )
    event_terms = pa.array(
        [["feast+0"] if has_event else [] for has_event in is_holiday] + [[]] * 15
    )
    df = make_df(
        spark,
        series_id=[1] * 1200 + [2] * 15,
        ds=days + days[:15],
        history=pd.Series(history),
        event_terms=event_terms,
    )
    result = collect_to_pandas(forecast(df), "series_id", "ds")
    np.testing.assert_allclose(result.yhat, np.append(signal, [2.0] * 15), atol=0.04)
    np.testing.assert_allclose(result[list(COMPONENTS)].sum(axis=1), result.yhat)
    interval_width = result.yhat_upper - result.yhat_lower
    assert (interval_width > 0).all() and interval_width[1199] > interval_width[1000]

"""Exponential smoothing over the ``history`` of a series."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    date_sub,
    datediff,
    lit,
    struct,
    transform,
)

from bomcast.functions.numbers import EPSILON
from bomcast.operators.regression import to_list_array, to_struct_array
from bomcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

SALE_WEIGHT = 0.1
LEVEL_WEIGHTS = (0.05, 0.1, 0.2, 0.4)
SEASON_WEIGHT = 0.1


def fit_croston(start: date) -> Column:
    """Estimate demand ``size`` and ``interval`` with Croston's method; null if there are no sales.

    Every entry of ``history`` must be a day with sales. The first interval is measured from the day
    before ``start``.
    """

    def smooth(previous: Column, value: Column) -> Column:
        return coalesce((1 - SALE_WEIGHT) * previous + SALE_WEIGHT * value, value)

    def update_state(state: Column, sale: Column) -> Column:
        interval = datediff(
            sale["day"], coalesce(state["day"], date_sub(lit(start), 1))
        )
        return struct(
            smooth(state["size"], sale["positive_sum"]).alias("size"),
            smooth(state["interval"], interval).alias("interval"),
            sale["day"].alias("day"),
        )

    initial_state = lit(None).cast("struct<size: double, interval: double, day: date>")
    return aggregate("history", initial_state, update_state)


def fit_seasonal_smoothing(start: date, end: date) -> Column:
    """Fit exponential smoothing with weekly seasonality to the daily totals in [start, end).

    Each series uses the level smoothing factor ``alpha`` with the lowest one-day-ahead ``mse``.
    ``week`` holds its seven daily forecasts starting at ``end``. Each daily update is vectorized
    across all alphas and all series in a batch.
    """
    num_days = (end - start).days
    if num_days <= 7:
        raise ValueError("smoothing needs more than a week of history")

    def fit_batch(offsets: pa.Array, totals: pa.Array) -> pa.Array:
        daily_sales = np.zeros((num_days, len(totals)))
        series_indices = np.arange(len(totals))
        parent_indices = np.repeat(series_indices, totals.value_lengths().to_numpy())
        daily_sales[offsets.flatten().to_numpy(), parent_indices] = (
            totals.flatten().to_numpy()
        )
        alphas = np.array(LEVEL_WEIGHTS)
        level = np.tile(daily_sales[:7].mean(axis=0), (len(alphas), 1))
        season = daily_sales[:7, None] - level
        mse = np.zeros_like(level)
        for day in range(7, num_days):
            error = daily_sales[day] - level - season[day % 7]
            level += alphas[:, None] * error
            season[day % 7] += SEASON_WEIGHT * error
            mse += error**2
        mse /= num_days - 7
        best = np.argmax(mse <= mse.min(axis=0) + EPSILON, axis=0)
        forecasts = np.roll(level + season, -num_days, axis=0)[
            :, best, series_indices
        ].T
        fields = {
            "alpha": alphas[best],
            "mse": mse[best, series_indices],
            "week": to_list_array(forecasts),
        }
        return to_struct_array(fields)

    offsets = transform("history", lambda entry: datediff(entry["day"], lit(start)))
    fit_udf = arrow_udf(fit_batch, "alpha double, mse double, week array<double>")
    return fit_udf(offsets, col("history.sum_count"))

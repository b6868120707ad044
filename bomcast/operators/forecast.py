"""End-to-end forecast pipeline, using one scan of the sales data, two shuffles and no join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bomcast.functions.dates import add_days
from bomcast.operators.features import build_points, history_start_date
from bomcast.operators.gate import (
    REGRESSION,
    expand_run_dates,
    filter_publishable_products,
    catalogue_keys,
    is_on_route,
    route_series,
)
from bomcast.operators.regression import fit_gradient_descent, pack_points
from bomcast.operators.sales import (
    KEY,
    aggregate_daily_sales,
    filter_valid_sales,
    build_sales_series,
)
from bomcast.settings import ForecastSettings


def route_daily(
    daily_sales: DataFrame, keys: DataFrame | None, run_dates: Sequence[date]
) -> DataFrame:
    """Return one row per key and run date, with its activity, route and ``history``."""
    return route_series(
        expand_run_dates(
            build_sales_series(daily_sales.drop("row_count"), keys), run_dates
        )
    )


def build_routed_series(
    products: DataFrame,
    sales: DataFrame,
    run_dates: Sequence[date],
    horizon: int,
    with_outcome: bool = False,
) -> DataFrame:
    """Apply ``route_daily`` to the catalogue, reading only the date range the forecasts need.

    ``with_outcome`` extends the history over the forecast period, for comparison with actuals.
    Sales on or after a row's run date never leak into its route or features.
    """
    start = history_start_date(min(run_dates), horizon)
    end = add_days(max(run_dates), horizon if with_outcome else 0)
    daily_sales = aggregate_daily_sales(filter_valid_sales(sales, start, end))
    return route_daily(daily_sales, catalogue_keys(products), run_dates)


def pack_regression_route(routed_series: DataFrame, horizon: int | str) -> DataFrame:
    """Replace ``history`` with packed ``points``, which are empty on the average route."""
    masked_series = routed_series.withColumn(
        "history", when(is_on_route(REGRESSION), col("history"))
    )
    return pack_points(build_points(masked_series, horizon))


def predict(
    packed_series: DataFrame,
    step_size: float | Column,
    iterations: int | Column,
    avg_coefficient: float | Column,
) -> DataFrame:
    """Replace ``points`` with the fitted model and the ``prediction`` for each row's route.

    The baseline is the product's 14-day total times the coefficient, regardless of the horizon.
    """
    fitted = packed_series.withColumn(
        "model", fit_gradient_descent(step_size, iterations)
    )
    baseline = col("sales_14d") * avg_coefficient
    prediction = when(is_on_route(REGRESSION), col("prediction")).otherwise(baseline)
    flattened = fitted.select("*", "model.*").drop("points", "model")
    return flattened.withColumn("prediction", prediction)


def forecast_series(routed_series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Forecast routed series, passing their other columns through."""
    packed_series = pack_regression_route(routed_series, settings.predict_days)
    return predict(
        packed_series, settings.step_size, settings.iterations, settings.avg_coefficient
    )


def forecast_keys(
    products: DataFrame, sales: DataFrame, run_date: date, settings: ForecastSettings
) -> DataFrame:
    """Forecast each distinct (product_id, pt) key in the catalogue."""
    routed_series = build_routed_series(
        products, sales, [run_date], settings.predict_days
    )
    return forecast_series(routed_series, settings)


def forecast_catalogue(
    products: DataFrame, sales: DataFrame, run_date: date, settings: ForecastSettings
) -> DataFrame:
    """Return the forecast and ``sku`` for each catalogue row. Duplicate rows share one model."""
    return filter_publishable_products(products).join(
        forecast_keys(products, sales, run_date, settings), KEY
    )

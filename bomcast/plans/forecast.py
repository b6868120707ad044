"""Reports for each stage of the sales forecast pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    from_json,
    lit,
    posexplode,
    try_divide,
    when,
)

from bomcast.functions.numbers import positive_or_zero
from bomcast.operators.features import (
    FEATURES,
    POINT_COLUMNS,
    build_points,
    history_start_date,
    build_rolling_points,
    min_max_scale_sql,
    with_feature_bounds,
)
from bomcast.operators.forecast import (
    forecast_catalogue,
    forecast_series,
    route_daily,
    build_routed_series,
)
from bomcast.operators.gate import (
    AVERAGE,
    BASELINE_DAYS,
    REGRESSION,
    expand_run_dates,
    filter_publishable_products,
    catalogue_keys,
    is_on_route,
    route_products,
    route_series,
)
from bomcast.operators.reconciliation import reconcile
from bomcast.operators.sales import (
    KEY,
    combine_statistics,
    aggregate_daily_sales,
    filter_valid_sales,
    sum_history,
    build_sales_series,
)
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.readers import load

__all__ = [
    "daily_sales",
    "forecast_gate",
    "average_forecast",
    "training_points",
    "feature_audit",
    "regression_forecast",
    "forecast_results",
    "forecast_daily_split",
    "forecast_reconciliation",
    "rolling_feature_history",
]

WEEKDAY_PATTERN_DAYS = 56


def daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales records to count, min, max and sum per product, pt and day.

    All forecast windows start and end at midnight, so daily granularity is sufficient.
    """
    return aggregate_daily_sales(
        filter_valid_sales(load(spark, source, "sales_statistic"))
    )


def forecast_gate(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each catalogue row with its product's recent activity and assigned forecast route."""
    products, sales = load_products_and_sales(spark, source)
    return route_products(filter_publishable_products(products), sales, run_date)


def average_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the baseline forecast for slow movers only, without features or model fitting."""
    slow_movers = (
        forecast_gate(spark, source, run_date)
        .filter(is_on_route(AVERAGE))
        .drop("result_type")
    )
    return slow_movers.withColumn(
        "prediction", col("sales_14d") * settings.avg_coefficient
    )


def load_regression_series(
    spark: SparkSession, source: str, run_date: date, horizon: int
) -> DataFrame:
    """Load the series routed to regression."""
    routed = build_routed_series(
        *load_products_and_sales(spark, source), [run_date], horizon
    )
    return routed.filter(is_on_route(REGRESSION))


def training_points(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the 30 training points and the prediction point (-1) for each regression key."""
    series = load_regression_series(spark, source, run_date, settings.predict_days)
    points = build_points(
        series.select(*KEY, "run_date", "history"), settings.predict_days
    )
    return points.select(*KEY, *POINT_COLUMNS)


def feature_audit(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each feature value before and after min-max scaling, with the scaling bounds."""
    stack_args = ", ".join(
        f"'{x}', label, {x}, low_{x}, high_{x}, {min_max_scale_sql(x)}"
        for x in FEATURES
    )
    aliases = "feature, label, raw_value, low, high, scaled_value"
    points = with_feature_bounds(training_points(spark, source, run_date, settings))
    return points.selectExpr(
        *KEY, "point", f"stack({len(FEATURES)}, {stack_args}) AS ({aliases})"
    )


def regression_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each model's weights, iteration count, prediction and training MSE."""
    series = load_regression_series(spark, source, run_date, settings.predict_days)
    weights = [f"weights[{index}] AS w_{name}" for index, name in enumerate(FEATURES)]
    return forecast_series(series, settings).selectExpr(
        *KEY, *weights, "intercept", "iterations_run", "prediction", "mse"
    )


def forecast_results(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the typed, unrounded forecast for each catalogue row.

    Columns that do not apply to the row's route are null.
    """
    is_regression = is_on_route(REGRESSION)
    is_average = is_on_route(AVERAGE)
    return forecast_catalogue(
        *load_products_and_sales(spark, source), run_date, settings
    ).select(
        "product_id",
        "sku",
        "pt",
        "result_type",
        lit(settings.predict_days).alias("predict_days"),
        "prediction",
        when(is_regression, float(settings.step_size)).alias("step_size"),
        when(is_regression, settings.iterations).alias("iterations"),
        "mse",
        "intercept",
        when(is_average, float(settings.avg_coefficient)).alias("avg_coefficient"),
        when(is_average, col("sales_14d")).alias("sales"),
    )


def forecast_daily_split(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Disaggregate the weekly forecast into an additive plan per product, pt and day.

    The published baseline repeats the product total for each pt, so this report uses per-pt sales
    to avoid double counting. Units are allocated by the product's day-of-week sales distribution
    over the last eight weeks.
    """
    products, sales = load_products_and_sales(spark, source)
    valid_sales = filter_valid_sales(
        sales, history_start_date(run_date, DEFAULT_SETTINGS.predict_days), run_date
    )
    series = build_sales_series(
        aggregate_daily_sales(valid_sales), catalogue_keys(products)
    )
    product_window = Window.partitionBy("product_id", "run_date")
    weekday_totals = {
        f"units_{offset}": F.sum(_weekday_units(offset)).over(product_window)
        for offset in range(7)
    }
    key_sales = sum_history("positive_sum", -BASELINE_DAYS, 0)
    series = expand_run_dates(series, [run_date]).withColumns(
        weekday_totals | {"own_sales": key_sales}
    )

    week_units = when(
        is_on_route(REGRESSION), positive_or_zero(col("prediction"))
    ).otherwise(col("own_sales") * DEFAULT_SETTINGS.avg_coefficient)
    forecast_days = forecast_series(route_series(series), DEFAULT_SETTINGS).select(
        *KEY,
        week_units.alias("week_units"),
        expr(" + ".join(weekday_totals)).alias("all_units"),
        posexplode(array(*weekday_totals)).alias("ahead", "units"),
    )
    share = coalesce(try_divide("units", "all_units"), lit(1 / 7))
    return forecast_days.select(
        *KEY,
        date_add(lit(run_date), "ahead").alias("day"),
        "week_units",
        share.alias("day_share"),
        (col("week_units") * share).alias("day_units"),
    )


def _weekday_units(offset: int) -> Column:
    """Sum a series' recent sales on the day of week that is ``offset`` days after the run date."""
    age_days = "datediff(run_date, d.day)"
    predicate = (
        f"{age_days} <= {WEEKDAY_PATTERN_DAYS} AND ({age_days} + {offset}) % 7 = 0"
    )
    return expr(
        f"aggregate(history, 0D, (units, d) -> units + if({predicate}, d.positive_sum, 0))"
    )


def forecast_reconciliation(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile forecasts at the key, product, pt and total levels so that they sum consistently.

    A series' ``base`` is the standard forecast of its keys' combined sales, treated as one product
    and floored at 0. Aggregates are less noisy than their components, so all levels contribute to
    the result.
    """
    products, sales = load_products_and_sales(spark, source)
    keys = catalogue_keys(products)
    start_date = history_start_date(run_date, settings.predict_days)
    levels = ["product_id, pt", "product_id", "pt", ""]
    series_ids_sql = ", ".join(f"to_json(struct({columns}))" for columns in levels)

    def expand_hierarchy(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", f"explode(array({series_ids_sql})) AS name")
        return exploded.withColumns({"product_id": col("name"), "pt": lit(0)}).drop(
            "name"
        )

    daily = aggregate_daily_sales(filter_valid_sales(sales, start_date, run_date)).join(
        keys, KEY, "left_semi"
    )
    rollups = combine_statistics(expand_hierarchy(daily))
    series_keys = expand_hierarchy(keys).distinct()
    base_forecasts = forecast_series(
        route_daily(rollups, series_keys, [run_date]), settings
    ).select(
        from_json("product_id", "product_id bigint, pt int").alias("series"),
        positive_or_zero(col("prediction")).alias("base"),
    )
    level_sql = (
        "nvl2(product_id, nvl2(pt, 'key', 'product'), nvl2(pt, 'pt', 'total')) AS level"
    )
    return reconcile(base_forecasts.select("series.*", "base")).selectExpr(
        level_sql, "*"
    )


def rolling_feature_history(
    spark: SparkSession, source: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily rolling features and labels over each series' history for model development."""
    return build_rolling_points(daily_sales(spark, source), settings.predict_days)

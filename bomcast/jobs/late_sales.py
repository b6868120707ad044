"""Point-in-time forecasts, backfills and refreshes for late-arriving sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, greatest, lit

from bomcast.functions.dates import add_days, start_of_day
from bomcast.operators.features import history_start_date
from bomcast.operators.forecast import forecast_keys, forecast_series, route_daily
from bomcast.operators.gate import expand_run_dates, catalogue_keys, route_series
from bomcast.operators.sales import (
    KEY,
    KEY_DAY,
    aggregate_daily_sales,
    filter_valid_sales,
    build_sales_series,
)
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources import files
from bomcast.sources.ledger import KeyedTable
from bomcast.sources.scratch import new_scratch_path
from bomcast.sources.tables import SnapshotTable
from bomcast.sources.writers import replace_partitions

DATES_PER_PASS = 7

FORECAST_HISTORY_SCHEMA = (
    "product_id bigint, pt int, active_rows bigint, result_type int, prediction double, "
    "run_date date"
)
KEY_FORECAST_SCHEMA = (
    "product_id bigint, pt int, active_rows bigint, sales_14d double, result_type int, "
    "prediction double"
)


def forecast_point_in_time(
    products: DataFrame,
    sales: DataFrame,
    run_dates: Sequence[date],
    settings: ForecastSettings,
) -> DataFrame:
    """Forecast each run date using only the sales loaded before it, in a single scan."""
    min_date = min(run_dates)
    max_date = max(run_dates)
    loaded_sales = sales.filter(col("load_time") < start_of_day(max_date))
    valid_sales = filter_valid_sales(
        loaded_sales, history_start_date(min_date, settings.predict_days), max_date
    )
    known_from = greatest(date_add(col("load_time").cast("date"), 1), lit(min_date))
    valid_sales = valid_sales.withColumn("known_from", known_from)
    daily_sales = aggregate_daily_sales(valid_sales, [*KEY_DAY, "known_from"])
    series = expand_run_dates(
        build_sales_series(daily_sales, catalogue_keys(products)), run_dates
    )
    as_of_history = F.filter(
        "history", lambda entry: entry["known_from"] <= col("run_date")
    )
    return forecast_series(
        route_series(series.withColumn("history", as_of_history)), settings
    )


def run_backfill(
    products: DataFrame,
    sales: DataFrame,
    target: str,
    run_dates: Sequence[date],
    settings: ForecastSettings,
    max_dates: int | None = None,
) -> list[date]:
    """Backfill up to ``max_dates`` run dates missing from ``target`` and return those dates.

    A date is complete once its marker file exists. Data in a partition without a marker comes from
    an interrupted run and is overwritten.
    """
    spark = sales.sparkSession
    missing = [
        day for day in run_dates if not files.exists(spark, f"{target}/_complete/{day}")
    ]
    backfill_dates = sorted(set(missing))[:max_dates]
    for date_batch in batched(backfill_dates, DATES_PER_PASS):
        forecast = forecast_point_in_time(products, sales, date_batch, settings)
        output = forecast.select(
            *KEY, "active_rows", "result_type", "prediction", "run_date"
        )
        replace_partitions(output, target, "run_date")
        for day in date_batch:
            files.touch(spark, f"{target}/_complete/{day}")
    return backfill_dates


def forecast_backfill_restart(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the seven days through ``run_date`` to a scratch path and return the forecasts.

    The backfill is split across two runs to simulate a restart.
    """
    target = new_scratch_path(spark, "forecast-history")
    run_dates = [add_days(run_date, offset) for offset in range(-6, 1)]
    run_backfill(
        *load_products_and_sales(spark, source),
        target,
        run_dates,
        settings,
        max_dates=3,
    )
    run_backfill(*load_products_and_sales(spark, source), target, run_dates, settings)
    history = spark.read.schema(FORECAST_HISTORY_SCHEMA).parquet(target)
    return history.select("run_date", *KEY, "active_rows", "result_type", "prediction")


def forecast_selected_products(
    product_ids: DataFrame,
    products: DataFrame,
    daily_sales: DataFrame,
    run_date: date,
    settings: ForecastSettings,
) -> DataFrame:
    """Return ``KEY_FORECAST_SCHEMA`` rows for all keys of the products in ``product_ids``.

    ``daily_sales`` may contain multiple partial aggregates for the same day.
    """
    keys = catalogue_keys(products).join(product_ids, "product_id", "left_semi")
    routed = route_daily(
        daily_sales.join(product_ids, "product_id", "left_semi"), keys, [run_date]
    )
    forecast = forecast_series(routed, settings)
    return forecast.select(
        *KEY, "active_rows", "sales_14d", "result_type", "prediction"
    )


def get_forecast_table(spark: SparkSession, target: str, run_date: date) -> KeyedTable:
    """Return the forecast table that ``run_late_refresh`` maintains for ``run_date``."""
    return KeyedTable(
        spark, f"{target}/{run_date}/current", KEY_FORECAST_SCHEMA, ["product_id"]
    )


def run_late_refresh(
    products: DataFrame,
    sales: DataFrame,
    target: str,
    run_date: date,
    settings: ForecastSettings,
) -> DataFrame:
    """Recompute and upsert the forecasts of products with late-arriving sales.

    The first call stores an immutable baseline as of midnight on the run date. One late record can
    change the model routing for every key of its product, so all of those keys are recomputed.
    Returns their baseline and current forecasts; consume the result before the next refresh.
    """
    on_time = col("load_time") < start_of_day(run_date)
    baseline = SnapshotTable(
        sales.sparkSession, f"{target}/{run_date}/midnight", KEY_FORECAST_SCHEMA
    )
    baseline.commit(
        forecast_keys(products, sales.filter(on_time), run_date, settings), "midnight"
    )
    old = baseline.read().selectExpr(
        *KEY, "result_type AS old_type", "prediction AS old_prediction"
    )
    table = get_forecast_table(sales.sparkSession, target, run_date)
    table.start(baseline.read())

    valid_sales = filter_valid_sales(
        sales, history_start_date(run_date, settings.predict_days), run_date
    )
    late_counts = (
        valid_sales.filter(~on_time)
        .groupBy("product_id")
        .agg(count("*").alias("late_rows"))
    )
    affected_products = prepare_lookup_table(late_counts)
    updates = forecast_selected_products(
        affected_products,
        products,
        aggregate_daily_sales(valid_sales),
        run_date,
        settings,
    )
    table.upsert(updates, affected_products, table.version() + 1)
    new = table.read().selectExpr(
        *KEY, "result_type AS new_type", "prediction AS new_prediction"
    )

    changes = new.join(affected_products, "product_id").join(old, KEY, "left")
    return changes.select(
        *KEY, "late_rows", "old_type", "new_type", "old_prediction", "new_prediction"
    )


def forecast_late_refresh(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the late-sales refresh against a scratch target and return the forecast changes."""
    target = new_scratch_path(spark, "key-forecast")
    return run_late_refresh(
        *load_products_and_sales(spark, source), target, run_date, settings
    )

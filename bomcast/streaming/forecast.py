"""Streaming jobs that refresh the upcoming forecast and monitor the published one for overruns."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    date_add,
    expr,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from bomcast.functions.dates import add_days
from bomcast.functions.numbers import positive_or_zero, round_hundredths, sum_or_zero
from bomcast.jobs.late_sales import KEY_FORECAST_SCHEMA, forecast_selected_products
from bomcast.operators.features import history_start_date
from bomcast.operators.forecast import forecast_keys
from bomcast.operators.gate import AVERAGE, catalogue_keys
from bomcast.operators.sales import (
    DAILY_SCHEMA,
    KEY,
    combine_statistics,
    aggregate_daily_sales,
    filter_valid_sales,
    filter_positive_sales,
)
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.ledger import KeyedTable, AggregateLog
from bomcast.sources.readers import load
from bomcast.sources.tables import SnapshotTable
from bomcast.streaming.running import for_each_batch, replay_sales

_MONITORED_SCHEMA = "product_id bigint, pt int, forecast double"
ALERT_SCHEMA = (
    f"{_MONITORED_SCHEMA}, overrun_day date, units_by_then double, week_units double"
)


def forecast_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the forecast table maintained by ``refresh_forecast``."""
    return KeyedTable(spark, f"{target}/forecast", KEY_FORECAST_SCHEMA, ["product_id"])


def refresh_forecast(
    sales: DataFrame,
    target: str,
    products: DataFrame,
    run_date: date,
    settings: ForecastSettings,
) -> DataStreamWriter:
    """Incrementally update a run date's forecast to match a full recompute over all sales so far.

    The forecast's history window is stored as daily aggregates. Each micro-batch adds to them, and
    only the products in that batch are recomputed.
    """
    daily_log = AggregateLog(
        sales.sparkSession, f"{target}/days", DAILY_SCHEMA, combine_statistics
    )
    forecast = forecast_table(sales.sparkSession, target)
    zero_cols = ["0L AS active_rows", "0D AS sales_14d", "0D AS prediction"]
    initial_df = catalogue_keys(products).selectExpr(
        *KEY, *zero_cols, f"{AVERAGE} AS result_type"
    )
    forecast.start(initial_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_log.add(aggregate_daily_sales(batch_df), batch_id)
        changed_ids = prepare_lookup_table(
            daily_log.entries(batch_id).select("product_id").distinct()
        )
        updates = forecast_selected_products(
            changed_ids, products, daily_log.parts(), run_date, settings
        )
        forecast.upsert(updates, changed_ids, batch_id + 1)

    valid_sales = filter_valid_sales(
        sales, history_start_date(run_date, settings.predict_days), run_date
    )
    return for_each_batch(
        valid_sales.select(*KEY, "day", "units"), target, process_batch
    )


def stream_forecast_refresh(
    spark: SparkSession,
    source: str,
    run_date: date = add_days(REPORT_DATE, 14),
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replay the sales through ``refresh_forecast``, and return the final forecast."""
    products = load(spark, source, "product")
    job = partial(
        refresh_forecast, products=products, run_date=run_date, settings=settings
    )
    return forecast_table(
        spark, replay_sales(spark, source, job, add_days(run_date, -7))
    ).read()


def alert_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the alert table maintained by ``watch_overruns``."""
    return KeyedTable(spark, f"{target}/alerts", ALERT_SCHEMA, KEY)


def load_published_forecasts(
    spark: SparkSession, source: str, run_date: date
) -> DataFrame:
    """Return each key's ``forecast``, rounded as in the nightly job, with negatives set to 0."""
    forecast_col = positive_or_zero(round_hundredths(col("prediction"))).alias(
        "forecast"
    )
    forecast = forecast_keys(
        *load_products_and_sales(spark, source), run_date, DEFAULT_SETTINGS
    )
    return forecast.select(*KEY, forecast_col)


def watch_overruns(
    sales: DataFrame, target: str, forecasts: DataFrame, run_date: date
) -> DataStreamWriter:
    """Upsert an alert for each key whose sales in the week from ``run_date`` exceed its forecast.

    The forecasts are snapshotted on the first start, so a restart uses the same thresholds. The
    state is seven running totals per key. A late-arriving sale can move an alert to an earlier day.
    """
    forecast_snapshot = SnapshotTable(
        sales.sparkSession, f"{target}/forecasts", _MONITORED_SCHEMA
    )
    forecast_snapshot.commit(forecasts, "initial")
    total_cols = [
        sum_or_zero(when(col("day") <= add_days(run_date, day_offset), col("units")))
        for day_offset in range(7)
    ]
    week_sales = filter_positive_sales(sales, run_date, add_days(run_date, 7))
    running_totals = week_sales.groupBy(*KEY).agg(array(*total_cols).alias("totals"))
    table = alert_table(sales.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch must be consumed exactly once and in full, or Spark does not commit its state.
        batch_df = prepare_lookup_table(batch_df)
        alerts = (
            batch_df.join(forecast_snapshot.read(), KEY)
            .withColumn("above", expr("filter(totals, total -> total > forecast)"))
            .filter("size(above) > 0")
            .select(
                *KEY,
                "forecast",
                date_add(lit(run_date), 7 - size("above")).alias("overrun_day"),
                array_min("above").alias("units_by_then"),
                array_max("above").alias("week_units"),
            )
        )
        table.upsert(alerts, batch_df, batch_id)

    return for_each_batch(running_totals, target, process_batch).outputMode("update")


def stream_forecast_overrun(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Replay the sales through ``watch_overruns`` against the forecast, and return the alerts."""
    forecasts = load_published_forecasts(spark, source, run_date)
    job = partial(watch_overruns, forecasts=forecasts, run_date=run_date)
    return alert_table(spark, replay_sales(spark, source, job, run_date)).read()

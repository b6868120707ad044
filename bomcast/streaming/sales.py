"""Streaming jobs that ingest sales and maintain windowed aggregates over them.

Records may arrive weeks late and none may be dropped, so a watermark could never evict anything
from a state store. These jobs therefore keep their state in tables, and each micro-batch is reduced
before it is merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bomcast.functions.dates import parse_date_prefix, week_start
from bomcast.functions.numbers import sum_or_zero
from bomcast.operators.features import LOOKBACK_DAYS, feature_aggregates
from bomcast.operators.sales import (
    KEY,
    KEY_DAY,
    combine_statistics,
    aggregate_daily_sales,
    filter_valid_sales,
)
from bomcast.operators.shuffles import repartition_by_keys, repartition_for_write
from bomcast.settings import REPORT_DATE
from bomcast.sources import files, schemas
from bomcast.sources.ledger import AggregateLog
from bomcast.sources.scratch import (
    checkpoint_observing,
    distinct_values_metric,
    rows_per_date_metric,
)
from bomcast.sources.tables import RollupTable, empty_dataframe
from bomcast.sources.writers import replace_partitions
from bomcast.streaming.running import estimated_rows, for_each_batch, replay_sales

LATE_AFTER_DAYS = 7
WINDOW_DAYS = 7

_STATISTICS_SCHEMA = (
    "row_count bigint, min_count double, max_count double, sum_count double"
)

# Output tables of ``land_sales``: table name -> (row predicate, date partition column).
_LANDING_TABLES = {
    "landed": ("status = 'landed'", "day"),
    "set_aside": ("status <> 'landed'", "load_week"),
}
_LANDED_SCHEMA = (
    f"{schemas.TIMED_SALES}, status string, day date, load_week date, batch bigint"
)
# Partitioning by these columns co-locates duplicates. Including a double makes Spark shuffle twice.
_DEDUP_KEY = [*KEY, "create_date", "load_time"]


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """Return the union of both tables written by ``land_sales``."""
    df = empty_dataframe(spark, _LANDED_SCHEMA)
    for table, (_, partition_col) in _LANDING_TABLES.items():
        if files.glob_names(spark, f"{target}/{table}", f"{partition_col}=*"):
            df = df.unionByName(
                spark.read.schema(_LANDED_SCHEMA).parquet(f"{target}/{table}")
            )
    return df


def _with_status(sales: DataFrame) -> DataFrame:
    status = f"""CASE
        WHEN product_id IS NULL OR day IS NULL THEN 'invalid'
        WHEN datediff(date(load_time), day) > {LATE_AFTER_DAYS} THEN 'late' ELSE 'landed' END"""
    date_cols = {
        "day": parse_date_prefix("create_date"),
        "load_week": week_start("load_time"),
    }
    return sales.withColumns(date_cols).withColumn("status", expr(status))


def land_sales(sales: DataFrame, target: str) -> DataStreamWriter:
    """Deduplicate sales and append them to ``target/landed``, partitioned by day.

    Records with no day or product, or over a week late, are quarantined in ``target/set_aside``.
    A duplicate falls in the same partition as its original, so only the batch's partitions are
    scanned. Each batch is read once, and the metrics that size later tasks come from that pass.
    """
    metric_exprs = {}
    for table, (predicate, partition_col) in _LANDING_TABLES.items():
        partition_expr = f"if({predicate}, {partition_col}, NULL)"
        metric_exprs[table] = distinct_values_metric(partition_expr)
        metric_exprs[f"{table}_rows"] = f"count_if({predicate})"
        metric_exprs[f"{table}_sizes"] = rows_per_date_metric(partition_expr)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, metrics = checkpoint_observing(
            _with_status(batch_df), **metric_exprs
        )
        for table, (predicate, partition_col) in _LANDING_TABLES.items():
            if metrics[table]:
                row_count = metrics[f"{table}_rows"]
                partition_sizes = metrics[f"{table}_sizes"]
                filtered_df = incoming_df.filter(predicate).select(*batch_df.columns)
                deduped_df = _with_status(
                    repartition_by_keys(
                        filtered_df, *_DEDUP_KEY, held=row_count
                    ).distinct()
                )
                partition_values = metrics[table].split(",")
                _append_deduplicated(
                    deduped_df,
                    row_count,
                    partition_sizes,
                    f"{target}/{table}",
                    partition_col,
                    partition_values,
                    batch_id,
                )

    return for_each_batch(sales, target, process_batch)


def _append_deduplicated(
    df: DataFrame,
    row_count: int,
    partition_sizes: dict[int, int],
    table_path: str,
    partition_col: str,
    partition_values: list[str],
    batch_id: int,
) -> None:
    """Append rows not written by another batch. A replayed batch overwrites only its own files."""
    spark = df.sparkSession
    df = df.withColumn("batch", lit(batch_id))
    partition_paths = [
        f"{table_path}/{partition_col}={value}" for value in partition_values
    ]
    if existing_paths := [
        path for path in partition_paths if files.exists(spark, path)
    ]:
        existing_df = (
            spark.read.schema(_LANDED_SCHEMA)
            .option("basePath", table_path)
            .parquet(*existing_paths)
        )
        existing_df = existing_df.filter(col("batch") != batch_id)
        combined_df = df.unionByName(existing_df, allowMissingColumns=True)
        dedup_window = Window.partitionBy(
            *StructType.fromDDL(schemas.TIMED_SALES).names
        )
        df = (
            repartition_by_keys(
                combined_df, *_DEDUP_KEY, held=row_count + existing_df.count()
            )
            .withColumn("is_new", bool_and(col("batch") == batch_id).over(dedup_window))
            .filter("is_new")
            .drop("is_new")
        )
    replace_partitions(
        repartition_for_write(df, partition_col, partition_sizes),
        table_path,
        partition_col,
        "batch",
    )


def stream_sales_landing(spark: SparkSession, source: str) -> DataFrame:
    """Replay sales through ``land_sales``; return row and unit totals by status, load day and pt."""
    return (
        read_landed(spark, replay_sales(spark, source, land_sales, REPORT_DATE))
        .groupBy("status", col("load_time").cast("date").alias("load_day"), "pt")
        .agg(count("*").alias("row_count"), sum_or_zero("count").alias("units"))
    )


def _aggregate_by_day(batch_df: DataFrame, row_count: int) -> DataFrame:
    valid_sales = repartition_by_keys(
        filter_valid_sales(batch_df), *KEY_DAY, held=row_count
    )
    return aggregate_daily_sales(valid_sales).drop("positive_rows", "positive_sum")


def sliding_sales_table(spark: SparkSession, target: str) -> RollupTable:
    """Return the table maintained by ``track_sliding_sales``, partitioned by window start week."""
    schema = (
        f"product_id bigint, pt int, window_start date, {_STATISTICS_SCHEMA}, week date"
    )
    return RollupTable(spark, f"{target}/windows", schema, "week", combine_statistics)


def track_sliding_sales(sales: DataFrame, target: str) -> DataStreamWriter:
    """Maintain the count, min, max and sum of sales over seven-day windows that slide daily."""
    table = sliding_sales_table(sales.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_starts = explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
        row_count = estimated_rows(batch_df)
        daily_stats = repartition_by_keys(
            _aggregate_by_day(batch_df, row_count), *KEY, held=row_count
        )
        windows = daily_stats.withColumn("window_start", window_starts).drop("day")
        updates = combine_statistics(windows).withColumn(
            "week", week_start("window_start")
        )
        table.merge(updates, f"batch-{batch_id}")

    return for_each_batch(sales, target, process_batch)


def read_sliding_sales(spark: SparkSession, target: str) -> DataFrame:
    """Return every non-empty window from ``track_sliding_sales``, including open windows."""
    windows = sliding_sales_table(spark, target).read()
    window_end = date_add("window_start", WINDOW_DAYS).alias("window_end")
    stat_cols = ["row_count", "min_count", "max_count", "sum_count"]
    return windows.select(*KEY, "window_start", window_end, *stat_cols)


def stream_sliding_sales(spark: SparkSession, source: str) -> DataFrame:
    """Replay the sales through ``track_sliding_sales``, and return all windows."""
    return read_sliding_sales(
        spark, replay_sales(spark, source, track_sliding_sales, REPORT_DATE)
    )


def _with_anchor(daily_stats: DataFrame) -> DataFrame:
    anchor = date_add(F.max("day").over(Window.partitionBy(*KEY)), 1)
    return daily_stats.withColumn("anchor", anchor).withColumn(
        "lag", datediff("anchor", "day")
    )


def _filter_to_lookback(daily_stats: DataFrame, max_rows: int) -> DataFrame:
    anchored = _with_anchor(
        combine_statistics(repartition_by_keys(daily_stats, *KEY, held=max_rows))
    )
    return anchored.filter(col("lag") <= LOOKBACK_DAYS).drop("anchor", "lag")


def recent_days_log(spark: SparkSession, target: str) -> AggregateLog:
    """Return the state log of ``track_prediction_points``: the latest 30 days of each series."""
    path = f"{target}/recent_days"
    schema = f"product_id bigint, pt int, day date, {_STATISTICS_SCHEMA}"
    return AggregateLog(
        spark, path, schema, lambda df: _filter_to_lookback(df, df.count())
    )


def track_prediction_points(sales: DataFrame, target: str) -> DataStreamWriter:
    """Maintain daily aggregates for each series' latest lookback window, evicting older days."""
    state = recent_days_log(sales.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count = batch_df.count()
        state.add(
            _filter_to_lookback(_aggregate_by_day(batch_df, row_count), row_count),
            batch_id,
        )

    return for_each_batch(sales, target, process_batch)


def read_prediction_points(spark: SparkSession, target: str) -> DataFrame:
    """Return the ten current features of every series seen by ``track_prediction_points``."""
    state_df = recent_days_log(spark, target).parts()
    daily_stats = _with_anchor(
        repartition_by_keys(state_df, *KEY, held=state_df.count())
    )
    return daily_stats.groupBy(*KEY, "anchor").agg(*feature_aggregates())


def stream_prediction_point(spark: SparkSession, source: str) -> DataFrame:
    """Replay the sales through ``track_prediction_points``, and return the final features."""
    target = replay_sales(spark, source, track_prediction_points, REPORT_DATE)
    return read_prediction_points(spark, target)

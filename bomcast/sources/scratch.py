"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bomcast.sources import files

Metrics = dict[str, Any]

_PROCESS_UUID = uuid.uuid4().hex
_HUGE_EXPONENT_PATTERN = re.compile(r"E\+[0-9]{4}")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_EXACT_DATES = 1_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bomcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch directory, which is deleted on exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{_PROCESS_UUID}"
    files.create_temp_folder(spark, scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and truncate its lineage."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, which every self-join squares. In a long loop
    # the estimate grows large enough to stall planning; writing a table resets it to the true size.
    plan_stats = checkpointed._jdf.queryExecution().analyzed().stats().simpleString()
    return (
        store(checkpointed)
        if _HUGE_EXPONENT_PATTERN.search(plan_stats)
        else checkpointed
    )


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as compressed Parquet, which supports column pruning.

    Upstream shuffle files are cleaned up after the write, so a multi-step job only needs enough
    disk space for its largest step.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def _metric_columns(metrics: dict[str, str]) -> list[Column]:
    return [F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()]


def checkpoint_observing(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Metrics]:
    """Checkpoint a DataFrame and compute SQL aggregate metrics over it in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *_metric_columns(metrics))),
        observation.get,
    )


def store_with_metrics(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, Metrics]:
    """Materialize a DataFrame with ``store`` and compute SQL aggregate metrics over the result."""
    materialized = store(rows)
    return materialized, compute_metrics(materialized, **metrics)


def compute_metrics(rows: DataFrame, /, **metrics: str) -> Metrics:
    """Compute SQL aggregate metrics over an already materialized DataFrame."""
    return rows.agg(*_metric_columns(metrics)).first().asDict()


def distinct_values_metric(column: str) -> str:
    """Build a metric listing a calendar column's distinct values (e.g. days), comma-separated."""
    return f"concat_ws(',', collect_set(string({column})))"


def rows_per_date_metric(column: str) -> str:
    """Build a metric that maps each date in a column, as its ``unix_date``, to its row count.

    The counts are exact for up to one million distinct dates (about 2,700 years).
    """
    counts = (
        f"approx_top_k(unix_date({column}), {_MAX_EXACT_DATES}, {_MAX_EXACT_DATES})"
    )
    return f"map_from_entries(filter({counts}, entry -> entry.item IS NOT NULL))"

"""Helpers for ``foreachBatch`` sinks and for replaying a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from bomcast.functions.dates import add_days, start_of_day
from bomcast.sources import schemas
from bomcast.sources.readers import load, read_stream
from bomcast.sources.scratch import new_scratch_path

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]

# Deliberately low for a compressed row with an ID and a timestamp, to err towards smaller tasks.
_FILE_BYTES_PER_ROW = 4


def for_each_batch(
    stream: DataFrame, target: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its batch ID, which is stable across replays.

    The checkpoint is stored under ``target``, so batch IDs and output tables stay in sync.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{target}/progress")
    return writer.foreachBatch(handler)


def estimated_rows(batch_df: DataFrame) -> int:
    """Estimate a micro-batch's row count from its input file size, erring on the high side.

    Counting a batch rescans all its columns, so it is only a fallback for when Spark's size
    estimate cannot be the file size, as with a message queue source or the output of a join.
    """
    size_bytes = int(batch_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    max_scan_bytes = (
        batch_df.rdd.getNumPartitions()
        * batch_df.sparkSession._jconf.filesMaxPartitionBytes()
    )
    return (
        size_bytes // _FILE_BYTES_PER_ROW
        if size_bytes <= max_scan_bytes
        else batch_df.count()
    )


def replay_deliveries(
    batches: Sequence[DataFrame], schema: str, job: StreamingJob
) -> str:
    """Feed batches to a streaming job as files, and return its scratch output path.

    This simulates scheduled runs: for each batch the job resumes from its checkpoint, processes the
    available data and stops.
    """
    spark = batches[0].sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    input_dir = f"{scratch_dir}/inbox"
    target = f"{scratch_dir}/target"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        writer = job(read_stream(spark, input_dir, schema), target)
        writer.trigger(availableNow=True).start().awaitTermination()
    return target


def replay_sales(
    spark: SparkSession, source: str, job: StreamingJob, base_date: date
) -> str:
    """Replay the sales in arrival order, split at two and five days after ``base_date``."""
    sales = load(spark, source, "sales_statistic")
    before_first_cutoff, before_second_cutoff = (
        col("load_time") < start_of_day(add_days(base_date, days)) for days in (2, 5)
    )
    batches = [
        sales.filter(before_first_cutoff),
        sales.filter(before_second_cutoff & ~before_first_cutoff),
        sales.filter(~before_second_cutoff),
    ]
    return replay_deliveries(batches, schemas.TIMED_SALES, job)

"""Test that the sales streams read each batch once and still scale partition counts to its size."""

import pytest
from pyspark.sql.functions import udf

from bomcast.operators import shuffles
from bomcast.sources import schemas
from bomcast.sources.readers import read_stream
from bomcast.sources.scratch import rows_per_date_metric, compute_metrics
from bomcast.sources.tables import RollupTable
from bomcast.streaming.running import estimated_rows, for_each_batch
from bomcast.streaming.sales import (
    land_sales,
    read_landed,
    read_sliding_sales,
    track_sliding_sales,
)
from tests.compare import assert_rows_equal
from tests.tables import day, make_df, timestamp_at, make_sale


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Provide a function that appends rows, runs a stream until caught up and returns its input row count."""

    def run(job, rows):
        input_dir = f"{tmp_path}/inbox"
        make_df(spark, rows, schemas.TIMED_SALES).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        writer = job(read_stream(spark, input_dir, schemas.TIMED_SALES), target)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run


def test_sliding_windows_read_each_batch_once(deliver):
    assert deliver(track_sliding_sales, [make_sale(id_, 0) for id_ in range(20)]) == 20
    assert deliver(track_sliding_sales, [make_sale(id_, 1) for id_ in range(5)]) == 5


def test_sliding_window_partition_count_scales_with_batch_size(deliver, monkeypatch):
    partition_counts = []

    def fake_merge(table, change, label):
        partition_counts.append(change.rdd.getNumPartitions())

    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(RollupTable, "merge", fake_merge)
    deliver(track_sliding_sales, [make_sale(id_, 0) for id_ in range(4000)])
    assert partition_counts[0] >= 4000 / 200


def test_row_estimate_falls_back_to_count_when_batch_size_differs_from_file_size(
    spark, deliver
):
    estimates = []

    def job(sales, target):
        matched_sales = sales.join(spark.range(10**6).toDF("product_id"), "product_id")
        return for_each_batch(
            matched_sales,
            target,
            lambda batch_df, _: estimates.append(estimated_rows(batch_df)),
        )

    deliver(job, [make_sale(1, 0), make_sale(2, 0), make_sale(-1, 0)])
    assert estimates == [2]


def test_sliding_windows_count_duplicates_and_skip_invalid_rows(spark, deliver, target):
    invalid = [
        make_sale(None, 0),
        (1, 1.0, None, 0, timestamp_at(0)),
        (1, 1.0, "2024-02-30", 0, timestamp_at(0)),
    ]
    valid = [
        make_sale(1, 0, 2.0),
        make_sale(1, 0, 2.0),
        make_sale(1, 0, None),
        make_sale(1, 0, -1.0, pt=None),
    ]
    for rows in ([], invalid, valid + invalid):
        deliver(track_sliding_sales, rows)
    statistics = {0: (3, 0.0, 2.0, 4.0), None: (1, -1.0, -1.0, -1.0)}
    assert_rows_equal(
        read_sliding_sales(spark, target),
        [
            (1, pt, day(-n), day(7 - n), *statistics[pt])
            for pt in statistics
            for n in range(7)
        ],
    )


def test_landing_reads_each_batch_once(deliver):
    assert deliver(land_sales, [make_sale(id_, 0, late=id_) for id_ in range(20)]) == 20
    assert deliver(land_sales, [make_sale(id_, 0) for id_ in range(5)]) == 5


def test_repartition_for_write_evaluates_rows_once_and_splits_only_skewed_days(
    spark, monkeypatch
):
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_evaluation(number):
        evaluation_count.add(1)
        return number

    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 200)
    days = [day(0)] * 1900 + [day(-5), day(5)] * 20
    df = make_df(spark, list(enumerate(days)), "n int, day date")
    sizes = compute_metrics(df, sizes=rows_per_date_metric("day"))["sizes"]
    repartitioned_df = shuffles.repartition_for_write(
        df.withColumn("n", count_evaluation("n")), "day", sizes
    )
    partitions = [
        [row.day for row in partition]
        for partition in repartitioned_df.rdd.glom().collect()
    ]
    assert evaluation_count.value == sum(map(len, partitions)) == len(days)
    assert max(map(len, partitions)) <= 300
    assert [
        sum(day(offset) in partition for partition in partitions)
        for offset in (-5, 0, 5)
    ] == [1, 10, 1]


def test_small_write_uses_no_more_partitions_than_distinct_days(spark):
    df = make_df(spark, [(n, day(n % 2)) for n in range(50)], "n int, day date")
    sizes = compute_metrics(df, sizes=rows_per_date_metric("day"))["sizes"]
    assert shuffles.repartition_for_write(df, "day", sizes).rdd.getNumPartitions() == 2


def test_landing_deduplicates_edge_case_rows_within_and_across_batches(
    spark, deliver, target
):
    landed = [make_sale(1, 0, count) for count in (None, 0.0, float("nan"))] + [
        make_sale(1, 0, pt=None)
    ]
    landed += [
        (1, 1.0, "9999-12-31", 0, timestamp_at(0)),
        (1, 1.0, "2024-07-01", 0, None),
    ]
    late = [make_sale(1, 0, late=8), (1, 1.0, "1900-01-01", 0, timestamp_at(0))]
    invalid = [
        make_sale(None, 0),
        *((1, 1.0, text, 0, timestamp_at(0)) for text in (None, "", "2024-02-30")),
    ]
    all_null_row = (None, None, None, None, None)
    rows = [*landed, *late, *invalid, make_sale(1, 0, -0.0)]
    for batch in ([], [*rows, *rows, all_null_row, all_null_row], rows):
        deliver(land_sales, batch)
    expected = {"landed": landed, "late": late, "invalid": [*invalid, all_null_row]}
    assert_rows_equal(
        read_landed(spark, target).drop("day", "load_week", "batch"),
        [
            (*row, status)
            for status, status_rows in expected.items()
            for row in status_rows
        ],
    )

"""Tests that task count scales with input while task size stays bounded and results are unchanged."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from bomcast.operators import shuffles
from bomcast.plans.index import REPORTS
from bomcast.sources import schemas
from bomcast.streaming import online
from bomcast.streaming.running import replay_deliveries
from bomcast.streaming.sales import (
    land_sales,
    read_landed,
    read_prediction_points,
    recent_days_log,
    track_prediction_points,
)
from tests.compare import assert_rows_equal
from tests.tables import day, make_df, make_sale

TEST_ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so a few thousand rows need more partitions than the session default."""
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", TEST_ROWS_PER_TASK)


def make_daily_sales(products, days):
    return [
        make_sale(product_id, offset)
        for product_id in range(products)
        for offset in range(-days, 0)
    ]


def run_streaming_job(spark, job, *batches):
    batch_dfs = [make_df(spark, rows, schemas.TIMED_SALES) for rows in batches]
    return replay_deliveries(batch_dfs, schemas.TIMED_SALES, job)


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def count_rows_per_file(directory):
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


def assert_sizes_bounded(sizes, expected_total):
    assert sum(sizes) == expected_total and max(sizes) <= 2 * TEST_ROWS_PER_TASK


def test_rolling_feature_partitions_scale_with_output_row_count(
    spark, tables, small_tasks
):
    points = REPORTS["rolling_feature_history"](
        spark, tables(sales_statistic=make_daily_sales(150, 1))
    )
    assert_sizes_bounded(count_rows_per_partition(points), 150 * 30)


def test_online_models_are_independent_of_partition_count(spark, request):
    job = partial(online.learn_online, horizon=7)
    sales = make_daily_sales(20, 30)
    expected = online.model_table(spark, run_streaming_job(spark, job, sales)).read()
    request.getfixturevalue("small_tasks")
    target = run_streaming_job(spark, job, sales)
    assert_sizes_bounded(count_rows_per_file(f"{target}/days"), len(sales))
    assert_rows_equal(online.model_table(spark, target).read(), expected)


def test_recent_days_are_stored_and_aggregated_in_bounded_partitions(
    spark, small_tasks
):
    sales = make_daily_sales(2000, 2)
    target = run_streaming_job(spark, track_prediction_points, sales)
    assert_sizes_bounded(count_rows_per_file(f"{target}/recent_days"), len(sales))
    assert_sizes_bounded(
        count_rows_per_partition(recent_days_log(spark, target).read()), len(sales)
    )
    points = read_prediction_points(spark, target)
    assert_sizes_bounded(count_rows_per_partition(points), 2000)
    assert_rows_equal(
        points, [(id_, 0, day(0), 1.0, *[1.0, 1.0, 2.0] * 3) for id_ in range(2000)]
    )


def make_disjoint_material_tables(tables, products, materials, days):
    """Build tables where each product sells daily and uses two units of each of its unshared materials."""
    edges = [
        (f"{id_}", f"{id_}-{n}", 2.0)
        for id_ in range(products)
        for n in range(materials)
    ]
    return tables(
        sales_statistic=make_daily_sales(products, days),
        bom_product=[(id_,) for id_ in range(products)],
        product_composition=edges,
        material_stock=[(material, 0.0, 1.0, 3) for _, material, _ in edges],
    )


def test_policy_simulation_bounds_materials_per_partition(spark, tables, small_tasks):
    outcomes = REPORTS["material_policy_simulation"](
        spark, make_disjoint_material_tables(tables, 100, 10, 4)
    )
    rows = outcomes.select(spark_partition_id(), "used").collect()
    assert_sizes_bounded(
        [4 * size for size in Counter(partition for partition, _ in rows).values()],
        4000,
    )
    assert {used for _, used in rows} == {8.0}


def test_skew_aware_join_splits_hot_key_and_preserves_duplicates(spark, small_tasks):
    left_rows = [
        (key, n % 5) for key in ("hot", "plain", "lone", None) for n in range(10)
    ]
    right_rows = [
        *(("hot", n) for n in range(400)),
        ("plain", 0),
        ("plain", 0),
        (None, 0),
    ]
    joined, row_count = shuffles.skew_aware_join(
        make_df(spark, left_rows, "key string, day int"),
        make_df(spark, right_rows, "key string, n int"),
        "key",
    )
    expected = [
        (key, day, n)
        for key, day in left_rows
        for right_key, n in right_rows
        if key and key == right_key
    ]
    assert_rows_equal(joined, expected)
    assert (
        row_count == len(expected)
        and max(count_rows_per_partition(joined)) < len(expected) / 3
    )


def test_route_history_bounds_products_per_partition(spark, tables, small_tasks):
    products = [(id_, "A", 0) for id_ in range(2000)]
    source = tables(
        product=products,
        sales_statistic=make_daily_sales(2000, 1) + [make_sale(0, -1)] * 19,
    )
    periods = REPORTS["route_history"](spark, source)
    assert_sizes_bounded(count_rows_per_partition(periods), 2001)
    assert_rows_equal(periods.filter("result_type = 1"), [(0, day(0), day(14), 1, 15)])


def test_material_usage_partitions_scale_with_exploded_row_count(
    spark, tables, small_tasks
):
    usage = REPORTS["material_daily_usage"](
        spark, make_disjoint_material_tables(tables, 2, 400, 5)
    )
    assert_sizes_bounded(count_rows_per_partition(usage), 4000)
    assert_rows_equal(usage.select("used", "product_count").distinct(), [(2.0, 1)])


def test_landing_deduplicates_high_volume_day_and_bounds_file_size(spark, small_tasks):
    sales = make_daily_sales(2000, 1)
    null_count_sales = [make_sale(id_, -1, None) for id_ in range(1000)]
    target = run_streaming_job(
        spark, land_sales, sales + sales[:50], sales[:500] + null_count_sales
    )
    assert_sizes_bounded(count_rows_per_file(f"{target}/landed"), 3000)
    landed = read_landed(spark, target).drop("status", "day", "load_week", "batch")
    assert_rows_equal(landed, sales + null_count_sales)

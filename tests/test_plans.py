"""Test empty input handling and the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from bomcast.jobs.sales_loads import classify_sales
from bomcast.operators import shuffles
from bomcast.operators.recipes import explode_roots, build_bom_lines
from bomcast.plans.index import REPORTS

EDGE_COLUMNS = ["product_id", "composition_id", "composition_num"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_no_rows_for_empty_tables(
    spark, tables, request, together, name
):
    source = tables()
    assert (
        together(request.node, lambda name: REPORTS[name](spark, source).collect())
        == []
    )


@pytest.mark.parametrize(
    "name, start, end",
    [
        ("forecast_gate", "2024-06-01", "2024-07-01"),
        ("forecast_results", "2024-04-26", "2024-07-01"),
        ("forecast_backtest", "2024-03-15", "2024-07-15"),
    ],
)
def test_sales_are_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, tiny, plan_of, name, start, end
):
    (scan,) = re.findall("FileScan.*create_date.*", plan_of(REPORTS[name](spark, tiny)))
    assert f"GreaterThanOrEqual(create_date,{start})" in scan
    assert f"LessThan(create_date,{end})" in scan
    assert "load_time" not in scan


def test_sales_are_aggregated_before_single_shuffle_by_product(spark, tiny, plan_of):
    plan = plan_of(REPORTS["regression_forecast"](spark, tiny))
    shuffle_keys = [
        re.findall("([a-z_]+)#", keys) for keys in re.findall("Exchange (.*)", plan)
    ]
    assert shuffle_keys == [
        ["product_id"],
        ["product_id", "pt", "day"],
        ["product_id", "pt"],
    ]
    assert plan.count("ArrowEvalPython") == 1


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and lower AQE thresholds so that small skewed partitions are split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    monkeypatch.setattr(shuffles, "BROADCAST_BYTES", -1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def make_skewed_df(spark):
    """Build a DataFrame with a unique ``id`` and ``key`` set to 0 for a third of the rows."""
    return spark.range(1, 30_001, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def huge_recipe(spark):
    edges = make_skewed_df(spark).selectExpr("string(key)", "sha1(string(id))", "1D")
    return explode_roots(
        spark.range(30_000).filter("id = 0 OR id % 3 > 0"), edges.toDF(*EDGE_COLUMNS)
    )


def common_material(spark):
    edges = make_skewed_df(spark).selectExpr("sha1(string(id))", "string(key)", "1D")
    return build_bom_lines(edges.toDF(*EDGE_COLUMNS))


def best_seller(spark):
    columns = ["key AS product_id", "0 AS pt", "sha1(string(id)) AS create_date"]
    products = spark.range(30_000).selectExpr("id", "0 AS pt")
    return classify_sales(make_skewed_df(spark).selectExpr(*columns), products)


@pytest.mark.parametrize("join", [huge_recipe, common_material, best_seller])
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, as_if_large, plan_of, join
):
    df = join(spark)
    assert len(df.collect()) == 30_000
    plan = plan_of(df)
    assert "skew=true" in plan and "Broadcast" not in plan

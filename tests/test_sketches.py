"""Test that sketch estimates stay within their documented error bounds."""

import random

import pytest

from bomcast.plans import common_sql, sketches
from tests.compare import run_sql
from tests.tables import make_sale, write_tables


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write sales with one heavy hitter and too many products and rows for any sketch to be exact."""
    rng = random.Random(1)
    products = [
        *[7] * 30_000,
        *range(100, 40_000),
        *rng.choices(range(10, 90), k=14_000),
    ]
    sales = [
        make_sale(
            product,
            rng.randint(-7, -1),
            round(rng.expovariate(0.1), 2),
            rng.choice([0, 1]),
        )
        for product in products
    ]
    rng.shuffle(sales)
    return write_tables(tmp_path_factory.mktemp("busy"), sales_statistic=sales)


@pytest.fixture(params=["awkward", "busy"])
def source(request):
    return request.getfixturevalue(request.param)


def query_exact(source, sql):
    return run_sql(
        source, common_sql.build_query(common_sql.SALES_CTES, sql)
    ).fetchall()


def test_active_product_estimates_are_within_five_percent(spark, source):
    sql = """SELECT day + n::INT AS run_date, pt, count(*), count(DISTINCT product_id)
        FROM sold, range(1, 31) AS lags(n) GROUP BY GROUPING SETS ((run_date, pt), (run_date))"""
    exact = {row[:2]: row[2:] for row in query_exact(source, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_active_products(spark, source).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, (row_count, product_count) in exact.items():
        assert estimates[key] == (
            row_count,
            pytest.approx(product_count, rel=0.05, abs=2),
        )


def test_quantiles_are_observed_values_within_rank_error_bound(spark, source):
    sql = """SELECT product_id, list("count") FROM sales_statistic
        WHERE product_id IS NOT NULL AND "count" > 0 GROUP BY ALL"""
    values_by_product = dict(query_exact(source, sql))
    rows = sketches.approx_demand_quantiles(spark, source).collect()
    assert sorted(row.product_id for row in rows) == sorted(values_by_product)
    for row in rows:
        values = values_by_product[row.product_id]
        assert row[1:4] == (len(values), min(values), max(values))
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in values
            assert (
                sum(x < estimate for x in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(x <= estimate for x in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_heavy_hitters_include_all_frequent_products_and_exclude_rare_ones(
    spark, source
):
    sql = """SELECT date_trunc('week', day)::DATE AS week, product_id,
        sum(count(*)) OVER (PARTITION BY week), count(*) FROM sold GROUP BY week, product_id"""
    exact = {row[:2]: row[2:] for row in query_exact(source, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_heavy_products(spark, source).collect()
    }
    assert {
        key for key, (total, count) in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for key, (week_rows, estimate) in estimates.items():
        total, count = exact[key]
        assert (
            week_rows == total
            and count >= 0.001 * total
            and abs(estimate - count) <= 0.001 * total
        )

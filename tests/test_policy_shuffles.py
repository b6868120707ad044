"""Test how material usage is shuffled for the order policy simulation."""

import re

import pytest

from bomcast.operators.shuffles import ROWS_PER_TASK, flag_hot_keys
from bomcast.plans.stock import material_policy_simulation
from tests.compare import assert_rows_equal
from tests.tables import make_df, timestamp_at, make_sale

PRODUCTS = range(100)
OWN_MATERIALS = [(f"{id_}", f"m{id_}", 100.0) for id_ in PRODUCTS]
WATER = [(f"{id_}", "water", 1.0) for id_ in PRODUCTS]


@pytest.fixture
def simulate(spark, tables):
    """Return a function that simulates the policy for products selling one unit on each of two days."""

    def run(bom_lines, stock, extra_sales=()):
        sales = [make_sale(id_, offset) for id_ in PRODUCTS for offset in (-9, 0)]
        source = tables(
            sales_statistic=[*sales, *extra_sales],
            bom_product=[(id_,) for id_ in [*PRODUCTS, 0]],
            product_composition=bom_lines,
            material_stock=[
                (material, 0.0, 1.0, lead_days) for material, lead_days in stock
            ],
        )
        return material_policy_simulation(spark, source)

    return run


def shuffles_by_material(df):
    """Execute ``df`` and return the keys of each shuffle by material in its final plan."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    keys = re.findall(r"Exchange hashpartitioning\((material_id.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+", "", key) for key in keys)


def test_unskewed_usage_and_lead_times_are_each_shuffled_once(simulate):
    outcomes = simulate(OWN_MATERIALS, [("m0", 3)])
    assert shuffles_by_material(outcomes) == ["material_id"] * 2


def test_hot_material_is_preaggregated_by_day_without_changing_outcome(simulate):
    outcomes = simulate(OWN_MATERIALS + WATER, [("m0", 3), ("water", 3)])
    assert shuffles_by_material(outcomes) == ["material_id"] * 3 + ["material_id, day"]
    regular_row, hot_row = sorted(outcomes.collect())
    assert hot_row[1:] == regular_row[1:] and hot_row.used == 200.0


@pytest.mark.parametrize(
    "growth, hot", [(1, {"many"}), (ROWS_PER_TASK // 5, {"many", "two"})]
)
def test_hot_keys_are_flagged_relative_to_task_size(spark, growth, hot):
    keys = [*["many"] * 10, "two", "two", None, *map(str, range(87))]
    flagged = flag_hot_keys(
        make_df(spark, [(key,) for key in keys], "key string"), "key", growth
    )
    assert_rows_equal(flagged, [(key, key in hot) for key in keys])


def test_returns_one_outcome_per_stock_record_with_usage_and_lead_time(simulate):
    duplicate_stock = [("water", 1), ("water", 1), ("m0", 3), ("m0", -2)]
    ignored_stock = [("m1", None), (None, 1), ("unused", 1)]
    ignored_sales = [
        make_sale(None, 0),
        make_sale(0, 0, None),
        make_sale(0, 0, -4.0),
        (0, 1.0, None, 0, timestamp_at(0)),
    ]
    outcomes = simulate(
        OWN_MATERIALS + WATER,
        duplicate_stock + ignored_stock,
        [make_sale(0, 0), *ignored_sales],
    )
    assert_rows_equal(
        outcomes.select("material_id", "used"), [("water", 201.0), ("m0", 300.0)] * 2
    )


def test_returns_no_outcomes_for_empty_tables(spark, tables):
    assert_rows_equal(material_policy_simulation(spark, tables()), [])

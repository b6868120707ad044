"""Test reports against hand-computed results on small synthetic tables."""

from math import hypot, sqrt

import pytest

from bomcast.plans.index import REPORTS
from tests.compare import assert_rows_equal
from tests.tables import day, make_recipe_edit, timestamp_at, make_sale


def reference_descent_predictions(step_size, iterations):
    """Return the prediction after each gradient step for one unit a day (all features 1, label 7)."""
    weight, predictions = 0.0, []
    for iteration in range(1, iterations + 1):
        update = step_size / sqrt(iteration) * (1 + 11 * weight - 7)
        weight -= update
        predictions.append(1 + 11 * weight)
        if iteration > 1 and abs(update) * sqrt(11) < 0.001 * hypot(
            sqrt(10) * weight, 1 + weight
        ):
            break
    return predictions


def make_published_result(
    sku, pt, result_type, result, began="2024-06-24 02:00:00", intercept=1.0
):
    weights = ",".join(["0.5"] * 10)
    params, remark = [
        ("预测天数：7<br/>系数：0.5", "近两周销量：6.0"),
        (
            "步长：0.1<br/>迭代次数：60<br/>预测天数：7",
            f"平均方差：2.5<br/>截距：{intercept}<br/>权重：[{weights}]",
        ),
    ][result_type]
    return params, result, began[8:10], None, remark, began, sku, result_type, pt


# Product 1 sells one unit a day, product 2 two every Monday, and product 3 six on one Sunday.
CONSTANT_SALES_TABLES = {
    "product": [(1, "A", 0), (2, "B", 1), (3, "C", 1)],
    "sales_statistic": [
        *(make_sale(1, offset) for offset in range(-200, 14)),
        *(make_sale(2, offset, 2.0, pt=1) for offset in range(-196, 14, 7)),
        make_sale(3, -15, 6.0, pt=1),
    ],
    "shell_task_info": [
        make_published_result("A", 0, 1, 5.0),
        make_published_result(
            "A", 0, 1, 7.5, began="2024-06-17 02:00:00", intercept=9.0
        ),
        *[make_published_result("B", 1, 0, 3.0)] * 2,
        make_published_result("retired", 1, 0, 1.0),
    ],
}
REGRESSION_PREDICTION = reference_descent_predictions(0.1, 60)[-1]
REGRESSION_RESIDUAL = 7 - REGRESSION_PREDICTION
# Actual, predicted and naive-forecast units for product 3, keyed by run date offset.
SUNDAY = {-21: (6.0, 0.0, 0.0), -14: (0.0, 3.0, 6.0), -7: (0.0, 3.0, 0.0)}
_, BEST_STEP, BEST_ITERATIONS = min(
    (abs(reference_descent_predictions(step, iterations)[-1] - 7), step, iterations)
    for step in (0.01, 0.1, 0.5)
    for iterations in (20, 60, 200)
)
TUNED_PREDICTION = reference_descent_predictions(BEST_STEP, BEST_ITERATIONS)[-1]

# Product 1 requires 6 x and 3 y, product 2 requires 3 x and 1 y, 3 is purchased and 4 is blocked.
# The forecast is 4 units of product 1 and 2 of product 2.
BOM_TABLES = {
    "product": [(1, "A", 0), (2, "B", 0)],
    "sales_statistic": [
        *[make_sale(1, -2, 8.0), make_sale(2, -1, 4.0)],
        *[make_sale(1, 0), make_sale(3, 1, 5.0), make_sale(1, 2, 2.0)],
    ],
    "bom_product": [(1,), (2,), (2,), (3,), (4,)],
    "product_composition": [
        *[
            ("1", "a", 2.0),
            ("1", "y", 1.0),
            ("2", "a", 1.0),
            ("3", "3", 1.0),
            ("4", "x", None),
        ],
        *[("a", "x", 1.0), ("a", "x", 2.0), ("a", "y", 1.0), ("10", "a", 1.0000004)],
    ],
    "composition": [
        ("1", "x", 6.0, 0),
        ("1", "y", 2.0, 0),
        ("2", "x", 3.0, 0),
        ("9", "x", 1.0, 0),
    ],
    "composition_change": [
        make_recipe_edit(1, "a", "x", 9.0, offset=1.5),
        make_recipe_edit(2, "a", "x", 1.0, offset=1.5),
    ],
    "material_stock": [
        *[("x", 12.0, 1.0, 4), ("y", 5.0, 2.0, 4)],
        *[("a", 3.0, 99.0, 2), ("1", 1.0, None, 1)],
    ],
}
SAFETY_STOCK = 1.6448536269514722 * sqrt(55) * 2

CASES = [
    (
        "forecast_daily_split",
        CONSTANT_SALES_TABLES,
        [
            (product_id, pt, day(offset), weekly_units, share, weekly_units * share)
            for offset in range(7)
            for product_id, pt, weekly_units, share in [
                (1, 0, REGRESSION_PREDICTION, 1 / 7),
                (2, 1, 2.0, float(offset == 0)),
                (3, 1, 0.0, float(offset == 6)),
            ]
        ],
    ),
    (
        "rolling_feature_history",
        {"sales_statistic": [make_sale(9, 0, 2.0), make_sale(9, 0, 5.0)]},
        [
            (9, 0, day(age), 0.0, 2.0 * (age == 1))
            + tuple(
                value * (age <= days)
                for days in (7, 14, 30)
                for value in (2.0, 5.0, 7.0)
            )
            for age in range(1, 31)
        ],
    ),
    (
        "forecast_backtest",
        CONSTANT_SALES_TABLES,
        [
            (
                day(offset),
                0,
                1,
                1,
                7.0,
                REGRESSION_PREDICTION,
                abs(REGRESSION_RESIDUAL),
                abs(REGRESSION_RESIDUAL),
                0.0,
            )
            for offset in range(-42, 8, 7)
        ]
        + [
            (day(offset), 1, 0, 2, 2 + actual, 2 + forecast)
            + (
                abs(actual - forecast) / 2,
                abs(actual - forecast) / sqrt(2),
                abs(actual - naive) / 2,
            )
            for offset in range(-42, 8, 7)
            for actual, forecast, naive in [SUNDAY.get(offset, (0.0, 0.0, 0.0))]
        ],
    ),
    (
        "forecast_parameter_search",
        CONSTANT_SALES_TABLES,
        [
            (
                1,
                0,
                BEST_STEP,
                BEST_ITERATIONS,
                abs(TUNED_PREDICTION - 7),
                TUNED_PREDICTION,
            )
        ],
    ),
    (
        "gate_threshold_sweep",
        CONSTANT_SALES_TABLES | {"product": [(1, "A", 0)]},
        [
            (threshold, 0, 1, 1, abs(REGRESSION_RESIDUAL), abs(REGRESSION_RESIDUAL))
            for threshold in (0, 5, 10, 20)
        ]
        + [(threshold, 0, 1, 0, 0.0, 0.0) for threshold in (40, 80)],
    ),
    (
        "regression_convergence",
        CONSTANT_SALES_TABLES,
        [
            (
                step,
                iteration,
                1,
                int(iteration >= len(predictions)),
                *[(predictions[:iteration][-1] - 7) ** 2] * 2,
            )
            for step in (0.01, 0.1, 0.5)
            for predictions in [reference_descent_predictions(step, 1000)]
            for iteration in range(1, 201)
        ],
    ),
    (
        "route_history",
        {
            "product": [(1, "A", 0), (2, "B", 0)],
            "sales_statistic": [make_sale(1, -40, pt=5)] * 20,
        },
        [
            (1, day(-152), day(-40), 0, 113),
            (1, day(-39), day(-10), 1, 30),
            (1, day(-9), day(14), 0, 24),
            (2, day(-152), day(14), 0, 167),
        ],
    ),
    ("average_coefficient_fit", CONSTANT_SALES_TABLES, [(1, 16, 0.32, 2.97, 3.375)]),
    (
        "forecast_intervals",
        CONSTANT_SALES_TABLES,
        [
            (
                1,
                0,
                1,
                REGRESSION_PREDICTION,
                *[REGRESSION_RESIDUAL / sqrt(1 + REGRESSION_PREDICTION)] * 2,
                7.0,
                7.0,
            ),
            (2, 1, 0, 2.0, -1.5, 6.0, 0.0, 2 + 6 * sqrt(3)),
            (3, 1, 0, 0.0, -1.5, 6.0, 0.0, 6.0),
        ],
    ),
    (
        # The 20 residuals are 15 zeros and 1 through 5, so the 18th smallest is 3.
        "forecast_intervals",
        {
            "product": [(id_, "A", 0) for id_ in range(1, 6)],
            "sales_statistic": [make_sale(id_, -3, float(id_)) for id_ in range(1, 6)],
        },
        [
            (n, 0, 0, n / 2, 0.0, 3.0, n / 2, n / 2 + 3 * sqrt(1 + n / 2))
            for n in range(1, 6)
        ],
    ),
    (
        "seasonal_smoothing_forecast",
        CONSTANT_SALES_TABLES,
        [(1, 0, day(n), 0.05, 0.0, 1.0) for n in range(7)],
    ),
    (
        "intermittent_forecast",
        CONSTANT_SALES_TABLES,
        [
            (2, 1, 26, 2.0, 7 - 6 * 0.9**25, 14 / (7 - 6 * 0.9**25)),
            (3, 1, 1, 6.0, 168.0, 0.25),
        ],
    ),
    ("stored_model_scoring", CONSTANT_SALES_TABLES, [(1, "A", 0, "24", 6.0, 2.5, 1.0)]),
    (
        "published_forecast_accuracy",
        CONSTANT_SALES_TABLES,
        [
            ("24", 1, 0, 1, 0, 5.0, 7.0, 2.0),
            ("17", 1, 0, 1, 0, 7.5, 7.0, 0.5),
            ("24", 0, 1, 1, 1, 3.0, 2.0, 1.0),
        ],
    ),
    (
        "sales_source_audit",
        {
            "sales_statistic": [
                *[make_sale(1, 0, None)] * 2,
                *[
                    make_sale(1, -3, 0.0, late=3),
                    make_sale(1, 1, -1.0, late=-1),
                    make_sale(1, 0, late=0.5),
                ],
                (1, 1.0, "2024/07/01", 0, timestamp_at(0)),
            ]
        },
        [(day(0), 0, 5, 1, 2, 1, 1, 1, 1, 3), (day(1), 0, 1, 0, 0, 0, 0, 0, 1, 1)],
    ),
    (
        "product_sku_conflicts",
        {
            "product": [
                *[(1, "a", 0), (1, "a", 0), (2, " A ", 0), (3, "A", 1), (4, "A", 1)],
                *[(5, "é", 0), (6, "É", 0), (7, "", 0), (8, " ", 0)],
            ]
        },
        [("A", 0, 2, 2, 1, 2, False), ("A", 1, 2, 1, 3, 4, True)],
    ),
    (
        "sales_gaps",
        {
            "sales_statistic": [make_sale(1, 0, 2.0), make_sale(2, 0)] * 19
            + [
                make_sale(1, 0, 2.0),
                make_sale(1, 8),
                make_sale(1, 15),
                make_sale(2, 22),
            ]
        },
        [
            (1, 0, day(1), day(7), 7, 20, 40.0, False),
            (1, 0, day(16), day(22), 7, 22, 42.0, True),
        ],
    ),
    (
        "sales_outlier_days",
        {
            "sales_statistic": [
                make_sale(id_, n, 1.0 + n % 2) for id_ in (1, 2) for n in range(10)
            ]
            + [make_sale(1, 10, 9.0), make_sale(2, 10, 7.5)]
        },
        [(1, 0, day(10), 9.0, 10, 1.5, 6.0)],
    ),
    (
        "bom_recipe_lines",
        BOM_TABLES,
        [("1", "a", 2.0, False), ("1", "y", 1.0, True), ("2", "a", 1.0, False)]
        + [("4", "x", None, True), ("a", "x", 3.0, True), ("a", "y", 1.0, True)]
        + [("10", "a", 1.0000004, False)],
    ),
    (
        "bom_low_level_codes",
        BOM_TABLES,
        [("1", 0, 2, True), ("2", 0, 2, True), ("3", 0, 0, True)]
        + [("a", 1, 1, False), ("x", 2, 0, False), ("y", 2, 0, False)],
    ),
    (
        "bom_indented_listing",
        BOM_TABLES | {"bom_product": [(1,), (3,), (4,)]},
        [
            ("1", "1", "1", 0, 1.0, 1.0, False),
            ("1", "1>a", "a", 1, 2.0, 2.0, False),
            ("1", "1>a>x", "x", 2, 3.0, 6.0, True),
            ("1", "1>a>y", "y", 2, 1.0, 2.0, True),
            ("1", "1>y", "y", 1, 1.0, 1.0, True),
            ("3", "3", "3", 0, 1.0, 1.0, True),
        ],
    ),
    (
        "bom_cost_rollup",
        BOM_TABLES,
        [("1", 2, 0, 12.0, "x"), ("2", 2, 0, 5.0, "x"), ("3", 1, 1, 0.0, None)],
    ),
    (
        "bom_lead_time",
        BOM_TABLES,
        [("1", 7, "1>a>x", "x"), ("2", 6, "2>a>x", "x"), ("3", 0, "3", "3")],
    ),
    (
        "bom_buildable_units",
        BOM_TABLES,
        [("1", 1, "y", 0), ("2", 4, "x", 0), ("3", 0, "3", 1)],
    ),
    (
        "bom_edge_audit",
        {
            "product_composition": [
                *[("1", "1", 0.0), ("1", "1", -1.0)],
                *[(None, None, None), ("0", "07", 1.0)],
            ]
        },
        [("1", "1", issue, 2) for issue in ("self_loop", "repeated_pair")]
        + [("1", "1", issue, 1) for issue in ("zero_quantity", "negative_quantity")]
        + [
            (None, None, issue, 1)
            for issue in ("null_parent", "null_child", "null_quantity")
        ]
        + [("0", "07", "odd_id", 1)],
    ),
    ("bom_duplicate_recipes", BOM_TABLES, [("2", "10", 2, 1), ("10", "10", 2, 1)]),
    (
        "bom_published_drift",
        BOM_TABLES,
        [
            ("1", "y", 1, 2.0, 2.0, 1, 3.0, "changed"),
            ("2", "x", 1, 3.0, 3.0, 2, 3.0, "changed"),
            ("2", "y", 0, None, None, 2, 1.0, "added"),
            ("3", "3", 0, None, None, 1, 1.0, "added"),
            ("9", "x", 1, 1.0, 1.0, 0, None, "removed"),
        ],
    ),
    (
        "material_daily_usage",
        BOM_TABLES,
        [
            ("x", day(n), usage, 1)
            for n, usage in [(-2, 48.0), (-1, 12.0), (0, 6.0), (2, 12.0)]
        ]
        + [
            ("y", day(n), usage, 1)
            for n, usage in [(-2, 24.0), (-1, 4.0), (0, 3.0), (2, 6.0)]
        ]
        + [("3", day(1), 5.0, 1)],
    ),
    (
        "bom_edge_history",
        {
            "product_composition": [("a", "x", 1.0), ("a", "x", 2.0)],
            "composition_change": [
                *[
                    make_recipe_edit(1, "a", "x", 9.0, 1),
                    make_recipe_edit(2, "a", "x", 4.0, 1),
                ],
                *[
                    make_recipe_edit(4, "a", "x", None, 2),
                    make_recipe_edit(3, "a", "x", 5.0, 3),
                ],
            ],
        },
        [
            ("a", "x", None, timestamp_at(1), 3.0, None),
            ("a", "x", timestamp_at(1), timestamp_at(2), 4.0, 2),
            ("a", "x", timestamp_at(3), None, 5.0, 3),
        ],
    ),
    (
        "material_usage_dated_recipes",
        BOM_TABLES,
        [(day(0), "x", 6.0, 1), (day(0), "y", 3.0, 1), (day(1), "3", 5.0, 1)]
        + [(day(2), "x", 4.0, 1), (day(2), "y", 6.0, 1)],
    ),
    (
        "material_abc_classes",
        {
            "sales_statistic": [make_sale(id_, -1) for id_ in (1, 2, 3, 4)],
            "bom_product": [(1,), (2,), (3,), (4,)],
            "material_stock": [
                ("1", 0.0, 0.8, 0),
                ("2", 0.0, 0.15, 0),
                ("3", 0.0, 0.05, 0),
            ],
        },
        [("1", 80, 1, 0.8, "A"), ("2", 15, 2, 0.95, "B"), ("3", 5, 3, 1.0, "C")],
    ),
    (
        "material_demand_drivers",
        BOM_TABLES,
        [("x", 1, 1, 24.0, 0.8), ("x", 2, 2, 6.0, 0.2)]
        + [("y", 1, 1, 12.0, 6 / 7), ("y", 2, 2, 2.0, 1 / 7)],
    ),
    (
        "material_net_requirements",
        BOM_TABLES,
        [
            ("1", 4.0, 1.0, 4.0, 3.0, False),
            ("2", 2.0, 0.0, 2.0, 2.0, False),
            ("a", 0.0, 3.0, 8.0, 5.0, False),
            ("x", 0.0, 12.0, 15.0, 3.0, True),
            ("y", 0.0, 5.0, 8.0, 3.0, True),
        ],
    ),
    (
        "material_shortage_impact",
        BOM_TABLES,
        [(1, 4.0, 5 / 14, 10 / 7, 2), (2, 2.0, 5 / 14, 5 / 7, 2)],
    ),
    (
        "material_usage_forecast",
        BOM_TABLES,
        [("x", 2, 0, 30.0, 30.0), ("y", 2, 0, 14.0, 14.0)],
    ),
    (
        "material_plan_variance",
        BOM_TABLES,
        [
            ("x", 30.0, 10.0, -12.0, 0.0, -8.0),
            ("y", 14.0, 9.0, -5.0, 0.0, 0.0),
            ("3", 0.0, 5.0, 0.0, 5.0, 0.0),
        ],
    ),
    (
        "material_order_schedule",
        BOM_TABLES,
        [("1", "make", 3.0, 1, 1), ("2", "make", 2.0, 0, 0), ("a", "make", 5.0, 2, 3)]
        + [("x", "buy", 3.0, 4, 7), ("y", "buy", 3.0, 4, 7)],
    ),
    (
        # Selling 56 units on one of 56 days gives a daily mean of 1 and a variance of 55.
        "material_reorder_points",
        {
            "sales_statistic": [make_sale(id_, -56, 56.0) for id_ in (1, 2, 3)]
            + [make_sale(1, -57)],
            "bom_product": [(1,), (2,), (3,)],
            "material_stock": [
                ("1", 20.0, 1.0, 4),
                ("2", 20.0, 1.0, 4),
                ("3", 20.0, 1.0, None),
            ],
            "purchase_order": [
                (1, "1", 5.0, day(-9)),
                (2, "1", 5.0, day(4)),
                (3, "2", 50.0, day(5)),
            ],
        },
        [
            ("1", 1.0, sqrt(55), 20.0, 4, 10.0, SAFETY_STOCK, 4 + SAFETY_STOCK, False),
            ("2", 1.0, sqrt(55), 20.0, 4, 0.0, SAFETY_STOCK, 4 + SAFETY_STOCK, True),
            ("3", 1.0, sqrt(55), 20.0, None, None, None, None, None),
        ],
    ),
    (
        # Closing stock falls from 9 to 2, then cycles through 1, 0, -1, 6, 5, 4, 3, 2.
        "material_policy_simulation",
        CONSTANT_SALES_TABLES
        | {"bom_product": [(1,), (2,)], "material_stock": [("1", 0.0, 1.0, 3)]},
        [("1", 17, 140.0, 17, 17.0, (44 + 16 * 21 + 7) / 140)],
    ),
    (
        "material_idle_stock",
        BOM_TABLES
        | {
            "product": [(7, "G", 0)],
            "sales_statistic": [make_sale(2, -90), make_sale(1, -91)],
            "material_stock": [
                (item, 2.0, 1.5, 0) for item in ["1", "2", "7", "a", "x", "loose"]
            ],
        },
        [
            ("1", 2.0, 3.0, "products_unsold"),
            ("7", 2.0, 3.0, "products_unsold"),
            ("loose", 2.0, 3.0, "in_no_recipe"),
        ],
    ),
]


@pytest.mark.parametrize("name, rows, expected", CASES, ids=[case[0] for case in CASES])
def test_report_matches_hand_computed_rows(
    spark, tables, request, together, name, rows, expected
):
    def check_report(name, rows, expected):
        assert_rows_equal(REPORTS[name](spark, tables(**rows)), expected)

    together(request.node, check_report)

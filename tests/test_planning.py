"""Test reconciliation against a dense least-squares fit and the order policy against a Python loop."""

from collections import defaultdict
from math import sqrt
from statistics import NormalDist, fmean, pstdev

import numpy as np

from bomcast.plans import forecast_sql, materials_sql
from bomcast.plans.forecast import forecast_reconciliation
from bomcast.plans.stock import material_policy_simulation
from tests.compare import assert_rows_equal, run_sql


def test_reconciled_forecasts_match_weighted_least_squares(spark, awkward):
    series = run_sql(awkward, forecast_sql.SERIES_FORECASTS).fetchall()
    keys = [(product, pt) for level, product, pt, _ in series if level == "key"]
    summing_matrix = np.array(
        [
            [
                series_product in (None, product) and series_pt in (None, pt)
                for product, pt in keys
            ]
            for _, series_product, series_pt, _ in series
        ]
    )
    base = np.array([row[-1] for row in series])
    scale = np.sqrt(1 + base)
    reconciled = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix / scale[:, None], base / scale)[0]
    )
    assert np.abs(reconciled - base).max() > 1
    expected = [(*row, value) for row, value in zip(series, reconciled.tolist())]
    assert_rows_equal(forecast_reconciliation(spark, awkward), expected)


def reference_policy_outcome(usage, lead_days):
    orders = []
    closing_balances = []
    shortfalls = []
    order_count = 0
    for today, used in enumerate(usage[56:]):
        if today % 7 == 0:
            history = usage[today : today + 56]
            mean, stddev = (
                (fmean(history), pstdev(history)) if fmean(history) > 1e-9 else (0, 0)
            )
            reorder_point = mean * lead_days + NormalDist().inv_cdf(
                0.95
            ) * stddev * sqrt(lead_days)
            order_up_to_level = reorder_point + 7 * mean
        balance = closing_balances[-1] if closing_balances else order_up_to_level
        inventory_position = balance + sum(
            units for due, units in orders if due >= today
        )
        if reorder_point - inventory_position > 1e-6:
            order_count += 1
            orders.append((today + lead_days, order_up_to_level - inventory_position))
        closing_balances.append(
            balance + sum(units for due, units in orders if due == today) - used
        )
        shortfalls += [
            shortfall
            for shortfall in [min(used, -closing_balances[-1])]
            if shortfall > 1e-6
        ]
    avg_stock = fmean(units if units >= 1e-6 else 0 for units in closing_balances)
    return (
        order_count,
        sum(usage[56:]),
        len(shortfalls),
        sum(shortfalls, 0.0),
        avg_stock,
    )


def test_policy_simulation_matches_per_material_reference(spark, tiny):
    rows = run_sql(
        tiny,
        f"""SELECT material_id, greatest(lead_days, 0), day - DATE '2024-01-01' AS place, used
        FROM ({materials_sql.MATERIAL_DAILY_USAGE}) JOIN material_stock USING (material_id)
        WHERE lead_days IS NOT NULL AND place BETWEEN 0 AND 195""",
    )
    usage = defaultdict(dict)
    for material, lead_days, day_index, used in rows.fetchall():
        usage[material, lead_days][day_index] = used
    expected = [
        (
            material,
            *reference_policy_outcome(
                [daily_usage.get(day_index, 0.0) for day_index in range(196)], lead_days
            ),
        )
        for (material, lead_days), daily_usage in usage.items()
        if max(daily_usage) >= 56
    ]
    assert_rows_equal(material_policy_simulation(spark, tiny), expected)

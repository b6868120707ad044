"""Daily simulation of a reorder-point policy, vectorized across materials."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bomcast.functions.numbers import EPSILON
from bomcast.operators.regression import to_struct_array
from bomcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The reorder point is estimated from USAGE_DAYS of history; orders cover REVIEW_DAYS beyond it.
USAGE_DAYS = 56
REVIEW_DAYS = 7

_SHORTFALL_TOLERANCE = 1e-6
_OUTCOME_SCHEMA = "order_count int, used double, short_days int, short_units double, mean_stock double"


def simulate_reorder_policy(num_days: int, safety_factor: float) -> Column:
    """Simulate ``num_days`` days from each row's ``lead_days`` and ``usage`` and return metrics.

    ``usage`` is an array of (day, used), where day 0 is ``USAGE_DAYS`` before the simulation starts.
    """

    def simulate_batch(usage: pa.Array, lead_days: pa.Array) -> pa.Array:
        day_offsets, quantities = (
            field.to_numpy() for field in usage.flatten().flatten()
        )
        usage_matrix = np.zeros((len(usage), USAGE_DAYS + num_days))
        usage_matrix[
            np.repeat(np.arange(len(usage)), usage.value_lengths()), day_offsets
        ] = quantities
        metrics = _simulate_inventory(usage_matrix, lead_days.to_numpy(), safety_factor)
        return to_struct_array(
            {name: pa.array(values) for name, values in metrics.items()}
        )

    return arrow_udf(simulate_batch, _OUTCOME_SCHEMA)("usage", "lead_days")


def _simulate_inventory(
    usage: np.ndarray, lead_days: np.ndarray, safety_factor: float
) -> dict[str, np.ndarray]:
    demand = usage[:, USAGE_DAYS:]
    material_indices = np.arange(len(usage))
    num_days = demand.shape[1]
    # The last column of receipts accumulates orders due after the simulation ends.
    receipts = np.zeros((len(usage), num_days + 1))
    closing_stock = np.zeros_like(demand)
    order_counts = np.zeros(len(usage), np.int32)
    for day in range(num_days):
        if day % REVIEW_DAYS == 0:
            history = usage[:, day : day + USAGE_DAYS]
            mean = np.where(history.mean(axis=1) > EPSILON, history.mean(axis=1), 0)
            reorder_point = (mean > 0) * (
                mean * lead_days
                + safety_factor * history.std(axis=1) * np.sqrt(lead_days)
            )
            target_stock = reorder_point + REVIEW_DAYS * mean
        opening_stock = closing_stock[:, day - 1] if day else target_stock
        stock_position = opening_stock + receipts[:, day:].sum(axis=1)
        should_order = reorder_point - stock_position > _SHORTFALL_TOLERANCE
        order_counts += should_order
        receipts[
            material_indices, np.minimum(day + lead_days, num_days)
        ] += should_order * (target_stock - stock_position)
        closing_stock[:, day] = opening_stock + receipts[:, day] - demand[:, day]
    shortfall = np.minimum(demand, -closing_stock)
    return {
        "order_count": order_counts,
        "used": demand.sum(axis=1),
        "short_days": (shortfall > _SHORTFALL_TOLERANCE).sum(axis=1, dtype=np.int32),
        "short_units": shortfall.sum(axis=1, where=shortfall > _SHORTFALL_TOLERANCE),
        "mean_stock": closing_stock.sum(
            axis=1, where=closing_stock >= _SHORTFALL_TOLERANCE
        )
        / num_days,
    }

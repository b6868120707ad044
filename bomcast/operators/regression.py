"""Per-series linear regression.

Spark builds and scales the points and packs the 31 points of each series into one row. Spark has no
built-in for the iterative fit, so it runs in NumPy on the executors, vectorized per Arrow batch.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit

from bomcast.operators.features import (
    FEATURES,
    TRAINING_POINTS,
    scale_points,
    series_columns,
)
from bomcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Gradient descent converges when the update norm falls below this fraction of the weight norm.
STOP_TOLERANCE = 0.001

_MODEL_SCHEMA = "weights array<double>, intercept double, prediction double, mse double"
_TRACE_SCHEMA = (
    "step_size double, iteration int, key_count bigint, stopped_keys bigint, "
    "mse_sum double, max_mse double"
)


def pack_points(points: DataFrame) -> DataFrame:
    """Return one row per series with its scaled points in a flat, possibly empty ``points`` array."""
    point_sql = (
        f"if(point IS NULL, NULL, array(point, label, {', '.join(FEATURES)}, 1))"
    )
    packed_points = expr(f"flatten(sort_array(collect_list({point_sql}))) AS points")
    return scale_points(points).groupBy(*series_columns(points)).agg(packed_points)


def fit_gradient_descent(step_size: float | Column, iterations: int | Column) -> Column:
    """Fit packed ``points`` by full-batch gradient descent, returning null for an empty series.

    Weights are initialized to 0 and the intercept to 1. Iteration ``k`` uses a learning rate of
    ``step_size / sqrt(k)``. The model is the final iterate, not the least-squares optimum.
    """
    fit_udf = arrow_udf(
        _fit_gradient_descent_batch, f"{_MODEL_SCHEMA}, iterations_run int"
    )
    return fit_udf("points", lit(step_size).cast("double"), lit(iterations))


def ridge_model(penalty: float) -> Column:
    """Fit ridge regression to packed ``points``, minimizing MSE plus an L2 weight penalty."""

    def fit_batch(points: pa.Array) -> pa.Array:
        has_points, prediction_inputs, inputs, labels = _unpack_points(points)
        gram, cross_moment = _compute_moments(inputs, labels)
        penalty_matrix = np.diag([penalty] * len(FEATURES) + [0.0])
        weights = np.linalg.solve(gram + penalty_matrix, cross_moment[..., None])[
            ..., 0
        ]
        return _scatter_models(
            has_points, _build_model_fields(weights, prediction_inputs, inputs, labels)
        )

    return arrow_udf(fit_batch, _MODEL_SCHEMA)("points")


def compute_loss_history(
    packed_df: DataFrame, step_sizes: Sequence[float], iterations: int
) -> DataFrame:
    """Compute training loss across all series per iteration. Tasks emit only partial aggregates."""

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, inputs, labels = _unpack_points(batch.column("points"))
            if len(labels):
                for step_size in step_sizes:
                    yield _compute_batch_loss_history(
                        inputs, labels, float(step_size), iterations
                    )

    partial_losses_df = packed_df.select("points").mapInArrow(
        compute_partial_losses, _TRACE_SCHEMA
    )
    return partial_losses_df.groupBy("step_size", "iteration").agg(
        F.sum("key_count").alias("key_count"),
        F.sum("stopped_keys").alias("stopped_keys"),
        (F.sum("mse_sum") / F.sum("key_count")).alias("mean_mse"),
        F.max("max_mse").alias("max_mse"),
    )


def _unpack_points(points: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a mask of non-empty rows and their prediction inputs, training inputs and labels."""
    has_points = points.value_lengths().to_numpy() > 0
    values = (
        points.flatten().to_numpy().reshape(-1, TRAINING_POINTS + 1, len(FEATURES) + 3)
    )
    return has_points, values[:, 0, 2:], values[:, 1:, 2:], values[:, 1:, 1]


def _compute_moments(
    inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        inputs.mT @ inputs / TRAINING_POINTS,
        np.vecmat(labels, inputs) / TRAINING_POINTS,
    )


def _mse(weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.mean((np.matvec(inputs, weights) - labels) ** 2, axis=1)


def _iterate_gradient_descent(
    inputs: np.ndarray,
    labels: np.ndarray,
    step_sizes: np.ndarray,
    max_iterations: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each update, yield every series' weights and convergence iteration (0 if none yet)."""
    gram, cross_moment = _compute_moments(inputs, labels)
    weights = np.zeros_like(cross_moment)
    weights[:, -1] = 1.0
    converged_at = np.zeros(len(weights), dtype=np.int32)
    active = np.arange(len(weights))
    for iteration in count(1):
        old_weights = weights[active]
        gradient = np.matvec(gram, old_weights) - cross_moment
        new_weights = (
            old_weights - step_sizes[active, None] / np.sqrt(iteration) * gradient
        )
        tolerance = STOP_TOLERANCE * np.maximum(
            np.linalg.norm(new_weights, axis=1), 1.0
        )
        converged = (iteration > 1) & (
            np.linalg.norm(new_weights - old_weights, axis=1) < tolerance
        )
        weights[active] = new_weights
        converged_at[active[converged]] = iteration
        yield weights, converged_at
        # Weights that overflowed never become finite again, so skip their remaining iterations.
        still_active = (
            ~converged
            & (iteration < max_iterations[active])
            & np.isfinite(new_weights).all(axis=1)
        )
        if not still_active.any():
            return
        if not still_active.all():
            active = active[still_active]
            gram = gram[still_active]
            cross_moment = cross_moment[still_active]


def _fit_gradient_descent_batch(
    points: pa.Array, step_size: pa.Array, iterations: pa.Array
) -> pa.Array:
    has_points, prediction_inputs, inputs, labels = _unpack_points(points)
    max_iterations = iterations.to_numpy()[has_points]
    with np.errstate(over="ignore", invalid="ignore"):
        *_, (weights, converged_at) = _iterate_gradient_descent(
            inputs, labels, step_size.to_numpy()[has_points], max_iterations
        )
        fields = _build_model_fields(weights, prediction_inputs, inputs, labels)
    fields["iterations_run"] = pa.array(
        np.where(converged_at > 0, converged_at, max_iterations), pa.int32()
    )
    return _scatter_models(has_points, fields)


def _compute_batch_loss_history(
    inputs: np.ndarray, labels: np.ndarray, step_size: float, iterations: int
) -> pa.RecordBatch:
    key_count, metrics = len(labels), []
    updates = _iterate_gradient_descent(
        inputs, labels, np.full(key_count, step_size), np.full(key_count, iterations)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        for weights, converged_at in updates:
            losses = _mse(weights, inputs, labels)
            metrics.append((np.count_nonzero(converged_at), losses.sum(), losses.max()))
    metrics += metrics[-1:] * (iterations - len(metrics))
    converged_counts, mse_sums, max_mses = zip(*metrics)
    return pa.record_batch(
        {
            "step_size": np.full(iterations, step_size),
            "iteration": np.arange(1, iterations + 1, dtype=np.int32),
            "key_count": np.full(iterations, key_count),
            "stopped_keys": converged_counts,
            "mse_sum": mse_sums,
            "max_mse": max_mses,
        }
    )


def _build_model_fields(
    weights: np.ndarray,
    prediction_inputs: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> dict[str, pa.Array]:
    return {
        "weights": to_list_array(weights[:, :-1]),
        "intercept": pa.array(weights[:, -1]),
        "prediction": pa.array(np.vecdot(prediction_inputs, weights)),
        "mse": pa.array(_mse(weights, inputs, labels)),
    }


def _scatter_models(has_points: np.ndarray, fields: dict[str, pa.Array]) -> pa.Array:
    """Align fitted models with their input rows, using null for rows without points."""
    return to_struct_array(fields).take(
        pa.array(np.cumsum(has_points) - 1, mask=~has_points)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct_array(fields: dict[str, pa.Array]) -> pa.Array:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

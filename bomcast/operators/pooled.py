"""Pooled models fitted across all series, so that slow movers share training data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

from bomcast.operators.features import FEATURES
from bomcast.session import register_pickle_by_value
from bomcast.sources.scratch import checkpoint_observing

register_pickle_by_value(__name__)

# Spline knots for log-transformed totals, at about 1, 3, 11, 32 and 147 units.
SPLINE_KNOTS = (0.75, 1.5, 2.5, 3.5, 5.0)


def log_units(units: str) -> str:
    """Return SQL for ``ln(1 + units)``, clipping negatives to 0, to put all series on one scale."""
    return f"log1p(greatest({units}, 0))"


def log_inputs() -> list[str]:
    """Return SQL expressions for the ten log-transformed features."""
    return [log_units(name) for name in FEATURES]


def spline_inputs() -> list[str]:
    """Return ``log_inputs`` plus a linear spline basis for each total.

    Trimmed totals, which exclude the largest posting, distinguish steady sales from one bulk order.
    """
    trimmed = [log_units(f"sum{days} - max{days}") for days in (7, 14, 30)]
    totals = [log_units(f"sum{days}") for days in (7, 14, 30)] + trimmed
    hinge_terms = [
        f"greatest({total} - {knot}D, 0)" for total in totals for knot in SPLINE_KNOTS
    ]
    return [*log_inputs(), *trimmed, *hinge_terms]


def _linear_predictor(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = [
        f"{expr} * {float(weight)}D"
        for expr, weight in zip(features, weights, strict=True)
    ]
    return F.expr(" + ".join([f"{float(intercept)}D", *terms]))


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit a ridge (L2-regularized) regression and return its prediction as a column expression.

    The normal equations are accumulated in one pass. Their size is independent of the row count.
    """
    num_cols = len(features) + 2

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_cols, num_cols))
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            partial_gram += columns @ columns.T
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "total": partial_gram.ravel()}
        )

    select_exprs = [
        f"{expr} AS x{i}" for i, expr in enumerate([*features, "1D", label])
    ]
    partial_sums = train_df.selectExpr(*select_exprs).mapInArrow(
        compute_gram_matrix, "cell bigint, total double"
    )
    gram = np.zeros((num_cols, num_cols))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        gram.flat[cell] = total
    if gram[-2, -2] == 0:
        return lit(0.0)
    moments = gram / gram[-2, -2]
    penalty_matrix = np.diag([penalty] * len(features) + [0.0])
    *weights, intercept = np.linalg.solve(
        moments[:-1, :-1] + penalty_matrix, moments[:-1, -1]
    )
    return _linear_predictor(features, weights, intercept)


def fit_logistic(
    train_df: DataFrame, outcome: Column, penalty: float
) -> tuple[Column, float]:
    """Fit a logistic regression on ``log_inputs``; return the probability column and the base rate.

    Slow movers produce many duplicate examples, so these are deduplicated and weighted by count.
    """
    example_counts = train_df.groupBy(
        *FEATURES, outcome.cast("double").alias("outcome")
    ).count()
    feature_vector = array_to_vector(array(*map(F.expr, log_inputs())))
    weighted_examples, metrics = checkpoint_observing(
        example_counts.select(feature_vector.alias("inputs"), "outcome", "count"),
        rate="coalesce(sum(outcome * count) / sum(count), 0)",
    )
    if metrics["rate"] in (0, 1):
        return lit(metrics["rate"]), metrics["rate"]
    model = LogisticRegression(
        featuresCol="inputs",
        labelCol="outcome",
        weightCol="count",
        regParam=penalty,
        tol=1e-4,
    ).fit(weighted_examples)
    log_odds = _linear_predictor(
        log_inputs(), model.coefficients.toArray(), model.intercept
    )
    return 1 / (1 + exp(-log_odds)), metrics["rate"]

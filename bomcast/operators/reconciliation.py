"""Reconcile forecasts across the key, product, pt and total levels using weighted least squares.

At the optimum, each key differs from its base forecast by its variance times the sum of two
adjustments: one for its product and one for its pt, which includes the grand total's. Given the pt
adjustments, each product adjustment has a closed form. Substituting it leaves one linear equation
per pt, whose coefficients are sums over products. Only those sums are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from bomcast.functions.numbers import EPSILON, zero_if_negligible
from bomcast.operators.sales import KEY
from bomcast.sources.scratch import checkpoint, checkpoint_observing

# The pt equations are solved on the driver, so inputs with more distinct pt values are rejected.
MAX_DISTINCT_PT = 1000


def reconcile(series: DataFrame) -> DataFrame:
    """Add a ``reconciled`` forecast to rows of product_id, pt and a non-negative ``base``.

    A null id denotes the aggregate over that id, and every aggregate row must be present. The result
    is coherent and minimizes the sum of squared changes, each divided by its ``variance``, 1 + base.
    """
    series, metrics = checkpoint_observing(
        series.selectExpr(*KEY, "base", "1 + base AS variance"),
        pts="count(if(product_id IS NULL, pt, NULL))",
    )
    if metrics["pts"] > MAX_DISTINCT_PT:
        raise ValueError(
            f"cannot reconcile {metrics['pts']} pt; the most is {MAX_DISTINCT_PT}"
        )
    product_window = Window.partitionBy("product_id")
    pt_variance = when(isnotnull("pt"), struct("pt", "variance"))
    bottom_level = checkpoint(
        series.filter("product_id IS NOT NULL")
        .withColumn(
            "gap", F.sum(expr("if(pt IS NULL, -base, base)")).over(product_window)
        )
        .withColumn("give", F.sum("variance").over(product_window))
        .withColumn("siblings", collect_list(pt_variance).over(product_window))
        .filter("pt IS NOT NULL")
    )
    adjustments = (
        _solve_pt_adjustments(bottom_level, series.filter("product_id IS NULL"))
        if metrics["pts"]
        else {0: 0.0}
    )
    adjustment_map = map_from_arrays(
        lit(list(adjustments)), lit(list(adjustments.values()))
    )
    residual = aggregate(
        "siblings", "gap", lambda acc, x: acc - x.variance * adjustment_map[x.pt]
    )
    adjusted = col("base") - col("variance") * (
        residual / col("give") + adjustment_map[col("pt")]
    )
    aggregates = (
        bottom_level.withColumn("value", adjusted)
        .cube(*KEY)
        .agg(F.sum("value").alias("value"))
    )
    return (
        series.unionByName(aggregates, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.max("base").alias("base"),
            zero_if_negligible(F.max("value"), EPSILON).alias("reconciled"),
        )
    )


def _solve_pt_adjustments(
    bottom_level: DataFrame, totals: DataFrame
) -> dict[int, float]:
    """Solve the linear system for the adjustment of each pt.

    The sums per pt are ``intercept - response @ adjustments``. Each adjustment equals the weighted
    residual of its pt sum plus that of the grand total.
    """
    base_by_pt = {row.pt: row.base for row in totals.collect()}
    total = base_by_pt.pop(None)
    pt_index = {pt: i for i, pt in enumerate(base_by_pt)}
    base = np.array(list(base_by_pt.values()))
    coefficients = (
        bottom_level.selectExpr("*", "explode(siblings) AS other")
        .groupBy("pt", col("other.pt").alias("other_pt"))
        .agg(
            expr(
                "sum(variance * (int(pt = other.pt) - other.variance / give)) AS response"
            ),
            expr("sum(if(pt = other.pt, base - variance * gap / give, 0)) AS free"),
        )
    )
    response = np.zeros((len(base), len(base)))
    intercept = np.zeros(len(base))
    for row in coefficients.collect():
        response[pt_index[row.pt], pt_index[row.other_pt]] = row.response
        intercept[pt_index[row.pt]] += row.free
    weights = np.diag(1 / (1 + base)) + 1 / (1 + total)
    weighted_residuals = (intercept - base) / (1 + base) + (intercept.sum() - total) / (
        1 + total
    )
    adjustments = np.linalg.solve(
        np.eye(len(base)) + weights @ response, weighted_residuals
    )
    return dict(zip(base_by_pt, adjustments.tolist()))

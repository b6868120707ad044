"""Sliding-window features and labels.

Each point has an anchor date. Its features aggregate individual transactions over the 1, 7, 14 and
30 days before the anchor, and its label is the total over the horizon starting at the anchor. Each
day with sales is exploded to the few anchors it affects and then aggregated conditionally, so days
without sales need no processing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr

from bomcast.functions.dates import add_days
from bomcast.operators.sales import KEY
from bomcast.operators.shuffles import repartition_by_keys
from bomcast.sources.scratch import compute_metrics

# Model inputs, in the same order as the weights. Each name is a statistic and its lookback in days.
FEATURES = [
    "min1",
    "min7",
    "max7",
    "sum7",
    "min14",
    "max14",
    "sum14",
    "min30",
    "max30",
    "sum30",
]
LOOKBACK_DAYS = 30
TRAINING_POINTS = 30
PREDICTION_POINT = -1

POINT_COLUMNS = ["point", "anchor", "label", *FEATURES]
# Memory used by one point during aggregation, as a multiple of a narrow row.
_POINT_WIDTH = 3


def history_start_date(run_date: date, horizon: int) -> date:
    """Return the earliest date that can affect a forecast."""
    return add_days(run_date, -(horizon + TRAINING_POINTS - 1 + LOOKBACK_DAYS))


def feature_aggregates() -> list[Column]:
    """Build the ten feature aggregates over daily statistics ``lag`` days before the anchor."""

    def build_aggregate(name: str) -> Column:
        statistic, days = name[:3], name[3:]
        agg_sql = (
            f"{statistic}({statistic}_count) FILTER (WHERE lag >= 1 AND lag <= {days})"
        )
        return expr(f"coalesce({agg_sql}, 0) AS {name}")

    return [build_aggregate(name) for name in FEATURES]


def _label_aggregate(statistic: str = "sum_count") -> Column:
    return expr(f"coalesce(sum({statistic}) FILTER (WHERE lag <= 0), 0) AS label")


def build_points(
    series: DataFrame,
    horizon: int | str,
    training_points: int = TRAINING_POINTS,
    label: str = "sum_count",
) -> DataFrame:
    """Build the training points and the prediction point for each series as of its ``run_date``.

    ``horizon`` is a number of days or the column that holds it, and ``label`` names the daily
    statistic to sum over that period. Training point ``i`` is anchored ``horizon + i`` days before
    the run date, so point 0 covers the latest fully observed period. The prediction point is
    anchored at the run date and has label 0. Other columns are passed through. A series whose
    ``history`` is null yields a single row with a null ``point``.
    """
    passthrough_cols = [name for name in series.columns if name != "history"]
    oldest_point = training_points - 1
    window_days = f"(bigint({horizon}) + {LOOKBACK_DAYS})"
    first_affected = f"int(greatest({PREDICTION_POINT}, age - {window_days}))"
    affected_points = f"sequence({first_affected}, least({oldest_point}, age - 1))"
    anchor_age = f"if(point = {PREDICTION_POINT}, 0, bigint({horizon}) + point)"
    # The appended null entry has a null age, so it explodes to every anchor and fills any gaps.
    explode_history_sql = "inline_outer(array_append(history, NULL))"
    return (
        series.selectExpr(
            *passthrough_cols, "history IS NOT NULL AS wanted", explode_history_sql
        )
        .selectExpr("*", "datediff(run_date, day) AS age")
        .filter(f"age IS NULL OR age >= 1 AND age <= {window_days} + {oldest_point}")
        .selectExpr("*", f"explode_outer(if(wanted, {affected_points}, NULL)) AS point")
        .selectExpr("*", f"age - {anchor_age} AS lag")
        .groupBy(*passthrough_cols, "point")
        .agg(_label_aggregate(label), *feature_aggregates())
        .selectExpr("*", f"date_sub(run_date, try_cast({anchor_age} AS int)) AS anchor")
    )


def series_columns(points: DataFrame) -> list[str]:
    """Return the columns passed through by ``build_points``, which identify a series."""
    return [name for name in points.columns if name not in POINT_COLUMNS]


def with_feature_bounds(points: DataFrame) -> DataFrame:
    """Add ``low_*`` and ``high_*`` columns with each feature's minimum and maximum per series."""
    over_clause = f"OVER (PARTITION BY {', '.join(series_columns(points))})"
    min_exprs = [f"min({name}) {over_clause} AS low_{name}" for name in FEATURES]
    max_exprs = [f"max({name}) {over_clause} AS high_{name}" for name in FEATURES]
    return points.selectExpr("*", *min_exprs, *max_exprs)


def min_max_scale_sql(name: str) -> str:
    """Return SQL that min-max scales a feature to [0, 1]. A constant feature becomes 1."""
    return f"coalesce(try_divide({name} - low_{name}, high_{name} - low_{name}), 1)"


def scale_points(points: DataFrame) -> DataFrame:
    """Min-max scale the features per series. The bounds include the prediction point."""
    columns = [
        f"{min_max_scale_sql(name)} AS {name}" if name in FEATURES else name
        for name in points.columns
    ]
    return with_feature_bounds(points).selectExpr(*columns)


def build_rolling_points(
    daily_sales: DataFrame, horizon: int, by: Sequence[str] = KEY
) -> DataFrame:
    """Build a point for every ``anchor`` with a transaction in the preceding 30 days.

    A task holds all points of its series in memory, so an initial scan computes an upper bound on
    the number of points, which determines the partition count.
    """
    window_days = horizon + LOOKBACK_DAYS
    max_anchors = expr(
        f"least(count(*) * {window_days}, datediff(max(day), min(day)) + {window_days})"
    )
    metrics = compute_metrics(
        daily_sales.groupBy(*by).agg(max_anchors.alias("anchors")),
        points="sum(anchors)",
    )
    daily_stats = daily_sales.select(*by, "day", "min_count", "max_count", "sum_count")
    return (
        repartition_by_keys(
            daily_stats, *KEY, held=_POINT_WIDTH * (metrics["points"] or 0)
        )
        .selectExpr("*", f"explode(sequence({1 - horizon}, {LOOKBACK_DAYS})) AS lag")
        .groupBy(*by, date_add("day", "lag").alias("anchor"))
        .agg(
            _label_aggregate(), *feature_aggregates(), F.max("lag").alias("longest_lag")
        )
        .filter("longest_lag > 0")
        .drop("longest_lag")
    )

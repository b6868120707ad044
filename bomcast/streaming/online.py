"""Online linear regression per key, updated as each day closes without a full refit.

A key's state is its moment matrix: exponentially decayed sums of cross products of features and
label. The moments determine a ridge model exactly and are linear in the training points. A batch
therefore retracts the points that its sales change and adds their new values, along with any newly
complete points. Arbitrarily late data is handled, and the models do not depend on batch boundaries.
"""

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, least, lit
from pyspark.sql.streaming import DataStreamWriter

from bomcast.operators.features import FEATURES, LOOKBACK_DAYS, build_rolling_points
from bomcast.operators.gate import catalogue_keys
from bomcast.operators.regression import to_list_array, to_struct_array
from bomcast.operators.sales import (
    KEY,
    KEY_DAY,
    combine_statistics,
    aggregate_daily_sales,
    filter_valid_sales,
)
from bomcast.operators.shuffles import prepare_lookup_table, repartition_by_keys
from bomcast.session import register_pickle_by_value
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS
from bomcast.sources.ledger import KeyedTable, AggregateLog
from bomcast.sources.readers import load
from bomcast.sources.scratch import compute_metrics
from bomcast.streaming.running import for_each_batch, replay_sales

register_pickle_by_value(__name__)

# Daily decay factor applied to each training point's weight.
FORGETTING_FACTOR = 0.97
# L2 penalty on the weights of standardized features.
RIDGE_PENALTY = 1.0

_MOMENT_MATRIX_DIM = len(FEATURES) + 2
_DAILY_STATE_SCHEMA = (
    "product_id bigint, pt int, day date, reached date, "
    "min_count double, max_count double, sum_count double"
)
_FIT_SCHEMA = (
    "moments array<double>, weights array<double>, intercept double, prediction double"
)
MODEL_SCHEMA = (
    f"product_id bigint, pt int, run_date date, points_seen int, {_FIT_SCHEMA}"
)


def model_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the ``learn_online`` model table, with each model's forecast as of ``run_date``."""
    return KeyedTable(spark, f"{target}/models", MODEL_SCHEMA, KEY)


def read_models(spark: SparkSession, target: str, products: DataFrame) -> DataFrame:
    """Return the model and forecast for every catalogue key.

    A key with no sales records in 30 days is forecast at 0 and keeps the ``run_date`` of its last
    update. A key that never had a sales record has no model.
    """
    models = model_table(spark, target).read().drop("moments")
    catalogue_models = catalogue_keys(products).join(models, KEY, "left")
    return catalogue_models.fillna(0, ["points_seen", "prediction"])


def learn_online(
    sales: DataFrame,
    target: str,
    horizon: int,
    start: date | None = None,
    open_days: int = 0,
) -> DataStreamWriter:
    """Incrementally train a model per product and pt on all sales, or those since ``start``.

    A key has a point for every day with a sales record in the preceding 30 days. Days are closed up
    to the high-water mark of sale dates, minus ``open_days``. A future-dated record advances that
    mark only to its arrival date, and is used for training once its own day closes.
    """
    daily_log = AggregateLog(
        sales.sparkSession, f"{target}/days", _DAILY_STATE_SCHEMA, combine_statistics
    )
    models = model_table(sales.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = repartition_by_keys(batch_df, *KEY_DAY, held=batch_df.count())
        daily_stats = aggregate_daily_sales(batch_df, [*KEY_DAY, "reached"])
        daily_log.add(
            daily_stats.drop("row_count", "positive_rows", "positive_sum"), batch_id
        )
        history = daily_log.parts(before=batch_id).withColumn("fresh", lit(False))
        history = history.unionByName(
            daily_log.entries(batch_id).withColumn("fresh", lit(True))
        )
        models.upsert(
            *_update_models(models.read(), history, horizon, open_days), batch_id
        )

    capped_day = least("day", col("load_time").cast("date")).alias("reached")
    valid_sales = filter_valid_sales(sales, start).select(*KEY_DAY, capped_day, "units")
    return for_each_batch(valid_sales, target, process_batch)


def _update_models(
    models: DataFrame, daily_stats: DataFrame, horizon: int, open_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the models updated by ``fresh`` rows (new sales or newly closed days) and their keys."""
    high_water_marks = compute_metrics(
        daily_stats,
        old="unix_date(coalesce(max(reached) FILTER (WHERE NOT fresh), max(reached)))",
        new="unix_date(max(reached))",
    )
    old_cutoff, new_cutoff = (
        f"date_from_unix_date({(day or 0) + 1 - open_days})"
        for day in high_water_marks.values()
    )
    history_days = horizon + LOOKBACK_DAYS
    changed_keys = prepare_lookup_table(
        daily_stats.filter(
            f"fresh OR {old_cutoff} < {new_cutoff} AND datediff({old_cutoff}, day) <= {history_days}"
        )
        .groupBy(*KEY)
        .agg(expr(f"least(min(day) FILTER (WHERE fresh), {old_cutoff}) AS since"))
    )
    signed_stats = (
        daily_stats.join(changed_keys, KEY)
        .filter(f"datediff(since, day) <= {history_days} AND day < {new_cutoff}")
        .selectExpr("*", "explode(if(fresh, array(1), array(1, -1))) AS sign")
    )
    is_latest = f"anchor = {new_cutoff} AND sign = 1"
    is_complete = (
        f"datediff(if(sign = 1, {new_cutoff}, {old_cutoff}), anchor) >= {horizon}"
    )
    weight = (
        f"sign * pow({FORGETTING_FACTOR}, datediff({new_cutoff}, anchor) - {horizon})"
    )
    features = ", ".join(FEATURES)
    point = f"array({weight}, {features}, 1, label)"
    points = (
        build_rolling_points(signed_stats, horizon, by=[*KEY, "since", "sign"])
        .filter(f"datediff(since, anchor) < {horizon}")
        .groupBy(*KEY)
        .agg(
            expr(f"collect_list(if({is_complete}, {point}, NULL)) AS points"),
            expr(f"sum(if({is_complete}, sign, 0)) AS added"),
            expr(f"max(if({is_latest}, array({features}, 1), NULL)) AS latest"),
        )
    )
    decayed_moments = f"transform(moments, total -> total * pow({FORGETTING_FACTOR}, datediff({new_cutoff}, run_date)))"
    fit = arrow_udf(_partial_fit, _FIT_SCHEMA)(
        expr(f"coalesce({decayed_moments}, array_repeat(0D, {_MOMENT_MATRIX_DIM**2}))"),
        expr("coalesce(flatten(points), array())"),
        expr(f"coalesce(latest, array_repeat(0D, {_MOMENT_MATRIX_DIM - 1}))"),
    )
    points_seen = "int(coalesce(points_seen, 0) + coalesce(added, 0)) AS points_seen"
    fitted = (
        changed_keys.join(points, KEY, "left")
        .join(models, KEY, "left")
        .withColumn("fit", fit)
    )
    return fitted.selectExpr(
        *KEY, f"{new_cutoff} AS run_date", points_seen, "fit.*"
    ), changed_keys.select(*KEY)


def _partial_fit(moments: pa.Array, points: pa.Array, latest: pa.Array) -> pa.Array:
    """Add each key's weighted points to its moment matrix, and solve the ridge regression."""
    moment_sums = (
        moments.flatten()
        .to_numpy()
        .reshape(-1, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM)
        .copy()
    )
    for key_moments, flat_points in zip(moment_sums, points):
        point_matrix = flat_points.values.to_numpy().reshape(-1, _MOMENT_MATRIX_DIM + 1)
        key_moments += (point_matrix[:, 1:].T * point_matrix[:, 0]) @ point_matrix[
            :, 1:
        ]
    second_moments = moment_sums / np.maximum(
        moment_sums[:, -2:-1, -2:-1], np.finfo(float).tiny
    )
    means = second_moments[:, -2]
    covariance = second_moments - means[:, :, None] * means[:, None, :]
    feature_covariance = covariance[:, :-2, :-2]
    # Adding 1 to each variance prevents a near-constant feature from getting a huge weight.
    penalty = RIDGE_PENALTY * (feature_covariance + 1.0) * np.eye(len(FEATURES))
    weights = np.linalg.solve(feature_covariance + penalty, covariance[:, :-2, -1:])[
        ..., 0
    ]
    intercept = means[:, -1] - np.vecdot(weights, means[:, :-2])
    inputs = latest.flatten().to_numpy().reshape(-1, _MOMENT_MATRIX_DIM - 1)
    return to_struct_array(
        {
            "moments": to_list_array(moment_sums.reshape(len(moment_sums), -1)),
            "weights": to_list_array(weights),
            "intercept": pa.array(intercept),
            "prediction": pa.array(
                np.vecdot(np.c_[weights, intercept], inputs).clip(0.0)
            ),
        }
    )


def stream_online_regression(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Replay all sales through ``learn_online``, and return each key's final model and forecast."""
    job = partial(learn_online, horizon=DEFAULT_SETTINGS.predict_days)
    target = replay_sales(spark, source, job, run_date)
    return read_models(spark, target, load(spark, source, "product"))

"""Tests for streaming jobs with restarts, replayed batches, duplicates and out-of-order data."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from bomcast.jobs.recipe_edits import BomStore
from bomcast.operators.forecast import forecast_keys, forecast_series
from bomcast.operators.gate import catalogue_keys
from bomcast.operators.pooled import log_units
from bomcast.operators.recipe_changes import ROOT_EXPLOSION_SCHEMA
from bomcast.operators.sales import KEY
from bomcast.plans.evaluation import load_series_with_actuals
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import DEFAULT_SETTINGS
from bomcast.sources import schemas
from bomcast.sources.ledger import AggregateLog
from bomcast.sources.readers import load, read_stream
from bomcast.streaming import online
from bomcast.streaming.forecast import (
    alert_table,
    forecast_table,
    refresh_forecast,
    watch_overruns,
)
from bomcast.streaming.materials import (
    draw_down_stock,
    maintain_explosion,
    read_depletion,
)
from bomcast.streaming.running import replay_deliveries
from bomcast.streaming.sales import (
    land_sales,
    read_landed,
    read_prediction_points,
    read_sliding_sales,
    recent_days_log,
    track_prediction_points,
    track_sliding_sales,
)
from tests.compare import assert_rows_equal
from tests.tables import (
    day,
    make_recipe_edit,
    make_df,
    timestamp_at,
    make_sale,
    make_steady_sales,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source, run a job on all available data and return its target path.

    With ``replayed``, rerun the job without its last checkpoint commit to simulate a crash.
    """
    source_dir = f"{tmp_path}/inbox"
    target = tmp_path / "target"

    def append_and_run(job, rows, schema=schemas.TIMED_SALES, replayed=False):
        make_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        for attempt in range(1 + replayed):
            if attempt:
                commits_dir = target / "progress/commits"
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                    (commits_dir / name).unlink()
            writer = job(read_stream(spark, source_dir, schema), str(target))
            writer.trigger(availableNow=True).start().awaitTermination()
        return str(target)

    return append_and_run


def test_aggregate_log_is_idempotent_and_bounds_directory_count(
    spark, tmp_path, stop_at
):
    def sum_amounts(df):
        return df.groupBy().sum().toDF("amount")

    aggregate_log = AggregateLog(
        spark, str(tmp_path), "amount bigint", sum_amounts, open_entries=2
    )
    for batch_id in range(5):
        batch_df = make_df(spark, [(10**batch_id,)], "amount bigint")
        for marker in ["_version", "_batch"] if batch_id == 2 else []:
            with stop_at(f"/{marker}"):
                aggregate_log.add(batch_df, batch_id)
        for attempted_batch_id in (batch_id, batch_id, 0):
            aggregate_log.add(batch_df, attempted_batch_id)
    assert_rows_equal(aggregate_log.read(), [(11_111,)])
    assert len(list(tmp_path.glob("entry-*"))) == 2


def test_landing_deduplicates_across_batches_and_restarts(spark, deliver):
    on_time, week_late, too_late = (
        make_sale(1, -9, None, late=delay) for delay in (0, 7, 8)
    )
    invalid = (None, None, None, 0, timestamp_at(0))
    deliver(land_sales, [on_time, on_time, too_late, invalid], replayed=True)
    target = deliver(land_sales, [invalid, too_late, week_late, on_time], replayed=True)
    assert_rows_equal(
        read_landed(spark, target).drop("day", "load_week", "batch"),
        [
            (*on_time, "landed"),
            (*week_late, "landed"),
            (*too_late, "late"),
            (*invalid, "invalid"),
        ],
    )


def test_very_late_sale_updates_sliding_windows_exactly_once(spark, deliver):
    deliver(track_sliding_sales, [make_sale(1, -300, 2.0), make_sale(1, 0)])
    target = deliver(
        track_sliding_sales, [make_sale(1, -299, -1.0, late=299)], replayed=True
    )
    windows = {
        row.window_start: row[4:] for row in read_sliding_sales(spark, target).collect()
    }
    assert len(windows) == 15
    assert windows[day(-306)] == (1, 2, 2, 2)
    assert windows[day(-305)] == windows[day(-300)] == (2, -1, 2, 1)


def test_series_state_retains_only_thirty_days(spark, deliver):
    deliver(
        track_prediction_points, [make_sale(1, offset) for offset in range(-200, 0)]
    )
    target = deliver(
        track_prediction_points,
        [make_sale(1, -30, 5.0), make_sale(1, -31, 9.0)],
        replayed=True,
    )
    state = recent_days_log(spark, target)
    assert (state.entries(0).count(), state.read().count()) == (30, 30)
    features = [1.0, 1.0, 1.0, 7.0, 1.0, 1.0, 14.0, 1.0, 5.0, 35.0]
    assert_rows_equal(
        read_prediction_points(spark, target), [(1, 0, day(0), *features)]
    )


def test_stored_forecast_matches_full_recompute_after_each_batch(spark, deliver):
    products = make_df(
        spark, [(1, "A", 0), (1, "A", 1), (2, "B", 0), (3, "C", 0)], schemas.PRODUCT
    )
    job = partial(
        refresh_forecast, products=products, run_date=day(0), settings=DEFAULT_SETTINGS
    )
    delivered_rows = []
    for rows, modeled_count in [
        ([*make_steady_sales(1, -19), make_sale(2, -1)], 0),
        ([make_sale(1, -2, pt=7)], 2),
    ]:
        delivered_rows += rows
        stored = forecast_table(
            spark, deliver(job, rows, replayed=bool(modeled_count))
        ).read()
        sales = make_df(spark, delivered_rows, schemas.TIMED_SALES)
        expected = forecast_keys(products, sales, day(0), DEFAULT_SETTINGS)
        assert_rows_equal(stored, expected.select(*stored.columns))
        assert stored.filter("result_type = 1").count() == modeled_count


def test_late_sale_moves_alert_to_earlier_day(spark, deliver):
    forecasts = make_df(
        spark, [(1, 0, 3.0), (2, 0, 3.0)], "product_id bigint, pt int, forecast double"
    )
    job = partial(watch_overruns, forecasts=forecasts, run_date=day(0))
    target = deliver(
        job,
        [make_sale(1, 1, 3.0), make_sale(1, 5), make_sale(2, 6, 3.0), make_sale(2, 7)],
    )
    assert_rows_equal(
        alert_table(spark, target).read(), [(1, 0, 3.0, day(5), 4.0, 4.0)]
    )
    deliver(job, [make_sale(1, 0, 0.5, late=9)], replayed=True)
    assert_rows_equal(
        alert_table(spark, target).read(), [(1, 0, 3.0, day(1), 3.5, 4.5)]
    )


@pytest.mark.parametrize("table, offset", [("forecast", -1), ("alerts", 1)])
def test_small_batch_writes_only_affected_keys(spark, deliver, tmp_path, table, offset):
    products = make_df(spark, [(id_, "A", 0) for id_ in range(50)], schemas.PRODUCT)
    forecasts = products.selectExpr("id AS product_id", "pt", "0D AS forecast")
    jobs = {
        "forecast": partial(
            refresh_forecast, products=products, settings=DEFAULT_SETTINGS
        ),
        "alerts": partial(watch_overruns, forecasts=forecasts),
    }
    job = partial(jobs[table], run_date=day(0))
    deliver(job, [make_sale(id_, offset) for id_ in range(50)])
    before = set(tmp_path.glob(f"target/{table}/**/*.parquet"))
    deliver(job, [make_sale(7, offset)])
    after = set(tmp_path.glob(f"target/{table}/**/*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(path).num_rows for path in after - before) == 2
    )


def test_stock_depletion_does_not_double_count_sales(spark, deliver):
    explosion = make_df(spark, [("1", "x", 2.0)], ROOT_EXPLOSION_SCHEMA)
    job = partial(draw_down_stock, explosion=explosion, counted_on=day(0))
    deliver(job, [make_sale(1, -1, 50.0), make_sale(1, 4, 3.0)])
    target = deliver(job, [make_sale(1, 2, 5.0, late=9)], replayed=True)
    stock = make_df(spark, [("x", 10.0, None, None)], schemas.STOCK)
    assert_rows_equal(read_depletion(spark, target, stock), [("x", 10.0, 16.0, day(4))])


def test_root_recovers_after_cycle_removal_and_ignores_stale_edits(spark, deliver):
    roots = make_df(spark, [(1,)], schemas.ROOTS)
    edges = make_df(spark, [("1", "a", 2.0), ("a", "x", 3.0)], schemas.EDGES)
    job = partial(maintain_explosion, roots=roots, edges=edges)
    target = deliver(
        job, [make_recipe_edit(1, "x", "a", 1.0, offset=1)], schemas.CHANGES
    )
    assert_rows_equal(BomStore(spark, target).explosion(), [])
    deliver(
        job,
        [make_recipe_edit(2, "x", "a", None, offset=5)],
        schemas.CHANGES,
        replayed=True,
    )
    deliver(job, [make_recipe_edit(3, "x", "a", 1.0, offset=4)], schemas.CHANGES)
    assert_rows_equal(BomStore(spark, target).explosion(), [("1", "x", 6.0)])


def reference_features(units, anchor):
    windows = [units[max(anchor - days, 0) : anchor] for days in (7, 14, 30)]
    return [
        units[anchor - 1],
        *(agg_fn(window) for window in windows for agg_fn in (min, max, sum)),
    ]


DELIVERIES = {
    "at once": [slice(None)],
    "in order": [slice(55), slice(55, 57), slice(57, None)],
    "interleaved": [slice(0, None, 2), slice(1, None, 2)],
    "reversed": [slice(40, None), slice(40)],
}


@pytest.mark.parametrize("order", DELIVERIES)
def test_online_model_matches_weighted_ridge_fit_regardless_of_batching(
    spark, deliver, order
):
    sales = [*make_steady_sales(1, -70, 10), make_sale(1, 900, late=-920)]
    sales[30] = make_sale(1, -40, 99.0, late=45)
    job = partial(online.learn_online, horizon=7, open_days=3)
    for batch_slice in DELIVERIES[order]:
        target = deliver(job, sales[batch_slice], replayed=order == "reversed")
    products = make_df(spark, [(1, "A", 0)], schemas.PRODUCT)
    (model,) = online.read_models(spark, target, products).collect()

    units = [count for _, count, *_ in sales]
    closed_days = (model.run_date - day(-70)).days
    anchors = np.arange(1, closed_days - 6)
    features = np.array([reference_features(units, anchor) for anchor in anchors])
    labels = np.array([sum(units[anchor : anchor + 7]) for anchor in anchors])
    sample_weights = online.FORGETTING_FACTOR ** (anchors[-1] - anchors)
    covariance = np.cov(np.c_[features, labels].T, aweights=sample_weights, ddof=0)
    penalty = online.RIDGE_PENALTY * np.diag(np.diag(covariance)[:-1] + 1)
    weights = np.linalg.solve(covariance[:-1, :-1] + penalty, covariance[:-1, -1])
    intercept = np.average(labels - features @ weights, weights=sample_weights)
    assert (model.run_date, model.points_seen) == (day(7), len(anchors))
    assert model.weights == pytest.approx(weights, abs=1e-8)
    assert model.prediction == pytest.approx(
        intercept + weights @ reference_features(units, closed_days)
    )


def test_replaying_edge_case_sales_produces_valid_model_for_every_key(spark, awkward):
    models = online.stream_online_regression(spark, awkward)
    assert_rows_equal(
        models.select(*KEY), catalogue_keys(load(spark, awkward, "product"))
    )
    assert all(0 <= row.prediction < float("inf") for row in models.collect())


def test_online_models_forecast_next_week_better_than_nightly_job(spark, small):
    products, sales = load_products_and_sales(spark, small)
    history = sales.filter(f"create_date < '{day(0)}'")
    job = partial(online.learn_online, horizon=7)
    models = online.read_models(
        spark, replay_deliveries([history], schemas.TIMED_SALES, job), products
    )
    nightly = forecast_series(
        load_series_with_actuals(spark, small, [day(0)], 7), DEFAULT_SETTINGS
    )
    join_keys = [*KEY, "run_date"]
    joined = nightly.join(
        models.selectExpr(*join_keys, "prediction AS learned"), join_keys
    )
    log_errors = [
        f"{log_units(name)} - {log_units('actual')}"
        for name in ("learned", "prediction")
    ]
    online_error, nightly_error = joined.selectExpr(
        *[f"avg(pow({x}, 2))" for x in log_errors]
    ).first()
    assert online_error < nightly_error

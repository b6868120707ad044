"""Test batch job outputs, idempotency and recovery after an interruption."""

import pyarrow.parquet as pq
import pytest
from bomcast.jobs.late_sales import run_backfill, run_late_refresh, get_forecast_table
from bomcast.jobs.material_plan import run_material_plan
from bomcast.jobs.recipe_edits import BomStore
from bomcast.jobs.requests import run_requests
from bomcast.jobs.sales_loads import (
    get_daily_sales_table,
    merge_daily_sales,
    run_validated_load,
)
from bomcast.operators.forecast import forecast_keys
from bomcast.plans import forecast, forecast_sql
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources import schemas
from bomcast.sources.readers import load, table_location
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    day,
    make_recipe_edit,
    make_df,
    timestamp_at,
    make_sale,
    make_steady_sales,
)

SHOP = {
    "product": [(1, "A", 0), (2, "B", 0), (3, "C", 0)],
    "sales_statistic": [
        *make_steady_sales(1),
        make_sale(2, -3, 4.0),
        make_sale(2, -2, 6.0, late=5),
    ],
    "bom_product": [(1,), (2,), (2,)],
    "product_composition": [("1", "9", None), ("2", "8", 2.0), ("8", "7", 3.0)],
}


def test_rejected_requests_are_written_with_a_reason(spark, tables, tmp_path):
    reason_by_request = {
        "0.1 60 2 7 t": None,
        "0.1 60 2 7": "missing_argument",
        "-1 60 2 7 t": "bad_step_size",
        "0.1 6.0 2 7 t": "bad_iterations",
        "0.1 60 NaN 7 t": "bad_coefficient",
        "0.1 60 2 0 t": "bad_days",
    }
    requests = make_df(
        spark, list(enumerate(map(str.split, reason_by_request))), schemas.REQUESTS
    )
    inputs = load_products_and_sales(spark, tables(**SHOP))
    results = run_requests(requests, *inputs, REPORT_DATE, str(tmp_path))
    assert_rows_equal(results.filter("product_id = 2"), [(0, "t", 2, 0, 7, 0, 20.0)])
    rejected = spark.read.parquet(str(tmp_path)).select("request_id", "reason")
    assert_rows_equal(rejected, list(enumerate(reason_by_request.values()))[1:])


def test_backfill_skips_completed_dates_and_overwrites_the_rest(
    spark, tables, tmp_path, stop_at
):
    inputs = load_products_and_sales(spark, tables(**SHOP))
    run_dates = [day(0), day(3), day(4)]
    with stop_at(f"_complete/{day(3)}"):
        run_backfill(*inputs, str(tmp_path), run_dates, DEFAULT_SETTINGS)
    completed_files = set(tmp_path.glob(f"run_date={day(0)}/*"))
    assert (
        run_backfill(*inputs, str(tmp_path), run_dates, DEFAULT_SETTINGS)
        == run_dates[1:]
    )
    assert run_backfill(*inputs, str(tmp_path), run_dates, DEFAULT_SETTINGS) == []
    assert set(tmp_path.glob(f"run_date={day(0)}/*")) == completed_files
    history = spark.read.parquet(str(tmp_path)).filter("product_id = 2")
    assert_rows_equal(
        history.select("run_date", "prediction"), zip(run_dates, [2.0, 2.0, 5.0])
    )


def test_late_refresh_matches_full_recompute(spark, awkward, tmp_path):
    inputs = load_products_and_sales(spark, awkward)
    run_late_refresh(*inputs, str(tmp_path), REPORT_DATE, DEFAULT_SETTINGS)
    stored = get_forecast_table(spark, str(tmp_path), REPORT_DATE).read()
    assert_rows_equal(
        stored,
        forecast_keys(*inputs, REPORT_DATE, DEFAULT_SETTINGS).select(*stored.columns),
    )


def test_repeated_late_refresh_compares_against_midnight_forecast(
    spark, tables, tmp_path
):
    inputs = load_products_and_sales(spark, tables(**SHOP))
    for _ in range(2):
        changes = run_late_refresh(
            *inputs, str(tmp_path), REPORT_DATE, DEFAULT_SETTINGS
        )
        assert_rows_equal(changes, [(2, 0, 1, 0, 0, 2.0, 5.0)])


def test_material_plan_overwrites_only_its_run_date_partition(spark, tables, tmp_path):
    source, target = tables(**SHOP), str(tmp_path)
    for run_date, coefficient in [(day(0), 0.5), (day(1), 0.5), (day(1), 1.0)]:
        settings = ForecastSettings(avg_coefficient=coefficient)
        run_material_plan(spark, source, target, settings, run_date)
    plan = spark.read.parquet(f"{target}/plan").select(
        "run_date", "material_id", "demand"
    )
    assert_rows_equal(plan, [(day(0), "7", 30.0), (day(1), "7", 60.0)])
    unplanned = spark.read.parquet(f"{target}/unplanned/run_date={day(1)}")
    assert_rows_equal(
        unplanned.select("product_id", "reason"), [(1, "blocked"), (3, "no_root")]
    )


def test_validated_load_is_idempotent(spark, tables, tmp_path):
    invalid_rows = [
        make_sale(None, 0),
        (1, 1.0, "2024-02-30", 0, timestamp_at(0)),
        make_sale(9, 0),
        make_sale(1, 0, pt=5),
    ]
    source = tables(
        product=[(1, None, 0)] * 2,
        sales_statistic=[*[make_sale(1, 0, None)] * 2, *invalid_rows],
    )
    for source_path in (source, f"{source}/."):
        sales_path, products_path = (
            table_location(source_path, x) for x in ("sales_statistic", "product")
        )
        run_validated_load(spark, sales_path, products_path, str(tmp_path))
    loaded = spark.read.parquet(f"{tmp_path}/loaded")
    assert_rows_equal(loaded.select("count", "day"), [(0.0, day(0))] * 2)
    assert len(list(tmp_path.glob(f"loaded/day={day(0)}/*"))) == 1
    statuses = ["no_product_id", "bad_date", "unknown_product", "unlisted_pt"]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").drop("delivery")
    assert_rows_equal(
        quarantined, [(*row, status) for row, status in zip(invalid_rows, statuses)]
    )


def test_batch_is_identified_by_content_or_label_not_path(spark, tables, tmp_path):
    products_path = table_location(tables(**SHOP), "product")
    batches = [
        ("drop", 0, None),
        ("drop", 1, None),
        ("copy", 1, None),
        ("copy", 1, "b"),
    ]
    for directory, offset, label in batches:
        batch_df = make_df(spark, [make_sale(1, offset)], schemas.TIMED_SALES)
        batch_df.write.mode("overwrite").parquet(f"{tmp_path}/{directory}")
        run_validated_load(
            spark, f"{tmp_path}/{directory}", products_path, f"{tmp_path}/target", label
        )
    loaded = spark.read.parquet(f"{tmp_path}/target/loaded")
    assert_rows_equal(loaded.select("day"), [(day(0),), (day(1),), (day(1),)])


def test_incremental_daily_sales_match_full_aggregation(spark, awkward, tmp_path):
    sales = load(spark, awkward, "sales_statistic")
    table = get_daily_sales_table(spark, str(tmp_path))
    for condition in ("count > 1", "(count > 1) IS NOT TRUE", "count > 1"):
        merge_daily_sales(table, sales.filter(condition), label=condition)
    assert_matches_sql(table.read().drop("week"), awkward, forecast_sql.DAILY_SALES)


def test_recipe_edits_recompute_only_affected_products(spark, tmp_path):
    edges = [
        ("1", "a", 2.0),
        ("a", "x", 3.0),
        ("2", "b", 1.0),
        ("b", "x", 5.0),
        ("3", "b", None),
    ]
    roots = make_df(spark, [(1,), (2,), (3,)], schemas.ROOTS)
    store = BomStore(spark, str(tmp_path))
    store.load_edges(make_df(spark, edges, schemas.EDGES))
    store.explode(roots)
    invalid_edit = (3, "2", "b", 9.0, "review", timestamp_at(0), "ask purchasing")
    batches = {
        "a": [make_recipe_edit(1, "a", "x", None)],
        "b": [make_recipe_edit(2, "3", "b", 2.0), invalid_edit],
    }
    for label, changes in batches.items():
        store.merge(make_df(spark, changes, schemas.CHANGES), label)
    assert_rows_equal(
        store.explode(roots),
        [
            ("1", "x", 6.0, None, "removed"),
            ("1", "a", None, 2.0, "added"),
            ("3", "x", None, 10.0, "added"),
        ],
    )
    assert_rows_equal(store.explode(roots), [])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(*invalid_edit, "unknown_type", "b")],
    )

    recomputed = (
        spark.read.parquet(f"{tmp_path}/explosion/entry-2")
        .select("product_id")
        .distinct()
    )
    assert_rows_equal(recomputed, [("1",), ("3",)])

    existing_files = set(tmp_path.rglob("*.parquet"))
    store.merge(
        make_df(spark, [make_recipe_edit(4, "unused", "x", 1.0)], schemas.CHANGES), "c"
    )
    assert_rows_equal(store.explode(roots), [])
    assert existing_files < set(tmp_path.rglob("*.parquet"))
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2


def test_stored_explosion_reflects_added_and_removed_roots(spark, tmp_path):
    store = BomStore(spark, str(tmp_path))
    store.load_edges(make_df(spark, [("1", "x", 2.0), ("2", "x", 3.0)], schemas.EDGES))
    store.explode(make_df(spark, [(1,), (3,)], schemas.ROOTS))
    changes = store.explode(make_df(spark, [(2,), (3,)], schemas.ROOTS))
    assert_rows_equal(
        changes, [("1", "x", 2.0, None, "removed"), ("2", "x", None, 3.0, "added")]
    )
    assert_rows_equal(store.explosion(), [("2", "x", 3.0), ("3", "3", 1.0)])

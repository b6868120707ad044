"""End-to-end CLI tests, from argument parsing to output tables."""

import json

import pytest

from bomcast import cli
from bomcast.plans.published import stored_result_parse
from bomcast.sources import schemas
from bomcast.sources.readers import load, table_location
from tests.compare import assert_rows_equal
from tests.tables import make_recipe_edit, make_sale, write_tables

DEFAULT_ARGS = "0.1 60 0.5 7 t --run-date 2024-07-01"


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        product=[(1, "A", 0)],
        sales_statistic=[make_sale(1, -1, 4.0), make_sale(1, 1, 3.0)],
        bom_product=[(1,)],
        product_composition=[("1", "x", 2.0)],
        composition_change=[make_recipe_edit(1, "1", "y", 1.0)],
        shell_task=[(1, ["0.1", "60", "0.5", "7", "t"])],
    )


@pytest.fixture
def run(spark, shop, tmp_path):
    """Return a CLI runner that expands {shop}, {out} and table name placeholders to paths."""
    table_paths = {name: table_location(shop, name) for name in schemas.TABLES}
    return lambda command: cli.main(
        command.format(shop=shop, out=tmp_path, **table_paths).split()
    )


@pytest.mark.parametrize(
    "command, written, rows",
    [
        (
            f"forecast {DEFAULT_ARGS} --products {{product}} --sales {{sales_statistic}}",
            "",
            1,
        ),
        (f"upsert {DEFAULT_ARGS} --source {{shop}}", "slot-2", 1),
        (f"refresh {DEFAULT_ARGS} --source {{shop}}", "2024-07-01/midnight/slot-1", 1),
        (f"backfill {DEFAULT_ARGS} --source {{shop}} --nights 2", "", 2),
        (f"plan {DEFAULT_ARGS} --source {{shop}}", "plan", 1),
        ("requests --source {shop} --rejected {out}/rejected", "", 1),
        (
            "closure --roots {bom_product} --edges {product_composition} --run-id a",
            "slot-1",
            2,
        ),
        (
            "edit-recipes --source {shop} --changes {composition_change} --label a",
            "explosion/balance/slot-1",
            2,
        ),
        ("load --sales {sales_statistic} --products {product}", "loaded", 2),
        ("merge-daily --sales {sales_statistic} --label a", "data", 2),
        ("report forecast_gate --source {shop}", "", 1),
        ("report daily_sales --source {shop}", "", 2),
        ("report average_forecast --source {shop} --settings 1 1 2 3 t", "", 1),
        ("trial bom_change_merge --source {shop}", "", 2),
    ],
    ids=lambda value: str(value).split(" ")[0],
)
def test_command_writes_to_target(spark, run, tmp_path, command, written, rows):
    run(command + " --target {out}/target")
    assert spark.read.parquet(f"{tmp_path}/target/{written}").count() == rows


@pytest.mark.parametrize(
    "name, rows", [*zip(cli.STREAMS, [2, 9, 1, 1, 1, 1, 1, 2], strict=True)]
)
def test_stream_processes_backlog_and_exports_results(
    spark, run, shop, tmp_path, name, rows
):
    input_table = "composition_change" if name == "explosion" else "sales_statistic"
    load(spark, shop, input_table).write.parquet(f"{tmp_path}/inbox")
    path_args = "--source {shop} --inbox {out}/inbox --target {out}/state --export {out}/outcome"
    run(f"stream {name} --run-date 2024-07-01 {path_args}")
    assert spark.read.parquet(f"{tmp_path}/outcome").count() == rows


def test_nightly_jobs_support_catalog_tables(spark, run, shop):
    spark.sql("CREATE DATABASE shop")
    for name in ("product", "sales_statistic", "bom_product", "product_composition"):
        load(spark, shop, name).write.saveAsTable(f"shop.{name}")
    run(
        "explode --roots catalog:shop.bom_product --edges catalog:shop.product_composition "
        "--target catalog:shop.composition --blocked catalog:shop.blocked"
    )
    run(
        f"forecast {DEFAULT_ARGS} --products catalog:shop.product --sales catalog:shop.sales_statistic "
        "--target catalog:shop.shell_task_info"
    )
    assert_rows_equal(spark.table("shop.composition"), [("1", "x", 2.0, 0)])
    assert_rows_equal(
        stored_result_parse(spark, "catalog:shop").select("sku", "sales"), [("A", 4.0)]
    )


@pytest.mark.parametrize(
    "settings", ["0.1 60 0.5 7", "0.1 60 0.5 0 t", f"{DEFAULT_ARGS}x"]
)
def test_invalid_arguments_exit_before_writing(run, tmp_path, settings):
    path_args = "--products {product} --sales {sales_statistic} --target {out}/target"
    with pytest.raises(SystemExit, match="2"):
        run(f"forecast {settings} {path_args}")
    assert not list(tmp_path.iterdir())

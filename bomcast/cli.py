"""Sales forecasting and bill-of-materials planning on Spark.

A single table is named by a Parquet path or by catalog:database.table. --source holds the tables
under their usual names, and is a folder of NAME.parquet or catalog:database. Arguments are checked
before a session starts, so a bad one writes nothing.
"""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bomcast.functions.dates import add_days
from bomcast.jobs.explosion import run_closure, run_explosion
from bomcast.jobs.forecast import run_forecast, run_upsert
from bomcast.jobs.late_sales import run_backfill, run_late_refresh
from bomcast.jobs.material_plan import run_material_plan
from bomcast.jobs.recipe_edits import BomStore
from bomcast.jobs.requests import run_requests
from bomcast.jobs.sales_loads import (
    get_daily_sales_table,
    merge_daily_sales,
    run_validated_load,
)
from bomcast.operators.recipes import explode_roots
from bomcast.plans.index import REPORTS
from bomcast.session import build_session
from bomcast.settings import DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources import schemas
from bomcast.sources.database import DatabaseTable
from bomcast.sources.readers import load_validated, read_validated, read_stream
from bomcast.sources.writers import replace_table
from bomcast.streaming.forecast import (
    alert_table,
    forecast_table,
    load_published_forecasts,
    refresh_forecast,
    watch_overruns,
)
from bomcast.streaming.materials import (
    draw_down_stock,
    maintain_explosion,
    read_depletion,
)
from bomcast.streaming.online import learn_online, read_models
from bomcast.streaming.sales import (
    land_sales,
    read_landed,
    read_prediction_points,
    read_sliding_sales,
    track_prediction_points,
    track_sliding_sales,
)
from bomcast.trials import TRIALS

STREAMS = (
    "landing",
    "windows",
    "features",
    "forecast",
    "overruns",
    "models",
    "stock",
    "explosion",
)

_SETTINGS = ("STEP", "ITERATIONS", "COEFFICIENT", "DAYS", "TASK_ID")
_OPTION_HELP = {
    "source": "the folder or database with the input tables",
    "products": "the catalogue table",
    "sales": "the table of sales postings; forecast takes several",
    "roots": "the table of products to explode",
    "edges": "the table of recipe lines",
    "changes": "the table of recipe edits",
    "target": "where the job keeps its result",
    "blocked": "the table for roots that cannot be exploded",
    "rejected": "the table for requests that cannot be run",
    "inbox": "the folder into which Parquet files are delivered",
    "label": "names this delivery; a label that was seen before changes nothing",
    "run-id": "names this run; use it again to resume",
}


def _load_forecast_inputs(
    spark: SparkSession, args: Namespace, sales_schema: str = schemas.TIMED_SALES
) -> tuple[DataFrame, DataFrame]:
    sales = load_validated(spark, args.source, "sales_statistic", sales_schema)
    return load_validated(spark, args.source, "product"), sales


def _load_bom_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    edges = load_validated(spark, args.source, "product_composition")
    return load_validated(spark, args.source, "bom_product"), edges


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast sales and replace the result table."""
    run_forecast(
        spark, args.products, args.sales, args.target, args.settings, args.run_date
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a forecast into the earlier results by SKU and pt, once per task and run date."""
    run_upsert(spark, args.source, args.target, args.settings, args.run_date)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Correct the stored forecast of the run date for postings that came late."""
    run_late_refresh(
        *_load_forecast_inputs(spark, args), args.target, args.run_date, args.settings
    )


def _requests(spark: SparkSession, args: Namespace) -> None:
    """Answer all queued forecast requests."""
    queue = load_validated(spark, args.source, "shell_task")
    products, sales = _load_forecast_inputs(spark, args, schemas.SALES)
    replace_table(
        run_requests(queue, products, sales, args.run_date, args.rejected), args.target
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the nightly forecasts up to the run date that the history lacks."""
    nights = [add_days(args.run_date, -back) for back in range(args.nights)]
    run_backfill(
        *_load_forecast_inputs(spark, args), args.target, nights, args.settings
    )


def _explode(spark: SparkSession, args: Namespace) -> None:
    """Explode the bill of materials into the rows with pt 0 of the target."""
    run_explosion(spark, args.roots, args.edges, args.target, args.blocked)


def _closure(spark: SparkSession, args: Namespace) -> None:
    """Publish all components of all products, resuming a stopped run of the same id."""
    run_closure(spark, args.roots, args.edges, args.target, args.run_id)


def _edit_recipes(spark: SparkSession, args: Namespace) -> None:
    """Apply recipe edits to the stored edges and explosion, once per label."""
    changes = read_validated(spark, args.changes, schemas.CHANGES)
    roots, edges = _load_bom_inputs(spark, args)
    store = BomStore(spark, args.target)
    store.load_edges(edges)
    store.merge(changes, args.label)
    store.explode(roots)


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Write the demand for raw materials under the run date."""
    run_material_plan(spark, args.source, args.target, args.settings, args.run_date)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw sales into a table by day, with a quarantine for unusable rows."""
    run_validated_load(spark, args.sales, args.products, args.target, args.label)


def _merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Add a load of sales to the daily statistics, once per label."""
    sales = read_validated(spark, args.sales, schemas.SALES)
    merge_daily_sales(get_daily_sales_table(spark, args.target), sales, args.label)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write one report to a table."""
    _write_query_result(REPORTS[args.name], spark, args)


def _trial(spark: SparkSession, args: Namespace) -> None:
    """Try a job on the source tables in scratch space, and write its outcome to a table."""
    _write_query_result(TRIALS[args.name], spark, args)


def _write_query_result(
    query: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> None:
    accepted = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in ("run_date", "settings")
        if name in accepted
    }
    replace_table(query(spark, args.source, **options), args.target)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder into which files are delivered."""
    writer, read_outcome = _build_streaming_job(spark, args)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    if args.export:
        replace_table(read_outcome(), args.export)


def _build_streaming_job(
    spark: SparkSession, args: Namespace
) -> tuple[DataStreamWriter, Callable[[], DataFrame]]:
    """The named job, and a function that reads what it has written so far."""
    source = args.source
    target = args.target
    run_date = args.run_date
    schema = schemas.CHANGES if args.name == "explosion" else schemas.TIMED_SALES
    rows = read_stream(spark, args.inbox, schema, args.files_per_batch)
    match args.name:
        case "landing":
            return land_sales(rows, target), partial(read_landed, spark, target)
        case "windows":
            return track_sliding_sales(rows, target), partial(
                read_sliding_sales, spark, target
            )
        case "features":
            writer = track_prediction_points(rows, target)
            return writer, partial(read_prediction_points, spark, target)
        case "forecast":
            products = load_validated(spark, source, "product")
            writer = refresh_forecast(rows, target, products, run_date, args.settings)
            return writer, forecast_table(spark, target).read
        case "overruns":
            forecasts = load_published_forecasts(spark, source, run_date)
            writer = watch_overruns(rows, target, forecasts, run_date)
            return writer, alert_table(spark, target).read
        case "models":
            horizon = args.settings.predict_days
            writer = learn_online(
                rows, target, horizon, args.learn_from, args.open_days
            )
            products = load_validated(spark, source, "product")
            return writer, partial(read_models, spark, target, products)
        case "stock":
            explosion = explode_roots(*_load_bom_inputs(spark, args))
            stock = load_validated(spark, source, "material_stock")
            writer = draw_down_stock(rows, target, explosion, run_date)
            return writer, partial(read_depletion, spark, target, stock)
        case _:
            writer = maintain_explosion(rows, target, *_load_bom_inputs(spark, args))
            return writer, BomStore(spark, target).explosion


def database_file(path: str) -> DatabaseTable:
    """Read ``url``, ``table`` and further JDBC options from a JSON file."""
    try:
        options = json.loads(Path(path).read_text(encoding="utf-8"))
        return DatabaseTable(options.pop("url"), options.pop("table"), options)
    except (OSError, KeyError) as error:
        raise ValueError(path) from error


def build_parser() -> ArgumentParser:
    """One subcommand per job."""
    parser = ArgumentParser(prog="bomcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *required: str, dated: bool = False, tuned: bool = False
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for option in required:
            sub.add_argument(f"--{option}", required=True, help=_OPTION_HELP[option])
        if dated or tuned:
            sub.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        if tuned:
            sub.add_argument("settings", nargs="+", help=" ".join(_SETTINGS))
        return sub

    forecast = command(_forecast, "products", tuned=True)
    forecast.add_argument(
        "--sales", required=True, nargs="+", help=_OPTION_HELP["sales"]
    )
    for publish in (forecast, command(_explode, "roots", "edges", "blocked")):
        target = publish.add_mutually_exclusive_group(required=True)
        target.add_argument("--target", help="the result table")
        target.add_argument(
            "--database",
            dest="target",
            type=database_file,
            metavar="FILE",
            help="JSON with url, table and further JDBC options",
        )
    command(_upsert, "source", "target", tuned=True)
    command(_refresh, "source", "target", tuned=True)
    command(_requests, "source", "target", "rejected", dated=True)
    command(_backfill, "source", "target", tuned=True).add_argument(
        "--nights", type=int, default=7
    )
    command(_closure, "roots", "edges", "target", "run-id")
    command(_edit_recipes, "source", "changes", "target", "label")
    command(_plan, "source", "target", tuned=True)
    load = command(_load, "sales", "products", "target")
    load.add_argument(
        "--label", help=f"{_OPTION_HELP['label']}; default: a digest of its rows"
    )
    command(_merge_daily, "sales", "target", "label")
    report = command(_report, "source", "target", dated=True)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    trial = command(_trial, "source", "target", dated=True)
    trial.add_argument(
        "name", choices=TRIALS, metavar="NAME", help="one of: %(choices)s"
    )

    stream = command(_stream, "source", "inbox", "target")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="keep it the same on a restart",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--learn-from",
        type=date.fromisoformat,
        help="models: the first day; default: all sales",
    )
    stream.add_argument(
        "--open-days",
        type=int,
        default=0,
        help="models: how many latest days are incomplete",
    )
    ending = stream.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    ending.add_argument(
        "--export", help="a table to replace with the outcome after catching up"
    )
    for sub in (report, trial, stream):
        sub.add_argument(
            "--settings", nargs=5, metavar=_SETTINGS, help="for those that take any"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with an error."""
    parser = build_parser()
    args = parser.parse_args(argv)
    given = getattr(args, "settings", None)
    try:
        args.settings = ForecastSettings.parse(given) if given else DEFAULT_SETTINGS
    except ValueError as error:
        parser.error(str(error))
    args.run(build_session(), args)

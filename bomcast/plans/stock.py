"""Purchasing reports: order schedule, reorder points, policy simulation and idle stock."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    lit,
    struct,
)

from bomcast.functions.dates import add_days
from bomcast.functions.numbers import EPSILON
from bomcast.operators.levels import compute_longest_distances, net_requirements
from bomcast.operators.materials import (
    aggregate_daily_usage,
    explode_sales,
    aggregate_units_sold,
    aggregate_usage_by_material,
    with_lead_days,
    with_stock,
)
from bomcast.operators.reachability import nodes_reaching
from bomcast.operators.recipes import (
    compute_assembly_heights,
    assembly_links,
    merge_bom_lines,
    build_bom_lines,
)
from bomcast.operators.replenishment import (
    REVIEW_DAYS,
    USAGE_DAYS,
    simulate_reorder_policy,
)
from bomcast.operators.sales import filter_positive_sales
from bomcast.operators.shuffles import prepare_lookup_table, repartition_by_keys
from bomcast.plans.materials import forecast_demand
from bomcast.plans.recipes import bom_explosion
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint

__all__ = [
    "material_order_schedule",
    "material_reorder_points",
    "material_policy_simulation",
    "material_idle_stock",
]

IDLE_DAYS = 90


def material_order_schedule(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the forecast's make and buy orders, with cumulative lead time as ``days_ahead``.

    An item must be available when work on its earliest parent begins, so lead times accumulate from
    the planned products down the BOM. A parent covered by its own stock is not made and does not
    affect its components' schedule.
    """
    stock = load(spark, source, "material_stock")
    bom_lines = merge_bom_lines(load(spark, source, "product_composition"))
    heights = prepare_lookup_table(compute_assembly_heights(bom_lines))
    demand = forecast_demand(spark, source, run_date, settings)
    requirements = net_requirements(demand, bom_lines, heights, stock)
    orders = checkpoint(
        with_lead_days(requirements.filter(col("net") > EPSILON), stock, "node")
    )
    edges = (
        bom_lines.filter("quantity > 0")
        .join(orders.selectExpr("node AS parent"), "parent")
        .join(orders.selectExpr("node AS child", "lead_days AS distance"), "child")
    )
    products = orders.filter("own_demand > 0").selectExpr(
        "node", "lead_days AS distance"
    )
    return orders.join(
        compute_longest_distances(products, edges, heights), "node", "left"
    ).selectExpr(
        "node AS node_id",
        "if(height = 0, 'buy', 'make') AS action",
        "net AS quantity",
        "lead_days",
        "coalesce(distance, lead_days) AS days_ahead",
    )


def material_reorder_points(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the reorder point for each raw material used in the last eight weeks.

    The reorder point is expected lead-time usage plus safety stock, which covers random variation
    with probability ``service_level`` if daily usage is independent and roughly normal.
    Days without usage count as 0. Open orders due within the lead time are ``on_order`` and count
    toward the inventory position. If the lead time is unknown, columns derived from it are null.
    """
    sales = load(spark, source, "sales_statistic")
    units_sold = aggregate_units_sold(sales, add_days(run_date, -USAGE_DAYS), run_date)
    active_day_ratio = f"(count(*) / {USAGE_DAYS})"
    variance = f"{active_day_ratio} * (var_pop(used) + (1 - {active_day_ratio}) * pow(avg(used), 2))"
    usage_stats = (
        aggregate_daily_usage(*explode_sales(units_sold, bom_explosion(spark, source)))
        .groupBy("material_id")
        .agg(
            expr(f"sum(used) / {USAGE_DAYS} AS daily_mean"),
            expr(f"sqrt({variance}) AS daily_deviation"),
        )
        .filter(col("daily_mean") > EPSILON)
    )
    stock = load(spark, source, "material_stock")
    lead_times = _get_known_lead_times(stock)
    on_order = (
        load(spark, source, "purchase_order")
        .join(lead_times, "material_id")
        .filter(f"quantity > 0 AND datediff(due_date, DATE '{run_date}') <= lead_days")
        .groupBy("material_id")
        .agg(F.sum("quantity").alias("on_order"))
    )
    safety_stock = NormalDist().inv_cdf(service_level) * expr(
        "daily_deviation * sqrt(lead_days)"
    )
    return (
        with_stock(usage_stats, stock)
        .join(
            lead_times.join(on_order, "material_id", "left").fillna(0.0),
            "material_id",
            "left",
        )
        .withColumn("safety_stock", safety_stock)
        .selectExpr("*", "daily_mean * lead_days + safety_stock AS reorder_point")
        .selectExpr("*", f"stock + on_order <= reorder_point + {EPSILON} AS order_now")
    )


def _get_known_lead_times(stock: DataFrame) -> DataFrame:
    stock_with_lead_time = stock.filter("lead_days IS NOT NULL")
    return stock_with_lead_time.selectExpr(
        "material_id", "greatest(lead_days, 0L) AS lead_days"
    )


def material_policy_simulation(
    spark: SparkSession,
    source: str,
    run_date: date = add_days(REPORT_DATE, 14),
    weeks: int = 20,
    service_level: float = 0.95,
) -> DataFrame:
    """Backtest ``material_reorder_points`` and return the resulting orders, shortages and stock.

    Replays the last ``weeks`` weeks for each material with usage in that period and a known lead
    time. The reorder point is recomputed weekly. When stock plus open orders falls below it, an
    order restores the order-up-to level: the reorder point plus a week's mean usage. Opening stock
    equals that level, and unmet demand is backordered.
    """
    days = weeks * REVIEW_DAYS
    start_date = add_days(run_date, -days - USAGE_DAYS)
    units_sold = aggregate_units_sold(
        load(spark, source, "sales_statistic"), start_date, run_date
    )
    usage, held = aggregate_usage_by_material(
        units_sold, bom_explosion(spark, source), days + USAGE_DAYS
    )
    lead_times = _get_known_lead_times(load(spark, source, "material_stock"))
    # Co-partition and union usage and lead times to avoid another shuffle and a sort-merge join.
    return (
        usage.withColumn("day", datediff("day", lit(start_date)))
        .select("material_id", struct("day", "used").alias("usage"))
        .unionByName(
            repartition_by_keys(lead_times, "material_id", held=held),
            allowMissingColumns=True,
        )
        .groupBy("material_id")
        .agg(
            collect_list("usage").alias("usage"),
            collect_list("lead_days").alias("lead_days"),
        )
        .filter(array_max("usage.day") >= USAGE_DAYS)
        .withColumn("lead_days", explode("lead_days"))
        .withColumn(
            "outcome",
            simulate_reorder_policy(days, NormalDist().inv_cdf(service_level)),
        )
        .select("material_id", "outcome.*")
    )


def material_idle_stock(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return stocked items not sold in the last 90 days, either directly or as a component.

    BOM errors are ignored: an item is in use if any path from a sold product reaches it. The
    ``reason`` is 'products_unsold' for a catalogue product or the parent or child of a BOM line,
    and 'in_no_recipe' for an unreferenced item.
    """
    sales = load(spark, source, "sales_statistic")
    recent_sales = filter_positive_sales(
        sales, add_days(run_date, -IDLE_DAYS), run_date
    )
    bom_lines = checkpoint(build_bom_lines(load(spark, source, "product_composition")))
    reversed_edges = assembly_links(bom_lines).select("child", "parent")
    active_nodes = nodes_reaching(
        recent_sales.selectExpr("string(product_id)"), reversed_edges
    )
    components = bom_lines.join(active_nodes, expr("parent = node"), "left")
    usage_flags = (
        active_nodes.selectExpr("node AS material_id", "true AS moves")
        .union(components.selectExpr("child", "node IS NOT NULL"))
        .union(bom_lines.selectExpr("parent", "false"))
        .union(load(spark, source, "product").selectExpr("string(id)", "false"))
        .groupBy("material_id")
        .agg(bool_or("moves").alias("moves"))
    )
    stocked_items = load(spark, source, "material_stock").filter("on_hand > 0")
    return (
        stocked_items.join(usage_flags, "material_id", "left")
        .filter("moves IS NOT TRUE")
        .selectExpr(
            "material_id",
            "on_hand",
            "on_hand * unit_cost AS stock_value",
            "if(moves IS NULL, 'in_no_recipe', 'products_unsold') AS reason",
        )
    )

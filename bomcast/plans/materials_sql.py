"""DuckDB reference queries for testing the raw material reports."""

from bomcast.plans.common_sql import (
    EXPLOSION_CTES,
    PLAN_CTES,
    RUN_DATE,
    SALES_CTES,
    DEFAULT_FORECAST_CTES,
    VALID_CHANGES_CTE,
    explosion,
    forecast_ctes,
    merged_edges_ctes,
    runs_cte,
    build_query,
)

_USAGE_CTE = """
usage AS MATERIALIZED (
    SELECT material_id, day, sum(units * quantity) AS used, count(DISTINCT root) AS product_count
    FROM sold JOIN explosion ON root = product_id::VARCHAR GROUP BY ALL)"""

MATERIAL_DAILY_USAGE = build_query(
    SALES_CTES, EXPLOSION_CTES, _USAGE_CTE, "SELECT * FROM usage"
)

BOM_EDGE_HISTORY = build_query(
    VALID_CHANGES_CTE,
    """events AS (
        SELECT product_id, composition_id, changed_at, composition_num, change_id, change_type
        FROM valid_changes
        QUALIFY change_id = max(change_id)
            OVER (PARTITION BY product_id, composition_id, changed_at)
        UNION ALL
        SELECT product_id, composition_id, NULL,
            if(bool_or(composition_num IS NULL), NULL, sum(composition_num)), NULL, 'set'
        FROM product_composition WHERE product_id IS NOT NULL AND composition_id IS NOT NULL
        GROUP BY product_id, composition_id)""",
    """SELECT product_id, composition_id, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY product_id, composition_id
            ORDER BY changed_at NULLS FIRST) AS valid_to,
        composition_num, change_id
    FROM events QUALIFY change_type = 'set'""",
)

MATERIAL_USAGE_DATED_RECIPES = build_query(
    SALES_CTES,
    merged_edges_ctes(f"range({RUN_DATE}, {RUN_DATE} + 14, INTERVAL 1 DAY)"),
    explosion("FROM moments", "FROM merged"),
    """SELECT day, material_id, sum(units * quantity) AS used, count(DISTINCT root) AS product_count
    FROM sold JOIN explosion ON root = product_id::VARCHAR AND variant = day GROUP BY ALL""",
)

MATERIAL_ABC_CLASSES = build_query(
    SALES_CTES,
    EXPLOSION_CTES,
    _USAGE_CTE,
    f"""consumed AS (
        SELECT material_id, floor(100 * sum(used) * unit_cost + 0.500001)::BIGINT AS value_cents
        FROM usage JOIN material_stock USING (material_id)
        WHERE day >= {RUN_DATE} - 30 AND day < {RUN_DATE} GROUP BY material_id, unit_cost)""",
    """ranked AS (
        SELECT *, row_number() OVER dearest AS place, sum(value_cents) OVER dearest AS running,
            sum(value_cents) OVER () AS total
        FROM consumed WHERE value_cents > 0
        WINDOW dearest AS (ORDER BY value_cents DESC, material_id))""",
    """SELECT material_id, value_cents, place, running / total AS cumulative_share,
        CASE WHEN 100 * (running - value_cents) < 80 * total THEN 'A'
            WHEN 100 * (running - value_cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked""",
)

MATERIAL_DEMAND_DRIVERS = build_query(
    DEFAULT_FORECAST_CTES,
    EXPLOSION_CTES,
    PLAN_CTES,
    """SELECT material_id,
        (row_number() OVER (own ORDER BY round(needed, 6) DESC, product_id))::INT AS place,
        product_id, needed AS contribution, needed / sum(needed) OVER own AS share
    FROM needs WHERE needed > 1e-9 WINDOW own AS (PARTITION BY material_id) QUALIFY place <= 3""",
)

# Each iteration of the recursive CTE resolves one more BOM level, so max(depth) iterations suffice.
MATERIAL_NET_REQUIREMENTS = build_query(
    DEFAULT_FORECAST_CTES,
    EXPLOSION_CTES,
    PLAN_CTES,
    """items AS MATERIALIZED (
        SELECT node, is_raw, coalesce(demand, 0) AS own_demand, greatest(on_hand, 0) AS stock
        FROM (SELECT DISTINCT node, is_raw FROM walk SEMI JOIN planned USING (root))
        LEFT JOIN planned ON root = node LEFT JOIN material_stock ON material_id = node)""",
    """inflows AS MATERIALIZED (
        SELECT parent, child, quantity FROM lines UNION ALL SELECT node, node, 0 FROM items)""",
    """sweeps(sweep, node, is_raw, own_demand, stock, gross) AS (
        SELECT (SELECT max(depth) FROM walk), *, own_demand FROM items
        UNION ALL
        SELECT p.sweep - 1, i.*, max(i.own_demand) + sum(greatest(p.gross - p.stock, 0) * quantity)
        FROM sweeps p JOIN inflows ON parent = p.node JOIN items i ON i.node = child
        WHERE p.sweep > 0 GROUP BY ALL)""",
    """SELECT node AS node_id, own_demand, stock, gross, greatest(gross - stock, 0) AS net, is_raw
    FROM sweeps WHERE sweep = 0""",
)

MATERIAL_SHORTAGE_IMPACT = build_query(
    DEFAULT_FORECAST_CTES,
    EXPLOSION_CTES,
    PLAN_CTES,
    """covers AS (
        SELECT material_id, if(demand <= 1e-9, 1, least(1, greatest(on_hand, 0) / demand)) AS cover
        FROM material_plan LEFT JOIN material_stock USING (material_id))""",
    """SELECT product_id, demand, min(if(quantity > 1e-9, cover, 1)) AS fill_rate,
        demand * fill_rate AS feasible_units,
        count(*) FILTER (quantity > 1e-9 AND cover < 0.999999) AS short_materials
    FROM needs JOIN covers USING (material_id) WHERE demand > 1e-9 GROUP BY product_id, demand""",
)

_PLAN_DEMAND = build_query(
    DEFAULT_FORECAST_CTES,
    EXPLOSION_CTES,
    PLAN_CTES,
    "SELECT material_id, demand FROM material_plan",
)

MATERIAL_USAGE_FORECAST = build_query(
    SALES_CTES,
    EXPLOSION_CTES,
    _USAGE_CTE,
    f"""consumption AS (
        SELECT material_id AS product_id, 0 AS pt, day, round(used, 9) AS units, day AS load_time
        FROM usage WHERE day < {RUN_DATE})""",
    runs_cte(),
    forecast_ctes(
        postings="consumption", keys="(SELECT DISTINCT product_id, pt FROM consumption)"
    ),
    f"""SELECT product_id AS material_id, active_rows AS active_days, result_type, prediction,
        demand AS plan_demand
    FROM forecast LEFT JOIN ({_PLAN_DEMAND}) ON material_id = product_id""",
)

MATERIAL_PLAN_VARIANCE = build_query(
    DEFAULT_FORECAST_CTES,
    EXPLOSION_CTES,
    PLAN_CTES,
    f"""amounts(material_id, p, c, s, a) AS (
        SELECT material_id, demand, 0e0, 0e0, 0e0 FROM material_plan
        UNION ALL
        SELECT material_id, 0, if(root IN (SELECT root FROM planned), units * quantity, 0),
            units * quantity, 0
        FROM sold JOIN explosion ON root = product_id::VARCHAR
        WHERE day >= {RUN_DATE} AND day < {RUN_DATE} + 7
        UNION ALL
        SELECT material_id, 0, 0, 0, used FROM ({MATERIAL_USAGE_DATED_RECIPES})
        WHERE day < {RUN_DATE} + 7)""",
    """effects AS (
        SELECT material_id, sum(p) AS planned, sum(a) AS actual, sum(c - p) AS forecast_effect,
            sum(s - c) AS unplanned_effect, sum(a - s) AS recipe_effect
        FROM amounts GROUP BY ALL)""",
    """SELECT material_id,
        if(abs(COLUMNS(* EXCLUDE material_id)) > 1e-6, COLUMNS(* EXCLUDE material_id), 0)
    FROM effects""",
)

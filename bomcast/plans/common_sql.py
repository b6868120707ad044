"""DuckDB SQL fragments providing a naive reference implementation of the forecast and BOM explosion.

They join individual postings and traverse every path. They share no code with the Spark jobs, so
the tests compare two independent implementations. Intended for small tables only.
"""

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
RUN_DATE = "DATE '2024-07-01'"

_SIDES = ("min", "max")


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def parse_date_sql(column: str) -> str:
    """Build SQL that parses a string's date prefix, returning null if it is invalid."""
    is_well_formed = f"regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast(left({column}, 10) AS DATE) END"


def window_features_sql(anchor_date: str) -> str:
    """Build SQL for the ten feature aggregates over postings aliased as ``s``."""
    return ", ".join(
        f"coalesce({name[:3]}(s.units) "
        f"FILTER (s.day >= {anchor_date} - {name[3:]} AND s.day < {anchor_date}), 0) AS {name}"
        for name in FEATURES
    )


def key_sales_sql(key_alias: str, start: str, end: str) -> str:
    """Build a scalar subquery for the total units sold for a key in [start, end)."""
    return f"""(
        SELECT coalesce(sum(units), 0) FROM dated s WHERE s.product_id = {key_alias}.product_id
        AND s.pt = {key_alias}.pt AND s.day >= {start} AND s.day < {end})"""


SALES_CTES = f"""
all_sales AS (SELECT *, {parse_date_sql("create_date")} AS day FROM sales_statistic),
dated AS MATERIALIZED (
    SELECT product_id, pt, day, coalesce("count", 0) AS units, load_time FROM all_sales
    WHERE product_id IS NOT NULL AND day IS NOT NULL),
sold AS (SELECT * FROM dated WHERE units > 0),
catalogue AS (SELECT id AS product_id, pro_sku AS sku, pt FROM product WHERE pro_sku <> ''),
catalogue_keys AS (SELECT DISTINCT product_id, pt FROM catalogue)"""


def runs_cte(source: str = "(SELECT 0)", **overrides: str) -> str:
    """Build the ``runs`` CTE: one forecast run per source row, with overridable default settings."""
    defaults = {
        "run": "0",
        "run_date": RUN_DATE,
        "known_before": "TIMESTAMP '9999-01-01'",
        "horizon": "7",
        "step_size": "0.1::DOUBLE",
        "iterations": "60",
        "coefficient": "0.5::DOUBLE",
    }
    select_list = ", ".join(
        f"{value} AS {name}" for name, value in (defaults | overrides).items()
    )
    return f"runs AS (SELECT {select_list} FROM {source})"


def weekly_runs_cte(first_week: int, last_week: int) -> str:
    """Build the ``runs`` CTE with one run per week, offset from ``RUN_DATE``."""
    weeks = f"generate_series({first_week}, {last_week}) AS weeks(n)"
    return runs_cte(weeks, run="n", run_date=f"{RUN_DATE} + 7 * n::INT")


def forecast_ctes(
    modeled: str = "result_type = 1",
    postings: str = "dated",
    keys: str = "catalogue_keys",
) -> str:
    """Build CTEs ``gate``, ``points``, ``scaled``, ``models`` and ``forecast`` from ``runs``."""
    inputs = {f"w_{name}": f"p.{name}" for name in FEATURES} | {"intercept": "1"}
    prediction = " + ".join(f"d.{weight} * {x}" for weight, x in inputs.items())
    bounds = [
        f"{agg}({name}) OVER own AS {agg}_{name}" for name in FEATURES for agg in _SIDES
    ]
    scaled_features = [
        f"CASE WHEN min_{x} = max_{x} THEN 1 ELSE ({x} - min_{x}) / (max_{x} - min_{x}) END AS {x}"
        for x in FEATURES
    ]
    updates = [
        f"any_value(p.step_size / sqrt(d.k + 1)) * avg(({prediction} - p.label) * {x}) AS move_{weight}"
        for weight, x in inputs.items()
    ]
    update_norm_sq = " + ".join(f"move_{weight} * move_{weight}" for weight in inputs)
    weight_norm_sq = " + ".join(
        f"pow({weight} - move_{weight}, 2)" for weight in inputs
    )
    return f"""
gate AS MATERIALIZED (
    SELECT *, (active_rows >= 20)::INT AS result_type FROM (
        SELECT r.*, k.product_id, k.pt, count(s.units) AS active_rows,
            coalesce(sum(s.units) FILTER (s.day >= r.run_date - 14), 0) AS sales_14d
        FROM runs r JOIN {keys} k ON true
        LEFT JOIN {postings} s ON s.product_id = k.product_id AND s.units > 0
            AND s.day >= r.run_date - 30 AND s.day < r.run_date AND s.load_time < r.known_before
        GROUP BY ALL)),
anchors AS (
    SELECT gate.*, n::INT AS point, run_date - if(n < 0, 0, horizon + n)::INT AS anchor
    FROM gate, range(-1, 30) AS numbers(n) WHERE {modeled}),
points AS MATERIALIZED (
    SELECT a.*, {window_features_sql("a.anchor")},
        coalesce(sum(s.units) FILTER (s.day >= a.anchor), 0) AS label
    FROM anchors a LEFT JOIN {postings} s ON s.product_id = a.product_id AND s.pt = a.pt
        AND s.day >= a.anchor - 30 AND s.day < least(a.anchor + a.horizon, a.run_date)
        AND s.load_time < a.known_before
    GROUP BY ALL),
bounded AS (
    SELECT *, {", ".join(bounds)} FROM points WINDOW own AS (PARTITION BY run, product_id, pt)),
scaled AS MATERIALIZED (
    SELECT run, product_id, pt, step_size, iterations, point, label, {", ".join(scaled_features)}
    FROM bounded),
descent(run, product_id, pt, k, stopped, {", ".join(inputs)}) AS (
    SELECT run, product_id, pt, 0, false, {"0::DOUBLE, " * 10} 1::DOUBLE FROM scaled WHERE point < 0
    UNION ALL
    SELECT run, product_id, pt, k + 1,
        k > 0 AND sqrt({update_norm_sq}) < 0.001 * greatest(sqrt({weight_norm_sq}), 1),
        {", ".join(f"{weight} - move_{weight}" for weight in inputs)}
    FROM (
        SELECT d.*, {", ".join(updates)} FROM descent d JOIN scaled p USING (run, product_id, pt)
        WHERE p.point >= 0 AND NOT d.stopped AND d.k < p.iterations GROUP BY ALL)),
iterates AS (
    SELECT d.*, max({prediction}) FILTER (p.point < 0) AS modeled,
        avg(pow({prediction} - p.label, 2)) FILTER (p.point >= 0) AS mse
    FROM descent d JOIN scaled p USING (run, product_id, pt) GROUP BY ALL),
models AS (SELECT * FROM iterates QUALIFY k = max(k) OVER (PARTITION BY run, product_id, pt)),
forecast AS MATERIALIZED (
    SELECT *, if(result_type = 1, modeled, sales_14d * coefficient) AS prediction
    FROM gate LEFT JOIN models USING (run, product_id, pt))"""


DEFAULT_FORECAST_CTES = f"{SALES_CTES}, {runs_cte()}, {forecast_ctes()}"

# printf rounds the exact binary value, but rounds exact ties (always multiples of 1/8) to even.
ROUNDED_PREDICTION = """CASE WHEN NOT isfinite(prediction) THEN NULL
    WHEN prediction * 8 = floor(prediction * 8) THEN round(prediction, 2)
    ELSE printf('%.2f', prediction)::DOUBLE END"""


def explosion(
    variants: str = "SELECT 0 AS variant",
    edges: str = "SELECT 0 AS variant, * FROM product_composition",
) -> str:
    """Build CTEs ``lines``, ``reach``, ``faults``, ``walk`` and ``explosion`` per BOM variant."""
    return f"""
roots AS (SELECT DISTINCT variant, id::VARCHAR AS root FROM bom_product, ({variants})),
lines AS MATERIALIZED (
    SELECT variant, product_id AS parent, composition_id AS child,
        if(bool_or(composition_num IS NULL), NULL, sum(composition_num)) AS quantity
    FROM ({edges}) WHERE product_id IS NOT NULL AND product_id IS DISTINCT FROM composition_id
    GROUP BY ALL),
reach(variant, top, node) AS (
    SELECT variant, parent, child FROM lines WHERE child IS NOT NULL
    UNION
    SELECT r.variant, r.top, l.child FROM reach r
    JOIN lines l ON l.variant = r.variant AND l.parent = r.node WHERE l.child IS NOT NULL),
faults AS (
    SELECT variant, node, 'cycle' AS kind FROM reach WHERE top = node
    UNION SELECT variant, parent, 'null_child' FROM lines WHERE child IS NULL
    UNION SELECT variant, parent, 'null_quantity' FROM lines WHERE quantity IS NULL),
blocked AS (
    SELECT variant, top AS root FROM reach JOIN faults USING (variant, node)
    UNION SELECT variant, node FROM faults),
steps(variant, root, node, path, depth, edge_quantity, quantity) AS (
    SELECT variant, root, root, [root], 0, 1::DOUBLE, 1::DOUBLE
    FROM roots ANTI JOIN blocked USING (variant, root)
    UNION ALL
    SELECT w.variant, w.root, l.child, list_append(w.path, l.child), w.depth + 1, l.quantity,
        w.quantity * l.quantity
    FROM steps w JOIN lines l ON l.variant = w.variant AND l.parent = w.node),
walk AS MATERIALIZED (
    SELECT *, NOT EXISTS (FROM lines l WHERE l.variant = w.variant AND l.parent = w.node) AS is_raw
    FROM steps w),
explosion AS MATERIALIZED (
    SELECT variant, root, node AS material_id, sum(quantity) AS quantity
    FROM walk WHERE is_raw GROUP BY ALL)"""


EXPLOSION_CTES = explosion()

VALID_CHANGES_CTE = """
valid_changes AS (
    SELECT DISTINCT * EXCLUDE (note) FROM composition_change
    WHERE product_id IS NOT NULL AND composition_id IS NOT NULL
        AND (change_type = 'delete' OR change_type = 'set' AND composition_num IS NOT NULL))"""


def merged_edges_ctes(timestamps: str) -> str:
    """Build the ``merged`` CTE: BOM edges as of each timestamp, which is also their ``variant``."""
    return f"""{VALID_CHANGES_CTE},
moments AS (SELECT unnest({timestamps}) AS variant),
winners AS (
    SELECT * FROM moments JOIN valid_changes ON changed_at <= variant
    QUALIFY row_number() OVER (PARTITION BY variant, product_id, composition_id
        ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT variant, product_id, composition_id, composition_num, change_id
    FROM winners WHERE change_type = 'set'
    UNION ALL
    SELECT *, NULL FROM (FROM moments, product_composition)
    ANTI JOIN winners USING (variant, product_id, composition_id))"""


BEFORE_EDITS = "TIMESTAMP '-infinity'"
AFTER_EDITS = "TIMESTAMP 'infinity'"

EDITED_EXPLOSION_CTES = (
    f"{merged_edges_ctes(f'[{BEFORE_EDITS}, {AFTER_EDITS}]')}, "
    f"{explosion('FROM moments', 'FROM merged')}"
)

PLAN_CTES = """
planned AS (
    SELECT product_id, product_id::VARCHAR AS root, result_type,
        if(result_type = 0, max(prediction),
            sum(if(isfinite(prediction) AND prediction > 0, prediction, 0))) AS demand
    FROM forecast WHERE product_id::VARCHAR IN (SELECT root FROM explosion)
    GROUP BY product_id, result_type),
needs AS (SELECT *, demand * quantity AS needed FROM planned JOIN explosion USING (root)),
material_plan AS (
    SELECT material_id, sum(needed) AS demand,
        sum(if(result_type = 0, needed, 0)) AS average_demand,
        sum(if(result_type = 1, needed, 0)) AS regression_demand, count(*) AS product_count
    FROM needs GROUP BY ALL)"""

SIMILARITY_CTES = """
set_sizes AS (SELECT root, material_id, count(*) OVER (PARTITION BY root) AS n FROM explosion),
similarities AS (
    SELECT a.root::BIGINT AS product_a, b.root::BIGINT AS product_b, count(*) AS shared_materials,
        count(*) / (max(a.n) + max(b.n) - count(*)) AS similarity
    FROM set_sizes a JOIN set_sizes b USING (material_id) GROUP BY ALL)"""

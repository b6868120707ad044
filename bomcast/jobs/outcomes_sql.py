"""DuckDB reference queries that compute the expected batch job outputs for tests."""

from bomcast.plans.common_sql import (
    AFTER_EDITS,
    BEFORE_EDITS,
    EDITED_EXPLOSION_CTES,
    EXPLOSION_CTES,
    PLAN_CTES,
    ROUNDED_PREDICTION,
    RUN_DATE,
    SALES_CTES,
    DEFAULT_FORECAST_CTES,
    forecast_ctes,
    merged_edges_ctes,
    runs_cte,
    build_query,
)

COMPOSITION_TABLE = build_query(
    EXPLOSION_CTES,
    """SELECT * FROM composition WHERE pt <> 0
    UNION ALL
    SELECT root, material_id, quantity, 0 FROM bom_product JOIN explosion ON root = id::VARCHAR""",
)

PUBLISHED_EXPLOSION = build_query(
    f"""totals AS (
        SELECT pt, product_id, count(*) AS row_count,
            count(DISTINCT composition_id) AS material_count,
            coalesce(sum(composition_num), 0) AS quantity_sum
        FROM ({COMPOSITION_TABLE}) GROUP BY ALL)""",
    "SELECT unnest(['database', 'files']) AS target, * FROM totals",
)

CLOSURE_TABLE = build_query(
    EXPLOSION_CTES,
    """SELECT root AS product_id, node AS component_id, sum(quantity) AS quantity,
        min(depth) AS min_level, max(depth) AS max_level, is_raw
    FROM walk GROUP BY ALL""",
)

MERGED_EDGES = build_query(
    merged_edges_ctes(f"[{AFTER_EDITS}]"), "SELECT * EXCLUDE (variant) FROM merged"
)

EXPLOSION_CHANGES = build_query(
    EDITED_EXPLOSION_CTES,
    f"""SELECT root AS product_id, material_id, o.quantity AS old_quantity,
        n.quantity AS new_quantity,
        CASE WHEN o.quantity IS NULL THEN 'added' WHEN n.quantity IS NULL THEN 'removed'
            WHEN abs(o.quantity - n.quantity) > 1e-9 * greatest(1, abs(o.quantity), abs(n.quantity))
            THEN 'changed' END AS outcome
    FROM (FROM explosion WHERE variant = {BEFORE_EDITS}) o
    FULL JOIN (FROM explosion WHERE variant = {AFTER_EDITS}) n USING (root, material_id)
    WHERE outcome IS NOT NULL""",
)

_PUBLISHED_CTE = f"""
published AS (
    SELECT product_id, sku, pt, result_type, {ROUNDED_PREDICTION} AS result
    FROM catalogue JOIN forecast USING (product_id, pt))"""

ROUNDED_RESULTS = build_query(
    DEFAULT_FORECAST_CTES,
    _PUBLISHED_CTE,
    "SELECT sku, pt, result_type, result FROM published",
)

PUBLISHED_TOTALS = build_query(
    DEFAULT_FORECAST_CTES,
    _PUBLISHED_CTE,
    """SELECT '9001' AS shell_task_id, result_type, pt,
        if(result_type = 1, '步长：0.1<br/>迭代次数：60<br/>预测天数：7', '预测天数：7<br/>系数：0.5')
            AS params,
        count(*) AS row_count, count(DISTINCT sku) AS sku_count,
        sum(length(sku))::BIGINT AS sku_chars, coalesce(sum(result), 0) AS result_sum
    FROM published GROUP BY result_type, pt""",
)

MERGED_RESULTS = build_query(
    DEFAULT_FORECAST_CTES,
    _PUBLISHED_CTE,
    """earlier AS (
        SELECT * FROM shell_task_info QUALIFY row_number() OVER (PARTITION BY sku, pt
            ORDER BY begin_date DESC, shell_task_id DESC, result DESC NULLS LAST) = 1)""",
    """fresh AS (
        SELECT sku, pt, '9001' AS shell_task_id, coalesce(sum(result), 0) AS result
        FROM (SELECT DISTINCT * FROM published) GROUP BY sku, pt)""",
    """SELECT sku, pt, coalesce(f.shell_task_id, e.shell_task_id) AS shell_task_id,
        coalesce(f.result, e.result) AS result, e.result AS previous_result,
        CASE WHEN e.sku IS NULL THEN 'inserted' WHEN f.sku IS NULL THEN 'kept' ELSE 'updated' END
            AS outcome
    FROM earlier e FULL JOIN fresh f USING (sku, pt)""",
)

_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

REQUEST_FORECASTS = build_query(
    SALES_CTES,
    f"""requests AS MATERIALIZED (
        SELECT request_id, args[5] AS task_id, try_cast(args[1] AS DOUBLE) AS step,
            try_cast(args[2] AS INT) AS updates, try_cast(args[3] AS DOUBLE) AS factor,
            try_cast(args[4] AS INT) AS days
        FROM shell_task
        WHERE regexp_full_match(args[1], {_DECIMAL_PATTERN}) AND regexp_full_match(args[3], {_DECIMAL_PATTERN})
            AND regexp_full_match(args[2] || args[4], '[0-9]+') AND task_id IS NOT NULL
            AND isfinite(step) AND isfinite(factor) AND step > 0 AND updates > 0 AND days > 0)""",
    runs_cte(
        "requests",
        run="request_id",
        horizon="days",
        step_size="step",
        iterations="updates",
        coefficient="factor",
    ),
    forecast_ctes(),
    """SELECT request_id, task_id, product_id, pt, days AS predict_days, result_type,
        if(isfinite(prediction), prediction, NULL) AS prediction
    FROM forecast JOIN requests ON request_id = run""",
)

NIGHTLY_FORECASTS = build_query(
    SALES_CTES,
    runs_cte(
        "range(7) AS nights(n)",
        run="n",
        run_date=f"{RUN_DATE} - n::INT",
        known_before=f"({RUN_DATE} - n::INT)::TIMESTAMP",
    ),
    forecast_ctes(),
    "SELECT run_date, product_id, pt, active_rows, result_type, prediction FROM forecast",
)

LATE_SALES_CHANGES = build_query(
    SALES_CTES,
    runs_cte(
        f"(VALUES ('old', {RUN_DATE}), ('new', DATE '9999-01-01')) AS cuts(name, cut)",
        run="name",
        known_before="cut::TIMESTAMP",
    ),
    forecast_ctes(),
    f"""late AS (
        SELECT product_id, count(*) AS late_rows FROM dated
        WHERE load_time >= {RUN_DATE} AND day >= {RUN_DATE} - 66 AND day < {RUN_DATE}
        GROUP BY ALL)""",
    """SELECT product_id, pt, late_rows, o.result_type AS old_type, n.result_type AS new_type,
        o.prediction AS old_prediction, n.prediction AS new_prediction
    FROM forecast o JOIN forecast n USING (product_id, pt) JOIN late USING (product_id)
    WHERE o.run = 'old' AND n.run = 'new'""",
)

MATERIAL_PLAN = build_query(
    DEFAULT_FORECAST_CTES, EXPLOSION_CTES, PLAN_CTES, "SELECT * FROM material_plan"
)

LOAD_SUMMARY = build_query(
    SALES_CTES,
    """SELECT CASE WHEN product_id IS NULL THEN 'no_product_id' WHEN day IS NULL THEN 'bad_date'
            WHEN product_id NOT IN (SELECT id FROM product) THEN 'unknown_product'
            WHEN NOT EXISTS (FROM product p WHERE p.id = s.product_id AND p.pt = s.pt)
            THEN 'unlisted_pt' ELSE 'ok' END AS status,
        day, pt, count(*) AS row_count, coalesce(sum("count"), 0) AS units
    FROM all_sales s GROUP BY 1, 2, 3""",
)

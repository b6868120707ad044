"""DuckDB reference queries for the expected final state of the streaming jobs, used in tests."""

from bomcast.plans.common_sql import (
    AFTER_EDITS,
    EDITED_EXPLOSION_CTES,
    EXPLOSION_CTES,
    ROUNDED_PREDICTION,
    RUN_DATE,
    SALES_CTES,
    DEFAULT_FORECAST_CTES,
    forecast_ctes,
    runs_cte,
    build_query,
    window_features_sql,
)

LANDING_SUMMARY = build_query(
    SALES_CTES,
    """SELECT CASE WHEN product_id IS NULL OR day IS NULL THEN 'invalid'
            WHEN load_time::DATE - day > 7 THEN 'late' ELSE 'landed' END AS status,
        load_time::DATE AS load_day, pt, count(*) AS row_count, coalesce(sum("count"), 0) AS units
    FROM (SELECT DISTINCT * FROM all_sales) GROUP BY ALL""",
)

SLIDING_WINDOWS = build_query(
    SALES_CTES,
    """SELECT product_id, pt, day - n::INT AS window_start, day - n::INT + 7 AS window_end,
        count(*) AS row_count, min(units) AS min_count, max(units) AS max_count,
        sum(units) AS sum_count
    FROM dated, range(7) AS numbers(n) GROUP BY ALL""",
)

LATEST_FEATURES = build_query(
    SALES_CTES,
    f"""SELECT product_id, pt, anchor, {window_features_sql("anchor")}
    FROM (SELECT *, max(day) OVER (PARTITION BY product_id, pt) + 1 AS anchor FROM dated) s
    GROUP BY ALL""",
)

COMING_FORECAST = build_query(
    SALES_CTES,
    runs_cte(run_date=f"{RUN_DATE} + 14"),
    forecast_ctes(),
    "SELECT product_id, pt, active_rows, sales_14d, result_type, prediction FROM forecast",
)

OVERRUN_ALERTS = build_query(
    DEFAULT_FORECAST_CTES,
    f"""limits AS (
        SELECT product_id, pt, greatest({ROUNDED_PREDICTION}, 0) AS forecast FROM forecast)""",
    f"""running AS (
        SELECT *, sum(units) OVER (PARTITION BY product_id, pt ORDER BY day) AS total
        FROM sold WHERE day >= {RUN_DATE} AND day < {RUN_DATE} + 7)""",
    """SELECT product_id, pt, forecast, min(day) AS overrun_day, min(total) AS units_by_then,
        max(total) AS week_units
    FROM running JOIN limits USING (product_id, pt) WHERE total > forecast GROUP BY ALL""",
)

STOCK_DEPLETION = build_query(
    SALES_CTES,
    EXPLOSION_CTES,
    f"""running AS (
        SELECT material_id, day,
            sum(units * quantity) OVER (PARTITION BY material_id ORDER BY day) AS total
        FROM sold JOIN explosion ON root = product_id::VARCHAR
        WHERE day >= {RUN_DATE} AND quantity > 1e-9)""",
    """SELECT material_id, greatest(on_hand, 0) AS opening_stock, max(total) AS used,
        min(day) FILTER (total > greatest(on_hand, 0) + 1e-6) AS runout_day
    FROM running LEFT JOIN material_stock USING (material_id) GROUP BY ALL""",
)

CURRENT_EXPLOSION = build_query(
    EDITED_EXPLOSION_CTES,
    f"""SELECT root AS product_id, material_id AS composition_id, quantity AS composition_num
    FROM explosion WHERE variant = {AFTER_EDITS}""",
)

"""DuckDB reference queries for testing the forecast pipeline stages."""

from bomcast.plans.common_sql import (
    FEATURES,
    SALES_CTES,
    DEFAULT_FORECAST_CTES,
    forecast_ctes,
    runs_cte,
    build_query,
    window_features_sql,
)

DAILY_SALES = build_query(
    SALES_CTES,
    """SELECT product_id, pt, day, count(*) AS row_count, min(units) AS min_count,
        max(units) AS max_count, sum(units) AS sum_count,
        count(*) FILTER (units > 0) AS positive_rows, sum(greatest(units, 0)) AS positive_sum
    FROM dated GROUP BY ALL""",
)

FORECAST_GATE = build_query(
    DEFAULT_FORECAST_CTES,
    """SELECT product_id, sku, pt, active_rows, sales_14d, result_type
    FROM catalogue JOIN gate USING (product_id, pt)""",
)

AVERAGE_FORECAST = f"""
    SELECT * EXCLUDE (result_type), sales_14d * 0.5 AS prediction
    FROM ({FORECAST_GATE}) WHERE result_type = 0"""

TRAINING_POINTS = build_query(
    DEFAULT_FORECAST_CTES,
    f"SELECT product_id, pt, point, anchor, label, {', '.join(FEATURES)} FROM points",
)

FEATURE_AUDIT = build_query(
    DEFAULT_FORECAST_CTES,
    " UNION ALL ".join(
        f"""SELECT product_id, pt, point, '{name}' AS feature, b.label, b.{name} AS raw_value,
            min_{name} AS low, max_{name} AS high, s.{name} AS scaled_value
        FROM bounded b JOIN scaled s USING (product_id, pt, point)"""
        for name in FEATURES
    ),
)

REGRESSION_FORECAST = build_query(
    DEFAULT_FORECAST_CTES,
    f"""SELECT product_id, pt, {", ".join(f"w_{name}" for name in FEATURES)}, intercept,
        k AS iterations_run, modeled AS prediction, mse
    FROM models""",
)

FORECAST_RESULTS = build_query(
    DEFAULT_FORECAST_CTES,
    """SELECT product_id, sku, pt, result_type, horizon AS predict_days, prediction,
        if(result_type = 1, step_size, NULL) AS step_size,
        if(result_type = 1, iterations, NULL) AS iterations, mse, intercept,
        if(result_type = 0, coefficient, NULL) AS avg_coefficient,
        if(result_type = 0, sales_14d, NULL) AS sales
    FROM catalogue JOIN forecast USING (product_id, pt)""",
)

FORECAST_DAILY_SPLIT = build_query(
    DEFAULT_FORECAST_CTES,
    """days AS (
        SELECT f.product_id, f.pt, run_date + n::INT AS day,
            CASE WHEN result_type = 0 THEN 0.5 * (
                SELECT coalesce(sum(units), 0) FROM sold s WHERE s.product_id = f.product_id
                AND s.pt = f.pt AND s.day >= f.run_date - 14 AND s.day < f.run_date)
            WHEN isfinite(prediction) THEN greatest(prediction, 0) ELSE 0 END AS week_units,
            coalesce((
                SELECT sum(if(isodow(s.day) = isodow(f.run_date + n::INT), units, 0)) / sum(units)
                FROM sold s WHERE s.product_id = f.product_id
                AND s.day >= f.run_date - 56 AND s.day < f.run_date), 1 / 7) AS day_share
        FROM forecast f, range(7) AS numbers(n))""",
    "SELECT *, week_units * day_share AS day_units FROM days",
)

ROLLING_FEATURE_HISTORY = build_query(
    SALES_CTES,
    """anchors AS (
        SELECT DISTINCT product_id, pt, day + n::INT AS anchor FROM dated, range(1, 31) AS t(n))""",
    f"""SELECT product_id, pt, anchor, coalesce(sum(units) FILTER (day >= anchor), 0) AS label,
        {window_features_sql("anchor")}
    FROM anchors JOIN dated s USING (product_id, pt)
    WHERE day >= anchor - 30 AND day < anchor + 7 GROUP BY ALL""",
)

SERIES_FORECASTS = build_query(
    SALES_CTES,
    """members AS (
        SELECT *, unnest([
            {'level': 'key', 'product_id': product_id, 'pt': pt},
            {'level': 'product', 'product_id': product_id, 'pt': NULL},
            {'level': 'pt', 'product_id': NULL, 'pt': pt},
            {'level': 'total', 'product_id': NULL, 'pt': NULL}]) AS series
        FROM catalogue_keys)""",
    """pooled AS (
        SELECT series AS product_id, 0 AS pt, day, units, load_time
        FROM dated JOIN members USING (product_id, pt))""",
    runs_cte(),
    "series_keys AS (SELECT DISTINCT series AS product_id, 0 AS pt FROM members)",
    forecast_ctes(postings="pooled", keys="series_keys"),
    "SELECT unnest(product_id), greatest(prediction, 0) AS base FROM forecast",
)

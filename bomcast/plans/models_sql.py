"""DuckDB reference queries for testing the alternative forecasts that can be expressed in SQL."""

from bomcast.plans.common_sql import (
    EXPLOSION_CTES,
    RUN_DATE,
    SIMILARITY_CTES,
    DEFAULT_FORECAST_CTES,
    build_query,
)

SEASONAL_SMOOTHING_FORECAST = build_query(
    DEFAULT_FORECAST_CTES,
    """days AS MATERIALIZED (
        SELECT g.product_id, g.pt, n, coalesce(sum(units), 0) AS y
        FROM gate g JOIN range(182) AS numbers(n) ON result_type = 1
        LEFT JOIN dated s
            ON s.product_id = g.product_id AND s.pt = g.pt AND s.day = DATE '2024-01-01' + n::INT
        GROUP BY ALL)""",
    """smoothed(product_id, pt, alpha, n, level, seasons, squares) AS (
        SELECT product_id, pt, unnest([0.05, 0.1, 0.2, 0.4]::DOUBLE[]), 7, mean,
            [y - mean FOR y IN first_week], 0::DOUBLE
        FROM (
            SELECT product_id, pt, avg(y) AS mean, list(y ORDER BY n) AS first_week
            FROM days WHERE n < 7 GROUP BY ALL)
        UNION ALL
        SELECT product_id, pt, alpha, n + 1, level + alpha * e,
            list_append(seasons[2:], seasons[1] + 0.1 * e), squares + e * e
        FROM (
            SELECT *, y - level - seasons[1] AS e
            FROM smoothed JOIN days USING (product_id, pt, n)))""",
    """best AS (
        SELECT *, squares / 175 AS mse FROM smoothed WHERE n = 182
        QUALIFY mse <= min(mse) OVER (PARTITION BY product_id, pt) + 1e-9)""",
    f"""SELECT product_id, pt, {RUN_DATE} + ahead::INT AS day, alpha, mse,
        if(level + seasons[ahead + 1] < 1e-6, 0, level + seasons[ahead + 1]) AS prediction
    FROM best, range(7) AS week(ahead)
    QUALIFY alpha = min(alpha) OVER (PARTITION BY product_id, pt)""",
)

INTERMITTENT_FORECAST = build_query(
    DEFAULT_FORECAST_CTES,
    f"""sales AS (
        SELECT product_id, pt, sum(units) AS units,
            day - lag(day, 1, DATE '2023-12-31') OVER (own ORDER BY day) AS pause,
            if(day = min(day) OVER own, 1, 0.1)
                * pow(0.9, row_number() OVER (own ORDER BY day DESC) - 1) AS weight
        FROM sold WHERE day >= DATE '2024-01-01' AND day < {RUN_DATE}
        GROUP BY product_id, pt, day WINDOW own AS (PARTITION BY product_id, pt))""",
    """SELECT product_id, pt, count(units)::INT AS selling_days,
        sum(weight * units) AS smoothed_size, sum(weight * pause) AS smoothed_interval,
        coalesce(7 * smoothed_size / smoothed_interval, 0) AS prediction
    FROM gate LEFT JOIN sales USING (product_id, pt)
    WHERE result_type = 0 GROUP BY product_id, pt""",
)

NEW_PRODUCT_FORECAST = build_query(
    DEFAULT_FORECAST_CTES,
    EXPLOSION_CTES,
    SIMILARITY_CTES,
    f"""considered AS (
        SELECT DISTINCT product_id, sales_14d,
            product_id IN (SELECT product_id FROM sold WHERE day < {RUN_DATE}) AS established
        FROM gate WHERE product_id::VARCHAR IN (SELECT root FROM explosion))""",
    """neighbors AS (
        SELECT product_a, product_b, similarity, 0.5 * sales_14d AS baseline,
            row_number() OVER (PARTITION BY product_a ORDER BY similarity DESC, product_b) AS place
        FROM similarities JOIN considered ON product_id = product_b
        WHERE established AND similarity >= 0.5 QUALIFY place <= 5)""",
    """SELECT product_id, count(place)::INT AS neighbor_count,
        arg_min(product_b, place) AS nearest_id,
        sum(similarity * baseline) / sum(similarity) AS prediction
    FROM considered LEFT JOIN neighbors ON product_a = product_id
    WHERE NOT established GROUP BY product_id""",
)

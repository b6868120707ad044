"""DuckDB reference queries for testing the reports on published forecasts."""

from bomcast.plans.common_sql import (
    FEATURES,
    SALES_CTES,
    DEFAULT_FORECAST_CTES,
    parse_date_sql,
    build_query,
)

_INTEGER_PATTERN = "[0-9]{1,9}"
_DOUBLE_PATTERN = r"-?[0-9]+\.[0-9]+(?:E-?[0-9]{1,9})?"


def _extract_numbers_sql(
    column: str, regression_pattern: str, average_pattern: str
) -> str:
    numbers = f"try_cast(regexp_extract_all({column}, '[-0-9.E]+') AS DOUBLE[])"
    return f"""CASE WHEN list_bool_and([isfinite(x) FOR x IN {numbers}])
        AND (result_type = 1 AND regexp_full_match({column}, '{regression_pattern}')
            OR result_type = 0 AND regexp_full_match({column}, '{average_pattern}')) THEN {numbers} END"""


_ARGUMENTS = _extract_numbers_sql(
    "params",
    f"步长：{_DOUBLE_PATTERN}<br/>迭代次数：{_INTEGER_PATTERN}<br/>预测天数：{_INTEGER_PATTERN}",
    f"预测天数：{_INTEGER_PATTERN}<br/>系数：{_DOUBLE_PATTERN}",
)
_DETAILS = _extract_numbers_sql(
    "remark",
    rf"平均方差：{_DOUBLE_PATTERN}<br/>截距：{_DOUBLE_PATTERN}<br/>权重：\[{_DOUBLE_PATTERN}(?:,{_DOUBLE_PATTERN}){{9}}\]",
    f"近两周销量：{_DOUBLE_PATTERN}",
)
_PARSED_CTE = f"""
parsed AS (
    SELECT * EXCLUDE (a, d), if(result_type = 1, a[1], NULL) AS step_size,
        if(result_type = 1, a[2], NULL)::INT AS iterations,
        if(result_type = 1, a[3], a[1])::INT AS predict_days,
        if(result_type = 0, a[2], NULL) AS avg_coefficient, if(result_type = 1, d[1], NULL) AS mse,
        d[2] AS intercept, if(result_type = 1, d[3:], NULL) AS weights,
        if(result_type = 0, d[1], NULL) AS sales, a IS NOT NULL AND d IS NOT NULL AS complete
    FROM (SELECT *, {_ARGUMENTS} AS a, {_DETAILS} AS d FROM shell_task_info))"""

STORED_RESULT_PARSE = build_query(
    _PARSED_CTE,
    """SELECT shell_task_id, sku, pt, result_type, step_size, iterations, predict_days,
        avg_coefficient, mse, intercept, weights, sales, complete
    FROM parsed""",
)

_PREDICTION_EXPR = f"m.intercept + list_dot_product(m.weights, [{', '.join(FEATURES)}])"

STORED_MODEL_SCORING = build_query(
    DEFAULT_FORECAST_CTES,
    _PARSED_CTE,
    """latest AS (
        SELECT * FROM parsed WHERE result_type = 1 AND complete AND predict_days = 7
        QUALIFY row_number() OVER (PARTITION BY sku, pt
            ORDER BY begin_date DESC, shell_task_id DESC, remark DESC) = 1)""",
    f"""SELECT product_id, sku, pt, shell_task_id, max({_PREDICTION_EXPR}) FILTER (point < 0) AS prediction,
        m.mse AS stored_mse, avg(pow({_PREDICTION_EXPR} - label, 2)) FILTER (point >= 0) AS current_mse
    FROM (SELECT DISTINCT * FROM catalogue) JOIN latest m USING (sku, pt)
    JOIN scaled USING (product_id, pt) GROUP BY ALL""",
)

PUBLISHED_FORECAST_ACCURACY = build_query(
    SALES_CTES,
    _PARSED_CTE,
    f"published AS (SELECT DISTINCT *, {parse_date_sql('begin_date')} AS start_day FROM parsed)",
    """scored AS (
        SELECT *, EXISTS (FROM product p WHERE p.pro_sku = f.sku AND p.pt = f.pt) AS is_matched,
            (SELECT coalesce(sum(units), 0) FROM dated s
                JOIN (SELECT DISTINCT * FROM product) p ON p.id = s.product_id AND p.pt = s.pt
                WHERE p.pro_sku = f.sku AND p.pt = f.pt
                AND s.day - f.start_day BETWEEN 0 AND f.predict_days - 1) AS actual
        FROM published f
        WHERE result IS NOT NULL AND predict_days IS NOT NULL AND start_day IS NOT NULL)""",
    """SELECT shell_task_id, result_type, pt, count(*) FILTER (is_matched) AS matched_rows,
        count(*) FILTER (NOT is_matched) AS unmatched_rows,
        sum(if(is_matched, result, 0)) AS result_sum, sum(actual) AS actual_sum,
        sum(if(is_matched, abs(result - actual), 0)) AS abs_error_sum
    FROM scored GROUP BY ALL""",
)

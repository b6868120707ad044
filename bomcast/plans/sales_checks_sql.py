"""DuckDB reference queries for testing the sales and catalogue data quality checks."""

from string import ascii_lowercase, ascii_uppercase

from bomcast.plans.common_sql import SALES_CTES, build_query

SALES_SOURCE_AUDIT = build_query(
    SALES_CTES,
    """SELECT load_time::DATE AS load_day, pt, count(*) AS row_count,
        count(*) - count(DISTINCT (product_id, "count", create_date, load_time)) AS repeated_rows,
        count(*) FILTER ("count" IS NULL) AS null_counts,
        count(*) FILTER ("count" = 0) AS zero_counts,
        count(*) FILTER ("count" < 0) AS negative_counts,
        count(*) FILTER (day IS NULL) AS undated_rows,
        count(*) FILTER (day < load_time::DATE) AS late_rows,
        max(if(day < load_time::DATE, load_time::DATE - day, 0))::INT AS max_days_late
    FROM all_sales GROUP BY ALL""",
)

PRODUCT_SKU_CONFLICTS = f"""
    SELECT translate(trim(pro_sku, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS sku_key, pt,
        count(DISTINCT id) AS product_count, count(DISTINCT pro_sku) AS spelling_count,
        min(id) AS min_id, max(id) AS max_id, bool_or(owners > 1) AS exact_clash
    FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY pro_sku, pt) AS owners FROM product)
    WHERE pro_sku <> '' GROUP BY ALL HAVING product_count > 1"""

_SELLING_DAYS_CTE = """
days AS (
    SELECT product_id, pt, day, count(*) AS postings, sum(units) AS units FROM sold GROUP BY ALL)"""

SALES_GAPS = build_query(
    SALES_CTES,
    _SELLING_DAYS_CTE,
    """gaps AS (
        SELECT product_id, pt, day + 1 AS gap_start, max(day) OVER () AS last_day,
            coalesce(lead(day) OVER (PARTITION BY product_id, pt ORDER BY day) - 1, last_day)
                AS gap_end
        FROM days)""",
    """SELECT product_id, pt, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
        sum(postings)::BIGINT AS rows_before, sum(units) AS units_before,
        gap_end = last_day AS still_open
    FROM gaps JOIN days USING (product_id, pt)
    WHERE gap_end - gap_start >= 6 AND day >= gap_start - 30 AND day < gap_start
    GROUP BY ALL HAVING rows_before >= 20""",
)

SALES_OUTLIER_DAYS = build_query(
    SALES_CTES,
    _SELLING_DAYS_CTE,
    """norms AS (
        SELECT product_id, pt, d.day, d.units, count(*)::INT AS history_days,
            median(h.units) AS median_units
        FROM days d JOIN days h USING (product_id, pt)
        WHERE h.day >= d.day - 30 AND h.day < d.day GROUP BY ALL)""",
    """SELECT *, units / median_units AS ratio
    FROM norms WHERE history_days >= 10 AND units > 5 * median_units""",
)

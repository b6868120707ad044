"""DuckDB reference queries for testing the purchasing reports."""

from bomcast.plans.common_sql import EXPLOSION_CTES, RUN_DATE, SALES_CTES, build_query
from bomcast.plans.materials_sql import MATERIAL_DAILY_USAGE, MATERIAL_NET_REQUIREMENTS

MATERIAL_ORDER_SCHEDULE = build_query(
    EXPLOSION_CTES,
    f"""wanted AS MATERIALIZED (
        SELECT n.*, greatest(lead_days, 0)::BIGINT AS lead_days
        FROM ({MATERIAL_NET_REQUIREMENTS}) n LEFT JOIN material_stock ON material_id = node_id
        WHERE net > 1e-9)""",
    """chains(node_id, total) AS (
        SELECT node_id, lead_days FROM wanted WHERE own_demand > 0
        UNION
        SELECT child, total + w.lead_days FROM chains c
        JOIN lines ON parent = c.node_id AND quantity > 0 JOIN wanted w ON w.node_id = child)""",
    """SELECT node_id, if(is_raw, 'buy', 'make') AS action, net AS quantity, lead_days,
        max(coalesce(total, lead_days)) AS days_ahead
    FROM wanted LEFT JOIN chains USING (node_id) GROUP BY ALL""",
)

MATERIAL_REORDER_POINTS = build_query(
    f"usage AS MATERIALIZED ({MATERIAL_DAILY_USAGE})",
    f"""calendar AS (
        SELECT material_id, {RUN_DATE} - unnest(range(1, 57))::INT AS day
        FROM (SELECT DISTINCT material_id FROM usage))""",
    """rates AS (
        SELECT material_id, avg(coalesce(used, 0)) AS daily_mean,
            stddev_pop(coalesce(used, 0)) AS daily_deviation
        FROM calendar LEFT JOIN usage USING (material_id, day) GROUP BY ALL)""",
    f"""supply AS (
        SELECT s.material_id, greatest(s.lead_days, 0)::BIGINT AS lead_days,
            coalesce(sum(quantity), 0) AS on_order
        FROM material_stock s LEFT JOIN purchase_order o ON o.material_id = s.material_id
            AND quantity > 0 AND due_date - {RUN_DATE} <= greatest(s.lead_days, 0)
        WHERE s.lead_days IS NOT NULL GROUP BY ALL)""",
    """SELECT rates.*, greatest(on_hand, 0) AS stock, supply.lead_days, on_order,
        1.6448536269514722::DOUBLE * daily_deviation * sqrt(supply.lead_days) AS safety_stock,
        daily_mean * supply.lead_days + safety_stock AS reorder_point,
        stock + on_order <= reorder_point + 1e-9 AS order_now
    FROM rates LEFT JOIN material_stock USING (material_id) LEFT JOIN supply USING (material_id)
    WHERE daily_mean > 1e-9""",
)

MATERIAL_IDLE_STOCK = build_query(
    SALES_CTES,
    EXPLOSION_CTES,
    f"""sellers AS (
        SELECT product_id::VARCHAR AS top FROM sold
        WHERE day >= {RUN_DATE} - 90 AND day < {RUN_DATE})""",
    "moving AS (FROM sellers UNION SELECT node FROM reach SEMI JOIN sellers USING (top))",
    """mentioned AS (
        SELECT unnest([parent, child]) FROM lines UNION SELECT id::VARCHAR FROM product)""",
    """SELECT material_id, on_hand, on_hand * unit_cost AS stock_value,
        if(material_id IN (FROM mentioned), 'products_unsold', 'in_no_recipe') AS reason
    FROM material_stock ANTI JOIN moving ON top = material_id WHERE on_hand > 0""",
)

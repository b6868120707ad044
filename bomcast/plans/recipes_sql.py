"""DuckDB reference queries for testing the BOM reports."""

from bomcast.plans.common_sql import (
    EXPLOSION_CTES,
    RUN_DATE,
    SALES_CTES,
    SIMILARITY_CTES,
    build_query,
)

BOM_EXPLOSION = build_query(
    EXPLOSION_CTES, "SELECT root AS product_id, material_id, quantity FROM explosion"
)

BOM_RECIPE_LINES = build_query(
    EXPLOSION_CTES,
    """SELECT parent AS product_id, child AS component_id, quantity,
        coalesce(child NOT IN (SELECT parent FROM lines), false) AS is_raw
    FROM lines""",
)

BOM_WHERE_USED = build_query(
    SALES_CTES,
    EXPLOSION_CTES,
    f"""recent AS (
        SELECT product_id::VARCHAR AS root, sum(units) AS units FROM sold
        WHERE day >= {RUN_DATE} - 30 AND day < {RUN_DATE} GROUP BY ALL)""",
    """SELECT node AS component_id, node NOT IN (SELECT parent FROM lines) AS is_raw,
        (SELECT count(*) FROM lines WHERE child = node) AS direct_parents,
        count(*) AS root_count, coalesce(sum(units), 0) AS sales_30d
    FROM roots JOIN reach ON top = root LEFT JOIN recent USING (root)
    WHERE node <> root GROUP BY node""",
)

BOM_LOW_LEVEL_CODES = build_query(
    EXPLOSION_CTES,
    """visits AS (
        SELECT unnest(path) AS node_id, generate_subscripts(path, 1) - 1 AS above, depth
        FROM walk WHERE is_raw)""",
    """SELECT node_id, max(above)::INT AS low_level_code, max(depth - above)::INT AS height,
        node_id IN (SELECT root FROM roots) AS is_root
    FROM visits GROUP BY node_id""",
)

BOM_INDENTED_LISTING = build_query(
    EXPLOSION_CTES,
    """SELECT root AS product_id, array_to_string(path, '>') AS path, node AS component_id, depth,
        edge_quantity, quantity AS path_quantity, is_raw
    FROM walk""",
)

BOM_ASSEMBLY_FAMILIES = build_query(
    """edges AS (
        SELECT product_id AS a, composition_id AS b FROM product_composition
        WHERE product_id <> composition_id)""",
    "inner_edges AS (SELECT * FROM edges WHERE b IN (SELECT a FROM edges))",
    "links AS (SELECT a, b FROM inner_edges UNION SELECT b, a FROM inner_edges)",
    """relatives(assembly_id, relative) AS (
        SELECT DISTINCT a, a FROM edges
        UNION SELECT assembly_id, b FROM relatives JOIN links ON a = relative)""",
    """SELECT assembly_id, min(relative) AS family_id, count(*) AS family_size
    FROM relatives GROUP BY ALL""",
)

BOM_COST_ROLLUP = build_query(
    EXPLOSION_CTES,
    """costs AS (
        SELECT *, quantity * unit_cost AS cost, max(cost) OVER (PARTITION BY root) AS top_cost
        FROM explosion LEFT JOIN material_stock USING (material_id))""",
    """SELECT root AS product_id, count(*) AS material_count,
        count(*) - count(cost) AS unpriced_count, coalesce(sum(cost), 0) AS material_cost,
        min(material_id) FILTER (cost >= top_cost - 1e-9) AS top_material
    FROM costs GROUP BY root""",
)

BOM_LEAD_TIME = build_query(
    EXPLOSION_CTES,
    """chains AS (
        SELECT root, node, path, sum(greatest(lead_days, 0))::BIGINT AS total_days
        FROM (SELECT *, unnest(path) AS material_id FROM walk WHERE is_raw)
        LEFT JOIN material_stock USING (material_id) GROUP BY ALL)""",
    """SELECT root AS product_id, total_days, array_to_string(path, '>') AS critical_path,
        node AS critical_material
    FROM chains QUALIFY row_number() OVER (PARTITION BY root ORDER BY total_days DESC, path) = 1""",
)

BOM_BUILDABLE_UNITS = build_query(
    EXPLOSION_CTES,
    """allowed AS (
        SELECT *, least(floor(greatest(on_hand, 0) / quantity + 1e-9), 1e15)::BIGINT AS units
        FROM explosion LEFT JOIN material_stock USING (material_id) WHERE quantity > 1e-9)""",
    """SELECT root AS product_id, min(units) AS buildable_units,
        first(material_id ORDER BY units, material_id) AS limiting_material,
        count(*) FILTER (units = 0) AS missing_materials
    FROM allowed GROUP BY root""",
)

SIMILAR_PRODUCTS = build_query(
    EXPLOSION_CTES,
    SIMILARITY_CTES,
    "SELECT * FROM similarities WHERE product_a < product_b AND similarity >= 0.8",
)

"""DuckDB reference queries for testing the BOM data quality checks."""

from bomcast.plans.common_sql import EXPLOSION_CTES, build_query

BOM_EDGE_AUDIT = build_query(
    """counted AS (
        SELECT *, count(*) OVER (PARTITION BY product_id, composition_id) AS copies
        FROM product_composition)""",
    """issues AS (
        SELECT product_id, composition_id, unnest([
            if(product_id IS NULL, 'null_parent', NULL),
            if(composition_id IS NULL, 'null_child', NULL),
            if(composition_num IS NULL, 'null_quantity', NULL),
            if(composition_num = 0, 'zero_quantity', NULL),
            if(composition_num < 0, 'negative_quantity', NULL),
            if(product_id = composition_id, 'self_loop', NULL),
            if(NOT regexp_full_match(product_id, '0|[1-9][0-9]*')
                OR NOT regexp_full_match(composition_id, '0|[1-9][0-9]*'), 'odd_id', NULL),
            if(copies > 1, 'repeated_pair', NULL)]) AS issue
        FROM counted)""",
    "SELECT *, count(*) AS row_count FROM issues WHERE issue IS NOT NULL GROUP BY ALL",
)

BOM_CYCLES = build_query(
    EXPLOSION_CTES,
    """SELECT a.top AS node_id, min(a.node) AS group_id, count(*) AS group_size
    FROM reach a JOIN reach b ON a.top = b.node AND a.node = b.top GROUP BY ALL""",
)

BOM_BLOCKED_ROOTS = build_query(
    EXPLOSION_CTES,
    """descents(root, node, distance) AS (
        SELECT root, root, 0 FROM roots SEMI JOIN blocked USING (root)
        UNION
        SELECT root, child, distance + 1 FROM descents JOIN lines ON parent = node
        WHERE distance < (SELECT count(*) FROM blocked))""",
    """SELECT root AS product_id, bool_or(kind = 'cycle') AS has_cycle,
        bool_or(kind = 'null_child') AS has_null_child,
        bool_or(kind = 'null_quantity') AS has_null_quantity,
        first(node ORDER BY distance, node) AS fault_node, min(distance) AS distance
    FROM descents JOIN faults USING (node) GROUP BY root""",
)

BOM_DUPLICATE_RECIPES = build_query(
    EXPLOSION_CTES,
    """recipes AS (
        SELECT parent, list((child, round(quantity, 6)) ORDER BY child) AS recipe
        FROM lines GROUP BY parent HAVING NOT bool_or(child IS NULL OR quantity IS NULL))""",
    """SELECT parent AS product_id, min(parent) OVER same AS group_id,
        count(*) OVER same AS group_size, len(recipe) AS component_count
    FROM recipes WINDOW same AS (PARTITION BY recipe) QUALIFY group_size > 1""",
)

BOM_PUBLISHED_DRIFT = build_query(
    EXPLOSION_CTES,
    """fresh AS (
        SELECT root AS product_id, material_id, quantity, count(*) AS copies
        FROM bom_product JOIN explosion ON root = id::VARCHAR GROUP BY ALL)""",
    """published AS (
        SELECT product_id, composition_id AS material_id, list(composition_num) AS amounts
        FROM composition WHERE pt = 0 GROUP BY ALL)""",
    """SELECT product_id, material_id, coalesce(len(amounts), 0) AS published_rows,
        list_min(amounts) AS published_min, list_max(amounts) AS published_max,
        coalesce(copies, 0) AS new_rows, quantity AS new_quantity,
        CASE WHEN amounts IS NULL THEN 'added' WHEN copies IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome
    FROM fresh FULL JOIN published USING (product_id, material_id)
    WHERE len(amounts) IS DISTINCT FROM copies OR copies > len(
        [x FOR x IN amounts IF abs(x - quantity) <= 1e-9 * greatest(1, abs(quantity))])""",
)

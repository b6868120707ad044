"""DDL schemas for the input and target tables."""

PRODUCT = "id bigint, pro_sku string, pt int"
SALES = "product_id bigint, count double, create_date string, pt int"
# Data types the forecast job accepts for ``create_date``.
SALE_TIME_TYPES = ("string", "date", "timestamp_ntz")
TIMED_SALES = f"{SALES}, load_time timestamp_ntz"
ROOTS = "id bigint"
EDGES = "product_id string, composition_id string, composition_num double"
COMPOSITION = f"{EDGES}, pt int"
RESULTS = (
    "params string, result double, shell_task_id string, finish_date string, remark string, "
    "begin_date string, sku string, result_type int, pt int"
)
REQUESTS = "request_id bigint, args array<string>"
CHANGES = f"change_id bigint, {EDGES}, change_type string, changed_at timestamp_ntz, note string"
STOCK = "material_id string, on_hand double, unit_cost double, lead_days int"
ORDERS = "order_id bigint, material_id string, quantity double, due_date date"

# The composition table partition reserved for the BOM explosion.
EXPLOSION_PT = 0

TABLES = {
    "product": PRODUCT,
    "sales_statistic": TIMED_SALES,
    "bom_product": ROOTS,
    "product_composition": EDGES,
    "composition": COMPOSITION,
    "shell_task_info": RESULTS,
    "shell_task": REQUESTS,
    "composition_change": CHANGES,
    "material_stock": STOCK,
    "purchase_order": ORDERS,
}

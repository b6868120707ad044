"""Builders for small test tables. All data is synthetic, including the malformed strings."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bomcast.settings import REPORT_DATE
from bomcast.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    arrays = [
        pa.array(values, _ARROW_TYPES[dtype])
        for (_, dtype), values in zip(fields, columns)
    ]
    return pa.table(arrays, names=[name for name, _ in fields])


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(directory: Path, **rows: list[tuple]) -> str:
    """Write every table in ``TABLES`` to a directory as Parquet."""
    for table, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(rows.get(table, []), schema), directory / f"{table}.parquet"
        )
    return str(directory)


def day(offset: int) -> date:
    """Return the date ``offset`` days after the default run date."""
    return REPORT_DATE + timedelta(offset)


def timestamp_at(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after the start of the default run date."""
    return datetime.combine(REPORT_DATE, time()) + timedelta(offset)


def make_sale(
    product_id: int | None,
    offset: int,
    quantity: float | None = 1.0,
    pt: int = 0,
    late: float = 0,
):
    """Build a sale dated noon ``offset`` days after the run date, arriving ``late`` days later."""
    return (
        product_id,
        quantity,
        f"{day(offset)} 12:00:00",
        pt,
        timestamp_at(offset + 0.5 + late),
    )


def make_recipe_edit(
    change_id: int, parent: str, child: str, quantity: float | None, offset: float = 0
):
    """Build a BOM change effective ``offset`` days after the run date; a None quantity is a delete."""
    operation = "delete" if quantity is None else "set"
    return change_id, parent, child, quantity, operation, timestamp_at(offset), None


def make_steady_sales(
    product_id: int, start: int = -70, end: int = 0, pt: int = 0
) -> list[tuple]:
    """Build one sale per day with random but reproducible quantities."""
    rng = random.Random(f"{product_id}-{pt}")
    return [
        make_sale(product_id, offset, float(rng.randint(1, 9)), pt)
        for offset in range(start, end)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a small dataset with far more ties, duplicates, nulls and cycles than real data."""
    rng = random.Random(seed)
    ids = [*range(1, 58), -3, 2**53 + 1, 2**63 - 1]
    products = _random_products(rng, ids)
    nodes = [str(id_) for id_ in ids] + [
        "007",
        " 9",
        "a>b",
        "",
        "ü",
        "～",
        "\U0001f375",
    ]
    rng.shuffle(nodes)
    edges = _edges(rng, nodes)
    return {
        "product": products,
        "sales_statistic": _random_sales(rng, ids),
        "bom_product": [(id_,) for id_ in rng.choices(ids, k=120)] + [(999,)],
        "product_composition": edges,
        "composition": [
            ("1", "2", rng.choice([1.0, None]), pt) for pt in (0, 0, 1, 1, -2)
        ],
        "shell_task_info": _random_results(rng, products),
        "shell_task": list(enumerate(_REQUESTS)),
        "composition_change": _random_changes(rng, nodes, edges),
        "material_stock": [
            (
                node,
                rng.choice([None, -4.0, 0.0, 3.0, 12.5, 400.0]),
                rng.choice([None, 0.5, 0.5, 2.0, -1.0, 7.25]),
                rng.choice([None, -1, 0, 2, 2, 5, 2**31 - 1]),
            )
            for node in rng.sample(nodes, 58)
        ],
        "purchase_order": [
            (
                id_,
                node,
                rng.choice([None, -2.0, 5.0, 5.0]),
                rng.choice([None, day(-3), day(2)]),
            )
            for id_, node in enumerate(rng.choices([*nodes, None], k=200))
        ],
    }


def _random_products(rng: random.Random, ids: list[int]) -> list[tuple]:
    edge_case_skus = [None, "", " ", "  ", "sku-1", " SKU-1 ", "SKU-1", "SKU-1\t"]
    edge_case_skus += ["茶\U0001f375", "é", "É"]
    rows = [
        (id_, f"SKU-{id_}", pt)
        for id_ in ids
        for pt in (0, 1, -2)
        if rng.random() < 0.6
    ]
    rows += [
        (rng.choice(ids), sku, rng.choice([0, 1]))
        for sku in [*edge_case_skus * 2, "x" * 40_000]
    ]
    return rows + rng.sample(rows, 15)


def _random_sales(rng: random.Random, ids: list[int]) -> list[tuple]:
    quantities = [1.0] * 8 + [2.0, 3.0, 0.25, 0.125, 0.0, -1.0, None]
    rows = [
        make_sale(1, rng.randint(-80, 13), pt=rng.choice([0, 1])) for _ in range(1500)
    ]
    for product_id in [*rng.sample(ids, 40), None, 12345]:
        min_offset, max_offset = rng.choice(
            [(-190, 13), (-70, 13), (-70, -12), (-25, 13), (0, 13)]
        )
        for _ in range(rng.choice([2, 10, 40, 90, 250])):
            quantity = 96.0 if rng.random() < 0.01 else rng.choice(quantities)
            pt = rng.choice([0, 0, 0, 1, -2, 9])
            late = rng.choice([0] * 12 + [0.5, 1, 7, 8, 40, -3])
            rows.append(
                make_sale(
                    product_id, rng.randint(min_offset, max_offset), quantity, pt, late
                )
            )
    date_strings = [
        *[None, "", "null", "0000-00-00 00:00:00", "0000-01-01", "2024-06-31 10:00:00"],
        *[
            "2024/06/20",
            " 2024-06-20",
            "2024-6-20 1:00",
            "2024-06-2 ",
            "２０２４-06-20",
            "2024-06",
        ],
        *[
            "2024-06-20",
            "2024-06-20T01",
            "2024-06-201",
            "2024-06-01 00:00:00",
            "2024-07-01",
        ],
        *["2024-06-30 23:59:59.0", "1970-01-01 08:00:00", "2999-01-01 00:00:00"],
    ]
    rows += [
        (product_id, 2.0, text, 0, timestamp_at(-1))
        for text in date_strings
        for product_id in (1, 2, None)
    ]
    return rows + rng.sample(rows, 100)


def _edges(rng: random.Random, nodes: list[str]) -> list[tuple]:
    quantities = [1.0, 1.0, 2.0, 0.5, 3.0, 0.25, 0.0, -0.5]
    rows = []
    for i, parent in enumerate(nodes[:-12]):
        for child in rng.choices(
            nodes[i + 1 : i + 14] + nodes[-12:], k=rng.randint(1, 3)
        ):
            rows.append((parent, child, rng.choice(quantities)))
    a, b, c, d, e, f, g, h = nodes[2:10]
    rows += [(a, b, 1.0), (b, a, 0.0), (b, c, 1.0), (c, d, 1.0)]
    rows += [(d, e, 1.0), (e, f, 2.0), (f, d, 1.0)]
    rows += [(g, None, 1.0), (h, nodes[-1], None), (h, nodes[-1], 1.0), (c, None, None)]
    rows += [
        (None, a, 1.0),
        (None, None, None),
        (nodes[0], "stub", 1.0),
        ("stub", None, 1.0),
    ]
    rows += [(nodes[-2], nodes[-2], None), (nodes[30], nodes[30], 2.0)]
    rows += [
        (f"copy-{parent}", *rest) for parent, *rest in rows if parent in nodes[20:24]
    ]
    return rows + rng.sample(rows, 6)


def _random_changes(
    rng: random.Random, nodes: list[str], edges: list[tuple]
) -> list[tuple]:
    pairs = [edge[:2] for edge in rng.sample(edges, 25)] + [
        (nodes[3], nodes[2]),
        (None, "1"),
    ]
    for i in rng.sample(range(2, 60), 10):
        pairs.append((nodes[i], nodes[i + rng.choice([-2, 1, 3, 5])]))
    rows = []
    for change_id, pair in enumerate(rng.choices(pairs, k=90)):
        operation = rng.choice(["set"] * 5 + ["delete"] * 4 + ["SET", "review", None])
        quantity = (
            None if operation == "delete" else rng.choice([1.0, 2.0, 0.0, 4.0, None])
        )
        effective_at = timestamp_at(
            rng.choice([-2, 0, 0, 0.001, 3, 3, 3.01, 3.02, 8.5, 13, 13.5])
        )
        rows.append(
            (
                change_id,
                *pair,
                quantity,
                operation,
                effective_at,
                rng.choice([None, "note"]),
            )
        )
    return rows + rng.sample(rows, 8)


def _random_results(rng: random.Random, products: list[tuple]) -> list[tuple]:
    rows = []
    for _, sku, pt in rng.choices([*products, (0, "retired", 0)], k=300):
        result_type = rng.choice([0, 1, 1, 1, 2])
        days = rng.choice([7, 7, 7, 14, 0, 999_999_999])
        weight_count = rng.choice([10] * 8 + [9])
        weights = ",".join(
            rng.choices(["0.5", "-3.0", "4.1E-5", "1.25E7"], k=weight_count)
        )
        params = f"预测天数：{days}<br/>系数：0.5"
        remark = "近两周销量：3.0"
        if result_type or rng.random() < 0.1:
            params = f"步长：0.1<br/>迭代次数：60<br/>预测天数：{days}"
            remark = (
                f"平均方差：{rng.randint(1, 9)}.5<br/>截距：-1.0<br/>权重：[{weights}]"
            )
        params = rng.choice(
            [params] * 12 + [None, params + "\n", params.replace("0.", ".")]
        )
        remark = rng.choice(
            [remark] * 12 + [None, remark[:-2], remark.replace(".0", ".0E999")]
        )
        started_at = rng.choice(
            ["2024-06-24 02:00:05"] * 3 + ["2024-06-17 02:00:00", "soon"]
        )
        result = rng.choice([None, 0.0, 4.5, 20.25])
        task_id = rng.choice(["9", "10"])
        rows.append(
            (
                params,
                result,
                task_id,
                None,
                remark,
                started_at,
                sku or "",
                result_type,
                pt,
            )
        )
    return rows + rng.sample(rows, 20)


_REQUESTS = [
    ["0.1", "60", "0.5", "7", "a"],
    ["0.1", "60", "0.5", "7", "a"],
    ["+.5e0", "0000000000001", "-2.", "1", "", None],
    ["1E-2", "25", "0", "45", " b "],
    ["0.1", "60", "0.5", "7"],
    ["0.1", "60", "0.5", "7", None],
    ["0.1 ", "60", "0.5", "7", "c"],
    ["0.1\n", "60", "0.5", "7", "c"],
    ["0.1d", "60", "0.5", "7", "c"],
    ["1e999", "60", "0.5", "7", "c"],
    ["0", "60", "0.5", "7", "c"],
    ["0.1", "+60", "0.5", "7", "c"],
    ["0.1", "2147483648", "0.5", "7", "c"],
    ["0.1", "60", "Infinity", "7", "c"],
    ["0.1", "60", "0.5", "٧", "c"],
    [],
    None,
]

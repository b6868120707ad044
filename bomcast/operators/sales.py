"""Aggregate sales postings into daily statistics and one row per sales series.

Postings can be heavily skewed toward best-selling products. They are first reduced to daily grain
with a partial aggregate, which bounds each series to one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from bomcast.functions.dates import cast_date_prefix, has_date_prefix
from bomcast.operators.shuffles import repartition_by_keys

KEY = ["product_id", "pt"]
KEY_DAY = [*KEY, "day"]

DAILY_SCHEMA = (
    "product_id bigint, pt int, day date, row_count bigint, min_count double, max_count double, "
    "sum_count double, positive_rows bigint, positive_sum double"
)

# Maps each daily statistic to its aggregate expression and the function that merges partial results.
_DAILY_AGGREGATES = {
    "row_count": ("count(*)", "sum"),
    "min_count": ("min(units)", "min"),
    "max_count": ("max(units)", "max"),
    "sum_count": ("sum(units)", "sum"),
    "positive_rows": ("count_if(units > 0)", "sum"),
    "positive_sum": ("sum(greatest(units, 0))", "sum"),
}


def filter_valid_sales(
    sales_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return postings with a product ID and a valid ``day`` in [start, end).

    ``units`` is the count, or 0 if null. The bounds are applied to the raw date string, which sorts
    chronologically, to allow predicate pushdown.
    """
    if start:
        sales_df = sales_df.filter(f"create_date >= '{start}'")
    if end:
        sales_df = sales_df.filter(f"create_date < '{end}'")
    derived_columns = {
        "day": cast_date_prefix("create_date"),
        "units": expr("coalesce(count, 0)"),
    }
    well_formed_df = sales_df.filter(has_date_prefix("create_date"))
    return well_formed_df.withColumns(derived_columns).filter(
        "product_id IS NOT NULL AND day IS NOT NULL"
    )


def filter_positive_sales(
    sales_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Apply ``filter_valid_sales``, also excluding returns and zero or null counts."""
    return filter_valid_sales(sales_df.filter("count > 0"), start, end)


def aggregate_daily_sales(
    postings_df: DataFrame, group_columns: Sequence[str] = KEY_DAY
) -> DataFrame:
    """Compute count, min, max and sum of ``units``, plus count and sum of positive postings."""
    aggregates = [
        expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in _DAILY_AGGREGATES.items()
    ]
    return postings_df.groupBy(*group_columns).agg(*aggregates)


def combine_statistics(parts: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_daily_sales`` results, grouping by all non-statistic columns."""
    group_columns = [name for name in parts.columns if name not in _DAILY_AGGREGATES]
    aggregates = [
        expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _DAILY_AGGREGATES.items()
        if name in parts.columns
    ]
    return parts.groupBy(*group_columns).agg(*aggregates)


def build_sales_series(
    daily_df: DataFrame, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per product and pt, with its daily statistics sorted by date in ``history``.

    The distinct keys in ``keys_df`` get a row even without sales and are flagged as ``listed``.
    If ``keys_df`` is omitted, all series are listed. The result is partitioned by product, so
    routing, feature generation and fitting need no further shuffle.
    """
    fields = ", ".join(
        ["day", *(name for name in daily_df.columns if name not in KEY_DAY)]
    )
    entries_df = daily_df.selectExpr(*KEY, f"struct({fields}) AS entry")
    listed_sql = "true"
    if keys_df is not None:
        entries_df = entries_df.union(keys_df.selectExpr(*KEY, "NULL"))
        listed_sql = "bool_or(entry IS NULL)"
    history = expr("sort_array(collect_list(entry)) AS history")
    return (
        repartition_by_keys(entries_df, "product_id")
        .groupBy(*KEY)
        .agg(expr(f"{listed_sql} AS listed"), history)
    )


def sum_history(statistic: str, start: int, end: int | str) -> Column:
    """Sum one statistic of ``history`` over the days [run_date + start, run_date + end)."""
    offset = "datediff(entry.day, run_date)"
    term = f"if({offset} >= {start} AND {offset} < {end}, entry.{statistic}, 0)"
    return expr(f"aggregate(history, 0D, (total, entry) -> total + {term})")

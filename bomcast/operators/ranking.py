"""Compute globally ordered running totals without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id

from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_*`` (including the current row) and ``total_*`` for each value column.

    Rows are range-partitioned on ``order_by``, which must have no ties within a ``by`` group.
    Each partition computes a local running sum, offset by the subtotals of preceding partitions.
    Only those subtotals, one per partition and group, are combined across partitions.
    """
    partitioned = checkpoint(df).repartitionByRange(*by, *order_by)
    partitioned = checkpoint(partitioned.withColumn("range", spark_partition_id()))
    range_keys = [*by, "range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    group_window = Window.partitionBy(*by or [isnull("range")])
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols, running_cols = [], {}
    for name in value_cols:
        offset = F.sum(name).over(group_window.orderBy("range")) - col(name)
        offset_cols += [
            offset.alias(f"running_{name}"),
            F.sum(name).over(group_window).alias(f"total_{name}"),
        ]
        running_cols[f"running_{name}"] = col(f"running_{name}") + F.sum(name).over(
            local_window
        )
    joined = partitioned.join(
        prepare_lookup_table(subtotals.select(*range_keys, *offset_cols)), range_keys
    )
    return joined.withColumns(running_cols).drop("range")

"""Join and partitioning helpers for size-based broadcasts and skew-resistant shuffles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from bomcast.sources.scratch import checkpoint_observing

BROADCAST_BYTES = 32 * 2**20
# Target number of narrow rows for one task to sort or hold as aggregation groups.
ROWS_PER_TASK = 1_000_000
# A key is hot if its row count exceeds this fraction of the average rows per task.
HOT_KEY_FRACTION = 0.25


def row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that conservatively estimates a row's in-memory size in bytes."""
    terms = [f"{24 + 16 * len(rows.columns)}L"]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            terms.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            terms.append(f"coalesce(8L * octet_length(string(`{name}`)), 0)")
    return " + ".join(terms)


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``BROADCAST_BYTES``."""
    return broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint rows and measure their size in bytes in the same pass."""
    checkpointed_df, metrics = checkpoint_observing(
        rows, size=f"sum({row_size_sql(rows)})"
    )
    return checkpointed_df, metrics["size"] or 0


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table for a join with a potentially skewed DataFrame.

    The table is checkpointed and measured. If small enough, it is broadcast to avoid shuffling the
    other side. Otherwise both join inputs come directly from a shuffle, the only plan shape in
    which AQE can split a skewed partition; an intervening aggregate would prevent that.
    """
    return broadcast_if_small(*checkpoint_with_size(rows))


def _estimate_partition_count(rows: DataFrame, held: int) -> int:
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default_partitions, math.ceil(held / ROWS_PER_TASK))


def repartition_by_keys(rows: DataFrame, *keys: str, held: int = 0) -> DataFrame:
    """Repartition by key before an operation that fans out rows or buffers them in memory.

    AQE coalesces partitions by their current size, which would leave cores idle here, and never
    exceeds the session's partition count. The count is therefore set explicitly: the session
    default, or more if sorting or grouping up to ``held`` rows would exceed ``ROWS_PER_TASK``.
    """
    return rows.repartition(_estimate_partition_count(rows, held), *keys)


def flag_hot_keys(rows: DataFrame, key: str, max_fanout: int) -> DataFrame:
    """Checkpoint rows and flag ``hot`` keys, assuming each row expands to at most ``max_fanout``."""
    rows, metrics = checkpoint_observing(rows, rows="count(*)")
    avg_rows_per_task = metrics["rows"] / _estimate_partition_count(
        rows, metrics["rows"] * max_fanout
    )
    hot_keys_df = (
        rows.groupBy(key)
        .count()
        .filter(col("count") > HOT_KEY_FRACTION * avg_rows_per_task)
    )
    flagged_df = rows.join(
        prepare_lookup_table(hot_keys_df.selectExpr(key, "true AS hot")), key, "left"
    )
    return flagged_df.fillna({"hot": False})


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Return a salted many-to-many inner join and its row count, sizing partitions for the output.

    Both inputs are read twice. If a key produces too many pairs for one task, its ``right_df`` rows
    are split across salt buckets and its ``left_df`` rows are replicated to each bucket.
    """
    left_df = left_df.filter(f"{key} IS NOT NULL")
    right_df = right_df.filter(f"{key} IS NOT NULL")
    tagged_keys_df = left_df.selectExpr(key, "true AS is_left").union(
        right_df.selectExpr(key, "false")
    )
    key_counts_df = tagged_keys_df.groupBy(key).agg(
        expr("count_if(is_left) * count_if(NOT is_left) AS pairs"),
        expr("count(*) AS inputs"),
    )
    key_counts_df, metrics = checkpoint_observing(
        key_counts_df, pairs="sum(pairs)", inputs="sum(inputs)"
    )
    output_count = metrics["pairs"] or 0
    input_count = metrics["inputs"] or 0
    hot_keys_df = key_counts_df.selectExpr(
        key, f"ceil(pairs / {ROWS_PER_TASK}) AS parts"
    ).filter("parts > 1")
    num_salts = expr("coalesce(parts, 1)")

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        salted_df = rows.join(broadcast(hot_keys_df), key, "left").select(
            *rows.columns, salt.alias("part")
        )
        return repartition_by_keys(
            salted_df, key, "part", held=max(output_count, input_count)
        )

    replicated_left_df = salt_and_repartition(
        left_df, explode(sequence(lit(0), num_salts - 1))
    )
    salted_right_df = salt_and_repartition(
        right_df, pmod(xxhash64(*right_df.columns), num_salts)
    )
    return (
        replicated_left_df.join(salted_right_df, [key, "part"]).drop("part"),
        output_count,
    )


def repartition_for_write(
    rows: DataFrame, date_column: str, sizes: Mapping[int, int]
) -> DataFrame:
    """Distribute rows evenly across the tasks that write a table partitioned by ``date_column``.

    Rows with the same date are colocated to limit the file count, but skewed dates are split.
    Ranges are derived from ``sizes``, the maximum row count per ``unix_date``, because sampling
    would compute ``rows`` twice.
    """
    total_rows, map_entries = 0, []
    for day, size in sorted(sizes.items()):
        map_entries.append(
            f"{day}, named_struct('start', {total_rows}L, 'size', {size}L)"
        )
        total_rows += size
    row_range = expr(f"map({', '.join(map_entries)})")[unix_date(date_column)]
    num_salts = total_rows // ROWS_PER_TASK + 1
    num_partitions = min(
        _estimate_partition_count(rows, total_rows), max(len(sizes) * num_salts, 2)
    )
    salt = pmod(xxhash64(*rows.columns), lit(num_salts))
    midpoint = row_range["start"] + row_range["size"] * (salt + 0.5) / num_salts
    return rows.repartitionById(
        num_partitions, (midpoint * num_partitions / total_rows).cast("int")
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name in a balanced tree to keep planning cheap with many inputs."""
    if len(parts) == 1:
        return parts[0]
    midpoint = len(parts) // 2
    return union_all(parts[:midpoint]).unionByName(union_all(parts[midpoint:]))

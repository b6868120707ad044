"""Single-writer Parquet tables that apply labeled changes exactly once.

A label identifies a change: a load, a task or a micro-batch. A change whose label is already
committed is skipped, so job reruns and batch replays are idempotent. Commits are recorded as empty
marker files, and the cost of a lookup does not grow with the number of earlier changes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bomcast.sources import files
from bomcast.sources.scratch import checkpoint_observing, distinct_values_metric
from bomcast.sources.writers import replace_partitions, write_partitioned

_VERSION_SLOTS = 3


def sanitize_path_component(label: str) -> str:
    """Percent-encode a label for use in a file name, preventing path traversal."""
    if not label:
        raise ValueError("a label must not be empty")
    return quote(label, safe="").replace(".", "%2E")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    columns = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return spark.range(1).selectExpr(*columns).filter("false")


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that is replaced atomically, so readers never see a partial write.

    Each version is written alongside the current one and committed by its marker file. Versions
    rotate through three directories, which bounds storage while retaining files for slow readers.
    """

    spark: SparkSession
    folder: str
    schema: str

    def _latest(self) -> tuple[int, str]:
        markers = files.glob_names(self.spark, self.folder, "slot-?/_version-*")
        _, version, label = max(markers, default="_version-0-").split("-", 2)
        return int(version), label

    def _slot(self, version: int) -> str:
        return f"{self.folder}/slot-{version % _VERSION_SLOTS}"

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._latest()[0]

    def label(self) -> str:
        """Return the label of the latest commit, or an empty string if there is none."""
        return unquote(self._latest()[1])

    def has(self, label: str) -> bool:
        """Return whether a change with this label has been committed."""
        name = sanitize_path_component(label)
        return name == self._latest()[1] or files.exists(
            self.spark, f"{self.folder}/_past/{name}"
        )

    def location(self) -> str | None:
        """Return the Parquet directory of the latest version, or None before the first commit."""
        return self._slot(version) if (version := self.version()) else None

    def read(self) -> DataFrame:
        """Read the latest committed version; empty before the first commit."""
        if (location := self.location()) is None:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(location)

    def commit(self, df: DataFrame, label: str) -> None:
        """Commit ``df`` as the next version. It may be derived from the current version."""
        if self.has(label):
            return
        version, current_label = self._latest()
        if version:
            files.touch(self.spark, f"{self.folder}/_past/{current_label}")
        slot = self._slot(version + 1)
        df.select(*StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        ).parquet(slot)
        files.touch(
            self.spark,
            f"{slot}/_version-{version + 1:010d}-{sanitize_path_component(label)}",
        )


@dataclass(frozen=True)
class RollupTable:
    """A partitioned Parquet table of aggregates where a merge rewrites only affected partitions.

    Merged partitions are staged before they are published. Publishing is idempotent, so after an
    interruption the next merge publishes the staged data and no change is applied twice.
    """

    spark: SparkSession
    folder: str
    schema: str
    period: str
    combine: Callable[[DataFrame], DataFrame]

    def _read(self, subdir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{subdir}")

    def _is_new(self) -> bool:
        return not files.has_entries(self.spark, f"{self.folder}/_merged")

    def read(self) -> DataFrame:
        """Read the published rows from the ``data`` subdirectory; empty before the first merge."""
        return (
            empty_dataframe(self.spark, self.schema)
            if self._is_new()
            else self._read("data")
        )

    def merge(self, updates: DataFrame, label: str) -> None:
        """Merge aggregates, one row per key, into the stored partitions for their periods."""
        marker = f"label-{sanitize_path_component(label)}"
        self._publish_staged()
        if files.exists(self.spark, f"{self.folder}/_merged/{marker}"):
            return
        if self._is_new():
            write_partitioned(updates, f"{self.folder}/data", self.period)
            files.touch(self.spark, f"{self.folder}/_merged/{marker}")
            return
        updates, metrics = checkpoint_observing(
            updates, periods=distinct_values_metric(self.period)
        )
        partition_filter = (
            col(self.period).cast("string").isin(metrics["periods"].split(","))
        )
        merged = self.combine(self.read().filter(partition_filter).unionByName(updates))
        write_partitioned(merged, f"{self.folder}/staged", self.period)
        files.touch(self.spark, f"{self.folder}/staged/_{marker}")
        self._publish_staged()

    def _publish_staged(self) -> None:
        for name in files.glob_names(self.spark, self.folder, "staged/_label-*"):
            commit_marker = f"{self.folder}/_merged/{name.removeprefix('_')}"
            if not files.exists(self.spark, commit_marker):
                replace_partitions(
                    self._read("staged"), f"{self.folder}/data", self.period
                )
                files.touch(self.spark, commit_marker)

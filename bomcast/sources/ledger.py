"""Log-structured tables that append numbered changes instead of rewriting existing rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bomcast.sources import files
from bomcast.sources.tables import SnapshotTable, empty_dataframe


@dataclass(frozen=True)
class AggregateLog:
    """A log of partial aggregates, one entry per micro-batch, merged on read by ``combine``.

    After ``open_entries`` batches, the entries are compacted into a snapshot and their directories
    are reused. Most batches therefore write only their own rows, and the file count stays bounded.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    open_entries: int = 32

    @property
    def _balance(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/balance", self.schema)

    def _last_settled(self) -> int:
        return int(self._balance.label() or -1)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return max(self.open_batches() or [self._last_settled()])

    def open_batches(self) -> list[int]:
        """Return the IDs of batches not yet compacted into the snapshot."""
        markers = files.glob_names(self.spark, self.folder, "entry-*/_batch-*")
        last_compacted = self._last_settled()
        return [
            batch_id
            for name in markers
            if (batch_id := int(name.removeprefix("_batch-"))) > last_compacted
        ]

    def _entry_folder(self, batch_id: int) -> str:
        return f"{self.folder}/entry-{batch_id % self.open_entries}"

    def entries(self, *batch_ids: int) -> DataFrame:
        """Read the rows added by these batches, which must be recent as directories are reused."""
        if not batch_ids:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._entry_folder, batch_ids)
        )

    def parts(self, before: float = math.inf) -> DataFrame:
        """Read the unmerged rows. Pass the latest batch ID as ``before`` to exclude that batch."""
        batch_ids = [batch_id for batch_id in self.open_batches() if batch_id < before]
        return self._balance.read().unionByName(self.entries(*batch_ids))

    def read(self) -> DataFrame:
        """Return the merged state of all batches so far."""
        return self.combine(self.parts())

    def settle(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as the snapshot covering all batches up to and including ``batch_id``."""
        self._balance.commit(df, str(batch_id))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the log, skipping it if it is already committed."""
        open_batch_ids = self.open_batches()
        if batch_id in open_batch_ids or batch_id <= self._last_settled():
            return
        if open_batch_ids and batch_id - min(open_batch_ids) >= self.open_entries:
            self.settle(self.read(), max(open_batch_ids))
        df.write.mode("overwrite").parquet(self._entry_folder(batch_id))
        files.touch(self.spark, f"{self._entry_folder(batch_id)}/_batch-{batch_id}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that upserts rows by key without rewriting other files.

    Each change appends its rows and, for each of its keys, a tombstone that deletes earlier rows.
    Change IDs must increase, and a replayed change is skipped.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    open_entries: int = 32

    @property
    def _ledger(self) -> AggregateLog:
        schema = f"{self.schema}, change bigint, erases boolean"
        return AggregateLog(
            self.spark, self.folder, schema, self._unerased, self.open_entries
        )

    def _unerased(self, log_df: DataFrame, before: float = math.inf) -> DataFrame:
        change_ids = [
            change_id for change_id in self._ledger.open_batches() if change_id < before
        ]
        df = log_df.filter("NOT erases")
        tombstones = self._ledger.entries(*change_ids).filter("erases")
        same_key = [df[name] == tombstones[name] for name in self.key]
        return df.join(
            tombstones, [*same_key, df["change"] < tombstones["change"]], "left_anti"
        )

    def version(self) -> int:
        """Return the latest change ID, or -1 if there is none."""
        return self._ledger.last_batch()

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows. Pass the latest change ID as ``before`` to exclude that change."""
        return self._unerased(self._ledger.parts(before), before).drop(
            "change", "erases"
        )

    def start(self, df: DataFrame, change_id: int = 0) -> None:
        """Initialize the table with ``df``, unless it is already initialized."""
        if self.version() < 0:
            self._ledger.settle(
                _with_change_metadata(df, change_id, erases=False), change_id
            )

    def upsert(self, df: DataFrame, keys: DataFrame, change_id: int) -> None:
        """Replace the stored rows that match a row of ``keys`` with the rows of ``df``."""
        tombstones = _with_change_metadata(
            keys.select(*self.key), change_id, erases=True
        )
        entry = _with_change_metadata(df, change_id, erases=False)
        entry = entry.unionByName(tombstones, allowMissingColumns=True)
        self._ledger.add(entry, change_id)


def _with_change_metadata(df: DataFrame, change_id: int, erases: bool) -> DataFrame:
    return df.withColumns(
        {"change": lit(change_id).cast("long"), "erases": lit(erases)}
    )

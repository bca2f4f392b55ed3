"""Streaming counts partitioned by date, so a late row only requires reading its partition and no streaming state.

Each batch appends incremental counts (``entries``) to the affected dates. Once a date has accumulated enough batches,
they are summed into a snapshot (``balances``), which is read in their place. The read cost of a date therefore scales
with its distinct keys rather than with the total number of batches written to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.sources.tables import append_batch
from clickloom.workspace import glob_paths

BATCHES_PER_SNAPSHOT = 16


class BatchUpdate(NamedTuple):
    """A batch's incremental counts, and the rows that sum to the cumulative counts of the affected dates."""

    added: DataFrame
    history: DataFrame


class _PartitionState(NamedTuple):
    """A date partition's directory name, latest snapshot batch ID (if any), and batch IDs appended since."""

    folder: str
    balance: int | None
    since: list[int]


class DailyLedger:
    """Date-partitioned counts under ``path``. ``keys`` must include ``day``; all non-key columns are counts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.day = day
        self.entries = f"{path}/ledger"
        self.balances = f"{path}/balances"
        self.batches_per_balance = batches_per_snapshot

    def post(self, batch_counts: DataFrame, batch_id: int) -> BatchUpdate | None:
        """Append a batch, returning None if it is empty. Batch IDs must increase, but the latest may be replayed."""
        append_batch(batch_counts, self.entries, batch_id, [self.day])
        batch_paths = glob_paths(
            self.spark, f"{self.entries}/{self.day}=*/batch={batch_id}"
        )
        if not batch_paths:
            return None
        states = [self._account(path.split("/")[-2], batch_id) for path in batch_paths]
        if to_snapshot := [
            state for state in states if len(state.since) >= self.batches_per_balance
        ]:
            sums = [
                F.sum(name).alias(name)
                for name in self.schema.names
                if name not in self.keys
            ]
            append_batch(
                self._history(to_snapshot).groupBy(self.keys).agg(*sums),
                self.balances,
                batch_id,
                [self.day],
            )
        return BatchUpdate(self._read(self.entries, batch_paths), self._history(states))

    def _account(self, partition: str, batch_id: int) -> _PartitionState:
        """Return a partition's state, ignoring the current batch's snapshot, which may be incomplete after a crash."""
        snapshot_id = max(
            (i for i in self._batches(self.balances, partition) if i < batch_id),
            default=None,
        )
        batch_ids = self._batches(self.entries, partition)
        return _PartitionState(
            partition,
            snapshot_id,
            [i for i in batch_ids if snapshot_id is None or i > snapshot_id],
        )

    def _batches(self, base_path: str, partition: str) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{base_path}/{partition}/batch=*")
        ]

    def _history(self, states: Sequence[_PartitionState]) -> DataFrame:
        entry_paths, snapshot_paths = [], []
        for partition, snapshot_id, batch_ids in states:
            if snapshot_id is None:
                entry_paths.append(f"{self.entries}/{partition}")
            else:
                entry_paths += [
                    f"{self.entries}/{partition}/batch={batch_id}"
                    for batch_id in batch_ids
                ]
                snapshot_paths.append(
                    f"{self.balances}/{partition}/batch={snapshot_id}"
                )
        df = self._read(self.entries, entry_paths)
        return (
            df.union(self._read(self.balances, snapshot_paths))
            if snapshot_paths
            else df
        )

    def _read(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(self.schema.names)
        )

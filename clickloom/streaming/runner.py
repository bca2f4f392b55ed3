"""Helpers for running streaming queries and writing their results to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from clickloom.sizing import fits_broadcast
from clickloom.sources.keyed_table import KeyedTable
from clickloom.streaming.ledger import DailyLedger

# State grows with the log, so use RocksDB to keep it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    follow: bool = False,
) -> None:
    """Pass each micro-batch's new or updated rows to ``handle``.

    Runs until all available input is processed, or indefinitely if ``follow`` is set. After a restart, the unfinished
    batch is replayed with the same rows and batch ID, so ``handle`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_table(
    totals: DataFrame, keys: Sequence[str], output: str, follow: bool = False
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table under ``output``, and return that table.

    The rows contain totals rather than increments, so replaying a batch is idempotent.
    """
    table = KeyedTable(totals.sparkSession, f"{output}/table", totals.schema, keys)
    with _use_default_settings(totals.sparkSession, STATE_SETTINGS):
        process_batches(
            totals,
            lambda changes, _: table.upsert(changes),
            f"{output}/checkpoint",
            follow,
        )
    return table.read()


def maintain_daily_table(
    stream: DataFrame,
    keys: Sequence[str],
    day: str,
    counts: Sequence[Column],
    total: Callable[[DataFrame], DataFrame],
    output: str,
    *,
    per: Sequence[str] = (),
    deleted: Column | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain totals by ``keys``, which must include ``day``, handling arbitrarily late rows without streaming state.

    Each batch's ``counts``, grouped by the keys and any extra ``per`` columns, are appended to a ledger. The affected
    keys are then recomputed from the ledger with ``total``; if they are small enough to broadcast, rows for other keys
    are not shuffled. Both steps are idempotent.
    """
    spark, keys, group_keys = stream.sparkSession, list(keys), [*keys, *per]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(group_keys).agg(*counts)

    ledger = DailyLedger(
        spark, output, aggregate_counts(stream).schema, group_keys, day
    )
    table = KeyedTable(
        spark, f"{output}/table", total(aggregate_counts(stream)).schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if update := ledger.post(aggregate_counts(batch_df), batch_id):
            affected_keys = update.added.select(keys)
            if fits_broadcast(affected_keys):
                changes = total(
                    update.history.join(broadcast(affected_keys), keys, "left_semi")
                )
            else:
                changes = total(update.history).join(
                    affected_keys.distinct().hint("shuffle_hash"), keys, "left_semi"
                )
            table.upsert(changes, deleted)

    process_batches(stream, upsert_batch, f"{output}/checkpoint", follow)
    return table.read()


@contextmanager
def _use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)

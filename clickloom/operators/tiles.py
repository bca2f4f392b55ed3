"""Partition the user-item cross product into tiles of bounded size, one per task.

A tile pairs one user shard with one item block. Each side is replicated once per partition of the other side, so
neither has to fit in memory or be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from clickloom.functions.hashing import hash_bucket, explode_buckets


@dataclass(frozen=True)
class Tiling:
    """Adds a ``tile`` column to users and items and co-partitions them by it for a join or cogroup."""

    shards: int
    blocks: int

    def user_side(
        self,
        users: DataFrame,
        seen: DataFrame,
        item_col: str,
        block_limit: Column | None = None,
    ) -> DataFrame:
        """Replicate each user per block and attach its ``seen`` items, from ``(user_id, block, <item_col>)`` rows.

        If ``block_limit`` (at least 1) is given, the user is replicated to only the first ``block_limit`` blocks.
        """
        seen_in_block = seen.groupBy("user_id", "block").agg(
            collect_set(item_col).alias("seen")
        )
        replicated = users.withColumn(
            "block",
            explode_buckets(self.blocks if block_limit is None else block_limit),
        )
        user_blocks = replicated.join(seen_in_block, ["user_id", "block"], "left")
        return self._by_tile(user_blocks, hash_bucket("user_id", self.shards))

    def item_side(self, items: DataFrame) -> DataFrame:
        """Replicate each item row once per user shard. ``items`` must have a ``block`` column."""
        return self._by_tile(
            items.withColumn("shard", explode_buckets(self.shards)), col("shard")
        ).drop("shard", "block")

    def _by_tile(self, df: DataFrame, shard: Column) -> DataFrame:
        tiled = df.withColumn("tile", shard * self.blocks + col("block"))
        return tiled.repartitionById(self.shards * self.blocks, "tile")

"""Balanced, stable assignment of documents to shards using consistent hashing.

The method is Maglev hashing (Eisenbud et al., NSDI 2016). Every shard has its own permutation of the slots of a
prime-sized lookup table, and shards claim their next free slot in round-robin order. Slot counts therefore differ by
at most one, and adding or removing a shard leaves nearly all other slot assignments unchanged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, nvl2, pmod, posexplode

from clickloom.functions.hashing import keyed_hash
from clickloom.llm.columns import array_literal
from clickloom.sources.tables import write_table

TABLE_SIZE = 65_537

# The lookup table is broadcast. Its size depends only on the table size parameter, never on the data.
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE, seed: int = 0
) -> list[int]:
    """Return the shard assigned to each slot. The result does not depend on the order of ``shards``."""
    shards = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {table_size}"
        )
    if not 0 < len(shards) <= table_size:
        raise ValueError(
            f"a table of {table_size} slots serves 1 to {table_size} shards, not {len(shards)}"
        )

    preferences = {
        shard: _slot_permutation(shard, table_size, seed) for shard in shards
    }
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shards), table_size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame, shards: Iterable[int], table_size: int = TABLE_SIZE, seed: int = 0
) -> DataFrame:
    """Add or replace each document's ``slot`` and ``shard`` columns without a shuffle.

    The slot is a hash of ``doc_id``, so duplicate texts and documents from the same source are distributed evenly.
    Rows with the same ID are all kept and share a shard. Rows with a null ID are hashed on their full text, which may
    itself be null or empty. Empty input produces empty output.
    """
    slot_to_shard = array_literal(build_lookup_table(shards, table_size, seed), "int")
    lookup_table = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )
    id_hash, text_hash = (
        keyed_hash([column], seed, "shard") for column in ("doc_id", "text")
    )
    slot = pmod(nvl2("doc_id", id_hash, text_hash), lit(table_size)).cast("int")
    docs_with_slot = docs.drop("slot", "shard").withColumn("slot", slot)
    return docs_with_slot.join(
        broadcast(lookup_table), docs_with_slot["slot"] == lookup_table["slot"]
    ).drop(lookup_table["slot"])


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``assign_shards`` partitioned by shard, and return the written table.

    Spark splits a shard that is too large for one task into several files.
    """
    return write_table(sharded_docs.hint("rebalance", "shard"), output_dir, ["shard"])


def _slot_permutation(shard: int, table_size: int, seed: int) -> Iterator[int]:
    """Generate slots from a shard-specific offset and stride. A prime table size guarantees a full permutation."""
    shard_hash = int.from_bytes(hashlib.sha256(f"{seed}/{shard}".encode()).digest())
    offset = shard_hash % table_size
    stride = shard_hash // table_size % (table_size - 1) + 1
    return ((offset + step * stride) % table_size for step in range(table_size))

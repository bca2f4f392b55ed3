"""Skew-aware joins to lookup tables whose size is not known in advance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from clickloom.sizing import fits_broadcast, measured, shuffle_partitions
from clickloom.sources.tables import literal_table

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the result.
HOT_KEY_SAMPLE = 0.01

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_like: DataFrame | None = None,
    *,
    hashed: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a ``lookup`` with one or a few rows per key.

    The lookup is broadcast if it is within the session's broadcast threshold. Otherwise both tables are shuffled
    with the hot keys salted. Detecting hot keys takes an extra scan of ``facts``; if that is expensive, pass a
    materialized table with the same hot keys as ``skew_like``. Set ``hashed`` to use a shuffle hash join, which
    avoids sorting the facts but requires each shuffle partition of the lookup to fit in memory.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup join must be one of {LOOKUP_JOIN_TYPES}, not {how!r}"
        )
    keys, lookup = list(keys), measured(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    hot_keys = _find_hot_keys(facts if skew_like is None else skew_like, keys)
    return _salted_join(facts, lookup, hot_keys, keys, how, hashed)


def join_unskewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join unskewed rows (e.g. one row per key) to a lookup, broadcasting the lookup if it is small enough.

    Keys are not salted, so rows that were just grouped by the join keys are not shuffled again.
    """
    lookup = measured(lookup)
    return rows.join(
        broadcast(lookup) if fits_broadcast(lookup) else lookup, list(keys), how
    )


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``rows`` for use as the lookup in a semi or anti join."""
    return measured(rows.select(*keys).distinct())


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    how: str,
    hashed: bool = False,
) -> DataFrame:
    """Join by splitting each hot key's facts into salt buckets and replicating its lookup rows to every bucket.

    The salt is derived from the source partition id, so even identical rows are distributed and a retried task
    assigns the same salts. Null keys never match, so they are salted without replicating lookup rows.
    """
    hot_df = broadcast(hot_keys)
    num_salts = coalesce("_slices", lit(1))
    partition_id = spark_partition_id()
    salt = when(reduce(or_, map(isnull, keys)), partition_id).otherwise(
        partition_id % num_salts
    )
    salted_facts = facts.join(hot_df, keys, "left").withColumn("_salt", salt)
    salted_lookup = lookup.join(hot_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if hashed:
        salted_lookup = salted_lookup.hint("shuffle_hash")
    return (
        salted_facts.drop("_slices")
        .join(salted_lookup.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Find the most frequent keys in a sample and assign salt buckets in proportion to their row counts.

    Returns at most as many keys as there are shuffle partitions, which is enough that no unsalted key or salt
    bucket exceeds the average partition size.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    counts = facts.select(keys).sample(HOT_KEY_SAMPLE, seed=0).groupBy(keys).count()
    top_keys = counts.orderBy(desc("count")).limit(num_partitions).collect()
    total = sum(row_count for *_, row_count in top_keys)
    salt_counts = [
        (*key, math.ceil(num_partitions * row_count / total))
        for *key, row_count in top_keys
    ]
    return literal_table(
        facts.sparkSession,
        salt_counts,
        counts.select(*keys, lit(1).alias("_slices")).schema,
    )

"""Deterministic pseudo-random values derived from a row's key and a seed, unaffected by partitioning or retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

MANTISSA_BITS = 53


def keyed_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a 64-bit hash of the key columns. Different salts give independent hashes for the same seed."""
    return xxhash64(lit(f"{salt}/{seed}"), *keys)


def uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) that is deterministic per key and independent across keys."""
    return shiftrightunsigned(keyed_hash(keys, seed, salt), 64 - MANTISSA_BITS) / float(
        1 << MANTISSA_BITS
    )


def hash_bucket(key: str, num_buckets: int | Column) -> Column:
    """Hash keys uniformly into buckets 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: int | Column) -> Column:
    """Generate one row per bucket, from 0 to ``num_buckets - 1``."""
    return explode(sequence(lit(0), lit(num_buckets - 1)))

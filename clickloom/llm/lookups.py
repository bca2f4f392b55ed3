"""Join narrow lookup tables of document metadata back to the document texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from clickloom.operators.joins import join_lookup
from clickloom.sizing import stored

# At a few dozen bytes per entry, this limits a broadcast to a few dozen megabytes.
MAX_BROADCAST_ENTRIES = 500_000


def join_narrow(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    entries_per_row: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of fixed-width columns, computing the lookup only once.

    Shuffling texts costs far more than broadcasting digests, so the lookup is counted and broadcast if it has at most
    ``MAX_BROADCAST_ENTRIES`` entries. If it is larger, or the session has broadcasts disabled, a shuffle join with
    salted hot keys is used instead. For a lookup with an array column, ``entries_per_row`` gives each row's entry count.
    """
    lookup = stored(lookup)
    if facts.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        num_entries = (
            lookup.count()
            if entries_per_row is None
            else lookup.agg(F.sum(entries_per_row)).first()[0] or 0
        )
        if num_entries <= MAX_BROADCAST_ENTRIES:
            return facts.join(broadcast(lookup), list(keys), how)
    return join_lookup(facts, lookup, keys, how)

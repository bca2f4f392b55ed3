"""Ground-truth labels for user-item pairs, based on purchases on a target day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, least, lit, sequence

from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior
from clickloom.functions.dates import DayRange
from clickloom.operators.events import (
    distinct_pairs,
    filter_events,
    restrict_to_catalog,
)
from clickloom.operators.joins import join_lookup, join_unskewed

EVENTS_PER_RUN = 100_000


def bought_pairs(log: DataFrame, day: date) -> DataFrame:
    """Return the distinct user-item pairs with a purchase on ``day``, including items outside the catalog."""
    return distinct_pairs(filter_events(log, DayRange.single(day), ["buy"]))


def purchase_targets(log: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """Return the ground truth for ``day``: the distinct user-item pairs with a purchase of a catalog item."""
    return restrict_to_catalog(
        filter_events(log, DayRange.single(day), ["buy"]), catalog, distinct_pairs
    )


def label_pairs(pairs: DataFrame, log: DataFrame, day: date) -> DataFrame:
    """Add ``label`` to distinct user-item pairs: 1 if the pair has a purchase on ``day``, otherwise 0."""
    positives = bought_pairs(log, day).withColumn("label", lit(1))
    return join_unskewed(pairs, positives, USER_ITEM_KEYS, "left").withColumn(
        "label", coalesce("label", lit(0))
    )


def label_by_events(
    pairs: DataFrame, log: DataFrame, day: date, distinct: bool = False
) -> DataFrame:
    """Return one row per event on ``day`` that matches ``pairs``, labelled 1 for a purchase and 0 otherwise.

    Pairs without events are dropped, and a pair can have both labels. ``distinct`` deduplicates by pair and label.
    """
    events = filter_events(log, DayRange.single(day)).select(
        *USER_ITEM_KEYS, is_behavior("buy").cast("int").alias("label")
    )
    if distinct:
        return join_unskewed(pairs, events.distinct(), USER_ITEM_KEYS)
    active_pairs = pairs.join(distinct_pairs(events), USER_ITEM_KEYS, "left_semi")
    return join_lookup(events, active_pairs, USER_ITEM_KEYS).select(
        *pairs.columns, "label"
    )


def numbered_events(pairs: DataFrame, log: DataFrame, day: date) -> DataFrame:
    """Return the events of ``label_by_events`` as unique ``(user_id, item_id, label, number)`` rows.

    Duplicate events are interchangeable, so they are counted and regenerated to avoid a sort. A hot pair's
    sequence numbers are generated in chunks that are distributed across tasks.
    """
    counts = (
        filter_events(log, DayRange.single(day))
        .groupBy(*USER_ITEM_KEYS, is_behavior("buy").cast("int").alias("label"))
        .count()
    )
    last_number = col("count") - 1
    chunks = counts.join(pairs.select(USER_ITEM_KEYS), USER_ITEM_KEYS, "left_semi")
    chunk_starts = explode(sequence(lit(0), last_number, lit(EVENTS_PER_RUN)))
    chunks = chunks.withColumn("start", chunk_starts).repartition(
        *USER_ITEM_KEYS, "start"
    )
    event_numbers = sequence(
        "start", least(col("start") + EVENTS_PER_RUN - 1, last_number)
    )
    return chunks.select(
        *USER_ITEM_KEYS, "label", explode(event_numbers).alias("number")
    )


def has_activity(features: Sequence[str]) -> Column:
    """Check whether any feature is non-null and non-zero."""
    return expr(" OR ".join(f"coalesce({name}, 0) != 0" for name in features))


def drop_inactive_positives(labeled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop positive examples whose features are all zero or null, as they would only add noise to training."""
    return labeled.filter((col("label") == 0) | has_activity(features))

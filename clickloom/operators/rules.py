"""Rule-based prediction of next-day purchases from abandoned carts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior, event_day
from clickloom.functions.dates import DayRange
from clickloom.operators.evaluation import compare_conditions
from clickloom.operators.events import restrict_to_catalog, filter_through_day
from clickloom.operators.joins import join_lookup, join_unskewed, distinct_keys
from clickloom.sizing import fits_broadcast
from clickloom.workspace import materialize

EventCounter = Callable[..., Column]


@dataclass(frozen=True)
class Rule:
    """A condition on a user-item pair's event counts during ``days``.

    The condition receives a counter function: ``count("cart")`` counts cart events and ``count()`` counts all events.
    """

    days: DayRange
    condition: Callable[[EventCounter], Column]

    def is_met(self, day: Column) -> Column:
        """Return the rule as a boolean aggregate expression over a pair's events."""
        in_range = self.days.contains(day)
        return self.condition(
            lambda *behaviors: count_if(
                in_range & is_behavior(*behaviors) if behaviors else in_range
            )
        )


def bought(days: DayRange) -> Rule:
    return Rule(days, lambda count: count("buy") > 0)


def carted_not_bought(days: DayRange) -> Rule:
    return Rule(days, lambda count: (count("cart") > 0) & (count("buy") == 0))


def carted_once_and_clicked(days: DayRange) -> Rule:
    return Rule(
        days,
        lambda count: (count("cart") == 1) & (count("click") > 0) & (count("buy") == 0),
    )


def active_not_bought(days: DayRange) -> Rule:
    return Rule(days, lambda count: (count() > 0) & (count("buy") == 0))


def bought_and_repeated(days: DayRange, behavior: str, threshold: int) -> Rule:
    return Rule(days, lambda count: (count("buy") > 0) & (count(behavior) > threshold))


def rule_candidates(log: DataFrame, rule: Rule) -> DataFrame:
    """Return the user-item pairs that satisfy ``rule``."""
    day = event_day(log)
    rule_results = (
        log.filter(rule.days.contains(day))
        .groupBy(USER_ITEM_KEYS)
        .agg(rule.is_met(day).alias("is_met"))
    )
    return rule_results.filter("is_met").select(USER_ITEM_KEYS)


def keep_open_carts(pairs: DataFrame, log: DataFrame, target_day: date) -> DataFrame:
    """Keep pairs with a cart event but no purchase on the day before ``target_day``."""
    open_carts = rule_candidates(
        log.filter(is_behavior("cart", "buy")),
        carted_not_bought(DayRange.before(target_day, 1)),
    )
    return join_unskewed(pairs, open_carts, USER_ITEM_KEYS, "left_semi")


def compare_rules(
    log: DataFrame,
    catalog: DataFrame,
    rules: Mapping[Any, Rule],
    target_day: date,
    name: str,
) -> DataFrame:
    """Evaluate each rule against catalog purchases on ``target_day``. All rules share one aggregation of the log."""
    day = event_day(log)
    ground_truth = bought(DayRange.single(target_day))
    scan_days = sorted(
        {
            scan_day
            for rule in (ground_truth, *rules.values())
            for scan_day in rule.days.days()
        }
    )
    events = log.filter(day.between(scan_days[0], scan_days[-1]) & day.isin(scan_days))

    rule_cols = {key: f"rule_{index}" for index, key in enumerate(rules)}
    agg_exprs = ground_truth.is_met(day).alias("is_actual"), *(
        rule.is_met(day).alias(rule_cols[key]) for key, rule in rules.items()
    )
    rule_results = restrict_to_catalog(
        events, catalog, lambda df: df.groupBy(USER_ITEM_KEYS).agg(*agg_exprs)
    )
    conditions = {key: col(column) for key, column in rule_cols.items()}
    return compare_conditions(rule_results, conditions, col("is_actual"), name)


def store_daily_carts_and_buys(
    log: DataFrame, cart_days: DayRange, catalog: DataFrame | None = None
) -> DataFrame:
    """Materialize all purchases and the cart events in ``cart_days``, deduplicated per day.

    The extract is small and read repeatedly.
    """
    day = event_day(log)
    carts_and_buys = log.filter(
        is_behavior("buy") | (is_behavior("cart") & cart_days.contains(day))
    )
    if catalog is not None:
        carts_and_buys = restrict_to_catalog(carts_and_buys, catalog)
    return materialize(
        carts_and_buys.select(
            *USER_ITEM_KEYS, "behavior", "category_id", day.alias("event_day")
        ).distinct()
    )


def find_abandoned_carts(
    carts_and_buys: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return, per ``event_day``, the pairs with a cart event but no purchase of the item or a substitute.

    A substitute is any item in the cart event's category; a null category has no substitutes. A purchase only
    matches cart events with the same values in ``scope_cols``.
    """
    category_keys, pair_keys = (
        [*scope_cols, "event_day", "user_id", column]
        for column in ("category_id", "item_id")
    )
    is_open = is_behavior("cart") & ~_has_buy(category_keys).over(
        Window.partitionBy(category_keys)
    )
    flagged_df = carts_and_buys.withColumn("is_open", is_open).filter(
        col("is_open") | is_behavior("buy")
    )
    pairs = flagged_df.groupBy(pair_keys).agg(
        (bool_or("is_open") & ~_has_buy(pair_keys)).alias("is_open")
    )
    return pairs.filter("is_open").select(pair_keys)


def promo_buyers(log: DataFrame, promo_day: date) -> DataFrame:
    """Return users who purchased on ``promo_day``, with their first non-promotion purchase date, if any."""
    day = event_day(log)
    buyers = (
        log.filter(is_behavior("buy"))
        .groupBy("user_id")
        .agg(
            bool_or(day == promo_day).alias("bought_on_promo"),
            F.min(when(day != promo_day, day)).alias("first_regular_buy"),
        )
    )
    return buyers.filter("bought_on_promo").drop("bought_on_promo")


def exclude_users(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Drop candidates whose user appears in ``users``. Nulls and duplicates in ``users`` have no effect."""
    excluded_users = distinct_keys(users, ["user_id"])
    return join_lookup(candidates, excluded_users, ["user_id"], "left_anti").select(
        candidates.columns
    )


def open_cart_candidates(
    log: DataFrame,
    catalog: DataFrame,
    rule_days: DayRange,
    promo_day: date,
    carts_and_buys: DataFrame | None = None,
) -> DataFrame:
    """Apply the best-performing rule to each of ``rule_days``, returning ``(event_day, user_id, item_id, conversion)``.

    Candidates are each day's abandoned carts of catalog items, excluding users who have only purchased on the
    promotion day and pairs with no clicks. Both exclusions and ``conversion`` (cumulative purchases per click) are
    computed as of that day, so future events never leak in. The log is shuffled once for carts and purchases and
    once for conversion, regardless of the number of days. To reuse the ``store_daily_carts_and_buys`` output for
    this catalog and these days, pass it as ``carts_and_buys``.
    """
    history = filter_through_day(log, rule_days.last)
    carts_and_buys = (
        store_daily_carts_and_buys(history, rule_days, catalog)
        if carts_and_buys is None
        else filter_through_day(carts_and_buys, rule_days.last)
    )

    day = col("event_day")
    promo_users = promo_buyers(carts_and_buys, promo_day).select(
        "user_id",
        coalesce("first_regular_buy", lit(rule_days.next_day)).alias(
            "only_bargains_until"
        ),
    )
    is_promo_only = (
        (day >= promo_day) & (day < col("only_bargains_until"))
    ).eqNullSafe(True)
    abandoned_carts = find_abandoned_carts(
        carts_and_buys.filter(rule_days.contains(day))
    )
    carts = join_lookup(
        abandoned_carts, promo_users, ["user_id"], "left", skew_like=carts_and_buys
    )
    candidates = materialize(
        carts.filter(~is_promo_only).select("event_day", *USER_ITEM_KEYS)
    )
    return _with_cumulative_conversion(candidates, history, rule_days)


def conversion_sort_order() -> list[Column]:
    """Return the submission sort order for open-cart candidates: conversion descending, then user and item."""
    return [-col("conversion"), *map(col, USER_ITEM_KEYS)]


def _has_buy(keys: Sequence[str]) -> Column:
    """Check whether the events grouped by ``keys`` include a purchase. As in a join, null keys never match."""
    return bool_or(reduce(and_, map(isnotnull, keys), is_behavior("buy")))


def _with_cumulative_conversion(
    candidates: DataFrame, history: DataFrame, rule_days: DayRange
) -> DataFrame:
    """Add each candidate's cumulative purchases per click as of its day, shuffling the history at most once.

    For a single day, events are aggregated per pair before joining to the candidates. For multiple days, aggregating
    per pair and day would need a second shuffle for the join, so events are joined first and the matches aggregated.
    """
    events = history.filter(is_behavior("click", "buy"))
    count_exprs = count_if(is_behavior("click")).alias("clicks"), count_if(
        is_behavior("buy")
    ).alias("buys")
    if rule_days.length == 1:
        if fits_broadcast(candidates):
            events = events.join(
                broadcast(candidates.select(USER_ITEM_KEYS)),
                USER_ITEM_KEYS,
                "left_semi",
            )
        counts = (
            events.groupBy(USER_ITEM_KEYS)
            .agg(*count_exprs)
            .join(candidates, USER_ITEM_KEYS)
        )
    else:
        dated_events = events.select(
            *USER_ITEM_KEYS, "behavior", event_day(events).alias("known_on")
        )
        events_to_date = join_lookup(
            dated_events, candidates, USER_ITEM_KEYS, hashed=True
        ).filter(col("known_on") <= col("event_day"))
        counts = events_to_date.groupBy("event_day", *USER_ITEM_KEYS).agg(*count_exprs)
    conversion = try_divide("buys", "clicks").alias("conversion")
    return counts.select("event_day", *USER_ITEM_KEYS, conversion).filter(
        col("conversion").isNotNull()
    )

"""User-item interaction features computed from the event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from clickloom.functions.behavior import (
    BEHAVIOR_CODES,
    USER_ITEM_KEYS,
    is_behavior,
    event_day,
)
from clickloom.functions.dates import (
    DayRange,
    to_epoch_day,
    epoch_hour_to_day,
    to_epoch_hour,
    epoch_hour_to_timestamp,
)
from clickloom.operators import feature_blocks as blocks
from clickloom.operators.events import filter_events
from clickloom.operators.joins import join_lookup
from clickloom.workspace import materialize

ACTIVITY_COUNTS = [*blocks.event_counts(), *blocks.active_days()]
ACTIVITY_FEATURES = [*ACTIVITY_COUNTS, "conversion"]
TRAILING_FEATURES = list(blocks.trailing_counts(date.min))
RECENCY_FEATURES = [
    "fav_pending",
    "cart_pending",
    "click_age_days",
    "buy_to_click_days",
    "gap_hours",
]
PROFILE_FEATURES = [
    *("click_n", "click_days", "buy_n", "buy_days", "conversion"),
    *(
        "click_age_days",
        "buy_to_click_days",
        "fav_pending",
        "cart_pending",
        "gap_hours",
    ),
]

HISTORY_FEATURES = [
    *ACTIVITY_FEATURES,
    *blocks.weekday_buys(),
    *TRAILING_FEATURES,
    *RECENCY_FEATURES[:-1],
]

# Not profile features themselves, but needed to roll a profile up to the user and item levels.
ROLL_UP_COUNTS = ["fav_n", "cart_n"]

_LAST_HOURS = blocks.last_hours(("click", "fav", "cart"))


def conversion_rate() -> Column:
    """Return purchases per click, or 0 if there are no clicks. The rate may exceed 1."""
    return coalesce(try_divide("buy_n", "click_n"), lit(0.0))


def mean_gap(first: Column, last: Column, count: Column) -> Column:
    """Return the mean gap between ``count`` sorted distinct values, or 0 if there are fewer than two.

    Only the endpoints are needed because the gaps sum to ``last - first``.
    """
    return when(count > 1, (last - first) / (count - 1)).otherwise(0.0)


def activity_score() -> Column:
    """Sum the 28 counts from ``recent_activity`` into a rough interest score weighted towards recent events."""
    return expr(" + ".join(ACTIVITY_COUNTS + TRAILING_FEATURES))


def has_open_cart() -> Column:
    """Check whether the item was added to the cart but not bought on the window's last day. Needs trailing counts."""
    return (col("cart_last1") > 0) & (col("buy_last1") == 0)


def pair_activity(log: DataFrame, window: DayRange | None = None) -> DataFrame:
    """Compute each pair's per-behaviour event counts and active days, and its conversion rate.

    Uses the whole log unless ``window`` is given.
    """
    counts = _summarize(log, window, blocks.event_counts() | blocks.active_days())
    return counts.withColumn("conversion", conversion_rate())


def trailing_counts(log: DataFrame, window: DayRange) -> DataFrame:
    """Count events in the last 1, 2, 3, 7 and 14 days of the window for each pair active in the window."""
    return _summarize(log, window, blocks.trailing_counts(window.next_day))


def recent_activity(log: DataFrame, window: DayRange) -> DataFrame:
    """Compute the ``pair_activity`` and ``trailing_counts`` columns in a single aggregation."""
    agg_exprs = (
        blocks.event_counts()
        | blocks.active_days()
        | blocks.trailing_counts(window.next_day)
    )
    counts = _summarize(log, window, agg_exprs).withColumn(
        "conversion", conversion_rate()
    )
    return counts.select(*USER_ITEM_KEYS, *ACTIVITY_FEATURES, *TRAILING_FEATURES)


def pair_recency(
    log: DataFrame, as_of: date, require_purchase: bool = True
) -> DataFrame:
    """Compute recency features for each user-item pair, comparing timestamps at hourly granularity.

    - ``fav_pending``, ``cart_pending``: 1 if no purchase follows the latest favourite or cart event, respectively.
      If ``require_purchase`` is true, only pairs with at least one purchase are flagged.
    - ``click_age_days``: days from the last click to ``as_of``; null if a purchase follows that click.
    - ``buy_to_click_days``: days between the last click and the most recent purchase before it.
    - ``gap_hours``: mean interval between distinct purchase hours.
    """
    last_hours_df = blocks.aggregate(
        blocks.with_event_columns(log), USER_ITEM_KEYS, _LAST_HOURS
    )
    return _with_recency(last_hours_df, log, as_of, require_purchase).select(
        *USER_ITEM_KEYS, *RECENCY_FEATURES
    )


def pair_profile(log: DataFrame, window: DayRange, as_of: date) -> DataFrame:
    """Compute the ten ``PROFILE_FEATURES``, followed by ``ROLL_UP_COUNTS``, for each pair in the window."""
    counts = _summarize(
        log,
        window,
        blocks.event_counts() | blocks.active_days(("click", "buy")),
        _LAST_HOURS,
    )
    profile = _with_recency(
        counts, filter_events(log, window), as_of, require_purchase=True
    )
    return profile.withColumn("conversion", conversion_rate()).select(
        *USER_ITEM_KEYS, *PROFILE_FEATURES, *ROLL_UP_COUNTS
    )


def pair_history(log: DataFrame, window: DayRange) -> DataFrame:
    """Compute the 40 ``HISTORY_FEATURES`` for each pair in the window, as of the day after the window ends."""
    sum_exprs = blocks.event_counts() | blocks.active_days() | blocks.weekday_buys()
    sum_exprs |= blocks.trailing_counts(window.next_day)
    counts = _summarize(log, window, sum_exprs, _LAST_HOURS)
    history = _with_recency(
        counts, filter_events(log, window), window.next_day, require_purchase=True
    )
    return history.withColumn("conversion", conversion_rate()).select(
        *USER_ITEM_KEYS, *HISTORY_FEATURES
    )


def daily_ranks(log: DataFrame) -> DataFrame:
    """Rank clicked items per user and day by click count and by favourite count. Ties share a rank.

    Ranks are computed over the few distinct counts per user and day, which avoids sorting all of a crawler's items.
    """
    partition_cols = ["user_id", "event_day"]
    count_cols = ["click_n", "fav_n"]
    events = blocks.with_event_columns(
        log.filter(is_behavior("click", "fav"))
    ).withColumn("event_day", event_day(log))
    item_counts = blocks.aggregate(
        events, [*partition_cols, "item_id"], blocks.event_counts(("click", "fav"))
    )
    items = materialize(filter_clicked_pairs(item_counts))

    def rank_by(count: str) -> Column:
        window_spec = (
            Window.partitionBy(partition_cols)
            .orderBy(desc(count))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return 1 + coalesce(F.sum("count").over(window_spec), lit(0))

    distinct_counts = items.groupBy(*partition_cols, *count_cols).count()
    ranks = distinct_counts.withColumns(
        {"click_rank": rank_by("click_n"), "fav_rank": rank_by("fav_n")}
    )
    return join_lookup(items, ranks, [*partition_cols, *count_cols]).select(
        *items.columns, "click_rank", "fav_rank"
    )


def filter_clicked_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("click_n") > 0)


def behavior_timelines(log: DataFrame) -> DataFrame:
    """Collect the distinct event hours (``yyyy-MM-dd HH``) per pair and behaviour, in ascending order.

    Array size is bounded by the number of hours the log spans.
    """
    hour = col("ts").cast("string").substr(1, len("yyyy-MM-dd HH"))
    return (
        log.filter(is_behavior(*BEHAVIOR_CODES))
        .groupBy(*USER_ITEM_KEYS, "behavior")
        .agg(sort_array(collect_set(hour)).alias("active_hours"))
    )


def click_to_buy_delays(log: DataFrame) -> DataFrame:
    """For each pair's distinct purchase hours, compute the hours since the first click after the previous purchase.

    Clicks in the same hour as a purchase are ignored, and purchases with no attributed click are dropped. Each pair
    is aggregated to two sets of hours, so its state is bounded by the log's time span regardless of event volume.
    """
    events = blocks.with_event_columns(log.filter(is_behavior("click", "buy")))
    agg_exprs = {
        f"{name}_hours": f"sort_array(collect_set(if(is_{name}, hour_no, NULL)))"
        for name in ("click", "buy")
    }
    buy_hours = col("buy_hours")

    def build_delay_struct(buy_hour: Column, index: Column) -> Column:
        previous_buy = get(buy_hours, index - 1)
        attributed_clicks = F.filter(
            "click_hours",
            lambda hour: (hour < buy_hour) & ((index == 0) | (hour > previous_buy)),
        )
        return struct(
            epoch_hour_to_timestamp(buy_hour).alias("buy_ts"),
            (buy_hour - get(attributed_clicks, 0)).alias("delay_hours"),
        )

    delays = blocks.aggregate(events, USER_ITEM_KEYS, agg_exprs).select(
        *USER_ITEM_KEYS, inline(transform(buy_hours, build_delay_struct))
    )
    return delays.filter(col("delay_hours").isNotNull())


def _summarize(
    log: DataFrame,
    window: DayRange | None,
    sum_exprs: blocks.FeatureBlock,
    max_exprs: blocks.FeatureBlock | None = None,
) -> DataFrame:
    """Aggregate per pair. Date ranges too long for one day bitmask are aggregated in buckets and then merged."""
    max_exprs = max_exprs or {}
    events = blocks.with_event_columns(filter_events(log, window))
    num_days = (
        window.length
        if window
        else events.agg(F.max("day_no") - F.min("day_no") + 1).first()[0] or 0
    )
    if num_days <= blocks.DAYS_PER_MASK:
        return blocks.aggregate(events, USER_ITEM_KEYS, {**sum_exprs, **max_exprs})
    bucketed_df = events.withColumn(
        "stretch", floor(col("day_no") / blocks.DAYS_PER_MASK)
    )
    merge_exprs = {name: f"sum({name})" for name in sum_exprs} | {
        name: f"max({name})" for name in max_exprs
    }
    return blocks.aggregate(
        blocks.aggregate(
            bucketed_df, [*USER_ITEM_KEYS, "stretch"], {**sum_exprs, **max_exprs}
        ),
        USER_ITEM_KEYS,
        merge_exprs,
    )


def _with_recency(
    pairs: DataFrame, log: DataFrame, as_of: date, require_purchase: bool
) -> DataFrame:
    """Add recency features to a DataFrame with one row per pair and ``last_<behaviour>`` hour columns.

    Purchases are rare, so their hours are collected separately to keep the main aggregation buffer fixed-size.
    """
    purchases = (
        log.filter(is_behavior("buy"))
        .groupBy(USER_ITEM_KEYS)
        .agg(collect_set(to_epoch_hour(col("ts"))).alias("buy_hours"))
    )
    return add_recency(
        pairs.join(purchases, USER_ITEM_KEYS, "left"), as_of, require_purchase
    )


def add_recency(
    pairs: DataFrame, as_of: date, require_purchase: bool = True
) -> DataFrame:
    """Add recency features derived from the ``last_<behaviour>`` and ``buy_hours`` columns."""
    buy_hours = col("buy_hours")
    last_click = col("last_click")
    last_buy = array_max(buy_hours)
    buy_before_click = array_max(F.filter(buy_hours, lambda hour: hour < last_click))

    def has_no_buy_after(hour: Column) -> Column:
        return hour >= coalesce(last_buy, hour)

    def flag_pending(hour: Column) -> Column:
        return when(
            hour >= last_buy if require_purchase else has_no_buy_after(hour), 1
        ).otherwise(0)

    return pairs.withColumns(
        {
            "fav_pending": flag_pending(col("last_fav")),
            "cart_pending": flag_pending(col("last_cart")),
            "click_age_days": when(
                has_no_buy_after(last_click),
                to_epoch_day(as_of) - epoch_hour_to_day(last_click),
            ),
            "buy_to_click_days": epoch_hour_to_day(last_click)
            - epoch_hour_to_day(buy_before_click),
            "gap_hours": mean_gap(array_min(buy_hours), last_buy, size(buy_hours)),
        }
    )

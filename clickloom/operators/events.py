"""Filter the shop's behaviour log by date and catalog, and split it into feature and label windows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, explode, lit, weekday, when

from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior, event_day
from clickloom.functions.dates import (
    HOURS_PER_DAY,
    DayRange,
    to_epoch_day,
    to_epoch_hour,
)
from clickloom.operators.joins import join_lookup, distinct_keys
from clickloom.sizing import fits_broadcast, stored

Summary = Callable[[DataFrame], DataFrame]


def filter_events(
    log: DataFrame,
    days: DayRange | None = None,
    behaviors: Sequence[str] = (),
    skip_days: Sequence[date] = (),
    **ids: int,
) -> DataFrame:
    """Filter events by date, behaviour and id (e.g. ``user_id=7``). Omitted filters are not applied."""
    for column, value in ids.items():
        log = log.filter(col(column) == value)
    if days:
        log = log.filter(days.contains(event_day(log)))
    if behaviors:
        log = log.filter(is_behavior(*behaviors))
    if skip_days:
        log = log.filter(~event_day(log).isin(list(skip_days)))
    return log


def filter_through_day(log: DataFrame, last_day: date) -> DataFrame:
    """Return the events on or before ``last_day``."""
    return log.filter(event_day(log) <= last_day)


def make_catalog_filter(catalog: DataFrame) -> Callable[..., DataFrame]:
    """Build a reusable ``restrict_to_catalog`` filter that materializes the catalog's distinct item ids once."""
    return partial(_filter_to_items, stored(distinct_keys(catalog, ["item_id"])))


def restrict_to_catalog(
    rows: DataFrame, catalog: DataFrame, summarize: Summary | None = None
) -> DataFrame:
    """Keep the rows whose item is in the catalog. Duplicate catalog entries do not duplicate rows.

    To aggregate the result, pass a ``summarize`` function whose grouping keys include the item. A broadcastable
    catalog is joined before aggregation. A larger one is joined afterwards, so far fewer rows are shuffled.
    """
    return _filter_to_items(distinct_keys(catalog, ["item_id"]), rows, summarize)


def distinct_pairs(log: DataFrame) -> DataFrame:
    return log.select(USER_ITEM_KEYS).distinct()


def add_calendar_columns(log: DataFrame, as_of: date) -> DataFrame:
    """Add each event's date, weekday (Monday is 1), and age in days and hours at the start of ``as_of``."""
    day = event_day(log)
    return log.withColumns(
        {
            "event_day": day,
            "weekday_no": weekday(day) + 1,
            "days_before": datediff(lit(as_of), day).cast("long"),
            "hours_before": to_epoch_day(as_of) * HOURS_PER_DAY
            - to_epoch_hour(col("ts")),
        }
    )


def prediction_windows(first_target: date, lookback_days: int) -> dict[str, DayRange]:
    """Return the train, test and final prediction windows for three consecutive target days."""
    feature_window = DayRange.before(first_target, lookback_days)
    label_window = DayRange.single(first_target)
    return {
        "train_features": feature_window,
        "train_labels": label_window,
        "test_features": feature_window.shifted(1),
        "test_labels": label_window.shifted(1),
        "final_features": feature_window.shifted(2),
    }


def covering_range(windows: Sequence[DayRange]) -> DayRange:
    """Return the shortest date range that covers all the windows."""
    return DayRange(
        min(window.first for window in windows), max(window.last for window in windows)
    )


def assign_windows(log: DataFrame, windows: Mapping[str, DayRange]) -> DataFrame:
    """Explode each event into one row per window containing its date, identified by ``window_name``."""
    names = [
        when(days.contains(event_day(log)), name) for name, days in windows.items()
    ]
    return log.withColumn("window_name", explode(array(*names))).filter(
        col("window_name").isNotNull()
    )


def _filter_to_items(
    items: DataFrame, rows: DataFrame, summarize: Summary | None = None
) -> DataFrame:
    def semi_join_items(df: DataFrame) -> DataFrame:
        return join_lookup(df, items, ["item_id"], "left_semi", skew_like=rows).select(
            df.columns
        )

    if summarize is None:
        return semi_join_items(rows)
    return (
        summarize(semi_join_items(rows))
        if fits_broadcast(items)
        else semi_join_items(summarize(rows))
    )

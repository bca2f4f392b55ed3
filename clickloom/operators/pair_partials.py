"""Partial aggregates per user-item pair, used to derive features for overlapping windows without rescanning the log.

A training window and the following scoring window overlap on all but one day. Their days are split into *segments*
at the date boundaries of every feature in every window. A single scan and shuffle of the log then produces event
counts per segment and bitmasks of active days and purchase hours. Counts are sums over segments, and distinct counts
are masked bit counts. All of these aggregates are mergeable, so the state per pair has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, col, expr, size, when

from clickloom.functions.behavior import USER_ITEM_KEYS
from clickloom.functions.dates import HOURS_PER_DAY, DayRange, to_epoch_day
from clickloom.operators import feature_blocks as blocks
from clickloom.operators import pair_features
from clickloom.operators.events import filter_events, covering_range

BEHAVIORS = blocks.BUY_SECOND_ORDER
BROWSING = ("click", "fav", "cart")
MASK_BITS = 64


@dataclass(frozen=True)
class PairPartials:
    """Defines the partial aggregates for ``windows`` and derives features from them.

    Weekly counts require ``promo_day``, and profiles require ``with_recency``.
    """

    windows: Sequence[DayRange]
    promo_day: date | None = None
    with_recency: bool = False

    def summarize(self, log: DataFrame) -> DataFrame:
        """Aggregate to one row per pair active in any window. This is the only step that reads the log."""
        agg_exprs = {
            f"{behavior}_from{start}": f"count_if(is_{behavior} AND day_place BETWEEN {start} AND {stop - 1})"
            for behavior in BEHAVIORS
            for start, stop in pairwise(self._cuts)
        }
        mask_specs = {
            f"{behavior}_days": (f"is_{behavior}", "day_place", self._days)
            for behavior in BEHAVIORS
        }
        mask_specs |= {
            "any_days": ("true", "day_place", self._days),
            "buy_hours": ("is_buy", "hour_place", self._hours),
        }
        for name, (condition, offset_col, get_offsets) in mask_specs.items():
            for mask_index, _ in _iter_bitmasks(get_offsets(self._span)):
                in_range = f"{offset_col} BETWEEN {mask_index * MASK_BITS} AND {(mask_index + 1) * MASK_BITS - 1}"
                bit = f"shiftleft(1L, {offset_col} - {mask_index * MASK_BITS})"
                agg_exprs[f"{name}{mask_index}"] = (
                    f"bit_or(if({condition} AND {in_range}, {bit}, 0L))"
                )
        for stop in {
            self._days(window).stop for window in self.windows if self.with_recency
        }:
            for behavior in BROWSING:
                agg_exprs[f"last_{behavior}_to{stop}"] = (
                    f"max(if(is_{behavior} AND day_place < {stop}, hour_no, NULL))"
                )

        offset_exprs = (
            f"day_no - {self._origin} AS day_place",
            f"int(hour_no - {self._first_hour}) AS hour_place",
        )
        return blocks.aggregate(
            blocks.with_event_columns(filter_events(log, self._span)).selectExpr(
                "*", *offset_exprs
            ),
            USER_ITEM_KEYS,
            agg_exprs,
        )

    def activity(
        self, partials: DataFrame, window: DayRange, *extra_cols: Column
    ) -> DataFrame:
        """Derive the ``pair_features.recent_activity`` output from the partials and append ``extra_cols``."""
        trailing_exprs = (
            f"{self._count(behavior, DayRange.before(window.next_day, span), window)} AS {behavior}_last{span}"
            for behavior in BEHAVIORS
            for span in blocks.TRAILING_SPANS
        )
        features = *pair_features.ACTIVITY_FEATURES, *map(expr, trailing_exprs)
        return self._with_totals(partials, window).select(
            *USER_ITEM_KEYS, *features, *extra_cols
        )

    def profile(
        self, partials: DataFrame, window: DayRange, *extra_cols: Column
    ) -> DataFrame:
        """Derive the ``pair_features.pair_profile`` output as of the day after the window and append ``extra_cols``."""
        start_hour = self._first_hour + self._hours(window).start
        stop_day = self._days(window).stop
        last_hours = {
            f"last_{name}": col(f"last_{name}_to{stop_day}") for name in BROWSING
        }
        hours_in_window = {
            name: when(hour >= start_hour, hour) for name, hour in last_hours.items()
        }
        pairs = self._with_totals(partials, window).withColumns(
            hours_in_window | {"buy_hours": self._buy_hours(window)}
        )
        features = *pair_features.PROFILE_FEATURES, *pair_features.ROLL_UP_COUNTS
        return pair_features.add_recency(pairs, window.next_day).select(
            *USER_ITEM_KEYS, *features, *extra_cols
        )

    def weekly_counts(self, partials: DataFrame, window: DayRange) -> DataFrame:
        """Derive the pair-level ``entity_features.weekly_counts`` output from the partials."""
        promo_range = DayRange.single(self.promo_day)
        count_exprs = (
            f"{self._count(name, week, window)} - {self._count(name, week, window, promo_range)} AS {name}_week{week_number}"
            for name in BEHAVIORS
            for week_number, week in zip(blocks.WEEKS, _week_ranges(window))
        )
        return self._active(partials, window).selectExpr(*USER_ITEM_KEYS, *count_exprs)

    def item_gaps(self, partials: DataFrame, window: DayRange) -> DataFrame:
        """Derive the item-level ``entity_features.purchase_gaps`` output from the partials."""
        mask_exprs = {
            f"buy_hours{mask_index}": f"bit_or(buy_hours{mask_index})"
            for mask_index, _ in _iter_bitmasks(self._hours(window))
        }
        items = blocks.aggregate(
            partials.filter(self.count("buy", window) > 0), ["item_id"], mask_exprs
        )
        gap = pair_features.mean_gap(
            array_min("hours"), array_max("hours"), size("hours")
        )
        return items.withColumn("hours", self._buy_hours(window)).select(
            "item_id", gap.alias("gap_hours")
        )

    def count(self, behavior: str, days: DayRange) -> Column:
        """Count events in ``days``, which must align with segment boundaries (e.g. a window or its last day)."""
        return expr(self._count(behavior, days))

    @cached_property
    def _span(self) -> DayRange:
        return covering_range(self.windows)

    @property
    def _origin(self) -> int:
        return to_epoch_day(self._span.first)

    @property
    def _first_hour(self) -> int:
        return self._origin * HOURS_PER_DAY

    @cached_property
    def _cuts(self) -> list[int]:
        """Segment boundaries as day offsets: the start of each segment, then the exclusive end of the last."""
        boundaries = set()
        for window in self.windows:
            ranges = [
                window,
                *(
                    DayRange.before(window.next_day, span)
                    for span in blocks.TRAILING_SPANS
                ),
            ]
            if self.promo_day:
                ranges += [*_week_ranges(window), DayRange.single(self.promo_day)]
            for offsets in filter(
                None, (self._days(day_range, window) for day_range in ranges)
            ):
                boundaries |= {offsets.start, offsets.stop}
        return sorted(boundaries)

    def _days(self, *ranges: DayRange) -> range:
        """Return the day offsets in the intersection of ``ranges``."""
        start = max(days.first for days in ranges)
        stop = min(days.next_day for days in ranges)
        return range(
            to_epoch_day(start) - self._origin, to_epoch_day(stop) - self._origin
        )

    def _hours(self, days: DayRange) -> range:
        return range(
            self._days(days).start * HOURS_PER_DAY,
            self._days(days).stop * HOURS_PER_DAY,
        )

    def _count(self, behavior: str, *ranges: DayRange) -> str:
        offsets = self._days(*ranges)
        if offsets and not {offsets.start, offsets.stop} <= set(self._cuts):
            raise ValueError(
                f"the partial aggregates cannot tell the days of {ranges} apart"
            )
        return f"({' + '.join(f'{behavior}_from{start}' for start in self._cuts if start in offsets) or '0L'})"

    def _distinct_days(self, name: str, window: DayRange) -> str:
        return " + ".join(
            f"bit_count({name}_days{mask_index} & {bits}L)"
            for mask_index, bits in _iter_bitmasks(self._days(window))
        )

    def _active(self, partials: DataFrame, window: DayRange) -> DataFrame:
        return partials.filter(f"{self._distinct_days('any', window)} > 0")

    def _with_totals(self, partials: DataFrame, window: DayRange) -> DataFrame:
        total_exprs = [
            f"{self._count(behavior, window)} AS {behavior}_n" for behavior in BEHAVIORS
        ]
        total_exprs += [
            f"bigint({self._distinct_days(behavior, window)}) AS {behavior}_days"
            for behavior in BEHAVIORS
        ]
        totals_df = self._active(partials, window).selectExpr("*", *total_exprs)
        return totals_df.withColumn("conversion", pair_features.conversion_rate())

    def _buy_hours(self, window: DayRange) -> Column:
        """Return the epoch hours of purchases in the window. Most bitmasks are zero and skip decoding."""

        def decode_mask(mask_index: int, bits: int) -> str:
            masked_bits = f"(buy_hours{mask_index} & {bits}L)"
            base_hour = self._first_hour + mask_index * MASK_BITS
            hours = f"sequence({base_hour}L, {base_hour + MASK_BITS - 1}L)"
            return f"if({masked_bits} = 0, array(), filter({hours}, hour -> bit_get({masked_bits}, int(hour - {base_hour})) = 1))"

        return expr(
            f"concat({', '.join(decode_mask(*mask) for mask in _iter_bitmasks(self._hours(window)))})"
        )


def _week_ranges(window: DayRange) -> list[DayRange]:
    return [
        DayRange.before(window.next_day - timedelta(weeks=week_number - 1), 7)
        for week_number in blocks.WEEKS
    ]


def _iter_bitmasks(offsets: range) -> Iterator[tuple[int, int]]:
    """Yield the index of each bitmask overlapping ``offsets`` and a signed integer with the overlapping bits set."""
    all_bits = (1 << offsets.stop) - (1 << offsets.start)
    sign_bit = 1 << MASK_BITS - 1
    for mask_index in range(
        offsets.start // MASK_BITS, (offsets.stop - 1) // MASK_BITS + 1
    ):
        yield mask_index, ((all_bits >> mask_index * MASK_BITS) + sign_bit) % (
            2 * sign_bit
        ) - sign_bit

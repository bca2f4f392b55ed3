"""Feature sets for the purchase models, each stored as separate user-item pair, user and item tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial
from threading import Lock
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.functions.behavior import USER_ITEM_KEYS
from clickloom.functions.dates import DayRange
from clickloom.operators import entity_features as entities
from clickloom.operators import pair_features
from clickloom.operators.events import make_catalog_filter, filter_events
from clickloom.operators.feature_blocks import aggregate
from clickloom.operators.joins import join_lookup
from clickloom.operators.labels import bought_pairs, label_pairs
from clickloom.operators.pair_partials import PairPartials
from clickloom.operators.sampling import downsample_at_ratios
from clickloom.plans.shop.season import PROMO_DAY, WINDOW_DAYS, read_catalog, read_log
from clickloom.sizing import fits_broadcast
from clickloom.sources.tables import write_table
from clickloom.workspace import materialize

FeatureSetName = Literal["activity", "weekly", "profile"]

PROFILE_ITEM_FEATURES = [
    *entities.EVENT_TOTALS,
    *entities.ITEM_DISTINCT_USERS,
    *entities.ITEM_RATIOS,
    *entities.ITEM_BUYERS,
    "gap_hours",
]


@dataclass(frozen=True)
class FeatureSet:
    """Pair, user and item feature tables, kept separate so that pairs can be sampled or filtered before joining."""

    pairs: DataFrame
    users: DataFrame
    items: DataFrame

    def widen(self, pairs: DataFrame | None = None) -> DataFrame:
        """Join user and item features to ``self.pairs`` or a given subset, keeping any label column last.

        Extra columns on ``pairs`` are preserved. Broadcastable tables are joined last to avoid shuffling their
        columns.
        """
        joined_df = pairs = self.pairs if pairs is None else pairs
        for lookup_df in sorted((self.users, self.items), key=fits_broadcast):
            joined_df = join_lookup(
                joined_df, lookup_df, lookup_df.columns[:1], skew_like=self.pairs
            )
        extra_columns = pairs.drop(*self.pairs.columns).columns
        columns = [
            *self.pairs.columns,
            *extra_columns,
            *self.users.columns[1:],
            *self.items.columns[1:],
        ]
        return joined_df.select(sorted(columns, key=lambda name: name == "label"))


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds the named feature set for a target day from the preceding ``window_days`` days.

    - ``activity``: 54 counts and ratios for every active catalog pair, using only events for catalog items.
    - ``weekly``: the ``activity`` features plus 24 weekly user and item counts that exclude the promotion day.
    - ``profile``: 35 features, including recency and pending actions, for every clicked pair (no catalog filter).
    """

    spark: SparkSession
    source: str
    folder: str
    name: FeatureSetName
    window_days: int = WINDOW_DAYS
    promo_day: date = PROMO_DAY
    _opening: Lock = field(default_factory=Lock, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.name not in get_args(FeatureSetName):
            raise ValueError(
                f"the feature set must be one of {get_args(FeatureSetName)}, not {self.name!r}"
            )

    def inputs(self) -> tuple[DataFrame, Callable[..., DataFrame]]:
        """Return the event log and catalog filter, initialized once even when windows are built concurrently."""
        with self._opening:
            return self._inputs

    @cached_property
    def _inputs(self) -> tuple[DataFrame, Callable[..., DataFrame]]:
        return read_log(self.spark, self.source), make_catalog_filter(
            read_catalog(self.spark, self.source)
        )

    def build(self, target_day: date, labeled: bool = False) -> FeatureSet:
        """Write the pair, user and item feature tables under ``features/<target day>``.

        Events are aggregated by pair before the first shuffle. Labels are joined immediately afterwards, so the
        join needs no additional shuffle.
        """
        window = DayRange.before(target_day, self.window_days)
        output_dir = f"{self.folder}/features/{target_day}"
        all_events_df, catalog_filter = self.inputs()
        events_df = filter_events(all_events_df, window)
        is_profile = self.name == "profile"

        def aggregate_pairs(df: DataFrame) -> DataFrame:
            if is_profile:
                features_df = pair_features.pair_profile(df, window, target_day)
            else:
                features_df = pair_features.recent_activity(df, window)
            return (
                label_pairs(features_df, all_events_df, target_day)
                if labeled
                else features_df
            )

        pairs_df = write_table(
            (
                aggregate_pairs(events_df)
                if is_profile
                else catalog_filter(events_df, aggregate_pairs)
            ),
            f"{output_dir}/pair_features",
        )
        weekly_counts_df = None
        if self.name == "weekly":
            count_by_week = partial(
                entities.weekly_counts,
                keys=USER_ITEM_KEYS,
                window=window,
                promo_day=self.promo_day,
            )
            weekly_counts_df = materialize(catalog_filter(events_df, count_by_week))
        return self.roll_up(
            target_day,
            pairs_df,
            entities.purchase_gaps(events_df, ["item_id"]),
            weekly_counts_df,
        )

    def roll_up(
        self,
        target_day: date,
        pairs: DataFrame,
        purchase_gaps: DataFrame,
        weeks: DataFrame | None,
    ) -> FeatureSet:
        """Derive and write user and item features from pairs, item purchase gaps and optional weekly pair counts."""
        users_df, items_df = entities.user_activity(
            pairs
        ), entities.item_profile_from_gaps(pairs, purchase_gaps)
        if self.name == "profile":
            pairs = pair_features.filter_clicked_pairs(pairs).drop(
                *pair_features.ROLL_UP_COUNTS
            )
            items_df = items_df.select("item_id", *PROFILE_ITEM_FEATURES)
        if weeks is not None:
            sum_exprs = {
                name: f"sum({name})" for name in weeks.drop(*USER_ITEM_KEYS).columns
            }
            users_df = users_df.join(
                aggregate(weeks, ["user_id"], sum_exprs), "user_id"
            )
            items_df = items_df.join(
                aggregate(weeks, ["item_id"], sum_exprs), "item_id"
            )
        output_dir = f"{self.folder}/features/{target_day}"
        entity_dfs = run_concurrently(
            self.spark,
            lambda: write_table(
                _prefix_feature_columns(users_df, "u_"), f"{output_dir}/user_features"
            ),
            lambda: write_table(
                _prefix_feature_columns(items_df, "i_"), f"{output_dir}/item_features"
            ),
        )
        return FeatureSet(pairs, *entity_dfs)

    def targets(self, target_day: date) -> DataFrame:
        """Return the catalog pairs purchased on the target day."""
        events_df, catalog_filter = self.inputs()
        return catalog_filter(bought_pairs(events_df, target_day))


class TrainingAndScoringSets:
    """Training and scoring datasets for a target day, with training labels taken from the previous day.

    Both feature windows, the labels and the open carts are computed from one scan and one shuffle of the log.
    """

    def __init__(self, builder: FeatureBuilder, target_day: date):
        self._builder = builder
        self._scoring = DayRange.before(target_day, builder.window_days)
        self._training = self._scoring.shifted(-1)
        self._eve = DayRange.before(target_day, 1)
        promo_day = builder.promo_day if builder.name == "weekly" else None
        self._layout = PairPartials(
            [self._training, self._scoring], promo_day, builder.name == "profile"
        )
        self._summarizing = Lock()

    def training_set(self) -> FeatureSet:
        return self._features(
            self._training,
            (self._layout.count("buy", self._eve) > 0).cast("int").alias("label"),
        )

    def training_samples(
        self, ratios: Sequence[float], seed: int
    ) -> dict[float, DataFrame]:
        """Return a sample per negative-to-positive ratio, keeping all positives and downsampling the negatives."""
        features = self.training_set()
        return downsample_at_ratios(
            features.pairs, USER_ITEM_KEYS, ratios, seed, features.widen
        )

    def candidates(self, open_carts_only: bool) -> DataFrame:
        """Return the catalog pairs to score, optionally only those carted but not purchased on the previous day."""
        is_open_cart = (self._layout.count("cart", self._eve) > 0) & (
            self._layout.count("buy", self._eve) == 0
        )
        features, (_, catalog_filter) = (
            self._features(self._scoring, is_open_cart.alias("is_open")),
            self._builder.inputs(),
        )
        pairs_df = (
            features.pairs.filter("is_open") if open_carts_only else features.pairs
        )
        return features.widen(
            catalog_filter(pairs_df) if self._builder.name == "profile" else pairs_df
        ).drop("is_open")

    def _features(self, window: DayRange, extra_column: Column) -> FeatureSet:
        with self._summarizing:
            partials_df, layout = self._partials, self._layout
        pairs_df = (layout.profile if layout.with_recency else layout.activity)(
            partials_df, window, extra_column
        )
        weekly_counts_df = (
            layout.weekly_counts(partials_df, window) if layout.promo_day else None
        )
        return self._builder.roll_up(
            window.next_day,
            pairs_df,
            layout.item_gaps(partials_df, window),
            weekly_counts_df,
        )

    @cached_property
    def _partials(self) -> DataFrame:
        (events_df, catalog_filter), aggregate_pairs = (
            self._builder.inputs(),
            self._layout.summarize,
        )
        return materialize(
            aggregate_pairs(events_df)
            if self._builder.name == "profile"
            else catalog_filter(events_df, aggregate_pairs)
        )


def _prefix_feature_columns(features: DataFrame, prefix: str) -> DataFrame:
    return features.toDF(
        *(
            name if name in USER_ITEM_KEYS else prefix + name
            for name in features.columns
        )
    )

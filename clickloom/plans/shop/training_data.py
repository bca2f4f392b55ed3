"""Jobs that build training data for purchase models, as tables and as text exports for external tools."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, struct

from clickloom.concurrency import run_concurrently, map_concurrently
from clickloom.functions.behavior import USER_ITEM_KEYS
from clickloom.functions.dates import DayRange
from clickloom.operators import labels, pair_features, sampling
from clickloom.operators.entity_features import count_events
from clickloom.operators.events import (
    distinct_pairs,
    filter_events,
    restrict_to_catalog,
)
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.pair_features import (
    HISTORY_FEATURES,
    PROFILE_FEATURES,
    TRAILING_FEATURES,
)
from clickloom.operators.sampling import DEFAULT_SEED
from clickloom.operators.tables import union_all
from clickloom.plans.shop.feature_sets import FeatureBuilder
from clickloom.plans.shop.season import (
    FORECAST_DAY,
    PROMO_DAY,
    TEST_DAY,
    TRAIN_DAY,
    WINDOW_DAYS,
    read_catalog,
    read_log,
)
from clickloom.sources import feature_files
from clickloom.sources.tables import write_table
from clickloom.sources.text import export_delimited, write_lines
from clickloom.task_size import with_small_tasks
from clickloom.workspace import LINE_COMPRESSION, materialize, output_folder

# Number of days in the log before the test day.
HISTORY_DAYS = 30


def purchase_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TEST_DAY,
) -> DataFrame:
    """Write the ground truth: the catalog pairs purchased on the target day."""
    targets = labels.purchase_targets(
        read_log(spark, source), read_catalog(spark, source), target_day
    )
    return export_delimited(
        targets, f"{output_folder(spark, output, 'purchase_targets')}/targets", ","
    )


@with_small_tasks("behavior_log")
def build_training_set(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build 54 pair, user and item features for catalog pairs, labelled by purchases on the target day.

    Features use only the window before the target day to prevent label leakage.
    """
    output_dir = output_folder(spark, output, "build_training_set")
    features = FeatureBuilder(spark, source, output_dir, "activity", window_days).build(
        target_day, labeled=True
    )
    return write_table(features.widen(), f"{output_dir}/training_set")


@with_small_tasks("behavior_log")
def build_weekly_training_set(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
    promo_day: date = PROMO_DAY,
) -> DataFrame:
    """Build the training set with 78 features: the 54 activity features plus weekly user and item trends."""
    output_dir = output_folder(spark, output, "build_weekly_training_set")
    features = FeatureBuilder(
        spark, source, output_dir, "weekly", window_days, promo_day
    ).build(target_day, labeled=True)
    return write_table(features.widen(), f"{output_dir}/training_set")


@with_small_tasks("behavior_log")
def build_profile_feature_set(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TEST_DAY,
    window_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build 35 recency, pending-action, user and item features for clicked pairs across all items."""
    output_dir = output_folder(spark, output, "build_profile_feature_set")
    features = FeatureBuilder(spark, source, output_dir, "profile", window_days).build(
        target_day
    )
    return write_table(features.widen(), f"{output_dir}/feature_set")


@with_small_tasks("behavior_log")
def export_sparse_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = FORECAST_DAY,
    window_days: int = HISTORY_DAYS,
    labeled: bool = False,
) -> DataFrame:
    """Export ten features per clicked pair as sparse text lines, computed as of the window's last day.

    Scoring lines start with the pair key and are written to ``sparse_keyed``. With ``labeled``, training lines that
    start with the label are written to ``sparse_labeled`` instead.
    """
    log = read_log(spark, source)
    window = DayRange.before(target_day, window_days)
    pairs = pair_features.filter_clicked_pairs(
        pair_features.pair_profile(log, window, as_of=window.last)
    )
    if labeled:
        pairs = labels.label_pairs(pairs, log, target_day)
        layout = feature_files.SPARSE_LABELED
        prefix = col("label")
    else:
        layout = feature_files.SPARSE_KEYED
        prefix = feature_files.pair_key()
    line = feature_files.sparse_line(pairs, prefix, PROFILE_FEATURES)
    lines = materialize(pairs.select(*USER_ITEM_KEYS, line.alias("sparse_line")))
    write_lines(
        lines,
        "sparse_line",
        f"{output_folder(spark, output, 'export_sparse_features')}/{layout.name}",
    )
    return lines


@with_small_tasks("behavior_log")
def export_dense_training_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Export each pair's 20 trailing event counts and label as dense text lines.

    ``examples`` contains full lines, partitioned by label. ``dense_labeled`` omits the key (for training) and
    ``dense_keyed`` omits the label (for scoring). Positives with no recent activity are dropped.
    """
    output_dir = output_folder(spark, output, "export_dense_training_files")
    log = read_log(spark, source)
    counts = pair_features.trailing_counts(
        log, DayRange.before(target_day, window_days)
    )
    labeled_pairs = labels.drop_inactive_positives(
        labels.label_pairs(counts, log, target_day), TRAILING_FEATURES
    )
    feature_text = feature_files.dense_values(labeled_pairs, TRAILING_FEATURES).alias(
        "text"
    )
    examples = materialize(labeled_pairs.select(*USER_ITEM_KEYS, "label", feature_text))

    values = col("text")
    full_line = feature_files.dense_line(values, labeled=True, keyed=True).alias(
        "dense_line"
    )
    training_line = feature_files.dense_line(values, labeled=True, keyed=False)
    scoring_line = feature_files.dense_line(values, labeled=False, keyed=True)
    run_concurrently(
        spark,
        lambda: write_lines(
            examples, full_line, f"{output_dir}/examples", split_by=["label"]
        ),
        lambda: write_lines(
            examples, training_line, f"{output_dir}/{feature_files.DENSE_LABELED.name}"
        ),
        lambda: write_lines(
            examples, scoring_line, f"{output_dir}/{feature_files.DENSE_KEYED.name}"
        ),
    )
    return examples.select(*USER_ITEM_KEYS, "label", full_line)


@with_small_tasks("behavior_log")
def export_feature_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TEST_DAY,
    window_days: int = HISTORY_DAYS,
    train_share: float = 0.7,
    ratio: float = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the 35 profile features as CSV for external tools, split into ``train`` and ``test``.

    ``labeled`` has one line per target-day event of a training pair, prefixed with 1 for a purchase and 0 otherwise.
    ``sample`` downsamples those lines to about ``ratio`` negatives per positive. The returned DataFrame includes each
    pair's sampled line counts.
    """
    output_dir = output_folder(spark, output, "export_feature_csv")
    builder = FeatureBuilder(spark, source, output_dir, "profile", window_days)
    features, (log, _) = builder.build(target_day), builder.inputs()
    split_weights = {"train": train_share, "test": 1 - train_share}
    assign_splits = partial(
        sampling.random_split, keys=USER_ITEM_KEYS, weights=split_weights, seed=seed
    )
    events = materialize(
        labels.numbered_events(
            sampling.filter_splits(assign_splits(features.pairs), "train"),
            log,
            target_day,
        )
    )
    sample = sampling.downsample_negatives(
        events, [*USER_ITEM_KEYS, "number"], ratio, seed
    )

    # Aggregate counts before widening the pairs, so later joins only use the CSV lines of pairs that have events.
    count_exprs = expr("count_if(label = 1) AS positive_lines"), expr(
        "count_if(label = 0) AS negative_lines"
    )
    label_counts = (
        union_all([sample, events.select(USER_ITEM_KEYS)])
        .groupBy(USER_ITEM_KEYS)
        .agg(struct(*count_exprs).alias("tally"))
    )
    wide_features = features.widen(
        join_unskewed(features.pairs, label_counts, USER_ITEM_KEYS, "left")
    )
    line = feature_files.dense_values(
        wide_features, wide_features.drop("tally").columns, ",", null="null"
    )
    lines = assign_splits(wide_features).select(
        *USER_ITEM_KEYS, "split_name", line.alias("csv_line"), "tally"
    )
    lines = materialize(lines, compression=LINE_COMPRESSION)
    active_pair_lines = materialize(
        lines.dropna(subset="tally").select(*USER_ITEM_KEYS, "csv_line")
    )

    def write_labeled(labeled_events: DataFrame, name: str) -> None:
        write_lines(
            join_lookup(labeled_events, active_pair_lines, USER_ITEM_KEYS),
            concat_ws(",", "label", "csv_line"),
            f"{output_dir}/{name}",
        )

    run_concurrently(
        spark,
        lambda: write_lines(
            sampling.filter_splits(lines, "train"), "csv_line", f"{output_dir}/train"
        ),
        lambda: write_lines(
            sampling.filter_splits(lines, "test"), "csv_line", f"{output_dir}/test"
        ),
        lambda: write_labeled(events, "labeled"),
        lambda: write_labeled(sample, "sample"),
    )
    return lines.select(*USER_ITEM_KEYS, "split_name", "csv_line", "tally.*").fillna(0)


@with_small_tasks("behavior_log")
def export_labeled_pair_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_day: date = TRAIN_DAY,
    last_day: date = TEST_DAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Export 40 features for each target day's active pairs with prior history, one line per distinct pair and label."""
    output_dir = output_folder(spark, output, "export_labeled_pair_features")
    log = read_log(spark, source)

    def export_day(day: date) -> DataFrame:
        history = pair_features.pair_history(log, DayRange.before(day, window_days))
        examples = labels.label_by_events(history, log, day, distinct=True)
        values = feature_files.dense_values(
            examples, HISTORY_FEATURES, "-", null="null"
        )
        line = feature_files.dense_line(values, labeled=True, keyed=True).alias(
            "feature_line"
        )
        lines = materialize(
            examples.select(
                lit(day).alias("target_day"), *USER_ITEM_KEYS, "label", line
            )
        )
        write_lines(lines, "feature_line", f"{output_dir}/{day}")
        return lines

    return union_all(
        map_concurrently(spark, export_day, DayRange(first_day, last_day).days())
    )


def label_active_pairs(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    window_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build one example per target-day event of a previously clicked pair, labelled by whether it is a purchase."""
    log = read_log(spark, source)
    history = filter_events(
        log, DayRange.before(target_day, window_days), ["click", "buy"]
    )
    clicked_pairs = pair_features.filter_clicked_pairs(count_events(history)).select(
        *USER_ITEM_KEYS, "click_n", "buy_n"
    )
    return labels.label_by_events(clicked_pairs, log, target_day)


def downsample_negatives(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
    ratio: float = 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample the labelled catalog pairs to about ``ratio`` negatives per positive, keeping every positive."""
    log = read_log(spark, source)
    history = filter_events(log, DayRange.before(target_day, window_days))
    pairs = restrict_to_catalog(history, read_catalog(spark, source), distinct_pairs)
    sample = sampling.downsample_negatives(
        materialize(labels.label_pairs(pairs, log, target_day)),
        USER_ITEM_KEYS,
        ratio,
        seed,
    )
    return write_table(
        sample,
        f"{output_folder(spark, output, 'downsample_negatives')}/training_sample",
    )


def random_split_pairs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TEST_DAY,
    window_days: int = HISTORY_DAYS,
    train_share: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the clicked pairs into disjoint training and test sets and write them partitioned by ``split_name``."""
    clicks = filter_events(
        read_log(spark, source), DayRange.before(target_day, window_days), ["click"]
    )
    pairs = count_events(clicks).select(*USER_ITEM_KEYS, "click_n")
    split_pairs = sampling.random_split(
        pairs, USER_ITEM_KEYS, {"train": train_share, "test": 1 - train_share}, seed
    )
    return write_table(
        split_pairs,
        f"{output_folder(spark, output, 'random_split_pairs')}/pairs",
        ["split_name"],
    )

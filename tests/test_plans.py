"""Tests for physical query plans, which determine whether a job that is correct on small tables scales to large ones."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from clickloom.functions.dates import DayRange
from clickloom.operators import dictionary, holdouts, pair_features, unseen, visits
from clickloom.operators.article_texts import distinct_texts
from clickloom.operators.labels import bought_pairs, label_pairs
from clickloom.operators.rules import open_cart_candidates
from clickloom.plans.news.site import read_visits
from clickloom.plans.shop import feature_sets
from clickloom.plans.shop.rules import top_pairs_by_activity
from clickloom.plans.shop.season import PROMO_DAY, read_catalog, read_log
from clickloom.sources.tables import append_batch, read_table, table_path
from tests.support import NO_BROADCAST_CONF, get_physical_plan, session_settings

DAY = date(2014, 12, 18)


def test_29_pair_features_use_one_scan_and_one_shuffle(spark, sample):
    plan = get_physical_plan(
        pair_features.recent_activity(read_log(spark, sample), DayRange.before(DAY, 29))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not any(
        fragment in plan
        for fragment in (
            "Expand",
            "ObjectHashAggregate",
            "Sort",
            "Python",
            "user_geohash",
        )
    )


def test_labels_and_conversion_reuse_pair_aggregation_shuffle(
    spark, sample, no_broadcast
):
    log_df = read_log(spark, sample)
    catalog_df = read_catalog(spark, sample)
    labeled_df = label_pairs(
        pair_features.trailing_counts(log_df, DayRange.before(DAY, 29)), log_df, DAY
    )
    for joined_df in (
        labeled_df,
        open_cart_candidates(log_df, catalog_df, DayRange.single(DAY), PROMO_DAY),
    ):
        assert get_physical_plan(joined_df).count("Exchange") == 2


def test_date_and_behavior_filters_are_pushed_down(spark, sample):
    pushed_filters = get_physical_plan(
        bought_pairs(read_log(spark, sample), DAY)
    ).partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(behavior,4)", "GreaterThanOrEqual(ts", "LessThan(ts")
    )


def test_date_partitioned_log_uses_partition_pruning(spark, awkward, tmp_path):
    log_df = read_log(spark, awkward).withColumn("event_day", col("ts").cast("date"))
    append_batch(log_df, table_path(tmp_path, "behavior_log"), 0, ["event_day"])
    partition_filters = get_physical_plan(
        bought_pairs(read_log(spark, str(tmp_path)), DAY)
    ).partition("PartitionFilters: [")[2]
    assert "2014-12-18" in partition_filters.partition("]")[0]


def test_click_decay_prunes_text_columns_through_salted_join(
    spark, sample, no_broadcast
):
    plan = get_physical_plan(
        visits.click_decay(visits.clean_visits(read_visits(spark, sample)), 50)
    )
    assert not any(
        fragment in plan
        for fragment in ("news_content", "news_title", "Window", "Python")
    )


def test_top_n_limits_are_applied_before_shuffle(spark, sample):
    plan_lines = get_physical_plan(
        holdouts.last_visits(read_visits(spark, sample), 2)
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)
    assert (
        get_physical_plan(top_pairs_by_activity(spark, sample, count=1_001)).count(
            "TakeOrderedAndProject"
        )
        == 2
    )


@pytest.mark.parametrize(
    "settings, is_joined_first",
    [(NO_BROADCAST_CONF, False), ({}, True)],
    ids=["large", "small"],
)
def test_catalog_is_joined_before_aggregation_only_when_broadcast(
    spark, sample, tmp_path, monkeypatch, settings, is_joined_first
):
    plans = []
    monkeypatch.setattr(
        feature_sets,
        "write_table",
        lambda df, _: plans.append(get_physical_plan(df)) or df,
    )
    with session_settings(spark, settings):
        feature_sets.FeatureBuilder(spark, sample, str(tmp_path), "activity").build(DAY)
    pre_shuffle_plan = (
        plans[0]
        .partition("behavior_log.parquet")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert (
        "partial_count" in pre_shuffle_plan
        and ("LeftSemi" in pre_shuffle_plan) == is_joined_first
    )


@pytest.mark.parametrize("limit", [50_000, 0], ids=["one pattern", "joined"])
def test_word_segmentation_uses_no_python_udfs(spark, awkward, limit):
    texts_df = distinct_texts(read_visits(spark, awkward))
    lexicon_df = read_table(spark, awkward, "lexicon")
    plan = "".join(
        get_physical_plan(tokenize(texts_df, lexicon_df, limit))
        for tokenize in (dictionary.with_words, dictionary.with_slots)
    )
    assert not any(fragment in plan for fragment in ("Python", "Arrow", "Pandas"))


def unseen_pairs_with_titles(log):
    return unseen.unseen_pairs(log, details=visits.first_versions(log, ["news_title"]))


@pytest.mark.parametrize(
    "operator", [unseen.unseen_pairs, unseen.unseen_lists, unseen_pairs_with_titles]
)
def test_unseen_articles_need_no_cross_join_and_are_not_shuffled(
    spark, sample, no_broadcast, operator
):
    plan = get_physical_plan(operator(read_visits(spark, sample)))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert plan.index("array_except") < plan.index("Exchange")

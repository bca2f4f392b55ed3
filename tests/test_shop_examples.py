"""Tests for the shop operators on a small event log with hand-computed expected results."""

from datetime import date, datetime

import pytest

from clickloom.functions.dates import DayRange
from clickloom.operators import (
    entity_features,
    events,
    geo,
    labels,
    pair_features,
    rules,
)
from clickloom.plans.shop import rules as rule_jobs
from clickloom.plans.shop.season import read_log
from clickloom.plans.shop.training_data import build_training_set
from tests.support import read_data_lines, collect_sorted_rows, write_file

LOG_CSV = """\
1,11,1,,100,2014-11-28 10
1,10,1,9q8y,100,2014-12-10 08
1,10,4,9q8z,100,2014-12-10 11
1,10,1,,100,2014-12-15 09
1,10,4,,100,2014-12-15 09
1,10,1,,100,2014-12-17 20
1,10,3,,100,2014-12-17 21
2,10,4,dr5r,100,2014-12-12 00
2,11,1,,100,2014-12-17 09
2,11,3,,100,2014-12-17 10
3,11,1,,100,2014-12-17 07
3,11,3,,100,2014-12-17 08
3,10,4,,100,2014-12-17 09
4,11,3,,100,2014-12-17 12
5,99,1,,200,2014-12-17 12
5,99,3,,200,2014-12-17 13
"""
CATALOG_CSV = "10,,100\n10,9q8y,100\n11,,100\n"

PROMO_DAY = date(2014, 12, 12)
RULE_DAY = date(2014, 12, 17)
TARGET_DAY = date(2014, 12, 18)
WINDOW = DayRange.before(TARGET_DAY, 29)
FIRST_PAIR_FILTER = "user_id = 1 AND item_id = 10"


def write_text_source(source_dir, log_csv=LOG_CSV):
    write_file(source_dir / "behavior" / "log.csv", log_csv)
    write_file(source_dir / "catalog" / "items.csv", CATALOG_CSV)
    return str(source_dir)


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    return read_log(spark, write_text_source(tmp_path_factory.mktemp("shop")))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the log plus target-day purchases for an open cart, an unseen user-item pair and a non-catalog item."""
    purchases_csv = "".join(
        f"{pair},4,,100,2014-12-18 09\n" for pair in ("1,10", "6,11", "5,99")
    )
    return write_text_source(tmp_path_factory.mktemp("shop"), LOG_CSV + purchases_csv)


def test_filter_events_combines_filters(log):
    clicks_df = events.filter_events(
        log, WINDOW, ["click"], skip_days=[RULE_DAY], user_id=1, item_id=10
    )
    assert [row.ts.day for row in clicks_df.orderBy("ts").collect()] == [10, 15]


def test_carted_and_not_bought(log):
    candidates_df = rules.rule_candidates(
        log, rules.carted_not_bought(DayRange.single(RULE_DAY))
    )
    assert collect_sorted_rows(candidates_df) == [
        (1, 10),
        (2, 11),
        (3, 11),
        (4, 11),
        (5, 99),
    ]


def test_each_final_rule_exclusion_removes_one_candidate(spark, tmp_path):
    source = write_text_source(tmp_path / "in")
    output = tmp_path / "out"
    for _ in range(2):
        predictions_df = rule_jobs.predict_purchases_by_rule(
            spark, source, str(output), rule_day=RULE_DAY
        )
    assert collect_sorted_rows(predictions_df) == [(1, 10, 2 / 3, 1)]
    assert read_data_lines(output / "submission") == ["1,10"]


def test_rule_evaluation_reports_predicted_actual_and_hit_counts(spark, shop):
    assert [
        row[:4]
        for row in collect_sorted_rows(rule_jobs.evaluate_cart_rules(spark, shop))
    ] == [
        ("bought", 1, 2, 0),
        ("cart_not_bought", 4, 2, 1),
        ("promo_not_bought", 0, 2, 0),
        ("strict_1_day", 3, 2, 1),
        ("strict_3_days", 2, 2, 0),
    ]
    sweep_df = rule_jobs.sweep_repurchase_rule(spark, shop, thresholds=(0, 1))
    assert collect_sorted_rows(sweep_df) == [
        (0, 1, 2, 1, 1, 0.5, 2 / 3),
        (1, 0, 2, 0, 0, 0, 0),
    ]
    daily_metrics = collect_sorted_rows(
        rule_jobs.backtest_rule_daily(
            spark, shop, first_day=date(2014, 12, 16), count=1_001
        )
    )
    assert [row[1:4] for row in daily_metrics] == [(0, 1, 0), (1, 2, 1)]


def test_ranks_all_pairs_and_open_carts_by_activity(spark, shop):
    top_pairs = [(1, 1, 10, 30), (2, 2, 11, 14), (3, 3, 11, 14)]
    ranked_rows = collect_sorted_rows(
        rule_jobs.top_pairs_by_activity(spark, shop, count=4)
    )
    assert [row[1:] for row in ranked_rows] == [
        *top_pairs,
        (4, 4, 11, 7),
        *top_pairs,
        (4, 3, 10, 7),
    ]


def test_repurchase_threshold_is_selected_per_behavior(spark, shop, tmp_path):
    predictions_df = rule_jobs.predict_repeat_purchases(spark, shop, str(tmp_path))
    assert collect_sorted_rows(predictions_df) == [
        (1, 1, 10, 3, 0, 2 / 3),
        (3, 1, 10, 1, 0, 2 / 3),
        (4, 1, 10, 3, 1, 2 / 3),
    ]
    assert [
        read_data_lines(tmp_path / f"submission_{behavior}")
        for behavior in ("buy", "fav")
    ] == [["1,10"], []]
    report = read_data_lines(tmp_path / "report")
    assert len(report) == 16 and f"buy\t0\t3\t2\t1\t{1 / 3}\t0.5\t0.4" in report


def test_tied_counts_get_same_daily_rank(table):
    behaviors = {10: [1, 1], 11: [1, 1, 2], 12: [1, 2, 2], 13: [2, 2, 2, 3]}
    rows = [
        (1, item, code, None, None, datetime(2014, 12, 1))
        for item, codes in behaviors.items()
        for code in codes
    ]
    ranks = collect_sorted_rows(pair_features.daily_ranks(table(rows, "behavior_log")))
    assert [row[2:] for row in ranks] == [
        (10, 2, 0, 1, 3),
        (11, 2, 1, 1, 2),
        (12, 1, 2, 3, 1),
    ]


def test_pair_counts(log):
    (activity,) = collect_sorted_rows(
        pair_features.recent_activity(log, WINDOW).filter(FIRST_PAIR_FILTER)
    )
    assert activity[2:11] == (3, 2, 0, 1, 3, 2, 0, 1, 2 / 3)
    assert activity[11:16] == (1, 1, 2, 2, 3)


def test_pair_profile_is_unchanged_when_window_exceeds_day_bitmask(log):
    short_window_df, long_window_df = (
        pair_features.pair_profile(log, DayRange.before(TARGET_DAY, days), TARGET_DAY)
        for days in (29, 400)
    )
    assert collect_sorted_rows(long_window_df) == collect_sorted_rows(short_window_df)


def test_recency(log):
    recency_df = pair_features.pair_recency(log, TARGET_DAY)
    assert collect_sorted_rows(recency_df.filter(FIRST_PAIR_FILTER)) == [
        (1, 10, 0, 1, 1, 2, 118.0)
    ]
    assert recency_df.filter("cart_pending = 1").count() == 1
    assert (
        pair_features.pair_recency(log, TARGET_DAY, require_purchase=False)
        .filter("cart_pending = 1")
        .count()
        == 5
    )


def test_click_to_buy_delays_exclude_same_hour_clicks(log):
    assert collect_sorted_rows(pair_features.click_to_buy_delays(log)) == [
        (1, 10, datetime(2014, 12, 10, 11), 3)
    ]


def test_weekly_counts_span_month_boundary(log):
    (weekly_counts,) = collect_sorted_rows(
        entity_features.weekly_counts(log, ["user_id"], WINDOW, PROMO_DAY).filter(
            "user_id = 1"
        )
    )
    assert weekly_counts[1:4] == (2, 1, 1)


def test_weekdays_start_on_monday(log):
    assert collect_sorted_rows(entity_features.weekday_buys(log, ["category_id"]))[
        0
    ] == (100, 1, 0, 2, 0, 1, 0, 0)


def test_item_repurchases(log):
    profile = collect_sorted_rows(
        entity_features.item_profile(entity_features.count_events(log), log)
    )[0]
    assert profile[-6:] == (2, 1, 0, 0, 4 / 3, 166 / 3)


def test_promo_counts_optionally_include_users_with_missing_behaviors(log):
    assert entity_features.user_promo_counts(log, PROMO_DAY).isEmpty()
    assert collect_sorted_rows(
        entity_features.user_promo_counts(log, PROMO_DAY, require_all=False)
    ) == [(2, 0, 1, 0, 0)]


def test_shared_prefix_requires_only_two_geohashes(log, table):
    assert collect_sorted_rows(geo.shared_prefixes(log, "item_id")) == [
        (10, 3, "9q8"),
        (11, 0, ""),
        (99, 0, ""),
    ]
    geohash_rows = [
        (1, "bcd"),
        (1, "bcde"),
        (1, "zzz"),
        (1, "zzz"),
        (2, "alone"),
        (2, None),
        (3, "x"),
        (3, "y"),
    ]
    prefixes_df = geo.shared_prefixes(
        table(geohash_rows, "key int, user_geohash string"), "key"
    )
    assert collect_sorted_rows(prefixes_df) == [
        (1, 4, "bcd"),
        (2, 1, "alone"),
        (3, 2, ""),
    ]


def test_labels_per_pair_and_per_event(log, table):
    pairs_df = table([(1, 10), (4, 11)], "user_id bigint, item_id bigint")
    label_day = date(2014, 12, 15)
    assert collect_sorted_rows(labels.label_pairs(pairs_df, log, label_day)) == [
        (1, 10, 1),
        (4, 11, 0),
    ]
    assert collect_sorted_rows(labels.label_by_events(pairs_df, log, label_day)) == [
        (1, 10, 0),
        (1, 10, 1),
    ]
    assert collect_sorted_rows(
        labels.label_by_events(pairs_df, log, RULE_DAY, distinct=True)
    ) == [(1, 10, 0), (4, 11, 0)]


def test_events_on_or_after_target_day_do_not_leak_into_features(spark, tmp_path):
    future_events_csv = "1,10,4,,100,2014-12-18 00\n9,10,1,,100,2014-12-18 05\n2,11,4,,100,2014-12-19 00\n"
    before, after = (
        collect_sorted_rows(
            build_training_set(
                spark,
                write_text_source(tmp_path / name, log_csv),
                target_day=TARGET_DAY,
            )
        )
        for name, log_csv in (
            ("before", LOG_CSV),
            ("after", LOG_CSV + future_events_csv),
        )
    )
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[:2] for row in after if row[-1] == 1] == [(1, 10)]
    assert len(after[0]) == 2 + 54 + 1


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        DayRange(TARGET_DAY, RULE_DAY)

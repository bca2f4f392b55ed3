"""Tests for the daily backtest of the open-cart rule when tables are too large to broadcast."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from clickloom.functions.dates import DayRange
from clickloom.operators import rules
from clickloom.plans.shop import rules_sql
from clickloom.plans.shop.rules import backtest_rule_daily
from clickloom.plans.shop.season import PROMO_DAY
from tests.support import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    capture_stage_metrics,
    write_source,
)

CLICK, CART, BUY = 1, 3, 4
NUM_CLICKS = 20_000
DATE_RANGE = DayRange(date(2014, 12, 1), date(2014, 12, 3))


def make_event(user, item, behavior, day, category=100):
    """Build a synthetic behavior log row for the given day of December 2014."""
    return user, item, behavior, None, category, datetime(2014, 12, day)


def test_shuffles_clicks_once_and_extracts_carts_and_buys_once(
    spark, tmp_path, no_broadcast
):
    clicks = [
        make_event(i % 500, i // 500, CLICK, 1 + i % 3) for i in range(NUM_CLICKS)
    ]
    carts_and_buys = [
        make_event(user, 0, behavior, day)
        for user in range(20)
        for behavior, day in ((CART, 17), (BUY, 18))
    ]
    source = write_source(
        tmp_path, behavior_log=clicks + carts_and_buys, item_catalog=[(0, None, 100)]
    )
    stages = capture_stage_metrics(
        spark, lambda: backtest_rule_daily(spark, source).collect()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * NUM_CLICKS
    assert sum(stage.inputRecords() for stage in stages) // NUM_CLICKS == 4
    assert_matches_sql(
        backtest_rule_daily(spark, source), source, rules_sql.DAILY_RULE_SCORES
    )


def test_hot_pair_is_aggregated_across_tasks_without_sorting(
    spark, table, no_broadcast, many_partitions
):
    carts_df = table([make_event(1, 10, CART, 2)], "behavior_log")
    clicks_df = spark.range(NUM_CLICKS, numPartitions=8).select(
        *map(lit, make_event(1, 10, CLICK, 1)[:5]), lit("2014-12-01")
    )
    log_df = carts_df.union(
        clicks_df.toDF(*carts_df.columns).withColumn(
            "ts", col("ts").cast("timestamp_ntz")
        )
    )
    candidates_df = rules.open_cart_candidates(
        log_df, table([(10, None, 100)], "item_catalog"), DATE_RANGE, PROMO_DAY
    )
    assert "Sort" not in get_physical_plan(candidates_df)
    final_stage = max(
        capture_stage_metrics(spark, candidates_df.collect),
        key=lambda stage: stage.stageId(),
    )
    assert 1 < final_stage.shuffleReadRecords() <= 8
    assert collect_sorted_rows(candidates_df) == [(date(2014, 12, 2), 1, 10, 0.0)]


def test_abandoned_carts_ignore_duplicates_and_do_not_match_on_null_keys(
    table, no_broadcast
):
    events = [
        *(make_event(1, 10, CART, 1, None), make_event(1, 11, BUY, 1, None)),
        *(make_event(2, None, CART, 1, 100), make_event(2, None, BUY, 1, 200)),
        *(make_event(None, 10, CART, 1), make_event(None, 10, BUY, 1)),
        *(make_event(3, None, CART, 1), make_event(3, 11, BUY, 1)),
        *(make_event(4, 10, CART, 1, None), make_event(4, 10, BUY, 1, 200)),
        *(
            make_event(5, 10, CART, 1, 100),
            make_event(5, 10, CART, 1, 200),
            make_event(5, 11, BUY, 1, 100),
        ),
        *(make_event(6, 10, CART, 1), make_event(6, 10, BUY, 2)),
    ]
    carts_df = rules.find_abandoned_carts(
        rules.store_daily_carts_and_buys(table(events * 2, "behavior_log"), DATE_RANGE)
    )
    expected_pairs = [(1, 10), (2, None), (None, 10), (5, 10), (6, 10)]
    assert collect_sorted_rows(carts_df) == sort_rows(
        (DATE_RANGE.first, *pair) for pair in expected_pairs
    )


def test_conversion_rate_counts_duplicates_and_excludes_future_events(
    table, no_broadcast
):
    events = [
        *(
            make_event(1, 10, CLICK, 1),
            make_event(1, 10, CLICK, 1),
            make_event(1, 10, CART, 1),
        ),
        *(
            make_event(1, 10, BUY, 2),
            make_event(1, 10, BUY, 2),
            make_event(1, 10, CLICK, 3),
            make_event(1, 10, CART, 3),
        ),
        *(
            make_event(2, 10, CART, 1),
            make_event(2, 10, CLICK, 2),
            make_event(None, 10, CLICK, 1),
            make_event(None, 10, CART, 1),
        ),
        make_event(1, 10, BUY, 4),
    ]
    log_df = table(events, "behavior_log")
    catalog_df = table([(10, None, 100)] * 2, "item_catalog")
    candidates_df = rules.open_cart_candidates(
        log_df, catalog_df, DATE_RANGE, PROMO_DAY
    )
    assert collect_sorted_rows(candidates_df) == [
        (DATE_RANGE.first, 1, 10, 0.0),
        (DATE_RANGE.last, 1, 10, 2 / 3),
    ]

from collections import defaultdict

from clickloom.operators.sketches import merge_reach
from clickloom.plans.shop import insights, insights_sql
from tests.support import sort_rows, collect_sorted_rows, run_sql

EXACT_REACH_SQL = """
SELECT category_id, behavior, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
FROM behavior_log WHERE behavior BETWEEN 1 AND 4 AND ts >= '{since}' GROUP BY ALL
"""


def test_stored_sketches_estimate_reach_for_full_and_partial_date_ranges(
    spark, sample, tmp_path
):
    total_reach_df = insights.approx_category_reach(spark, sample, str(tmp_path))
    december_reach_df = merge_reach(
        spark.read.parquet(str(tmp_path / "daily_sketches")).filter(
            "event_day >= '2014-12-01'"
        )
    )
    for estimates_df, start_date in (
        (total_reach_df, "1900-01-01"),
        (december_reach_df, "2014-12-01"),
    ):
        exact_rows = sort_rows(
            run_sql(sample, EXACT_REACH_SQL.format(since=start_date)).fetchall()
        )
        for estimate, exact in zip(
            collect_sorted_rows(estimates_df), exact_rows, strict=True
        ):
            assert estimate[:3] == exact[:3]
            assert all(
                abs(estimate[idx] - exact[idx]) <= max(2, 0.05 * exact[idx])
                for idx in (3, 4)
            )


def test_approx_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample
):
    delays_by_day = defaultdict(list)
    for *_, buy_ts, hours in run_sql(
        sample, f"{insights_sql.CLICK_TO_BUY_HOURS} ORDER BY delay_hours"
    ).fetchall():
        delays_by_day[buy_ts.date()].append(hours)

    estimates = collect_sorted_rows(insights.approx_buy_delay_quantiles(spark, sample))
    assert {day: count for day, count, *_ in estimates} == {
        day: len(hours) for day, hours in delays_by_day.items()
    }
    for day, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert any(
                hours == value and abs(rank - probability * count) <= 1
                for rank, hours in enumerate(delays_by_day[day], 1)
            )

"""Edge-case tests for the news operators, using logs small enough to verify by hand."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clickloom.operators import article_texts, holdouts, readership, visits
from clickloom.plans.news.readership import lookup_visits
from clickloom.plans.news.recommendation import popular_unseen_articles
from clickloom.plans.news.texts import extract_reader_interests
from tests.awkward import SECONDS_PER_DAY, MIDNIGHT_EPOCH_SECONDS
from tests.support import collect_sorted_rows, write_source

PUBLISH_DATE = "2014年03月09日"


@pytest.fixture
def log_of(table):
    """Build a visit log from ``(user_id, news_id, seconds after publication[, publish time text])``, assigning ``seq`` in input order."""

    def build_log(*rows):
        return table(
            [
                (
                    seq,
                    user_id,
                    news_id,
                    MIDNIGHT_EPOCH_SECONDS + offset,
                    f"t{seq}",
                    None,
                    *(publish_text or [PUBLISH_DATE]),
                )
                for seq, (user_id, news_id, offset, *publish_text) in enumerate(rows)
            ],
            "news_visits",
        )

    return build_log


def test_age_rounds_up_to_whole_days(log_of):
    cleaned_df = visits.clean_visits(
        log_of(
            *(
                (1, 1, offset)
                for offset in (
                    1 - SECONDS_PER_DAY,
                    0,
                    1,
                    SECONDS_PER_DAY,
                    SECONDS_PER_DAY + 1,
                )
            )
        )
    )
    assert collect_sorted_rows(cleaned_df.select("age_days", "post_source")) == [
        (age, "given") for age in (0, 0, 1, 1, 2)
    ]
    assert collect_sorted_rows(visits.stale_visits(cleaned_df).select("seq")) == [(4,)]


def test_visit_one_day_early_repairs_publish_time_for_all_article_visits(log_of):
    cleaned_df = visits.clean_visits(
        log_of(
            (1, 1, -SECONDS_PER_DAY),
            (2, 1, SECONDS_PER_DAY),
            (3, 1, 5, "NULL"),
            (1, 2, 5),
        )
    )
    expected = [
        (0, 0, "repaired"),
        (1, 2, "repaired"),
        (2, 2, "repaired"),
        (3, 1, "given"),
    ]
    assert (
        collect_sorted_rows(cleaned_df.select("seq", "age_days", "post_source"))
        == expected
    )


def test_repair_any_early_triggers_on_any_visit_before_publication(log_of):
    cleaned_df = visits.clean_visits(
        log_of((1, 1, -1), (1, 2, 0)), repair_any_early=True
    )
    assert collect_sorted_rows(cleaned_df.select("news_id", "post_source")) == [
        (1, "repaired"),
        (2, "given"),
    ]


def test_missing_publish_time_is_imputed_from_undated_rows_only(log_of):
    cleaned_df = visits.clean_visits(
        log_of((1, 1, 0), (2, 1, 3_600, None), (3, 1, 7_200, "2014年02月30日"))
    )
    assert (
        collect_sorted_rows(
            cleaned_df.select("post_ts").filter("post_source = 'imputed'")
        )
        == [(datetime(2014, 3, 9, 1),)] * 2
    )


def test_publish_times_use_24_hour_clock_in_given_time_zone(log_of):
    log_df = log_of((1, 1, SECONDS_PER_DAY, "2014年03月09日12:31"))
    expected = (
        datetime(2014, 3, 9, 17),
        datetime(2014, 3, 9, 12, 31),
        MIDNIGHT_EPOCH_SECONDS + (19 * 60 + 31) * 60,
    )
    assert collect_sorted_rows(
        visits.clean_visits(log_df, "Europe/Berlin").select(
            "visit_ts", "post_ts", "post_epoch"
        )
    ) == [expected]


@pytest.mark.parametrize(
    "offset, name", [("+08:00", "Asia/Shanghai"), ("-09:30", "Pacific/Marquesas")]
)
def test_fixed_utc_offset_matches_named_time_zone(log_of, offset, name):
    log_df = log_of((1, 1, SECONDS_PER_DAY), (2, 1, 5, None))
    assert collect_sorted_rows(
        visits.clean_visits(log_df, offset)
    ) == collect_sorted_rows(visits.clean_visits(log_df, name))


def test_tied_last_visits_yield_same_holdout_for_both_ranks(log_of):
    holdouts_df = holdouts.last_visits(
        log_of((1, 7, 1), (1, 8, 5), (1, 9, 5), (2, 7, 1)), 2
    )
    expected = [(1, 1, 9, 2), (1, 2, 9, 2), (2, 1, 7, 1)]
    assert (
        collect_sorted_rows(
            holdouts_df.select("user_id", "nth_last", "news_id", "tied_rows")
        )
        == expected
    )


def test_remove_holdouts_drops_all_matches_and_keeps_other_duplicates(log_of):
    log_df = log_of((1, 7, 1), (1, 7, 1), (1, 8, 5), (1, 8, 5))
    assert collect_sorted_rows(
        holdouts.remove_holdouts(log_df, holdouts.last_visits(log_df, 1)).select("seq")
    ) == [(0,), (1,)]


def test_daily_visit_stats_use_population_variance_and_upper_median(log_of):
    log_df = log_of(
        *(
            (1, day % 2, day * SECONDS_PER_DAY)
            for day, count in enumerate((6, 1, 3, 2))
            for _ in range(count)
        )
    )
    assert collect_sorted_rows(readership.reader_features(log_df)) == [
        (1, 2, 4, 3.0, pytest.approx(3.5), 3)
    ]


def test_large_reader_profile_is_segmented_and_concatenated_in_order(log_of):
    segments_df = article_texts.profile_segments(
        log_of(*((1 if seq % 5 else 2, 1, -seq) for seq in range(15))), 3
    )
    assert [
        (row[1], len(row[2].split())) for row in collect_sorted_rows(segments_df)
    ] == [(0, 3), (1, 3), (2, 3), (3, 3), (0, 3)]
    assert collect_sorted_rows(article_texts.concat_segments(segments_df)) == [
        (1, "   ".join(f"t{seq}" for seq in range(15) if seq % 5), "   " * 11),
        (2, "t0   t5   t10", "   " * 2),
    ]


def test_segments_are_sized_by_visit_count_regardless_of_seq_gaps(log_of):
    log_df = log_of(*[(1, 1, 0)] * 4, *[(2, 1, 0)] * 3).withColumn(
        "seq", col("seq") * 1_000_003
    )
    segments_df = article_texts.profile_segments(log_df, 3).drop("contents")
    assert collect_sorted_rows(segments_df) == [
        (1, 0, "t0   t1   t2"),
        (1, 1, "t3"),
        (2, 0, "t4   t5   t6"),
    ]


@pytest.fixture(scope="module")
def small_site(tmp_path_factory):
    """Dataset where reader 1 visits article 10 twice and 11 once, reader 2 visits 10 and 12, and reader 3 visits 13 (null content)."""
    contents = {10: "山水山的", 11: "水火", 12: "火火", 13: None}
    visit_pairs = [(1, 10), (1, 10), (1, 11), (2, 10), (2, 12), (3, 13)]
    return write_source(
        tmp_path_factory.mktemp("site"),
        news_visits=[
            (seq, user_id, news_id, 0, None, contents[news_id], None)
            for seq, (user_id, news_id) in enumerate(visit_pairs)
        ],
        lexicon=[
            ("山", "n", False),
            ("山水", "n", False),
            ("水", "n", False),
            ("火", "n", False),
            ("的", "uj", False),
        ],
    )


def test_lookup_visits_filters_by_id_or_defaults_to_top_reader_and_article(
    spark, small_site
):
    default_df = lookup_visits(spark, small_site, columns=("seq",))
    assert collect_sorted_rows(default_df) == [
        *(("article", seq) for seq in (0, 1, 3)),
        *(("reader", seq) for seq in (0, 1, 2)),
    ]
    assert collect_sorted_rows(
        lookup_visits(spark, small_site, reader=2, columns=("news_id",))
    ) == [("reader", 10), ("reader", 12)]


def test_recommends_most_popular_unseen_articles(spark, small_site):
    assert collect_sorted_rows(popular_unseen_articles(spark, small_site, count=1)) == [
        (1, 1, 12, 1),
        (2, 1, 11, 1),
        (3, 1, 10, 2),
    ]


def test_reader_interests_count_repeat_visits_and_use_tf_idf(spark, small_site):
    common_idf = math.log(3 / 2)
    rare_idf = math.log(3)
    expected = [
        (1, "山", 0, 2, common_idf),
        (1, "山水", 1, 2, common_idf),
        (1, "水", 2, 1, rare_idf),
        (1, "火", 3, 1, common_idf),
    ]
    expected += [
        (2, "山", 0, 1, common_idf),
        (2, "山水", 1, 1, common_idf),
        (2, "火", 3, 2, common_idf),
    ]
    actual = collect_sorted_rows(extract_reader_interests(spark, small_site))
    assert actual == [
        ("content", *row[:4], pytest.approx(row[3] * row[4])) for row in expected
    ]

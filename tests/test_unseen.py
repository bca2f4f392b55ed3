import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from clickloom.operators import unseen
from clickloom.plans.news import training_data, training_data_sql
from clickloom.plans.news.site import read_visits
from tests.brute_force import get_unvisited_pairs, count_visits
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    get_sample_data_path,
    session_settings,
    capture_stage_metrics,
    write_source,
)


def test_unseen_pairs_and_lists_match_reference_with_multiple_blocks(spark, awkward):
    visits_df = read_visits(spark, awkward)
    assert collect_sorted_rows(unseen.unseen_pairs(visits_df, block_size=4)) == sorted(
        get_unvisited_pairs(count_visits(awkward))
    )
    assert_matches_sql(
        unseen.unseen_lists(visits_df, block_size=4),
        awkward,
        training_data_sql.UNSEEN_LISTS,
    )


def test_negative_pair_generation_scans_log_three_times(spark, tmp_path):
    visit_rows = [
        (seq, seq % 7, seq % 14, 1_394_000_000 + seq, "title", "content", None)
        for seq in range(1_000)
    ]
    source = write_source(tmp_path, news_visits=visit_rows)
    stages = capture_stage_metrics(
        spark, lambda: training_data.unseen_pairs_with_details(spark, source)
    )
    assert sum(stage.inputRecords() for stage in stages) // len(visit_rows) == 3


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_negative_pairs_retain_article_details_with_nulls_and_duplicates(
    spark, tmp_path, threshold
):
    noon = 1_393_646_400
    # Synthetic visits around noon on 1 March 2014, UTC+8.
    visit_rows = [
        (2, 1, 10, noon + 60, None, None, None),
        (2, 1, 10, noon + 60, None, None, None),
        (3, 1, 10, noon, "later", "later", "unreadable"),
        (4, 1, 10, noon - 60, "later", "later", "2014年03月01日"),
        (5, 2, 11, noon + 60, "first", "abc", "2014年03月01日"),
        (6, 2, 11, noon + 120, "other", "", "2014年03月01日"),
        (7, 2, 11, noon + 180, "first", "abc", "2014年03月09日"),
        (8, None, 11, noon + 240, "first", "abc", "2014年03月01日"),
        (9, 3, None, noon, "nameless", "x", None),
    ]
    imputed_article = (10, datetime(2014, 3, 1, 12), None, None)
    repaired_article = (11, datetime(2014, 3, 1, 12, 1), "first", 3)
    null_article = (None,) * 4
    expected = {
        None: [imputed_article, repaired_article],
        1: [repaired_article],
        2: [imputed_article],
        3: [imputed_article, repaired_article],
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        pairs = collect_sorted_rows(
            training_data.unseen_pairs_with_details(
                spark, write_source(tmp_path, news_visits=visit_rows)
            )
        )
    assert pairs == [
        (user, *article)
        for user, articles in expected.items()
        for article in (null_article, *articles)
    ]


def test_written_candidate_lists_flatten_to_unseen_pairs(spark, tmp_path):
    source = get_sample_data_path("sf0.001")
    training_data.unseen_article_lists(spark, source, str(tmp_path))
    pairs_df = training_data.flatten_candidate_lists(spark, str(tmp_path))
    assert collect_sorted_rows(pairs_df.select("user_id", "news_id")) == sorted(
        get_unvisited_pairs(count_visits(source))
    )


def test_ratings_contain_all_visit_counts_and_sampled_negatives(spark, sample):
    visit_counts = count_visits(sample)
    ratings = collect_sorted_rows(training_data.sample_negative_pairs(spark, sample))
    negatives = [(user, article) for user, article, rating in ratings if rating == 0]
    assert [row for row in ratings if row[2]] == sorted(
        (*pair, count) for pair, count in visit_counts.items()
    )
    assert len(negatives) == len(set(negatives) & get_unvisited_pairs(visit_counts))
    expected_count = 0.0125 * len(get_unvisited_pairs(visit_counts))
    assert abs(len(negatives) - expected_count) <= 5 * math.sqrt(expected_count)


@pytest.mark.parametrize("block_size", [7, 1_000])
def test_sample_counts_per_reader_and_article_match_bernoulli_sampling(
    spark, sample, block_size
):
    fraction = 0.3
    eligible_pairs = get_unvisited_pairs(count_visits(sample))
    sampled_pairs = collect_sorted_rows(
        unseen.sample_unseen_pairs(read_visits(spark, sample), fraction, 1, block_size)
    )
    for key_index in (0, 1):
        eligible_counts, sampled_counts = (
            Counter(pair[key_index] for pair in pairs)
            for pairs in (eligible_pairs, sampled_pairs)
        )
        trials, successes = np.array(
            [(count, sampled_counts[key]) for key, count in eligible_counts.items()]
        ).T
        z_scores = (successes - trials * fraction) / np.sqrt(
            trials * fraction * (1 - fraction)
        )
        assert np.abs(z_scores).max() < 5
        assert abs(z_scores.mean()) < 0.25
        assert 0.8 < z_scores.std() < 1.2


def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward, no_broadcast):
    def collect_sample(visits_df, seed):
        return collect_sorted_rows(unseen.sample_unseen_pairs(visits_df, 0.5, seed))

    visits_df = read_visits(spark, awkward)
    assert (
        collect_sample(visits_df, 1)
        == collect_sample(visits_df.repartition(5), 1)
        != collect_sample(visits_df, 2)
    )

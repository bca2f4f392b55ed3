"""Tests for jobs from every domain on one small dataset with hand-computed expected results."""

from datetime import date, datetime

import pytest

from clickloom.plans.learning.matrices import matrix_row_vectors
from clickloom.plans.movies.reports import split_and_binarize_ratings
from clickloom.plans.news import readership
from clickloom.plans.news.cleaning import click_decay_curve
from clickloom.plans.shop import features, insights, rules
from clickloom.plans.storage.upkeep import profile_tables
from tests.awkward import SECONDS_PER_DAY, MIDNIGHT_EPOCH_SECONDS
from tests.support import collect_sorted_rows, write_source

CLICK, CART, BUY = 1, 3, 4

# User, item, behavior, geohash, category and day of December.
EVENTS = [
    *[(1, 10, BUY, "9q8y", 7, 1)] * 3,
    (1, 11, BUY, "9q8z", 7, 2),
    (1, 11, BUY, "dr5r", 7, 3),
    (2, 11, BUY, "9q8z", 7, 3),
    (2, 10, CLICK, None, 7, 4),
    (3, 10, CART, "", 7, 17),
    (3, 99, BUY, "", 7, 17),
    (4, 99, CART, "", None, 18),
    (5, 10, CART, "", 7, 18),
    (6, 10, 0, "", 7, 5),
]

# Reader, article and seconds since publication.
VISITS = [
    (1, 10, 60),
    (1, 10, 60),
    (1, 11, 60),
    (2, 10, SECONDS_PER_DAY - 1),
    (2, 11, SECONDS_PER_DAY),
    (3, 10, 2 * SECONDS_PER_DAY + 1),
]

EXPECTED = {
    readership.repeat_readers: [(1, 3, 2)],
    readership.duplicate_visit_times: [(1, MIDNIGHT_EPOCH_SECONDS + 60, 3, 2)],
    readership.article_features: [(10, 4, 3, 2), (11, 2, 2, 2)],
    click_decay_curve: [(1, 5), (2, 0), (3, 1), *((age, 0) for age in range(4, 51))],
    split_and_binarize_ratings: [
        (1, 1, -1, "test", 1),
        (1, 1, 15, "train", 0),
        (2, 1, 16, "validation", 1),
    ],
    matrix_row_vectors: [(0, [3.0, 0.0, 0.0]), (5, [0.0, 0.0, -1.0])],
    features.behavior_timelines: [
        (1, 10, BUY, ["2014-12-01 09"]),
        (1, 11, BUY, ["2014-12-02 09", "2014-12-03 09"]),
        (2, 10, CLICK, ["2014-12-04 09"]),
        (2, 11, BUY, ["2014-12-03 09"]),
        (3, 10, CART, ["2014-12-17 09"]),
        (3, 99, BUY, ["2014-12-17 09"]),
        (4, 99, CART, ["2014-12-18 09"]),
        (5, 10, CART, ["2014-12-18 09"]),
    ],
    insights.fill_item_geohash: [
        (10, "9q7a", 7, False),
        (10, "9q8", 7, False),
        (10, "9q8b", 7, False),
    ]
    + [(11, "9q8z", None, True), (12, "", 8, True)],
    insights.build_geo_features: [
        (1, 10, "9q8", "9q8y", "9q8", 3),
        (1, 11, "9q8", "9q8z", "9q8z", 3),
        (2, 10, "9q8z", "9q8y", "9q8", 3),
        (2, 11, "9q8z", "9q8z", "9q8z", 4),
        (6, 10, None, "9q8y", None, None),
    ],
    rules.predict_with_excluded_users: [
        ("all", date(2014, 12, 18), 4, 99),
        ("catalog", date(2014, 12, 17), 3, 10),
    ],
    profile_tables: [
        ("behavior_log", "category_id", 12, 1, 1),
        ("behavior_log", "item_id", 12, 3, 0),
        ("behavior_log", "user_id", 12, 6, 0),
        ("item_catalog", "category_id", 5, 2, 1),
        ("item_catalog", "item_id", 5, 3, 0),
        ("movie_ratings", "movie_id", 4, 2, 0),
        ("movie_ratings", "user_id", 4, 2, 0),
        ("news_visits", "news_id", 6, 2, 0),
        ("news_visits", "user_id", 6, 3, 0),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("small"),
        behavior_log=[(*event, datetime(2014, 12, day, 9)) for *event, day in EVENTS],
        item_catalog=[
            (10, "9q8b", 7),
            (10, "9q8", 7),
            (10, "9q7a", 7),
            (11, "", None),
            (12, None, 8),
        ],
        excluded_users=[(5,), (None,)],
        news_visits=[
            (seq, *pair, MIDNIGHT_EPOCH_SECONDS + age, "", "", "2014年03月09日")
            for seq, (*pair, age) in enumerate(VISITS)
        ],
        movie_ratings=[
            (1, 1, 4.0, -1),
            (1, 1, 3.5, 15),
            (2, 1, 5.0, 16),
            (2, 2, None, 0),
        ],
        matrix_entries=[
            (0, 0, 1.0),
            (0, 0, 2.0),
            (5, 2, -1.0),
            (6, 7, None),
            (7, -1, 1.0),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, source, job):
    assert collect_sorted_rows(job(spark, source)) == EXPECTED[job]

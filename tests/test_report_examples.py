"""Tests for movie reports and cell scans on small tables with hand-computed expected results."""

import pytest

from clickloom.plans.movies.reports import genre_frequency, movie_rating_report
from clickloom.plans.storage.upkeep import scan_cells
from tests.support import collect_sorted_rows, write_source


@pytest.fixture(scope="module")
def cinema(tmp_path_factory):
    ratings_by_movie = {1: [5.0, 2.0, 2.0, None], 2: [4.0, 4.0], 9: [5.0]}
    return write_source(
        tmp_path_factory.mktemp("cinema"),
        movies=[(1, "One", "A|B"), (2, "Two", "B|A"), (3, "Three", "A|B")],
        movie_ratings=[
            (7, movie, rating, 0)
            for movie, ratings in ratings_by_movie.items()
            for rating in ratings
        ],
    )


def test_only_movies_with_enough_ratings_are_ranked_by_mean_rating(spark, cinema):
    report_df = movie_rating_report(spark, cinema, min_ratings=1)
    assert collect_sorted_rows(report_df) == [
        (1, "One", 3, 3.0, 1, 2),
        (2, "Two", 2, 4.0, 2, 1),
        (9, None, 1, 5.0, 3, None),
    ]


def test_genre_frequency_groups_by_raw_genre_string(spark, cinema):
    assert collect_sorted_rows(genre_frequency(spark, cinema)) == [
        ("A|B", 2, 4, 1),
        ("B|A", 1, 2, 2),
    ]


def test_scan_filters_on_latest_unqualified_cell_within_key_range(spark, tmp_path):
    puts = [
        *((key, "state", None, "live") for key in ("3", "4", "5", "c")),
        ("4", "content", "body", "old"),
        ("4", "content", "body", "new"),
        ("5", "state", "", "gone"),
        ("6", "state", "other", "live"),
    ]
    source = write_source(
        tmp_path, cell_puts=[(seq, *put) for seq, put in enumerate(puts)]
    )
    assert collect_sorted_rows(scan_cells(spark, source)) == [
        ("4", "content", "body", "new"),
        ("4", "state", "", "live"),
    ]

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from clickloom.operators import ranking
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows():
    rng = random.Random(3)
    return [
        (name, rng.choice([7, 7, rng.randint(-50, 50)]))
        for name in rng.sample(range(100_000), 12_000)
    ]


@pytest.fixture
def frame(table, rows, many_partitions):
    return table(rows, "name bigint, weight bigint")


def sort_by_weight_desc(rows):
    return [name for name, _ in sorted(rows, key=lambda row: (-row[1], row[0]))]


def test_row_numbers_are_consecutive_across_partitions(frame, rows):
    numbered = ranking.number_rows(frame, [desc("weight"), "name"], "number", start=5)
    assert len(numbered.rows.inputFiles()) > 4
    assert numbered.count == len(rows)
    assert collect_sorted_rows(numbered.rows.select("number", "name")) == list(
        enumerate(sort_by_weight_desc(rows), 5)
    )


def test_running_totals_accumulate_across_partitions(frame, rows):
    totals_df = ranking.running_totals(frame, ["name"], {"so_far": "weight"})
    assert [row[2] for row in collect_sorted_rows(totals_df)] == list(
        accumulate(weight for _, weight in sorted(rows))
    )


@pytest.mark.parametrize("count", [0, 3, ranking.SMALL_TOP_N_THRESHOLD + 1, 50_000])
def test_top_n_matches_full_sort_for_small_and_large_n(frame, rows, count):
    top_df = ranking.top_rows(frame, [-col("weight"), "name"], count)
    assert dict(top_df.dtypes)["place"] == "int"
    assert collect_sorted_rows(top_df.select("place", "name")) == list(
        enumerate(sort_by_weight_desc(rows)[:count], 1)
    )


def test_large_top_n_prunes_rows_before_sorting(spark, monkeypatch):
    scored_df = spark.range(400_000).selectExpr("id", "double(id % 3) AS score")
    sorted_row_counts = []
    original_number_rows = ranking.number_rows

    def number_rows_spy(rows, *args, **kwargs):
        sorted_row_counts.append(rows.count())
        return original_number_rows(rows, *args, **kwargs)

    monkeypatch.setattr(ranking, "number_rows", number_rows_spy)
    top_df = ranking.top_rows(scored_df, [-col("score"), "id"], 50_000)
    assert collect_sorted_rows(top_df.select("place", "id")) == list(
        enumerate(range(2, 150_000, 3), 1)
    )
    assert sorted_row_counts[0] < 75_000


def test_top_per_group_ranks_in_two_stages_when_limit_is_not_pushed_down(frame, rows):
    top_df = ranking.top_per_group(
        frame.withColumn("day", col("name") % 2),
        ["day"],
        [desc("weight"), "name"],
        1_001,
    )
    assert get_physical_plan(top_df).count("Window [") == 2
    expected = sort_by_weight_desc(row for row in rows if row[0] % 2)[:1_001]
    assert collect_sorted_rows(
        top_df.filter("day = 1").select("place", "name")
    ) == list(enumerate(expected, 1))

import math
from collections import Counter

import pytest

from clickloom.operators import sampling
from clickloom.plans.shop import training_data, training_data_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def labeled(spark):
    return spark.range(20_000).selectExpr("id", "int(id % 100 = 0) AS label")


def test_sampling_depends_on_seed_but_not_partitioning(labeled):
    def sample_and_split(df, seed):
        sample_df = sampling.downsample_negatives(df, ["id"], 5, seed)
        return collect_sorted_rows(
            sampling.random_split(sample_df, ["id"], {"left": 1, "right": 1}, seed)
        )

    sampled_rows = sample_and_split(labeled, 1)
    assert (
        sampled_rows
        == sample_and_split(labeled.repartition(3), 1)
        != sample_and_split(labeled, 2)
    )
    assert Counter(name for *_, name in sampled_rows)["left"] == pytest.approx(
        len(sampled_rows) / 2, rel=0.1
    )


@pytest.mark.parametrize(
    "condition, ratio, kept",
    [("label = 0", 5, 0), ("label = 1", 5, 200), ("true", 99, 20_000)],
)
def test_downsampling_handles_extreme_class_imbalance(labeled, condition, ratio, kept):
    assert (
        sampling.downsample_negatives(labeled.filter(condition), ["id"], ratio).count()
        == kept
    )


def test_multi_ratio_downsampling_matches_single_ratio_calls(labeled):
    for ratio, sample_df in sampling.downsample_at_ratios(
        labeled, ["id"], (2, 9), seed=4
    ).items():
        assert collect_sorted_rows(sample_df) == collect_sorted_rows(
            sampling.downsample_negatives(labeled, ["id"], ratio, seed=4)
        )


def test_random_split_rejects_negative_weights(labeled):
    with pytest.raises(ValueError):
        sampling.random_split(labeled, ["id"], {"train": 1.5, "test": -0.5})


def test_downsampling_keeps_all_positives_and_about_fifteen_negatives_per_positive(
    spark, sample
):
    examples_sql = (
        f"SELECT user_id, item_id, label FROM ({training_data_sql.TRAINING_SET})"
    )
    examples = set(run_sql(sample, examples_sql).fetchall())
    positives = {example for example in examples if example[2]}
    sampled_rows = collect_sorted_rows(
        training_data.downsample_negatives(spark, sample)
    )
    assert positives < set(sampled_rows) < examples
    assert len(sampled_rows) == len(set(sampled_rows))
    assert abs(len(sampled_rows) - 16 * len(positives)) <= 5 * math.sqrt(
        15 * len(positives)
    )


def test_random_split_keeps_all_pairs_and_preserves_ratio_within_hot_keys(
    spark, sample, tmp_path
):
    split_rows = collect_sorted_rows(
        training_data.random_split_pairs(spark, sample, str(tmp_path))
    )
    clicked_pairs_sql = f"SELECT user_id, item_id, click_n FROM ({training_data_sql.PROFILE_FEATURE_SET}) ORDER BY ALL"
    assert [row[:3] for row in split_rows] == run_sql(
        sample, clicked_pairs_sql
    ).fetchall()

    hot_user, hot_item = (
        Counter(row[column] for row in split_rows).most_common(1)[0][0]
        for column in (0, 1)
    )
    for group in (
        split_rows,
        [row for row in split_rows if row[0] == hot_user],
        [row for row in split_rows if row[1] == hot_item],
    ):
        assert abs(
            sum(row[3] == "train" for row in group) - 0.7 * len(group)
        ) <= 2.5 * math.sqrt(len(group))
    written_df = spark.read.parquet(str(tmp_path / "pairs" / "split_name=test"))
    assert collect_sorted_rows(written_df) == [
        row[:3] for row in split_rows if row[3] == "test"
    ]

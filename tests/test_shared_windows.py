"""Tests that overlapping windows yield the same features from shared partial aggregates as from separate passes."""

from datetime import date, timedelta

import pytest

from clickloom.concurrency import run_concurrently
from clickloom.functions.dates import DayRange
from clickloom.operators.pair_partials import PairPartials
from clickloom.operators.rules import keep_open_carts
from clickloom.plans.shop import feature_sets
from clickloom.plans.shop.feature_sets import FeatureBuilder, TrainingAndScoringSets
from tests.support import get_physical_plan, collect_sorted_rows

DAY = date(2014, 12, 18)


@pytest.mark.parametrize(
    "tables, name, days",
    [
        ("sample", "activity", 29),
        ("sample", "profile", 3),
        ("awkward", "weekly", 10),
        ("awkward", "profile", 70),
    ],
)
def test_shared_window_features_match_separate_passes(
    spark, request, tmp_path, tables, name, days
):
    source = request.getfixturevalue(tables)
    separate_builder, shared_builder = (
        FeatureBuilder(spark, source, str(tmp_path / subdir), name, days)
        for subdir in ("apart", "together")
    )
    shared_sets, (log_df, filter_to_catalog) = (
        TrainingAndScoringSets(shared_builder, DAY),
        separate_builder.inputs(),
    )

    def build_expected_candidates():
        candidates_df = filter_to_catalog(separate_builder.build(DAY).widen())
        return (
            keep_open_carts(candidates_df, log_df, DAY)
            if name == "weekly"
            else candidates_df
        )

    def make_collect_task(build):
        return lambda: (
            (examples_df := build()).dtypes,
            collect_sorted_rows(examples_df),
        )

    training, expected_training, scoring, expected_scoring = run_concurrently(
        spark,
        make_collect_task(lambda: shared_sets.training_set().widen()),
        make_collect_task(
            lambda: separate_builder.build(DAY - timedelta(1), labeled=True).widen()
        ),
        make_collect_task(
            lambda: shared_sets.candidates(open_carts_only=name == "weekly")
        ),
        make_collect_task(build_expected_candidates),
    )
    assert training == expected_training and scoring == expected_scoring
    assert any(row[-1] for row in training[1]) and scoring[1]


def test_log_is_scanned_and_shuffled_once_for_training_and_scoring(
    spark, sample, tmp_path, monkeypatch
):
    plans = []

    def with_plan_capture(write_fn):
        return lambda df, *args: plans.append(get_physical_plan(df)) or write_fn(
            df, *args
        )

    for name in ("materialize", "write_table"):
        monkeypatch.setattr(
            feature_sets, name, with_plan_capture(getattr(feature_sets, name))
        )
    shared_sets = TrainingAndScoringSets(
        FeatureBuilder(spark, sample, str(tmp_path), "weekly"), DAY
    )
    plans.extend(
        [
            get_physical_plan(shared_sets.training_set().widen()),
            get_physical_plan(shared_sets.candidates(open_carts_only=True)),
        ]
    )
    assert (
        "".join(plans).count("behavior_log.parquet")
        == plans[0].count("Exchange hashpartitioning")
        == 1
    )
    assert not any(
        operator in plans[0]
        for operator in ("Expand", "Generate", "ObjectHashAggregate", "Sort")
    )


def test_count_rejects_range_not_aligned_with_partial_aggregates():
    with pytest.raises(ValueError):
        PairPartials([DayRange.before(DAY, 29)]).count("buy", DayRange.before(DAY, 5))

import pytest

from clickloom.operators import interests
from clickloom.plans.news.texts import extract_reader_interests
from clickloom.plans.news.texts_sql import READER_INTERESTS
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    session_settings,
    capture_stage_metrics,
)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["few texts", "many texts"]
)
def test_aggregation_scales_tasks_with_word_count_and_splits_skewed_readers(
    spark, sample, monkeypatch, settings
):
    monkeypatch.setattr(interests, "MOST_ENTRIES_PER_TASK", 5_000)
    results = []
    with session_settings(spark, settings):
        stages = capture_stage_metrics(
            spark, lambda: results.append(extract_reader_interests(spark, sample))
        )
    row_count = assert_matches_sql(results[0], sample, READER_INTERESTS)
    aggregation_stage = max(
        (stage for stage in stages if stage.shuffleReadRecords()),
        key=lambda stage: stage.numTasks(),
    )
    assert (
        aggregation_stage.outputRecords() == row_count
        and aggregation_stage.numTasks() > row_count / 5_000 > 8
    )

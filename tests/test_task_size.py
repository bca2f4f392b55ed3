"""Tests that jobs return the same rows when the log is treated as large and its scan is split into small tasks."""

import pytest

from clickloom import task_size
from clickloom.cli import find_jobs
from clickloom.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    capture_stage_metrics,
)

NUM_FILES = 24

JOBS = [
    "split-feature-windows",
    "activity-score-auc",
    "pair-activity",
    "build-training-set",
    "top-pairs-by-activity",
    "backtest-purchase-model",
    "user-geohash-prefix",
    "export-labeled-pair-features",
]


@pytest.fixture(scope="module")
def many_files(spark, sample, tmp_path_factory):
    source_dir = str(tmp_path_factory.mktemp("many_files"))
    for table_name, num_files in (("behavior_log", NUM_FILES), ("item_catalog", 1)):
        read_table(spark, sample, table_name).repartition(num_files).write.parquet(
            table_path(source_dir, table_name)
        )
    return source_dir


def run_as_large_input(spark, source, monkeypatch, job):
    """Run the job with a reduced task size and return its rows and the task count of the stage that read the most records."""
    monkeypatch.setattr(task_size, "BYTES_PER_TASK", 200_000)
    rows = []
    stages = capture_stage_metrics(
        spark, lambda: rows.extend(collect_sorted_rows(job(spark, source)))
    )
    return rows, max(stages, key=lambda stage: stage.inputRecords()).numTasks()


def test_job_inherits_caller_config_without_modifying_it(
    spark, many_files, monkeypatch
):
    job_conf = {}

    @task_size.with_small_tasks("behavior_log")
    def job(session, source):
        job_conf.update(session.conf.getAll)
        return session.range(3)

    monkeypatch.setattr(task_size, "BYTES_PER_TASK", 20_000)
    with session_settings(
        spark,
        {"spark.sql.session.timeZone": "Asia/Tokyo", task_size.BYTE_SETTINGS[0]: "1k"},
    ):
        original_conf = spark.conf.getAll
        result_df = job(spark, many_files)
        assert spark.conf.getAll == original_conf
    assert result_df.sparkSession is spark and collect_sorted_rows(result_df) == [
        (0,),
        (1,),
        (2,),
    ]
    assert [job_conf[key] for key in task_size.BYTE_SETTINGS] == ["1024", "20000"]
    assert (
        job_conf["spark.sql.session.timeZone"] == "Asia/Tokyo"
        and int(job_conf["spark.sql.shuffle.partitions"]) > NUM_FILES
    )


@pytest.mark.parametrize("name", JOBS)
def test_large_input_uses_small_tasks_and_returns_same_rows(
    spark, many_files, monkeypatch, name
):
    job = find_jobs()[name]
    expected = collect_sorted_rows(job(spark, many_files))
    rows, num_tasks = run_as_large_input(spark, many_files, monkeypatch, job)
    assert assert_same_rows(rows, expected) and num_tasks >= NUM_FILES


def test_random_forest_builds_features_with_small_tasks(spark, many_files, monkeypatch):
    rows, num_tasks = run_as_large_input(
        spark, many_files, monkeypatch, find_jobs()["predict-purchases-by-forest"]
    )
    assert [row[0] for row in rows] == list(range(1, 462)) and num_tasks >= NUM_FILES

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clickloom.concurrency import map_concurrently
from clickloom.workspace import (
    SHARED_FOLDER_SETTING,
    exists,
    materialize,
    materialize_and_clean_up,
    output_folder,
    shared_folder,
)


def make_stub_session(master, conf):
    """Create a stub SparkSession, since the shared folder cannot be changed in a running session."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_temp_tables_and_default_outputs_use_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlparse(shared_folder(spark)).path in file for file in files)
    assert output_folder(spark, None, "job").startswith(shared_folder(spark))
    assert output_folder(spark, None, "job") != output_folder(spark, None, "job")


def test_cleanup_removes_only_intermediate_tables(spark):
    existing_df = materialize(spark.range(5))
    intermediate_dfs = []

    def build():
        intermediate_dfs.extend(
            map_concurrently(
                spark, materialize, [existing_df.limit(2), existing_df.limit(1)]
            )
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert (materialize_and_clean_up(build).count(), existing_df.count()) == (3, 5)
    assert [exists(spark, df.inputFiles()[0]) for df in intermediate_dfs] == [
        False,
        False,
    ]


def test_configured_shared_folder_is_used_as_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert (
        shared_folder(cluster_session)
        == cluster_session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_local_session_falls_back_to_single_temp_dir():
    local_session = make_stub_session("local[2]", {})
    assert shared_folder(local_session) == shared_folder(local_session)


def test_cluster_session_without_shared_folder_raises():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session("yarn", {}))


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "news")
    assert map_concurrently(
        spark, lambda n: (spark.range(n).count(), sc.getLocalProperty("team")), [3, 1]
    ) == [
        (3, "news"),
        (1, "news"),
    ]

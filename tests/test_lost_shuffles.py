"""Tests that simulate executor loss by unregistering shuffle output while some of it is still needed."""

import pytest
from pyspark.sql.functions import col

from clickloom.operators.joins import join_lookup
from clickloom.operators.unseen import sample_unseen_pairs
from tests.support import sort_rows, collect_sorted_rows


def salted_join(spark):
    facts_df = (
        spark.range(30_000, numPartitions=5)
        .distinct()
        .selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    )
    return join_lookup(
        facts_df, spark.range(500).selectExpr("id AS key", "-id AS value"), ["key"]
    )


def sampled_pairs(spark):
    visits_df = spark.range(2_000).select(
        (col("id") % 199).alias("user_id"), (col("id") % 151).alias("news_id")
    )
    return sample_unseen_pairs(visits_df, 0.2, seed=1)


def remove_all_shuffle_outputs(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("build", [salted_join, sampled_pairs])
def test_shuffle_recomputation_does_not_drop_or_duplicate_rows(
    spark, no_broadcast, many_partitions, build
):
    df = build(spark)
    expected, actual = collect_sorted_rows(df), []
    assert df.rdd.getNumPartitions() > 1
    for partition_id in range(df.rdd.getNumPartitions()):
        remove_all_shuffle_outputs(spark)
        actual += spark.sparkContext.runJob(df.rdd, list, [partition_id])
    assert sort_rows(map(tuple, actual)) == expected != []

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from clickloom import sizing
from clickloom.operators.joins import LOOKUP_JOIN_TYPES, join_lookup, distinct_keys
from clickloom.workspace import materialize
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

NUM_ROWS = 60_000


@pytest.fixture
def facts(spark):
    """Skewed fact table in which a third of the rows are identical and a sixth have a null join key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 6_000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_join_matches_plain_join(facts, lookup, no_broadcast, how):
    def collect_row_counts(joined_df):
        return collect_sorted_rows(joined_df.groupBy(joined_df.columns).count())

    assert collect_row_counts(
        join_lookup(facts, lookup, ["key"], how)
    ) == collect_row_counts(facts.join(lookup, "key", how))


def test_salting_reduces_skew_from_identical_rows_without_aqe(
    spark, facts, lookup, no_broadcast
):
    def get_max_partition_fraction(joined_df):
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("value")
        )
        return (
            max(row_count for _, row_count, _ in partition_stats_df.collect())
            / NUM_ROWS
        )

    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert get_max_partition_fraction(facts.join(lookup, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(join_lookup(facts, lookup, ["key"], "left"))
            < 1 / 8
        )


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    assert "_salt" not in get_physical_plan(join_lookup(facts, lookup, ["key"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert "_salt" in get_physical_plan(join_lookup(facts, lookup, ["key"]))
        assert "_salt" not in get_physical_plan(
            join_lookup(facts, lookup.filter("key < 20"), ["key"])
        )


def test_rejects_join_types_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError):
        join_lookup(facts, lookup, ["key"], "full")


def test_highly_compressible_keys_are_deduplicated_and_respect_broadcast_row_limit(
    spark, monkeypatch
):
    duplicate_keys_df = materialize(
        spark.range(2_000_000).selectExpr("id div 1000 AS key")
    )
    assert distinct_keys(duplicate_keys_df, ["key"]).count() == 2_000
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 3_000)
    assert not sizing.fits_broadcast(duplicate_keys_df) and sizing.fits_broadcast(
        distinct_keys(duplicate_keys_df, ["key"])
    )

import hashlib
from collections import Counter

import pytest

from clickloom.llm import jobs
from clickloom.llm.sharding import assign_shards, build_lookup_table
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (10, 1_009), (64, 65_537)])
def test_shard_slot_counts_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize(
    "shards, size", [([3], 5), ([0, 1, 2], 7), ([2, 5, 11, 40], 101)]
)
def test_lookup_table_matches_naive_maglev_implementation(shards, size):
    preferences, slot_to_shard = {}, [None] * size
    for shard in shards:
        quotient, offset = divmod(
            int(hashlib.sha256(f"0/{shard}".encode()).hexdigest(), 16), size
        )
        preferences[shard] = [
            (offset + step * (quotient % (size - 1) + 1)) % size for step in range(size)
        ]
        assert sorted(preferences[shard]) == list(range(size))
    for i in range(size):
        shard = shards[i % len(shards)]
        slot_to_shard[
            min(
                (slot for slot in range(size) if slot_to_shard[slot] is None),
                key=preferences[shard].index,
            )
        ] = shard
    assert build_lookup_table(shards, size) == slot_to_shard


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(20))
    after = build_lookup_table(reversed([shard for shard in range(20) if shard != 7]))
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("shards, size", [(3, 1), (3, 49), (0, 7), (8, 7)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


def test_distributes_duplicate_texts_evenly_without_shuffle_or_python_udfs(spark):
    sharded_df = assign_shards(
        spark.range(16_000).selectExpr("id AS doc_id", "'same' AS text"),
        range(8),
        1_009,
    )
    slot_to_shard = build_lookup_table(range(8), 1_009)
    rows = sharded_df.collect()
    assert all(row.shard == slot_to_shard[row.slot] for row in rows)
    assert all(
        1_800 < size < 2_200 for size in Counter(row.shard for row in rows).values()
    )
    assert not any(
        operator in get_physical_plan(sharded_df)
        for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_edge_case_rows_are_all_assigned_shards(odd, documents):
    sharded_rows = assign_shards(odd, [10, 20, 30], 101).collect()
    assert len(sharded_rows) == odd.count() and {row.shard for row in sharded_rows} <= {
        10,
        20,
        30,
    }
    assert len({row.slot for row in sharded_rows if row.doc_id == 4}) == 1
    assert {row.score for row in sharded_rows} == {"mine"}
    assert assign_shards(documents([]), [1]).isEmpty()


def test_job_writes_each_document_to_its_shard_partition(spark, sample, tmp_path):
    sharded_df = jobs.shard_documents(spark, sample, str(tmp_path), shards=4)
    input_df = spark.read.parquet(f"{sample}/documents.parquet")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(input_df.columns)
    ) == collect_sorted_rows(input_df)
    last_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=3")).select(
        "doc_id"
    )
    assert (
        collect_sorted_rows(last_shard_df)
        == collect_sorted_rows(sharded_df.filter("shard = 3").select("doc_id"))
        != []
    )

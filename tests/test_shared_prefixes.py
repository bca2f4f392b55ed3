"""Correctness and shuffle volume tests for the longest geohash prefix shared by any two rows with the same key."""

import random
from itertools import combinations
from os.path import commonprefix

from clickloom.operators.geo import shared_prefixes
from tests.support import sort_rows, collect_sorted_rows, capture_stage_metrics

NUM_LOCATIONS = 20_000


def brute_force_longest_shared_prefix(key, geohashes):
    valid_geohashes = list(filter(None, geohashes))
    prefixes = (
        [commonprefix(pair) for pair in combinations(valid_geohashes, 2)]
        or valid_geohashes
        or [""]
    )
    return (
        key,
        len(valid_geohashes),
        min(prefixes, key=lambda prefix: (-len(prefix), prefix)),
    )


def generate_geohashes(spark, key_expr):
    """Generate synthetic seven-character geohashes, nearly all distinct."""
    return spark.range(NUM_LOCATIONS, numPartitions=4).selectExpr(
        f"{key_expr} AS key", "left(md5(string(id)), 7) AS user_geohash"
    )


def test_shared_prefixes_match_brute_force(table):
    rng = random.Random(0)
    geohashes = {
        None: ["abcd", "abce", None],
        -1: [None, ""],
        -2: ["ab", "abcd"],
        -3: ["", "alone", None, ""],
    }
    for key in range(600):
        alphabet = rng.choice(["ab", "aA ", "a\uffff\U0001f600"])
        values = [
            None,
            *("".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(9)),
        ]
        geohashes[key] = rng.choices(values, k=rng.randrange(1, 7))
    log_df = table(
        [(key, value) for key, values in geohashes.items() for value in values],
        "key int, user_geohash string",
    )
    assert collect_sorted_rows(shared_prefixes(log_df, "key")) == sort_rows(
        brute_force_longest_shared_prefix(*entry) for entry in geohashes.items()
    )


def test_shuffles_geohashes_without_exploding_prefixes(spark):
    stages = capture_stage_metrics(
        spark, shared_prefixes(generate_geohashes(spark, "id % 500"), "key").collect
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 3 * NUM_LOCATIONS


def test_hot_key_is_preaggregated_to_one_row_per_region(spark, many_partitions):
    log_df = generate_geohashes(spark, "0").union(
        spark.range(NUM_LOCATIONS, numPartitions=4).selectExpr("0", "'9q8yyk8'")
    )
    stages = sorted(
        capture_stage_metrics(spark, shared_prefixes(log_df, "key").collect),
        key=lambda stage: stage.stageId(),
    )
    assert stages[0].shuffleWriteRecords() <= NUM_LOCATIONS + 4
    assert stages[-1].shuffleReadRecords() <= 16**3 + 1

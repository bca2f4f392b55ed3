import numpy as np
import pytest

from clickloom.models import word_bags
from clickloom.models.content_match import recommend_by_content
from clickloom.models.similar_readers import similar_readers
from clickloom.workspace import materialize
from tests.support import measure_shuffle_bytes, session_settings

WORDS_PER_TEXT = 2_000


def make_weighted_words(spark, key_col, keys):
    entries_df = spark.range(keys * WORDS_PER_TEXT, numPartitions=2)
    words_df = entries_df.selectExpr(
        "id",
        f"id div {WORDS_PER_TEXT} AS {key_col}",
        f"id % {WORDS_PER_TEXT} * 3 AS first",
    )
    words_df = words_df.selectExpr(
        key_col,
        "first + pmod(hash(id), 3) AS word_id",
        "1 + pmod(hash(id, 1), 4) AS occurrences",
    )
    return materialize(
        words_df.selectExpr(
            key_col, "word_id", "occurrences * ln(word_id + 2) AS weight"
        )
    )


@pytest.mark.parametrize("units", [0, 5, 1_000])
def test_pack_unpack_round_trip_is_lossless(spark, table, monkeypatch, units):
    rng = np.random.default_rng(0)
    word_ids = [-(2**63), -1, 0, 1, 255, 256, 511, 767, 2**40, 2**63 - 1]
    rows = [
        (
            user << 33,
            word_id,
            float(rng.choice([1, 2, 3, 255, 256, 1e12, 1 + rng.random()]))
            * (idx + 1)
            / 7,
        )
        for user in range(30)
        for idx, word_id in enumerate(word_ids)
        if rng.random() < 0.7
    ]
    weights_df = table(rows, "user_id long, word_id long, weight double").repartition(3)
    monkeypatch.setattr(word_bags, "MOST_UNITS", units)
    packer = word_bags.BagPacker.suited_to(weights_df)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        packed = packer.pack(weights_df, "user_id").toArrow()
    row_indices, unpacked_ids, unpacked_weights = packer.unpack(packed["bag"])
    assert (
        len(packed) == 30
        and sorted(
            zip(
                packed["user_id"].to_numpy()[row_indices],
                unpacked_ids,
                unpacked_weights,
            )
        )
        == rows
    )


def test_similar_readers_stays_within_shuffle_budget(spark):
    readers_df = make_weighted_words(spark, "user_id", 100)
    assert (
        measure_shuffle_bytes(spark, lambda: similar_readers(readers_df, 3).collect())
        < 25 * readers_df.count()
    )


def test_recommend_by_content_stays_within_shuffle_budget(spark, table):
    readers_df = make_weighted_words(spark, "user_id", 100)
    articles_df = make_weighted_words(spark, "news_id", 40)
    seen_df = table([(0, 0)], "user_id long, news_id long")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: recommend_by_content(readers_df, articles_df, seen_df, 3).collect(),
    )
    assert shuffle_bytes < 8 * (readers_df.count() + articles_df.count())

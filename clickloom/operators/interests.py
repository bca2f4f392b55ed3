"""TF-IDF interest profiles that treat each reader's reading history as one document."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    log,
    sha2,
    size,
    struct,
    unhex,
)

from clickloom.operators.joins import join_lookup
from clickloom.operators.segmentation import Segmenter
from clickloom.operators.vocabulary import index_vocabulary
from clickloom.sizing import fits_broadcast, compute_task_count
from clickloom.workspace import materialize

TEXT_KEY = ["text_kind", "digest"]
WORD_KEY = ["text_kind", "word_id"]

# Bounds on the number of bag-of-words entries aggregated per task.
MIN_ENTRIES_PER_TASK = 50_000
MOST_ENTRIES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Interests:
    """Bags of words per distinct text (``bags``), word counts per reader (``totals``) and IDF per word (``rarities``).

    A word's IDF, stored as ``rarity``, is log(total readers / readers with the word). Its TF-IDF ``weight`` for a
    text or reader is its occurrence count times its IDF.
    """

    bags: DataFrame
    totals: DataFrame
    rarities: DataFrame

    def of_readers(self) -> DataFrame:
        weight = (col("occurrences") * col("rarity")).alias("weight")
        totals_with_idf = join_lookup(self.totals, self.rarities, WORD_KEY)
        return totals_with_idf.select(
            "text_kind", "user_id", "word", "word_id", "occurrences", weight
        )

    def of_texts(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``(key, word_id, weight)`` for ``(key, text_kind, body)`` rows. Each text must be in ``bags``."""
        digests = materialize(texts.select(key, "text_kind", _digest()))
        counts = join_lookup(digests, self.bags, TEXT_KEY).select(
            key, "text_kind", inline("bag")
        )
        return join_lookup(counts, self.rarities, WORD_KEY).selectExpr(
            key, "word_id", "count * rarity AS weight"
        )


def compute_interests(reads: DataFrame, segmenter: Segmenter) -> Interests:
    """Compute TF-IDF statistics from one ``(user_id, text_kind, body)`` row per read.

    Only words the segmenter keeps are counted. Each distinct text is segmented once and joined to readers by digest.
    """
    texts = reads.select("text_kind", "body").distinct().select("*", _digest())
    word_counts = materialize(segmenter.count_words(texts))
    vocabulary = index_vocabulary(word_counts)
    indexed = join_lookup(word_counts, vocabulary, ["text_kind", "word"])
    bags = materialize(
        indexed.groupBy(TEXT_KEY).agg(
            collect_list(struct("word_id", "count")).alias("bag")
        )
    )

    read_counts = materialize(
        reads.groupBy("text_kind", _digest(), "user_id").agg(count("*").alias("times"))
    )
    totals = materialize(_sum_word_counts(read_counts, bags))
    num_readers = reads.select("user_id").distinct().count()
    idf = (
        totals.groupBy(WORD_KEY)
        .agg(log(num_readers / count("*")).alias("rarity"))
        .join(vocabulary, WORD_KEY)
    )
    return Interests(bags, totals, materialize(idf))


def _sum_word_counts(read_counts: DataFrame, bags: DataFrame) -> DataFrame:
    """Sum the ``occurrences`` of each word per reader.

    Rows are repartitioned by reader before the bags are exploded, with the partition count based on total entries.
    This avoids shuffling individual words and keeps each reader's words in one partition. Only readers who exceed
    ``MOST_ENTRIES_PER_TASK`` are split across partitions.
    """
    sizes = join_lookup(
        read_counts, bags.select(*TEXT_KEY, size("bag").alias("entries")), TEXT_KEY
    )
    reader_sizes = sizes.groupBy("user_id").agg(F.sum("entries").alias("entries"))
    total_entries, max_entries = (
        value or 0
        for value in reader_sizes.agg(F.sum("entries"), F.max("entries")).first()
    )
    num_partitions = compute_task_count(
        bags.sparkSession, total_entries, MIN_ENTRIES_PER_TASK, MOST_ENTRIES_PER_TASK
    )

    def sum_occurrences(reads: DataFrame, *keys: str) -> DataFrame:
        if fits_broadcast(bags):
            partitioned = join_lookup(
                reads.repartition(num_partitions, *keys), bags, TEXT_KEY
            )
        else:
            partitioned = join_lookup(
                reads, bags, TEXT_KEY, skew_like=read_counts
            ).repartition(num_partitions, *keys)
        return (
            partitioned.sortWithinPartitions("user_id", "text_kind")
            .select("text_kind", "user_id", "times", inline("bag"))
            .groupBy(*WORD_KEY, "user_id")
            .agg(F.sum(col("times") * col("count")).alias("occurrences"))
        )

    if max_entries <= MOST_ENTRIES_PER_TASK:
        return sum_occurrences(read_counts, "user_id")
    hot_readers = materialize(
        reader_sizes.filter(col("entries") > MOST_ENTRIES_PER_TASK).select("user_id")
    )
    unskewed, skewed = (
        join_lookup(read_counts, hot_readers, ["user_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return sum_occurrences(unskewed, "user_id").unionByName(
        sum_occurrences(skewed, "user_id", "digest")
    )


def _digest() -> Column:
    return unhex(sha2("body", 256)).alias("digest")

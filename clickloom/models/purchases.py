"""Write a scorer's top pairs as a submission, and backtest it on samples with different negative sampling ratios."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from clickloom.concurrency import map_concurrently
from clickloom.functions.behavior import USER_ITEM_KEYS
from clickloom.models.regressors import Scorer
from clickloom.operators.evaluation import mark_hits, with_set_metrics
from clickloom.operators.ranking import top_rows
from clickloom.operators.tables import union_all
from clickloom.sources.tables import literal_table, write_table
from clickloom.sources.text import export_delimited, write_submission
from clickloom.workspace import materialize


def select_top_pairs(
    scored_pairs: DataFrame, count: int, score_col: str = "score"
) -> DataFrame:
    """Return the ``count`` highest-scoring pairs as ``(place, user_id, item_id, score)``."""
    scores = scored_pairs.select(*USER_ITEM_KEYS, col(score_col).alias("score"))
    return top_rows(scores, [-col("score"), *USER_ITEM_KEYS], count).select(
        "place", *USER_ITEM_KEYS, "score"
    )


def write_top_pairs_submission(
    scorer: Scorer, candidates: DataFrame, count: int, output_dir: str
) -> DataFrame:
    """Write the top candidates as a table with scores and as a headerless ``user,item`` file in rank order."""
    top_pairs = write_table(
        select_top_pairs(scorer.score(candidates), count), f"{output_dir}/predictions"
    )
    write_submission(
        top_pairs, f"{output_dir}/submission", USER_ITEM_KEYS, order=["place"]
    )
    return top_pairs


def compare_samples(
    samples: Mapping[int, DataFrame],
    fit: Callable[[DataFrame], Scorer],
    candidates: DataFrame,
    targets: DataFrame,
    output_dir: str,
    count: int | None = None,
) -> DataFrame:
    """Train on each sample, predict the top ``count`` candidates, and flag those that appear in ``targets``.

    ``count`` defaults to the number of targets. All models score the candidates in one pass, so the wide feature
    rows are never materialized. Each ratio's sample and predictions are written under ``output_dir``, along with
    one ``report`` of precision, recall and F1 per ratio.
    """
    spark = targets.sparkSession
    targets = materialize(targets)
    num_targets = targets.count()

    def train(ratio: int) -> Scorer:
        return fit(
            write_table(
                samples[ratio], f"{output_dir}/training_samples/neg_ratio={ratio}"
            )
        )

    for ratio, scorer in zip(samples, map_concurrently(spark, train, samples)):
        candidates = scorer.score(candidates).withColumnRenamed(
            "score", f"score_{ratio}"
        )
    scores = materialize(
        candidates.select(*USER_ITEM_KEYS, *(f"score_{ratio}" for ratio in samples))
    )

    def predict(ratio: int) -> DataFrame:
        top_pairs = select_top_pairs(
            scores, num_targets if count is None else count, f"score_{ratio}"
        )
        return write_table(
            top_pairs, f"{output_dir}/predictions/neg_ratio={ratio}"
        ).withColumn("neg_ratio", lit(ratio))

    predictions = mark_hits(
        union_all(map_concurrently(spark, predict, samples)), targets, USER_ITEM_KEYS
    )
    counts = (
        union_all([predictions, literal_table(spark, zip(samples), "neg_ratio int")])
        .groupBy("neg_ratio")
        .agg(
            F.count("place").alias("predicted"),
            lit(num_targets).cast("long").alias("actual"),
            count_if("is_hit").alias("hits"),
        )
    )
    metrics = with_set_metrics(counts).coalesce(1).sortWithinPartitions("neg_ratio")
    with_metrics = predictions.join(
        broadcast(export_delimited(metrics, f"{output_dir}/report")), "neg_ratio"
    )
    return with_metrics.select(
        "neg_ratio", "place", *USER_ITEM_KEYS, "score", "is_hit", "actual", "f1"
    )

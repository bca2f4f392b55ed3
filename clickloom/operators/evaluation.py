"""Exact evaluation metrics for predicted sets, scores and ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.ranking import running_totals

SET_COUNTS = ["predicted", "actual", "hits"]


def with_set_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from ``predicted``, ``actual`` and ``hits``. All are 0 if there are no hits."""
    predicted, actual, hits = map(col, SET_COUNTS)
    denoms = {
        "precision_rate": predicted,
        "recall_rate": actual,
        "f1": (predicted + actual) / 2,
    }
    return counts.withColumns(
        {
            name: when(hits > 0, hits / denom).otherwise(0.0)
            for name, denom in denoms.items()
        }
    )


def compare_sets(
    predicted: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute precision, recall and F1 of the distinct predicted keys against the distinct actual keys.

    Returns a single row, or one row per row of ``groups`` if given. Both inputs must then include its columns.
    """
    group_cols = [] if groups is None else groups.columns
    pred_keys = predicted.select(
        *group_cols,
        *keys,
        lit(True).alias("is_predicted"),
        lit(False).alias("is_actual"),
    )
    actual_keys = actual.select(
        *group_cols,
        *keys,
        lit(False).alias("is_predicted"),
        lit(True).alias("is_actual"),
    )
    membership = (
        pred_keys.unionByName(actual_keys)
        .groupBy(*group_cols, *keys)
        .agg(
            bool_or("is_predicted").alias("is_predicted"),
            bool_or("is_actual").alias("is_actual"),
        )
    )
    counts = membership.groupBy(*group_cols).agg(
        *_set_counts(col("is_predicted"), col("is_actual"))
    )
    return with_set_metrics(
        counts
        if groups is None
        else groups.join(counts, group_cols, "left").fillna(0, SET_COUNTS)
    )


def compare_conditions(
    df: DataFrame, conditions: Mapping[Any, Column], actual: Column, key_col: str
) -> DataFrame:
    """Evaluate each condition against ``actual`` in a single pass. ``key_col`` holds the condition's key."""
    results = [
        struct(lit(key).alias(key_col), *_set_counts(cond, actual))
        for key, cond in conditions.items()
    ]
    return with_set_metrics(
        df.agg(array(*results).alias("results")).select(inline("results"))
    )


def mark_hits(
    predicted: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``is_hit`` flag to deduplicated predictions, true where the key appears in ``actual``."""
    actual_keys = actual.select(*keys).distinct().withColumn("is_hit", lit(True))
    return join_unskewed(predicted, actual_keys, keys, "left").fillna(False, ["is_hit"])


def areas_under_curves(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Return one row with the class counts and the exact ROC AUC and precision-recall AUC.

    Every distinct score is a threshold. The precision-recall curve starts at recall 0 with the precision of the
    first threshold. Both AUCs are null unless ``label`` contains both classes (0 and 1).
    """
    thresholds = scored.groupBy(score_col).agg(
        count_if(col("label") == 1).alias("new_true"),
        count_if(col("label") == 0).alias("new_false"),
    )
    curve = running_totals(
        thresholds,
        [desc(score_col)],
        {"all_true": "new_true", "all_false": "new_false"},
    )

    delta_tp, delta_fp, cum_tp, cum_fp = map(
        col, ("new_true", "new_false", "all_true", "all_false")
    )
    prev_tp = cum_tp - delta_tp
    prev_fp = cum_fp - delta_fp
    precision = cum_tp / (cum_tp + cum_fp)
    prev_precision = coalesce(try_divide(prev_tp, prev_tp + prev_fp), precision)
    sums = curve.agg(
        coalesce(F.sum(delta_tp), lit(0)).alias("positives"),
        coalesce(F.sum(delta_fp), lit(0)).alias("negatives"),
        F.sum(delta_fp * ((prev_tp + cum_tp) / 2)).alias("roc"),
        F.sum(delta_tp * ((prev_precision + precision) / 2)).alias("pr"),
    )

    positives = col("positives")
    negatives = col("negatives")
    has_both_classes = (positives > 0) & (negatives > 0)
    return sums.select(
        positives,
        negatives,
        when(has_both_classes, col("roc") / positives / negatives).alias("roc_auc"),
        when(has_both_classes, col("pr") / positives).alias("pr_auc"),
    )


def root_mean_squared_error(prediction: Column) -> Column:
    """Build an aggregate for the RMSE against ``rating``, ignoring rows with a null prediction."""
    error = prediction - col("rating")
    return sqrt(avg(error * error))


def improvement_pct(baseline_error: Column, model_error: Column) -> Column:
    """Return the percentage reduction in error relative to the baseline, or null if the baseline error is 0."""
    return try_divide(100 * (baseline_error - model_error), baseline_error)


def rating_errors(
    ratings: DataFrame,
    predictions: DataFrame,
    keys: Sequence[str],
    baseline: float | None,
) -> DataFrame:
    """Return one row comparing the RMSE of ``predictions`` (one per key) with that of a constant ``baseline``."""
    errors = join_lookup(ratings, predictions, keys, "left").agg(
        count("*").alias("test_rows"),
        count("prediction").alias("scored_rows"),
        root_mean_squared_error(col("prediction")).alias("model_rmse"),
        root_mean_squared_error(lit(baseline).cast("double")).alias("baseline_rmse"),
    )
    return errors.withColumn(
        "improvement_pct", improvement_pct(col("baseline_rmse"), col("model_rmse"))
    )


def _set_counts(predicted: Column, actual: Column) -> list[Column]:
    return [
        count_if(cond).alias(name)
        for name, cond in zip(SET_COUNTS, (predicted, actual, predicted & actual))
    ]

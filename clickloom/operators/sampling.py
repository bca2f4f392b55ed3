"""Deterministic splits and class rebalancing. A given seed selects the same rows regardless of partitioning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from clickloom.functions.hashing import uniform
from clickloom.workspace import materialize

DEFAULT_SEED = 11


def downsample_negatives(
    labeled_df: DataFrame, keys: Sequence[str], ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all positives and sample approximately ``ratio`` negatives per positive."""
    return _sample_negatives(
        labeled_df, keys, ratio * _positives_per_negative(labeled_df), seed
    )


def downsample_at_ratios(
    labeled_df: DataFrame,
    keys: Sequence[str],
    ratios: Sequence[float],
    seed: int = DEFAULT_SEED,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[float, DataFrame]:
    """Return the ``downsample_negatives`` result for each ratio, with ``transform`` applied.

    With a fixed seed, smaller samples are subsets of larger ones. Only the largest sample is therefore drawn from
    the full table and transformed (e.g. to add expensive features), and the rest are subsampled from it.
    """
    class_ratio = _positives_per_negative(labeled_df)
    largest_sample = materialize(
        transform(_sample_negatives(labeled_df, keys, max(ratios) * class_ratio, seed))
    )
    return {
        ratio: _sample_negatives(largest_sample, keys, ratio * class_ratio, seed)
        for ratio in ratios
    }


def random_split(
    rows: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign ``split_name`` in proportion to ``weights``. Rows with the same key get the same split."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"split weights must be non-negative and not all zero: {dict(weights)}"
        )
    random_value = uniform(keys, seed, "split") * total_weight
    *other_splits, last_split = weights
    cases = [
        when(random_value < bound, name)
        for name, bound in zip(other_splits, accumulate(weights.values()))
    ]
    return rows.withColumn("split_name", coalesce(*cases, lit(last_split)))


def filter_splits(rows: DataFrame, *split_names: str) -> DataFrame:
    return rows.filter(col("split_name").isin(*split_names))


def _positives_per_negative(labeled_df: DataFrame) -> float:
    num_positives, num_negatives = labeled_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    return num_positives / max(num_negatives, 1)


def _sample_negatives(
    labeled_df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    return labeled_df.filter(
        (col("label") == 1) | (uniform(keys, seed, "downsample") < fraction)
    )

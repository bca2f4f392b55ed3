"""Alternating least squares using joins and aggregations, for skewed ratings where one key is too large for a task.

The optimal factors of a user or item solve normal equations that are a sum over its ratings. Each half-step therefore
joins the ratings to the other side's factors, sums the equations per salt bucket, merges the partial sums, and solves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from clickloom.concurrency import map_concurrently
from clickloom.functions.hashing import uniform
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.operators.joins import join_lookup
from clickloom.operators.matrix import sum_vectors, triangular_factor
from clickloom.sources.tables import write_table
from clickloom.workspace import materialize, scratch_folder

PAIRS_PER_SALT_BUCKET = 1_000_000

OTHER_SIDE = {"user": "item", "item": "user"}


@dataclass(frozen=True)
class SaltedRatings:
    """One materialized row per user-item pair, with the aggregates the loss needs and a salt bucket for each key."""

    item: str
    pairs: DataFrame

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        item_col: str,
        pairs_per_part: int = PAIRS_PER_SALT_BUCKET,
    ) -> SaltedRatings:
        agg_exprs = {
            "ratings": "count(*)",
            "total": "sum(rating)",
            "strength": "sum(abs(rating))",
            "likes": "count_if(rating > 0)",
            "liking": "sum(greatest(rating, 0))",
        }
        grouped = ratings.groupBy(
            col("user_id").alias("user"), col(item_col).alias("item")
        )
        pairs = salted = materialize(
            grouped.agg(
                *(expr(f"double({sql}) AS {name}") for name, sql in agg_exprs.items())
            )
        )
        for side, other_side in OTHER_SIDE.items():
            bucket_counts = (
                pairs.groupBy(side)
                .agg(ceil(count("*") / pairs_per_part).alias("parts"))
                .filter("parts > 1")
            )
            salt = pmod(xxhash64(other_side), coalesce("parts", lit(1)))
            salted = (
                join_lookup(salted, bucket_counts, [side], "left", pairs)
                .withColumn(f"{side}_part", salt)
                .drop("parts")
            )
        return cls(item_col, materialize(salted))

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit a model, initialising the user factors from a hash of the user ids.

        Every half-step is written to storage, so losing an executor only recomputes part of one half-step.
        """
        scratch_dir = scratch_folder(self.pairs.sparkSession)
        initial_factors = array(
            *(
                uniform(["user"], settings.seed, f"factor {i}") - 0.5
                for i in range(settings.factors)
            )
        )
        users = (
            self.pairs.select("user").distinct().withColumn("factors", initial_factors)
        )
        for _ in range(settings.iterations):
            items = write_table(
                self.best_factors("item", users, settings), f"{scratch_dir}/items"
            )
            users = write_table(
                self.best_factors("user", items, settings), f"{scratch_dir}/users"
            )
        factor_tables = users.toDF("user_id", "user_factors"), items.toDF(
            self.item, "item_factors"
        )
        return FactorModel(
            self.item, settings, *factor_tables, users.count(), items.count()
        )

    def fit_each(self, grid: Sequence[AlsSettings]) -> list[FactorModel]:
        return map_concurrently(self.pairs.sparkSession, self.fit, grid)

    def best_factors(
        self, side: str, fixed_factors: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Return the id and optimal factors of every key of ``side``, given the other side's ids and factors."""
        other_side = OTHER_SIDE[side]
        rank = settings.factors
        fixed_factors = fixed_factors.toDF(other_side, "row_values")
        upper = np.triu_indices(rank)
        # With implicit feedback, every user-item pair also counts once as a zero-preference observation.
        r_factor = (
            triangular_factor(fixed_factors, rank)
            if settings.implicit
            else np.zeros((1, rank))
        )

        def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            factors = (
                batch["row_values"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(-1, rank)
            )
            weight, target, support = _loss_terms(batch, settings)
            return np.hstack(
                [
                    weight * factors[:, upper[0]] * factors[:, upper[1]],
                    target * factors,
                    support,
                ]
            )

        def solve(sums: np.ndarray) -> np.ndarray:
            products, targets, supports = np.split(sums, [-rank - 1, -1], axis=1)
            systems = np.zeros((len(sums), rank, rank))
            systems[:, upper[0], upper[1]] = systems[:, upper[1], upper[0]] = products
            systems += r_factor.T @ r_factor + settings.regularisation * np.maximum(
                supports, 1
            )[:, None] * np.eye(rank)
            return np.linalg.solve(systems, targets[:, :, None])[:, :, 0]

        joined = join_lookup(self.pairs, fixed_factors, [other_side]).withColumnRenamed(
            side, "row_id"
        )
        partitioned = joined.repartition("row_id", f"{side}_part").sortWithinPartitions(
            "row_id"
        )
        solved = sum_vectors(
            partitioned, build_normal_equations, len(upper[0]) + rank + 1, solve
        )
        return solved.withColumn("row_values", col("row_values").cast("array<float>"))


def _loss_terms(
    pairs: pa.RecordBatch, settings: AlsSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``(weight, target, support)`` loss coefficients for each pair.

    For a prediction p, a pair adds ``weight * p^2 - 2 * target * p`` to the loss and ``support`` to the
    regularisation weight.
    """

    def get_column(name: str) -> np.ndarray:
        return pairs[name].to_numpy()[:, None]

    if not settings.implicit:
        return get_column("ratings"), get_column("total"), get_column("ratings")
    num_positive = get_column("likes")
    return (
        settings.confidence * get_column("strength"),
        num_positive + settings.confidence * get_column("liking"),
        num_positive,
    )

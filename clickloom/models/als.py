"""Fit factor models with alternating least squares (ALS), supporting arbitrary 64-bit ids.

The ``blocked`` solver maps ids to dense indices and runs Spark ML's ALS. Each iteration shuffles every user's factors
once per item block. The ``broadcast`` solver avoids that shuffle but requires a small number of items. The default,
``auto``, chooses between the two based on input size. Both process all of a user's ratings in a single task, and the
blocked solver does the same for items. If a hot key has too many ratings for one task, use the ``salted`` solver,
which is slower but has no such limit. All solvers minimise the same loss, each with its own random initialization.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
)

from clickloom.concurrency import run_concurrently, map_concurrently
from clickloom.models.broadcast_als import RatingsByUser, can_use_broadcast_solver
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.models.salted_als import SaltedRatings
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.ranking import NumberedTable, index_ids
from clickloom.sizing import compute_task_count
from clickloom.sources.tables import literal_table
from clickloom.workspace import materialize

Solver = Literal["auto", "blocked", "broadcast", "salted"]

# Each iteration shuffles a user's factors to every item block that the user has ratings in, and vice versa.
# Small inputs therefore use few blocks. Users far outnumber items, so item blocks cost more than user blocks.
MIN_RATINGS_PER_USER_BLOCK = 100_000
LEAST_RATINGS_PER_ITEM_BLOCK = 400_000
MAX_RATINGS_PER_BLOCK = 20_000_000


@dataclass(frozen=True)
class IndexedRatings:
    """Materialized ratings with ids mapped to the dense 32-bit indices that Spark ML requires."""

    item: str
    rows: DataFrame
    count: int
    nonzero: int
    users: NumberedTable
    items: NumberedTable

    @classmethod
    def of(cls, ratings: DataFrame, item: str) -> IndexedRatings:
        user_index, item_index, counts = run_concurrently(
            ratings.sparkSession,
            lambda: index_ids(ratings, "user_id", "user"),
            lambda: index_ids(ratings, item, "item"),
            ratings.agg(F.count("*"), count_if(col("rating") != 0)).first,
        )
        joined_df = join_lookup(
            join_lookup(ratings, item_index.rows, [item]),
            user_index.rows,
            ["user_id"],
            skew_like=ratings,
        )
        indexed_df = joined_df.selectExpr(
            "int(user) AS user", "int(item) AS item", "float(rating) AS rating"
        )
        return cls(item, materialize(indexed_df), *counts, user_index, item_index)

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit with Spark ML, which checkpoints to shared storage so that a lost executor costs only a few iterations.

        An implicit rating of 0 is equivalent to a missing one and is dropped. Ids with no others get zero vectors.
        """
        spark = self.rows.sparkSession
        train_df, count = (
            (self.rows.filter("rating != 0"), self.nonzero)
            if settings.implicit
            else (self.rows, self.count)
        )
        if count:
            als_model = ALS(
                rank=settings.factors,
                maxIter=settings.iterations,
                regParam=settings.regularisation,
                implicitPrefs=settings.implicit,
                alpha=settings.confidence,
                seed=settings.seed,
                numUserBlocks=compute_task_count(
                    spark, count, MIN_RATINGS_PER_USER_BLOCK, MAX_RATINGS_PER_BLOCK
                ),
                numItemBlocks=compute_task_count(
                    spark, count, LEAST_RATINGS_PER_ITEM_BLOCK, MAX_RATINGS_PER_BLOCK
                ),
            ).fit(train_df)
            user_factors, item_factors = als_model.userFactors, als_model.itemFactors
        else:
            user_factors = item_factors = literal_table(
                spark, [], "id int, features array<float>"
            )

        def materialize_factors(
            factors: DataFrame, index: NumberedTable, side: str
        ) -> DataFrame:
            joined_df = index.rows.join(
                factors.toDF(side, f"{side}_factors"), side, "left"
            ).drop(side)
            return materialize(
                joined_df.withColumn(
                    f"{side}_factors", _factors_or_zeros(f"{side}_factors", settings)
                )
            )

        users, items = run_concurrently(
            spark,
            lambda: materialize_factors(user_factors, self.users, "user"),
            lambda: materialize_factors(item_factors, self.items, "item"),
        )
        return FactorModel(
            self.item, settings, users, items, self.users.count, self.items.count
        )

    def fit_each(self, grid: Sequence[AlsSettings]) -> list[FactorModel]:
        return map_concurrently(self.rows.sparkSession, self.fit, grid)


@dataclass(frozen=True)
class SizedRatings:
    """Ratings with automatic solver selection: broadcast if they exceed one block and have few items, else blocked."""

    item: str
    rows: DataFrame
    count: int
    item_count: int

    @classmethod
    def of(cls, ratings: DataFrame, item: str) -> SizedRatings:
        return cls(
            item, ratings, *ratings.agg(F.count("*"), count_distinct(item)).first()
        )

    def fit(self, settings: AlsSettings) -> FactorModel:
        return self.fit_each([settings])[0]

    def fit_each(self, grid: Sequence[AlsSettings]) -> list[FactorModel]:
        can_broadcast = (
            self.count > LEAST_RATINGS_PER_ITEM_BLOCK
            and can_use_broadcast_solver(self.item_count, grid)
        )
        return (self._by_user if can_broadcast else self._indexed).fit_each(grid)

    @cached_property
    def _by_user(self) -> RatingsByUser:
        return RatingsByUser.of(self.rows, self.item)

    @cached_property
    def _indexed(self) -> IndexedRatings:
        return IndexedRatings.of(self.rows, self.item)


TrainingRatings = SizedRatings | IndexedRatings | RatingsByUser | SaltedRatings

SOLVERS = {
    "auto": SizedRatings,
    "blocked": IndexedRatings,
    "broadcast": RatingsByUser,
    "salted": SaltedRatings,
}


@dataclass(frozen=True)
class Trial:
    """A fitted model and its validation RMSE, which is None if no validation rating could be predicted."""

    model: FactorModel
    validation_rmse: float | None


def prepare_ratings(
    ratings: DataFrame, item: str, solver: Solver = "auto"
) -> TrainingRatings:
    """Prepare ``(user_id, <item>, rating)`` rows for repeated fitting. The input is scanned several times."""
    if solver not in SOLVERS:
        raise ValueError(f"the solver must be one of {tuple(SOLVERS)}, not {solver!r}")
    return SOLVERS[solver].of(ratings, item)


def fold_in(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return a model whose users are replaced by those in ``ratings``, solved with the item factors held fixed.

    Ratings of unknown items are dropped, as are users who rated only unknown items.
    """
    matched_df = join_lookup(
        ratings, model.items.select(model.item), [model.item], "left_semi"
    )
    user_factors = SaltedRatings.of(matched_df, model.item).best_factors(
        "user", model.items, model.settings
    )
    users = materialize(user_factors.toDF("user_id", "user_factors"))
    return replace(model, users=users, user_count=users.count())


def add_missing_factors(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Add the users and items in ``ratings`` that are missing from the model, leaving existing factors unchanged.

    New users are folded in. New items, and new users who rated only those, get zero vectors and a prediction of 0.
    """

    def fill_with_zeros(factors: DataFrame) -> DataFrame:
        id_col, factors_col = factors.columns
        joined_df = join_unskewed(
            ratings.select(id_col).distinct(), factors, [id_col], "left"
        )
        return materialize(
            joined_df.withColumn(
                factors_col, _factors_or_zeros(factors_col, model.settings)
            )
        )

    new_user_model = fold_in(
        model,
        join_lookup(ratings, model.users.select("user_id"), ["user_id"], "left_anti"),
    )
    users, items = map_concurrently(
        ratings.sparkSession,
        fill_with_zeros,
        [model.users.union(new_user_model.users), model.items],
    )
    return replace(
        model,
        users=users,
        items=items,
        user_count=users.count(),
        item_count=items.count(),
    )


def run_grid_search(
    training: TrainingRatings, validation: DataFrame, grid: Sequence[AlsSettings]
) -> list[Trial]:
    """Fit all settings in the grid concurrently and evaluate each model on the validation ratings."""
    models = training.fit_each(grid)
    return map_concurrently(
        validation.sparkSession,
        lambda model: Trial(model, model.rmse(validation)),
        models,
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest validation RMSE, breaking ties by ascending settings."""
    return min(
        trials,
        key=lambda trial: (
            trial.validation_rmse is None,
            trial.validation_rmse,
            trial.model.settings,
        ),
    )


def _factors_or_zeros(factors: str, settings: AlsSettings) -> Column:
    return coalesce(factors, array_repeat(lit(0).cast("float"), settings.factors))

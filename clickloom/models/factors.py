"""Latent factor model: one vector per user and per item, whose dot product predicts a rating or a preference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clickloom.operators.evaluation import root_mean_squared_error
from clickloom.operators.joins import join_lookup
from clickloom.operators.sampling import DEFAULT_SEED
from clickloom.sources.tables import literal_table, write_table

METADATA_SCHEMA = (
    "item string, user_count bigint, item_count bigint, "
    "factors int, regularisation double, iterations int, implicit boolean, confidence double, seed bigint"
)


@dataclass(frozen=True, order=True)
class AlsSettings:
    """ALS hyperparameters, compared field by field so that a grid search breaks ties in favour of the smaller model."""

    factors: int = 12
    regularisation: float = 0.01
    iterations: int = 30
    implicit: bool = False
    confidence: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("a fit needs at least one iteration")

    def grid(self, **param_grid: Sequence) -> list[AlsSettings]:
        """Return a copy of these settings for every combination of values in ``param_grid``."""
        return [
            replace(self, **dict(zip(param_grid, values)))
            for values in product(*param_grid.values())
        ]


@dataclass(frozen=True)
class FactorModel:
    """Materialized ``(user_id, user_factors)`` and ``(<item>, item_factors)`` tables, keyed by the original ids."""

    item: str
    settings: AlsSettings
    users: DataFrame
    items: DataFrame
    user_count: int
    item_count: int

    def save(self, path: str) -> None:
        """Write the factor tables and metadata. The metadata is written last because it marks the model as complete."""
        write_table(self.users, f"{path}/users")
        write_table(self.items, f"{path}/items")
        metadata = [
            (self.item, self.user_count, self.item_count, *astuple(self.settings))
        ]
        write_table(
            literal_table(self.users.sparkSession, metadata, METADATA_SCHEMA),
            f"{path}/description",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        item_col, user_count, item_count, *settings = spark.read.parquet(
            f"{path}/description"
        ).first()
        users, items = (
            spark.read.parquet(f"{path}/{side}") for side in ("users", "items")
        )
        return cls(
            item_col, AlsSettings(*settings), users, items, user_count, item_count
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping pairs whose user or item was not in the training data."""
        joined = join_lookup(
            join_lookup(pairs, self.users, ["user_id"]),
            self.items,
            [self.item],
            skew_like=pairs,
        )
        terms = (
            f"double(user_factors[{i}]) * item_factors[{i}]"
            for i in range(self.settings.factors)
        )
        return joined.select(
            *pairs.columns, expr(" + ".join(terms)).alias("prediction")
        )

    def rmse(self, ratings: DataFrame) -> float | None:
        """Return the root mean squared error over the ratings that can be predicted, or None if there are none."""
        return (
            self.predict(ratings)
            .agg(root_mean_squared_error(col("prediction")))
            .first()[0]
        )

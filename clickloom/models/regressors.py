"""Regression on binary labels, used to rank user-item pairs by purchase likelihood."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import Literal

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_append, col, lit, xxhash64, zip_with

from clickloom.operators.matrix import triangular_factor
from clickloom.operators.sampling import DEFAULT_SEED
from clickloom.sizing import compute_task_count

ModelName = Literal["forest", "small_forest", "boosted_trees", "linear"]

# Cache each row's node id per tree to avoid traversing deep trees from the root on every pass. This does not change
# the fitted trees. Checkpointing is disabled because the lineage of a dozen passes is too short to benefit.
NODE_CACHE_PARAMS = {"cacheNodeIds": True, "checkpointInterval": -1}

# Random forest scores are averages of labels, so they lie between 0 and 1. The small forest is for quick experiments.
TREE_MODELS = {
    "forest": partial(
        RandomForestRegressor,
        numTrees=100,
        maxDepth=10,
        maxBins=32,
        **NODE_CACHE_PARAMS,
    ),
    "small_forest": partial(RandomForestRegressor, numTrees=3, maxDepth=4, maxBins=32),
    "boosted_trees": partial(GBTRegressor, maxIter=3, maxDepth=5),
}

# Each partition shuffles a histogram per tree node, so require this much work (rows times trees) per partition.
MIN_WORK_PER_TASK = 120_000
MAX_ROWS_PER_TASK = 1_000_000

# Node id caching uses about 2 KB per row. Above this size a single forest saturates all cores, so large forests are
# trained one at a time to avoid evicting each other's cached data.
LARGE_FOREST_ROWS_PER_CORE = 100_000
_large_forest_lock = Lock()

# Feature directions with a singular value below this fraction of the largest are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Least squares regression without an intercept. Add a constant feature to fit one."""

    coefficients: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame) -> LinearModel:
        """Fit in one pass by reducing the features and label to a triangular factor with a row and column for each.

        Returns the minimum-norm solution if features are collinear.
        """
        augmented = vectors.select(
            array_append(vector_to_array("_vector"), col("label")).alias("row_values")
        )
        r_factor = triangular_factor(augmented, len(augmented.first()[0]))
        return cls(
            np.linalg.lstsq(
                r_factor[:, :-1], r_factor[:, -1], rcond=COLLINEARITY_TOLERANCE
            )[0]
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        terms = zip_with(
            vector_to_array("_vector"),
            lit(self.coefficients.tolist()),
            lambda x, weight: x * weight,
        )
        return rows.withColumn(
            "score", aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        )


@dataclass(frozen=True, eq=False)
class Scorer:
    """A fitted model and its feature vector expression. ``model`` is None if the training set was empty."""

    features: Column
    model: Model | LinearModel | None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column, which is 0 for every row if there is no model."""
        if self.model is None:
            return rows.withColumn("score", lit(0.0))
        return self.model.transform(rows.withColumn("_vector", self.features)).drop(
            "_vector"
        )


def fit_scorer(
    model: ModelName,
    stored_training: DataFrame,
    features: Column,
    seed: int = DEFAULT_SEED,
) -> Scorer:
    """Fit the named model to the ``label`` column of the training data."""
    num_rows = stored_training.count()
    if not num_rows:
        return Scorer(features, None)
    vectors = stored_training.select(
        col("label").cast("double"), features.alias("_vector")
    )
    if model == "linear":
        return Scorer(features, LinearModel.fit(vectors))

    # Tree sampling depends on partitioning and row order. Pin both so a lost partition recomputes the same samples.
    estimator = TREE_MODELS[model](
        featuresCol="_vector", predictionCol="score", seed=seed
    )
    num_parallel_trees = (
        estimator.getNumTrees() if estimator.hasParam("numTrees") else 1
    )
    num_partitions = compute_task_count(
        vectors.sparkSession,
        num_rows,
        MIN_WORK_PER_TASK // num_parallel_trees,
        MAX_ROWS_PER_TASK,
    )
    vectors = vectors.repartition(num_partitions).sortWithinPartitions(
        xxhash64("_vector", "label")
    )
    is_large = (
        num_rows
        > LARGE_FOREST_ROWS_PER_CORE
        * vectors.sparkSession.sparkContext.defaultParallelism
    )
    with (
        _large_forest_lock
        if is_large and estimator.getCacheNodeIds()
        else nullcontext()
    ):
        return Scorer(features, estimator.fit(vectors))

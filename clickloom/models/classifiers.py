"""Linear classifiers on sparse examples, without intercept or feature scaling.

Both minimise the mean loss plus ``penalty / 2`` times the squared L2 norm of the weights.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.models.vectors import sparse_width, with_sparse_vectors
from clickloom.sizing import compute_task_count
from clickloom.sources.feature_files import SPARSE_COLUMNS
from clickloom.sources.tables import literal_table

MAX_ITERATIONS = 100

# Each iteration scans all training examples, so use few partitions for small datasets.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000

ANCHOR_VALUE = 1e9
MIN_VARIANCE = 1e-4


def logistic_probabilities(examples: DataFrame, penalty: float) -> DataFrame:
    """Fit logistic regression on materialized examples whose ``split_name`` is train; add ``probability`` to all."""
    scored_df = _fit_transform(
        examples, LogisticRegression(probabilityCol="_probabilities"), penalty
    )
    probability = vector_to_array("_probabilities")[1].alias("probability")
    return scored_df.select(*_passthrough_columns(examples), probability)


def svm_margins(examples: DataFrame, penalty: float) -> DataFrame:
    """Fit a linear SVM on the train split of materialized examples; add ``margin`` and ``predicted`` class to all."""
    scored_df = _fit_transform(
        examples, LinearSVC(rawPredictionCol="_margins"), penalty
    )
    margins_df = scored_df.select(
        *_passthrough_columns(examples), vector_to_array("_margins")[1].alias("margin")
    )
    return margins_df.withColumn("predicted", (col("margin") > 0).cast("int"))


def _fit_transform(
    examples: DataFrame, estimator: Estimator, penalty: float
) -> DataFrame:
    is_train = col("split_name") == "train"
    is_anchor = col("split_name") == "anchor"
    n_rows = examples.filter(is_train).count()
    n_features = sparse_width(examples)
    anchors_df = _variance_anchors(examples.sparkSession, n_rows, n_features, penalty)
    weighted_df = examples.withColumn("weight", lit(1.0)).unionByName(
        anchors_df, allowMissingColumns=True
    )
    vectors_df = with_sparse_vectors(weighted_df, n_features)

    n_tasks = compute_task_count(
        examples.sparkSession, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    estimator.setParams(
        regParam=penalty,
        maxIter=MAX_ITERATIONS,
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
    )
    return estimator.fit(
        vectors_df.filter(is_train | is_anchor).coalesce(n_tasks)
    ).transform(vectors_df.filter(~is_anchor))


def _variance_anchors(
    spark: SparkSession, n_rows: int, n_features: int, penalty: float
) -> DataFrame:
    """Build two synthetic examples with near-zero weight that set a lower bound on every feature's variance.

    Even with standardization disabled, Spark's solvers divide features by their standard deviation. A rare feature
    with small values is then penalized so heavily that the solver stalls far from the minimum, and a constant feature
    is ignored. An example contributes ``weight * value**2`` to the variance but only ``weight * value`` to the loss.
    Large values with tiny weights therefore raise the variances to the scale of the penalty while changing the loss
    by only about 1e-9. There is one example per class, which also allows fitting a single-class training set.
    """
    weight = max(n_rows, 1) * max(2 * penalty, MIN_VARIANCE) / ANCHOR_VALUE**2
    return literal_table(
        spark,
        [
            (
                label,
                "anchor",
                weight,
                list(range(n_features)),
                [ANCHOR_VALUE] * n_features,
            )
            for label in (0, 1)
        ],
        "label int, split_name string, weight double, feature_indices array<int>, feature_values array<double>",
    )


def _passthrough_columns(examples: DataFrame) -> list[str]:
    return examples.drop(*SPARSE_COLUMNS).columns

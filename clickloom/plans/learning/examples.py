"""Jobs that read external feature files and train linear classifiers on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, broadcast, coalesce, lit

from clickloom.models.classifiers import logistic_probabilities, svm_margins
from clickloom.operators.evaluation import areas_under_curves
from clickloom.operators.sampling import DEFAULT_SEED, filter_splits, random_split
from clickloom.operators.tables import union_all
from clickloom.sources import feature_files as files
from clickloom.sources.inputs import load_examples, read_example_lines
from clickloom.sources.text import write_report
from clickloom.workspace import materialize, output_folder

TRAIN_FRACTION = 0.6


def read_sparse_examples(spark: SparkSession, source: str) -> DataFrame:
    """Parse labelled and keyed sparse files into vectors; each layout's ``width`` is its largest 1-based index."""
    layouts = (files.SPARSE_LABELED, files.SPARSE_KEYED)
    examples = materialize(
        union_all(
            files.parse_sparse(read_example_lines(spark, source, layout), layout)
            for layout in layouts
        )
    )
    width = coalesce(F.max(array_max("feature_indices")) + 1, lit(0)).alias("width")
    layout_widths = examples.filter("accepted").groupBy("layout", "accepted").agg(width)
    return examples.join(
        broadcast(layout_widths), ["layout", "accepted"], "left"
    ).select(
        "line_id",
        "layout",
        "accepted",
        *files.HEAD_TYPES,
        "width",
        *files.SPARSE_COLUMNS,
    )


def read_dense_examples(
    spark: SparkSession,
    source: str,
    *,
    width: int = files.DENSE_WIDTH,
    imported_width: int = files.IMPORTED_WIDTH,
) -> DataFrame:
    """Parse native and imported dense files into keys, labels and feature arrays."""
    widths = {
        files.DENSE_LABELED: width,
        files.DENSE_KEYED: width,
        files.IMPORTED_TRAIN: imported_width,
        files.IMPORTED_TEST: imported_width,
    }
    return union_all(
        files.parse_dense(
            read_example_lines(spark, source, layout), layout, num_features
        )
        for layout, num_features in widths.items()
    )


def train_logistic_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train logistic regression on 60% of the sparse examples and evaluate ROC and PR AUC on the other 40%."""
    folder = output_folder(spark, output, "train_logistic_classifier")
    return _train_and_test(
        spark, source, folder, logistic_probabilities, "probability", penalty, seed
    )


def train_svm_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a linear SVM on 60% of the sparse examples and evaluate ROC and PR AUC on the other 40%."""
    folder = output_folder(spark, output, "train_svm_classifier")
    return _train_and_test(spark, source, folder, svm_margins, "margin", penalty, seed)


def _train_and_test(
    spark: SparkSession,
    source: str,
    folder: str,
    classify: Callable[[DataFrame, float], DataFrame],
    score: str,
    penalty: float,
    seed: int,
) -> DataFrame:
    examples = load_examples(spark, source, files.SPARSE_LABELED).select(
        "line_id", "label", *files.SPARSE_COLUMNS
    )
    split = random_split(
        examples,
        ["line_id"],
        {"train": TRAIN_FRACTION, "test": 1 - TRAIN_FRACTION},
        seed,
    )

    scored = classify(split, penalty)
    metrics = areas_under_curves(filter_splits(scored, "test"), score).first()
    test_count = metrics.positives + metrics.negatives
    write_report(
        spark,
        [("train", split.count() - test_count), ("test", test_count)],
        f"{folder}/sizes",
    )
    return scored.withColumns(
        {
            "test_roc_auc": lit(metrics.roc_auc).cast("double"),
            "test_pr_auc": lit(metrics.pr_auc).cast("double"),
        }
    )

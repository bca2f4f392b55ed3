"""Purchase prediction jobs that read externally generated feature files. Malformed lines are skipped."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, min_by

from clickloom.concurrency import run_concurrently, map_concurrently
from clickloom.functions.behavior import USER_ITEM_KEYS
from clickloom.models.purchases import compare_samples, write_top_pairs_submission
from clickloom.models.regressors import ModelName, fit_scorer
from clickloom.models.vectors import with_trained_features
from clickloom.operators.events import restrict_to_catalog
from clickloom.operators.labels import purchase_targets
from clickloom.operators.rules import keep_open_carts
from clickloom.operators.sampling import DEFAULT_SEED, downsample_at_ratios
from clickloom.operators.tables import union_all
from clickloom.plans.shop.season import (
    SUBMISSION_SIZE,
    TEST_DAY,
    read_catalog,
    read_log,
)
from clickloom.sources import feature_files as files
from clickloom.sources.inputs import load_examples
from clickloom.sources.text import write_lines
from clickloom.workspace import materialize, output_folder


def predict_from_sparse_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: ModelName = "boosted_trees",
    count: int = SUBMISSION_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the labelled sparse files, score the keyed files, and write the top catalog pairs as a submission."""
    layouts = (files.SPARSE_LABELED, files.SPARSE_KEYED)
    examples = union_all(
        map_concurrently(spark, partial(load_examples, spark, source), layouts)
    )
    vectors = with_trained_features(examples, col("label").isNotNull())

    scorer = fit_scorer(model, vectors.dropna(subset=["label"]), col("features"), seed)
    candidates = restrict_to_catalog(
        _deduplicate_pairs(vectors.dropna(subset=USER_ITEM_KEYS)),
        read_catalog(spark, source),
    )
    return write_top_pairs_submission(
        scorer,
        candidates,
        count,
        output_folder(spark, output, "predict_from_sparse_files"),
    )


def predict_from_dense_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    width: int = files.DENSE_WIDTH,
    model: ModelName = "linear",
    count: int = SUBMISSION_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the labelled dense files, score the keyed files, and write the top catalog pairs as a submission."""
    layouts = (files.DENSE_LABELED, files.DENSE_KEYED)
    labeled, keyed = map_concurrently(
        spark, partial(load_examples, spark, source, dense_width=width), layouts
    )

    scorer = fit_scorer(model, labeled, array_to_vector("features"), seed)
    candidates = restrict_to_catalog(
        _deduplicate_pairs(keyed), read_catalog(spark, source)
    )
    return write_top_pairs_submission(
        scorer,
        candidates,
        count,
        output_folder(spark, output, "predict_from_dense_files"),
    )


def backtest_imported_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    width: int = files.IMPORTED_WIDTH,
    model: ModelName = "linear",
    open_carts_only: bool = False,
    test_day: date = TEST_DAY,
    ratios: tuple[int, ...] = (5, 10, 15, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest models trained on imported feature files against the purchases in the behaviour log.

    The files are also converted to the project's dense layouts and written to ``dense_labeled`` and ``dense_keyed``.
    """
    output_dir = output_folder(spark, output, "backtest_imported_features")
    log = read_log(spark, source)
    catalog = read_catalog(spark, source)
    values = array_join("features", " ")

    def prepare_training_samples() -> dict[float, DataFrame]:
        examples = load_examples(spark, source, files.IMPORTED_TRAIN, width).select(
            "line_id", "label", "features"
        )
        line = files.dense_line(values, labeled=True, keyed=False)
        write_lines(examples, line, f"{output_dir}/{files.DENSE_LABELED.name}")
        return downsample_at_ratios(examples, ["line_id"], ratios, seed)

    def prepare_candidates() -> DataFrame:
        examples = _deduplicate_pairs(
            load_examples(spark, source, files.IMPORTED_TEST, width)
        )
        line = files.dense_line(values, labeled=False, keyed=True)
        write_lines(examples, line, f"{output_dir}/{files.DENSE_KEYED.name}")
        pairs = restrict_to_catalog(examples, catalog)
        return keep_open_carts(pairs, log, test_day) if open_carts_only else pairs

    samples, candidates = run_concurrently(
        spark, prepare_training_samples, prepare_candidates
    )
    fit = partial(fit_scorer, model, features=array_to_vector("features"), seed=seed)
    return compare_samples(
        samples, fit, candidates, purchase_targets(log, catalog, test_day), output_dir
    )


def _deduplicate_pairs(keyed: DataFrame) -> DataFrame:
    """Deduplicate by user-item pair, keeping the row with the lowest ``line_id``, and materialize the result."""
    return materialize(
        keyed.groupBy(USER_ITEM_KEYS).agg(
            min_by("features", "line_id").alias("features")
        )
    )

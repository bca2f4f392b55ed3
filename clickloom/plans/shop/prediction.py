"""Model-based purchase prediction jobs, and backtests on the last day of the log.

``predict_purchases_by_model`` and ``backtest_purchase_model`` combine any feature set with any model, optionally
filtering candidates with the open-cart rule. The other jobs are presets for commonly used combinations.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.concurrency import run_concurrently
from clickloom.functions.behavior import BEHAVIOR_CODES, USER_ITEM_KEYS
from clickloom.functions.dates import DayRange
from clickloom.models.purchases import compare_samples, write_top_pairs_submission
from clickloom.models.regressors import ModelName, Scorer, fit_scorer
from clickloom.models.vectors import dense_vector
from clickloom.operators.events import filter_events, restrict_to_catalog
from clickloom.operators.feature_blocks import TRAILING_SPANS
from clickloom.operators.labels import label_pairs
from clickloom.operators.pair_features import TRAILING_FEATURES, trailing_counts
from clickloom.operators.sampling import DEFAULT_SEED, downsample_negatives
from clickloom.plans.shop.feature_sets import (
    FeatureBuilder,
    FeatureSetName,
    TrainingAndScoringSets,
)
from clickloom.plans.shop.season import (
    FORECAST_DAY,
    PROMO_DAY,
    SUBMISSION_SIZE,
    TEST_DAY,
    WINDOW_DAYS,
    read_catalog,
    read_log,
)
from clickloom.sources.tables import is_complete, write_table
from clickloom.task_size import with_small_tasks
from clickloom.workspace import materialize, output_folder


@with_small_tasks("behavior_log")
def predict_purchases_by_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feature_set: FeatureSetName = "profile",
    only_features: tuple[str, ...] = (),
    model: ModelName = "small_forest",
    open_carts_only: bool = False,
    target_day: date = FORECAST_DAY,
    window_days: int = WINDOW_DAYS,
    promo_day: date = PROMO_DAY,
    ratio: float = 10,
    count: int = SUBMISSION_SIZE,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
) -> DataFrame:
    """Train the given model on the day before the target day and write the top catalog pairs as a submission.

    Feature computation is the expensive step. With ``resume``, the training sample and scoring set are reused if a
    previous run completed them with the same arguments. Use this to recover an interrupted run or try another model.
    """
    output_dir = output_folder(spark, output, "predict_purchases")
    datasets = TrainingAndScoringSets(
        FeatureBuilder(spark, source, output_dir, feature_set, window_days, promo_day),
        target_day,
    )

    def load_or_build(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output_dir}/{name}_{feature_set}_{window_days}_days_before_{target_day}_promo_{promo_day}"
        return (
            spark.read.parquet(path)
            if resume and is_complete(spark, path)
            else write_table(build(), path)
        )

    def train() -> Scorer:
        name = f"training_sample/ratio_{ratio:g}_seed_{seed}"
        sample = load_or_build(
            name, lambda: datasets.training_samples([ratio], seed)[ratio]
        )
        return fit_scorer(
            model, sample, _assemble_features(sample, only_features), seed
        )

    def get_scoring_set() -> DataFrame:
        name = "scoring_set/open_carts" if open_carts_only else "scoring_set/all_pairs"
        return load_or_build(name, lambda: datasets.candidates(open_carts_only))

    return write_top_pairs_submission(
        *run_concurrently(spark, train, get_scoring_set), count, output_dir
    )


def predict_purchases_by_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = FORECAST_DAY,
    ratio: float = 10,
    count: int = SUBMISSION_SIZE,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
) -> DataFrame:
    """Predict catalog purchases with a 100-tree random forest on the 54 activity features and write the submission.

    With ``resume``, the datasets that a previous run wrote to ``output`` are reused.
    """
    return predict_purchases_by_model(
        spark,
        source,
        output,
        feature_set="activity",
        model="forest",
        target_day=target_day,
        ratio=ratio,
        count=count,
        seed=seed,
        resume=resume,
    )


@with_small_tasks("behavior_log")
def predict_purchases_by_linear_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = FORECAST_DAY,
    window_days: int = WINDOW_DAYS,
    ratio: float = 10,
    count: int = SUBMISSION_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a least-squares model on 20 trailing event counts and write the top catalog pairs as a submission.

    Training uses recently active pairs across all items, labelled on the day before the target day. Every returned
    row includes the fitted coefficients in ``weights``.
    """
    output_dir = output_folder(spark, output, "predict_purchases_by_linear_model")
    log = read_log(spark, source)
    scoring_window = DayRange.before(target_day, window_days)
    training_window = DayRange.before(
        scoring_window.last, min(window_days, max(TRAILING_SPANS))
    )

    active_pairs = trailing_counts(
        filter_events(log, behaviors=list(BEHAVIOR_CODES)), training_window
    )
    labeled = materialize(label_pairs(active_pairs, log, training_window.next_day))
    sample = write_table(
        downsample_negatives(labeled, USER_ITEM_KEYS, ratio, seed),
        f"{output_dir}/training_sample",
    )
    scorer = fit_scorer("linear", sample, dense_vector(TRAILING_FEATURES))
    weights = (
        scorer.model.coefficients.tolist()
        if scorer.model
        else [0.0] * len(TRAILING_FEATURES)
    )

    candidates = restrict_to_catalog(
        log,
        read_catalog(spark, source),
        partial(trailing_counts, window=scoring_window),
    )
    top_pairs = write_top_pairs_submission(scorer, candidates, count, output_dir)
    return top_pairs.withColumn("weights", lit(weights))


@with_small_tasks("behavior_log")
def backtest_purchase_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feature_set: FeatureSetName = "weekly",
    only_features: tuple[str, ...] = (),
    model: ModelName = "linear",
    open_carts_only: bool = True,
    test_day: date = TEST_DAY,
    window_days: int = WINDOW_DAYS,
    promo_day: date = PROMO_DAY,
    ratios: tuple[int, ...] = (5, 10, 15, 20),
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest the given model on the test day for each negative-to-positive sampling ratio.

    ``count``, the number of pairs to predict, defaults to the number of pairs actually purchased.
    """
    output_dir = output_folder(spark, output, "backtest_purchases")
    builder = FeatureBuilder(
        spark, source, output_dir, feature_set, window_days, promo_day
    )
    datasets = TrainingAndScoringSets(builder, test_day)
    samples, candidates = run_concurrently(
        spark,
        lambda: datasets.training_samples(ratios, seed),
        lambda: datasets.candidates(open_carts_only),
    )
    fit = partial(
        fit_scorer,
        model,
        features=_assemble_features(candidates, only_features),
        seed=seed,
    )
    return compare_samples(
        samples, fit, candidates, builder.targets(test_day), output_dir, count
    )


def sweep_sampling_ratio(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_day: date = TEST_DAY,
    ratios: tuple[int, ...] = (5, 10, 15, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest a random forest that ranks open carts using the 54 activity features, for each sampling ratio."""
    return backtest_purchase_model(
        spark,
        source,
        output,
        feature_set="activity",
        model="forest",
        open_carts_only=True,
        test_day=test_day,
        ratios=ratios,
        seed=seed,
    )


def backtest_boosted_trees(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_day: date = TEST_DAY,
    ratios: tuple[int, ...] = (5, 8, 11, 14, 17, 20),
    count: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest boosted trees that rank clicked pairs using the 35 profile features, for each sampling ratio."""
    return backtest_purchase_model(
        spark,
        source,
        output,
        feature_set="profile",
        model="boosted_trees",
        open_carts_only=False,
        test_day=test_day,
        ratios=ratios,
        count=count,
        seed=seed,
    )


def _assemble_features(examples: DataFrame, only_features: tuple[str, ...]) -> Column:
    return dense_vector(
        only_features or examples.drop(*USER_ITEM_KEYS, "label").columns
    )

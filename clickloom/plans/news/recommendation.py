"""Article recommendation, hyperparameter tuning and model evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickloom.concurrency import map_concurrently
from clickloom.models.als import (
    Solver,
    Trial,
    select_best_trial,
    add_missing_factors,
    prepare_ratings,
    run_grid_search,
)
from clickloom.models.content_match import recommend_by_content
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.models.recommendation import rank_targets, recommend
from clickloom.models.spectrum import leading_singular_values
from clickloom.operators.article_texts import get_visit_texts
from clickloom.operators.feedback import ZERO_SHARE, explicit_ratings, implicit_ratings
from clickloom.operators.holdouts import last_visits, remove_holdouts
from clickloom.operators.interests import compute_interests
from clickloom.operators.readership import reader_totals, visit_counts
from clickloom.operators.sampling import DEFAULT_SEED, filter_splits, random_split
from clickloom.operators.segmentation import Segmenter, Tokenizer
from clickloom.operators.unseen import most_popular_unseen, sample_unseen_pairs
from clickloom.operators.visits import first_versions
from clickloom.plans.news.site import read_visits
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import literal_table, write_table
from clickloom.sources.text import write_submission
from clickloom.workspace import materialize, output_folder

READER_ARTICLE_KEYS = ["user_id", "news_id"]
SUBMISSION_HEADER = ("userid", "newsid")
RATING_BUILDERS_BY_FEEDBACK = {
    "explicit": explicit_ratings,
    "implicit": implicit_ratings,
}
VALIDATION_FRACTION = 0.2


def popular_unseen_articles(
    spark: SparkSession, source: str, *, count: int = 3
) -> DataFrame:
    """Recommend the most popular unread articles to each reader, as a baseline for the models."""
    return most_popular_unseen(read_visits(spark, source), count)


def recommend_news_explicit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = 3,
    factors: int = AlsSettings.factors,
    iterations: int = AlsSettings.iterations,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Recommend unread articles to each reader using ALS on visit counts, and write the submission."""
    folder = output_folder(spark, output, "recommend_news_explicit")
    visit_log = read_visits(spark, source)
    ratings = explicit_ratings(
        visit_log, sample_unseen_pairs(visit_log, ZERO_SHARE, seed)
    )
    return _train_and_submit(
        ratings,
        AlsSettings(factors, iterations=iterations, seed=seed),
        solver,
        count,
        folder,
    )


def recommend_news_implicit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = 1,
    factors: int = AlsSettings.factors,
    iterations: int = AlsSettings.iterations,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Recommend unread articles to each reader using implicit-feedback ALS, and write the submission."""
    folder = output_folder(spark, output, "recommend_news_implicit")
    visit_log = read_visits(spark, source)
    ratings = implicit_ratings(
        visit_log, sample_unseen_pairs(visit_log, ZERO_SHARE, seed)
    )
    settings = AlsSettings(factors, iterations=iterations, implicit=True, seed=seed)
    return _train_and_submit(ratings, settings, solver, count, folder).drop("place")


def recommend_news_by_content(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = 3,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Recommend the unread articles whose words best match each reader's interests, and write the submission.

    Uses the first logged version of each article's content. Matching does not need visits from other readers, so it
    also works for newly published articles.
    """
    folder = output_folder(spark, output, "recommend_news_by_content")
    visit_log = read_visits(spark, source)
    segmenter = Segmenter(read_input(spark, source, "lexicon"), tokenizer)
    interests = compute_interests(
        get_visit_texts(visit_log).filter(col("text_kind") == "content"), segmenter
    )
    texts = first_versions(visit_log, ["news_content"]).selectExpr(
        "news_id", "'content' text_kind", "news_content body"
    )
    top_articles = recommend_by_content(
        interests.of_readers(), interests.of_texts(texts, "news_id"), visit_log, count
    )
    return _write_recommendations(top_articles, folder)


def tune_news_recommenders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    factors: tuple[int, ...] = (8, 12),
    iterations: tuple[int, ...] = (10, 20),
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Tune the explicit and implicit recommenders by RMSE on a 20% validation split of reader-article pairs.

    The best model of each type also recommends one unread article per reader. Readers whose pairs were all held out
    are folded in for this step, which does not affect the reported RMSE.
    """
    folder = output_folder(spark, output, "tune_news_recommenders")
    visit_log = read_visits(spark, source)
    negatives = materialize(sample_unseen_pairs(visit_log, ZERO_SHARE, seed))
    fractions = {"train": 1 - VALIDATION_FRACTION, "validation": VALIDATION_FRACTION}

    def tune(feedback: str) -> list[tuple]:
        ratings = materialize(
            random_split(
                RATING_BUILDERS_BY_FEEDBACK[feedback](visit_log, negatives),
                READER_ARTICLE_KEYS,
                fractions,
                seed,
            )
        )
        train = filter_splits(ratings, "train")
        grid = AlsSettings(implicit=feedback == "implicit", seed=seed).grid(
            factors=factors, iterations=iterations
        )
        trials = run_grid_search(
            prepare_ratings(train, "news_id", solver),
            filter_splits(ratings, "validation"),
            grid,
        )
        best_trial = select_best_trial(trials)
        _submit(
            add_missing_factors(best_trial.model, ratings),
            visit_log,
            1,
            f"{folder}/{feedback}",
        )

        def build_report_row(trial: Trial) -> tuple:
            settings = trial.model.settings
            train_rmse = trial.model.rmse(train)
            return (
                feedback,
                settings.factors,
                settings.iterations,
                train_rmse,
                trial.validation_rmse,
                trial is best_trial,
            )

        return map_concurrently(spark, build_report_row, trials)

    return literal_table(
        spark,
        (
            row
            for rows in map_concurrently(spark, tune, RATING_BUILDERS_BY_FEEDBACK)
            for row in rows
        ),
        "feedback string, factors int, iterations int, train_rmse double, validation_rmse double, is_best boolean",
    )


def evaluate_news_holdout(
    spark: SparkSession,
    source: str,
    *,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Train the implicit recommender with each reader's last two visits held out, and rank the last article visited.

    ``candidates`` is the number of articles the model could have recommended to the reader. ``place`` is the last
    article's rank among them, or null if it is not a candidate.
    """
    visit_log = read_visits(spark, source)
    held_out = materialize(last_visits(visit_log, 2))
    train = materialize(implicit_ratings(remove_holdouts(visit_log, held_out)))
    model = prepare_ratings(train, "news_id", solver).fit(
        AlsSettings(implicit=True, seed=seed)
    )

    targets = held_out.filter(col("nth_last") == 1).select(READER_ARTICLE_KEYS)
    candidate_count = model.item_count - coalesce("articles", lit(0))
    return (
        targets.join(reader_totals(train), "user_id", "left")
        .join(rank_targets(model, train, targets), "user_id", "left")
        .select(*READER_ARTICLE_KEYS, candidate_count.alias("candidates"), "place")
    )


def visit_matrix_singular_values(
    spark: SparkSession, source: str, *, count: int = 12
) -> DataFrame:
    """Compute the top singular values of the reader-article visit matrix, to help choose the number of factors."""
    counts = visit_counts(read_visits(spark, source))
    entries = materialize(
        counts.selectExpr(
            "user_id AS row_id", "news_id AS col_id", "double(visits) AS entry_value"
        )
    )
    (total_energy,) = entries.agg(F.sum(col("entry_value") ** 2)).first()
    components = enumerate(leading_singular_values(entries, count), 1)
    rows = [
        (component, sigma, sigma**2 / total_energy) for component, sigma in components
    ]
    return literal_table(
        spark, rows, "component int, sigma double, energy_share double"
    )


def _train_and_submit(
    ratings: DataFrame, settings: AlsSettings, solver: Solver, count: int, folder: str
) -> DataFrame:
    train = materialize(ratings)
    model = prepare_ratings(train, "news_id", solver).fit(settings)
    return _submit(model, train.filter(col("rating") > 0), count, folder)


def _submit(
    model: FactorModel, visited: DataFrame, count: int, folder: str
) -> DataFrame:
    return _write_recommendations(recommend(model, visited, count), folder)


def _write_recommendations(top_articles: DataFrame, folder: str) -> DataFrame:
    recommendations = write_table(top_articles, f"{folder}/recommendations")
    sort_cols = ["user_id", "place"]
    write_submission(
        recommendations,
        f"{folder}/submission",
        READER_ARTICLE_KEYS,
        sort_cols,
        SUBMISSION_HEADER,
    )
    return recommendations

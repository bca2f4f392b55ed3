"""Jobs that build positive examples, negative examples and candidates for the news recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from clickloom.concurrency import map_concurrently
from clickloom.operators import unseen
from clickloom.operators.feedback import ZERO_SHARE, explicit_ratings
from clickloom.operators.holdouts import VISIT_KEY, last_visits, remove_holdouts
from clickloom.operators.joins import join_lookup
from clickloom.operators.sampling import DEFAULT_SEED
from clickloom.operators.tables import require_unique, union_all
from clickloom.operators.visits import (
    SITE_ZONE,
    article_versions,
    clean_visits,
    first_versions,
)
from clickloom.plans.news.site import read_visits
from clickloom.sources.inputs import read_feed_lines
from clickloom.sources.tables import write_table
from clickloom.sources.text import export_delimited, write_delimited
from clickloom.workspace import LINE_COMPRESSION, materialize, output_folder

# Holdout name by visit recency rank (1 = a reader's last visit).
HOLDOUTS = {1: "validation", 2: "train_positive"}


def visit_holdouts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each reader's last visit as the validation label and second-last visit as the training positive."""
    output_dir = output_folder(spark, output, "visit_holdouts")
    holdouts_df = materialize(last_visits(read_visits(spark, source), len(HOLDOUTS)))

    def export_holdout(nth_last: int) -> DataFrame:
        name = HOLDOUTS[nth_last]
        exported_df = export_delimited(
            holdouts_df.filter(col("nth_last") == nth_last).drop("nth_last"),
            f"{output_dir}/{name}",
        )
        require_unique(exported_df, ["user_id"], f"a reader's {name} visit")
        return exported_df.select(
            "user_id",
            lit(name).alias("holdout"),
            "seq",
            "news_id",
            "visit_epoch",
            "tied_rows",
        )

    return union_all(map_concurrently(spark, export_holdout, HOLDOUTS))


def implicit_positives(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export visits as implicit-feedback positives, excluding each reader's two holdout visits."""
    visits_df = read_visits(spark, source).select("seq", *VISIT_KEY)
    positives_df = materialize(
        remove_holdouts(visits_df, last_visits(visits_df, len(HOLDOUTS)))
    )
    write_delimited(
        positives_df.select(VISIT_KEY),
        f"{output_folder(spark, output, 'implicit_positives')}/positives",
    )
    return positives_df


def unseen_article_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each reader's recommendation candidates as a delimited list of all unvisited article IDs."""
    candidates_df = materialize(
        unseen.unseen_lists(read_visits(spark, source)), compression=LINE_COMPRESSION
    )
    output_dir = output_folder(spark, output, "unseen_article_lists")
    write_delimited(
        candidates_df.select("user_id", "news_ids"), f"{output_dir}/candidates"
    )
    return candidates_df


def flatten_candidate_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode the candidate lists from all input files into a single export of reader-article pairs."""
    pairs_df = materialize(
        unseen.explode_id_lists(read_feed_lines(spark, source, "candidates"))
    )
    output_dir = output_folder(spark, output, "flatten_candidate_lists")
    write_delimited(
        pairs_df.select("user_id", "news_id"), f"{output_dir}/candidate_pairs"
    )
    return pairs_df


def unseen_pairs_with_details(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Write every unvisited reader-article pair as a negative example, enriched with article metadata.

    Returns the ``pairs`` table, which includes the publish time, title and content length. Full content is stored
    once in ``articles`` to avoid duplicating it per reader; ``read_negatives`` joins the two tables.
    """
    output_dir = output_folder(spark, output, "unseen_pairs_with_details")
    visits_df = read_visits(spark, source)
    text_columns = ["news_title", "news_content"]
    versions_df = materialize(article_versions(visits_df, text_columns))
    first_versions_df = first_versions(
        clean_visits(versions_df, zone), ["post_ts", *text_columns]
    )
    articles_df = write_table(first_versions_df, f"{output_dir}/articles")
    details_df = articles_df.withColumn(
        "content_chars", length("news_content").cast("long")
    ).drop("news_content")
    return write_table(
        unseen.unseen_pairs(visits_df, details=details_df, article_ids=articles_df),
        f"{output_dir}/pairs",
    )


def read_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``unseen_pairs_with_details`` with each article's full content in place of its length."""
    pairs_df = spark.read.parquet(f"{folder}/pairs").drop("content_chars")
    contents_df = spark.read.parquet(f"{folder}/articles").select(
        "news_id", "news_content"
    )
    return join_lookup(pairs_df, contents_df, ["news_id"]).select(
        *pairs_df.columns, "news_content"
    )


def sample_negative_pairs(
    spark: SparkSession,
    source: str,
    *,
    share: float = ZERO_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build training ratings: visit counts for visited pairs and zeros for a random sample of unvisited pairs."""
    visits_df = read_visits(spark, source)
    return explicit_ratings(
        visits_df, unseen.sample_unseen_pairs(visits_df, share, seed)
    )

"""Convert raw documents to training tokens: quality filtering, deduplication, pseudonymization, mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns, regardless of their names, and empty input
yields empty output. Results are materialized between stages, so executor loss only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from clickloom.llm import jaccard, pii, recipe
from clickloom.llm.workers import frugal_driver, shrink_heaps
from clickloom.sizing import spread
from clickloom.workspace import materialize_and_clean_up


@frugal_driver
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality score of their full text, so duplicate rows are kept or dropped together.

    Null and empty texts receive the score of the average labelled document.
    """
    scored = recipe.with_quality_score(_pack_row_struct(docs, "doc_id", "text"), sf_dir)
    return scored.filter(col("score") >= recipe.QUALITY_THRESHOLD).select("row.*")


@frugal_driver
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null IDs sort last.

    Exact duplicates are reduced to one row, except for texts with no words, which are all kept.
    """
    return jaccard.drop_near_duplicates(docs)


@frugal_driver
def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. All rows and text lengths are preserved, so ``n_chars`` remains valid.

    Null and empty texts are returned unchanged, and duplicate rows get the same pseudonyms.
    """
    pseudonymized = pii.pseudonymize(
        _pack_row_struct(spread(docs, "doc_id"), "text"), recipe.get_pii_secret(spark)
    )
    return pseudonymized.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


@frugal_driver
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, without replacement, at the target mixture proportions.

    Topics are learned unless a topic column exists. A null source, language or topic is its own category. Null and
    empty texts have zero weight and are sampled at their stratum's rate. Duplicate rows are kept or dropped together.
    """
    return recipe.sample_target_mixture(docs, with_rows=True).select("row.*")


@frugal_driver
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and the SHA-256 digest of the decoded text. Null and empty texts have no tokens.

    Texts are never truncated, and duplicate rows are all encoded.
    """
    shrink_heaps(spark)
    tokenized = recipe.with_tokens(
        spread(docs.select("doc_id", "lang", "source", "text"), "doc_id")
    )
    return tokenized.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the source directory.

    Each stage's output is deleted once the next is materialized, so at most two copies of the corpus are on disk.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return recipe.read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _pack_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``required_cols``, so columns an operator adds can't collide."""
    return docs.select(struct("*").alias("row"), *required_cols)

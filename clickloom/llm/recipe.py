"""Production settings shared by the corpus jobs and pipeline: labels, data mixture, PII secret and vocabulary."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    struct,
    xxhash64,
)

from clickloom.llm import bpe, mixing
from clickloom.llm.columns import text_or_empty, extract_words
from clickloom.llm.quality_classifier import (
    MAX_EXAMPLES,
    fit_neighbour_model,
    score_documents,
)
from clickloom.llm.topics import fit_topics, word_profile
from clickloom.sizing import spread
from clickloom.sources.tables import table_path
from clickloom.workspace import materialize

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5

# Downweight large sources and languages in favour of small ones; keep topics close to their natural distribution.
TARGET_MIX = (
    mixing.Marginal("source", smoothing=0.5),
    mixing.Marginal("lang", smoothing=0.7),
    mixing.Marginal("topic", smoothing=0.9),
)

SECRET_CONF_KEY = "spark.clickloom.pii.secret"
DEMO_SECRET = "a public secret, for trial runs only"

VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"

# Hard negatives are mined for the embeddings whose id is divisible by this.
ANCHOR_INTERVAL = 50


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(source, name))


def is_held_out() -> Column:
    """Return whether a document's label is excluded from training. A null id has no label and is not held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def with_quality_score(
    docs: DataFrame, source: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Add ``score`` from a model trained on the documents and labels in ``source``, excluding held-out labels."""
    examples, labels = (
        read_corpus_table(docs.sparkSession, source, name)
        for name in ("documents", "labels")
    )
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_neighbour_model(examples, train_labels, max_examples)
    return score_documents(spread(docs, "doc_id"), model)


def sample_target_mixture(
    docs: DataFrame,
    budget: float = 0.5,
    max_epochs: float = 1.0,
    with_rows: bool = False,
) -> DataFrame:
    """Sample documents to match ``TARGET_MIX``.

    The result has ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``rate``, ``epoch`` and ``fit``, the
    raking outcome. An existing ``topic`` column is used if present; otherwise a topic model is fitted on the documents.
    Texts are read once, or twice if ``with_rows`` is set, which adds the full input record as ``row``.
    """
    has_topics = "topic" in docs.columns
    words = extract_words(text_or_empty()).alias("words")
    metadata_cols = [
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "source",
        "lang",
        *(["topic"] if has_topics else []),
    ]
    docs_with_words = spread(docs, "doc_id").select(
        struct("*").alias("row"), *metadata_cols, words
    )
    docs_with_counts = docs_with_words.withColumn(
        "n_tokens", size("words").cast("long")
    )
    full_docs = (
        docs_with_counts
        if has_topics
        else docs_with_counts.withColumn("profile", word_profile(col("words")))
    ).drop("words")
    metadata = materialize(full_docs.drop("row"))
    if not has_topics:
        model = fit_topics(metadata)
        metadata = materialize(model.assign(metadata))
        full_docs = model.assign(full_docs)
    mixture = mixing.fit_mixture(
        metadata, TARGET_MIX, budget, max_epochs, tokens=col("n_tokens")
    )
    sampled_docs = mixing.sample_mixture(
        full_docs if with_rows else metadata, mixture, identity=["doc_id", "text_hash"]
    )
    return sampled_docs.drop("text_hash").withColumn("fit", lit(mixture.outcome))


def get_pii_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return secret or DEMO_SECRET


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def with_tokens(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``. The default vocabulary is in ``$TOKENIZER_DIR``."""
    vocabulary = bpe.load_vocabulary(
        vocabulary_file or get_vocabulary_path(VOCABULARY_FILE)
    )
    decoded = bpe.decode(col("token_ids"), vocabulary)
    derived_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2(decoded, 256),
    }
    return bpe.encode_documents(docs, vocabulary).withColumns(derived_cols)

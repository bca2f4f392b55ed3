"""Corpus jobs. Each applies one operator, with production parameters, to a full table in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from clickloom.llm import (
    hard_negatives,
    jaccard,
    lexical_index,
    lexical_search,
    licenses,
    line_dedup,
    neighbours,
    pii,
    quality_rules,
    sharding,
    token_files,
)
from clickloom.llm.pigeonhole import Similarity
from clickloom.llm.quality_classifier import MAX_EXAMPLES
from clickloom.llm.recipe import (
    ANCHOR_INTERVAL,
    BYTE_VOCABULARY_FILE,
    QUALITY_THRESHOLD,
    sample_target_mixture,
    is_held_out,
    read_corpus_table,
    get_pii_secret,
    get_vocabulary_path,
    with_quality_score,
    with_tokens,
)
from clickloom.sizing import spread
from clickloom.workspace import output_folder


def shard_documents(
    spark: SparkSession, source: str, output: str | None = None, *, shards: int = 64
) -> DataFrame:
    """Write the documents to balanced shards and return their shard assignments."""
    assigned = sharding.assign_shards(
        read_corpus_table(spark, source, "documents"), range(shards)
    )
    written = sharding.write_shards(
        assigned, f"{output_folder(spark, output, 'shard_documents')}/shards"
    )
    return written.select("doc_id", "slot", "shard")


def classify_quality(
    spark: SparkSession, source: str, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document by a vote of its nearest labelled neighbours, holding out 20% of ids from training."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    scored = with_quality_score(docs, source, max_examples)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def search_embeddings(
    spark: SparkSession,
    source: str,
    *,
    query_every: int = 100,
    k: int = 10,
    recall: float = 0.95,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k, recall
    )


def remove_repeated_text(
    spark: SparkSession,
    source: str,
    *,
    min_words: int = 1,
    passage_words: int = 40,
    cut_marks: bool = False,
    spare_under_words: int = line_dedup.DedupExemptions.under_words,
    spare_under_occurrences: int = line_dedup.DedupExemptions.under_occurrences,
) -> DataFrame:
    """Remove duplicate lines and passages from the documents, keeping the first occurrence of each.

    Lines without a letter or digit, such as closing braces, are exempt unless ``cut_marks`` is set. Lines below both
    ``spare_under_words`` and ``spare_under_occurrences`` are also exempt; by default no lines qualify.
    """
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    exemptions = line_dedup.DedupExemptions(
        not cut_marks, spare_under_words, spare_under_occurrences
    )
    return line_dedup.remove_duplicate_spans(
        docs,
        line_dedup.DedupUnits("line", min_words, passage_words),
        sparing=exemptions,
    )


def mix_sources(
    spark: SparkSession, source: str, *, budget: float = 0.5, max_epochs: float = 1.0
) -> DataFrame:
    """Sample ``budget`` times the corpus word count, using the target mixture of sources, languages and topics."""
    sampled = sample_target_mixture(
        read_corpus_table(spark, source, "documents"), budget, max_epochs
    )
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", "epoch", "fit"
    )


def link_near_duplicates(
    spark: SparkSession, source: str, *, percent: int = 75, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their word shingles."""
    return jaccard.cluster_documents(
        read_corpus_table(spark, source, "documents"), Similarity(percent, width)
    )


def pseudonymize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms, keyed by ``spark.clickloom.pii.secret``."""
    return pii.pseudonymize(_read_texts(spark, source), get_pii_secret(spark))


def tokenize_documents(
    spark: SparkSession, source: str, *, vocabulary_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenized = with_tokens(_read_texts(spark, source), vocabulary_file)
    ids_digest = sha2(array_join(col("token_ids").cast("array<string>"), " "), 256)
    return tokenized.select(
        "doc_id", "n_tokens", ids_digest.alias("ids_sha256"), "decoded_sha256"
    )


def scan_document_licenses(
    spark: SparkSession, source: str, *, min_coverage: float = 0.8
) -> DataFrame:
    """Find the licence texts and notices in every document."""
    scanned = licenses.scan_licenses(
        _read_texts(spark, source), min_coverage=min_coverage
    )
    return scanned.select(
        "doc_id", "license", "category", "coverage", "license_matches"
    )


def apply_quality_rules(
    spark: SparkSession, source: str, *, confidence: float = 0.999
) -> DataFrame:
    """Reject short and repetitive documents, and those that are outliers for their language and source."""
    return quality_rules.evaluate_quality(
        read_corpus_table(spark, source, "documents"), confidence=confidence
    )


def mine_hard_negatives(
    spark: SparkSession,
    source: str,
    *,
    anchor_every: int = ANCHOR_INTERVAL,
    positives: int = 5,
    negatives: int = 3,
) -> DataFrame:
    """Pair each embedding whose id is divisible by ``anchor_every`` with its positives and their hard negatives."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    rule = hard_negatives.MiningRule(positives, negatives)
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % anchor_every == 0, rule
    )


def export_token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    vocabulary_file: str | None = None,
    sequence_length: int = token_files.SequenceLayout.length,
    end_id: int = token_files.SequenceLayout.end_id,
) -> DataFrame:
    """Write the corpus as fixed-length token sequences, then read back each document's offset and checksum."""
    folder = f"{output_folder(spark, output, 'export_token_files')}/tokens"
    docs = read_corpus_table(spark, source, "documents")
    layout = token_files.SequenceLayout(sequence_length, end_id)
    token_files.write_token_files(
        docs,
        folder,
        vocabulary_file or get_vocabulary_path(BYTE_VOCABULARY_FILE),
        layout,
    )
    stored = token_files.read_documents(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def search_benchmark_items(
    spark: SparkSession, source: str, *, count: int = 20
) -> DataFrame:
    """Rank all documents by BM25 for each benchmark item to detect possible benchmark contamination."""
    index = lexical_index.build_index(read_corpus_table(spark, source, "documents"))
    return lexical_search.search(
        index, read_corpus_table(spark, source, "benchmark"), count
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, source, "documents").select("doc_id", "text"), "doc_id"
    )

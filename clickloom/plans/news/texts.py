"""Article text processing jobs: region tagging, vocabularies and reader profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from clickloom.concurrency import map_concurrently
from clickloom.functions.formatting import to_delimited_line, sanitize_field
from clickloom.models.similar_readers import NUM_ORDERINGS, similar_readers
from clickloom.operators import article_texts
from clickloom.operators.interests import compute_interests
from clickloom.operators.segmentation import (
    STOP_TAGS,
    ACCENTED_VOWELS,
    Segmenter,
    Tokenizer,
)
from clickloom.operators.vocabulary import index_vocabulary
from clickloom.plans.news.site import read_visits
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import write_table
from clickloom.sources.text import TAB, write_lines, write_long_lines
from clickloom.task_size import with_small_tasks
from clickloom.workspace import materialize, output_folder


def tag_article_regions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the codes, such as ``2-11``, of the regions mentioned in each article's content."""
    regions = article_texts.article_regions(
        read_visits(spark, source), read_input(spark, source, "region_terms")
    )
    return write_table(
        regions,
        f"{output_folder(spark, output, 'tag_article_regions')}/article_regions",
    )


def distinct_article_texts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the distinct titles and contents, one per line, partitioned by ``text_kind``."""
    texts = materialize(article_texts.distinct_texts(read_visits(spark, source)))
    folder = output_folder(spark, output, "distinct_article_texts")
    write_lines(
        texts, sanitize_field(col("body")), f"{folder}/texts", split_by=["text_kind"]
    )
    return texts


def build_vocabulary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tokenizer: Tokenizer | None = None,
    stop_words: tuple[str, ...] = (),
    stop_tags: tuple[str, ...] = STOP_TAGS,
) -> DataFrame:
    """Tokenize titles and contents, remove stop words, and write an indexed vocabulary for each ``text_kind``.

    Tokenization uses the lexicon unless a custom ``tokenizer`` is given. ``stop_words`` are removed in addition to
    the lexicon's own stop words. The log repeats an article on every visit, so texts are deduplicated first.
    """
    segmenter = Segmenter(
        read_input(spark, source, "lexicon"), tokenizer, stop_words, stop_tags
    )
    words = segmenter.kept_words(
        article_texts.distinct_texts(read_visits(spark, source))
    )
    return _write_vocabulary(words, output_folder(spark, output, "build_vocabulary"))


def segment_and_tag_texts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tokenizer: Tokenizer | None = None,
    stop_words: tuple[str, ...] = ACCENTED_VOWELS,
    stop_tags: tuple[str, ...] = STOP_TAGS,
) -> DataFrame:
    """Write each token of the distinct titles and contents with its position and tags, plus a filtered vocabulary.

    Out-of-vocabulary letter sequences, such as new names, also count as tokens. Each text is identified by the
    ``seq`` of its first visit.
    """
    folder = output_folder(spark, output, "segment_and_tag_texts")
    segmenter = Segmenter(
        read_input(spark, source, "lexicon"), tokenizer, stop_words, stop_tags
    )
    texts = article_texts.distinct_texts_with_first_seq(read_visits(spark, source))
    words = write_table(segmenter.tag_words(texts), f"{folder}/words")
    _write_vocabulary(words.filter("kept"), folder)
    return words


def reader_text_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    visits_per_segment: int = article_texts.VISITS_PER_SEGMENT,
) -> DataFrame:
    """Write all titles and contents that each reader read, split into segments to bound the row size."""
    segments = article_texts.profile_segments(
        read_visits(spark, source), visits_per_segment
    )
    return write_table(
        segments,
        f"{output_folder(spark, output, 'reader_text_segments')}/profile_segments",
    )


def reader_text_profiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    visits_per_segment: int = article_texts.VISITS_PER_SEGMENT,
) -> DataFrame:
    """Export one line of concatenated titles and one of concatenated contents per reader, for interest extraction.

    Exported lines can be any length, but a returned row must stay under 2 GB. If a reader such as a crawler exceeds
    that limit, query ``profile_segments`` instead.
    """
    folder = output_folder(spark, output, "reader_text_profiles")
    stored = reader_text_segments(
        spark, source, folder, visits_per_segment=visits_per_segment
    )
    segments = article_texts.with_last_segment(stored)
    line_prefix = when(col("segment") == 0, col("user_id"))

    def export_column(column: str) -> None:
        chunks = segments.withColumn(
            "piece", concat_ws(TAB, line_prefix, sanitize_field(col(column), TAB))
        )
        write_long_lines(
            chunks, "user_id", article_texts.PROFILE_SEPARATOR, f"{folder}/{column}"
        )

    map_concurrently(spark, export_column, article_texts.PROFILE_COLUMNS)
    return article_texts.concat_segments(stored)


@with_small_tasks("news_visits")
def extract_reader_interests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tokenizer: Tokenizer | None = None,
    stop_words: tuple[str, ...] = (),
    stop_tags: tuple[str, ...] = STOP_TAGS,
) -> DataFrame:
    """Write each reader's interests as word weights from the titles and contents read, partitioned by ``text_kind``."""
    segmenter = Segmenter(
        read_input(spark, source, "lexicon"), tokenizer, stop_words, stop_tags
    )
    interests = compute_interests(
        article_texts.get_visit_texts(read_visits(spark, source)), segmenter
    )
    folder = output_folder(spark, output, "extract_reader_interests")
    return write_table(interests.of_readers(), f"{folder}/interests", ["text_kind"])


def find_similar_readers(
    spark: SparkSession, source: str, *, count: int = 10, orders: int = NUM_ORDERINGS
) -> DataFrame:
    """Find each reader's approximate nearest neighbours by content interests. Increasing ``orders`` improves recall."""
    contents = article_texts.get_visit_texts(read_visits(spark, source)).filter(
        col("text_kind") == "content"
    )
    interests = compute_interests(
        contents, Segmenter(read_input(spark, source, "lexicon"))
    )
    return similar_readers(interests.of_readers(), count, orders)


def _write_vocabulary(words: DataFrame, folder: str) -> DataFrame:
    vocabulary = index_vocabulary(words)
    line = to_delimited_line(vocabulary.select("word_id", "word").schema, TAB)
    write_lines(vocabulary, line, f"{folder}/vocabulary", split_by=["text_kind"])
    return vocabulary

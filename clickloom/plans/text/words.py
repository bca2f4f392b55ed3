"""Word and character count jobs. The source is a directory containing text files or a ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators.vocabulary import (
    SPACES_AND_LINE_BREAKS,
    count_characters,
    count_words,
)
from clickloom.sources.inputs import read_texts
from clickloom.sources.text import write_delimited
from clickloom.workspace import materialize, output_folder


def word_count(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the occurrences of each word and write the counts as tab-separated text."""
    counts_df = materialize(count_words(read_texts(spark, source)))
    write_delimited(
        counts_df, f"{output_folder(spark, output, 'word_count')}/word_counts"
    )
    return counts_df


def frequent_words(
    spark: SparkSession, source: str, *, threshold: int = 2
) -> DataFrame:
    """Count the words that occur at least ``threshold`` times, tokenizing on spaces and line breaks only."""
    return count_words(read_texts(spark, source), SPACES_AND_LINE_BREAKS).filter(
        col("occurrences") >= threshold
    )


def frequent_word_chars(
    spark: SparkSession, source: str, *, threshold: int = 2
) -> DataFrame:
    """Count characters across the distinct words that occur at least ``threshold`` times."""
    return count_characters(frequent_words(spark, source, threshold=threshold))

"""Word counts for whitespace-delimited text and vocabulary indexing for tokenized corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, split

from clickloom.operators.ranking import number_rows
from clickloom.sizing import spread

# Character classes that separate words.
WHITESPACE = r"[ \t\n\r\f]"
SPACES_AND_LINE_BREAKS = r"[ \n\r]"


def count_words(texts: DataFrame, separator_pattern: str = WHITESPACE) -> DataFrame:
    """Count occurrences of each word in the ``text`` column. Case and attached punctuation are preserved."""
    words = spread(texts, "text").select(
        explode(split("text", separator_pattern)).alias("word")
    )
    return (
        words.filter(col("word") != "")
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def count_characters(words: DataFrame) -> DataFrame:
    """Count occurrences of each code point in the ``word`` column, giving every row a weight of one."""
    characters = words.select(explode(split("word", "")).alias("letter"))
    return characters.groupBy("letter").agg(count("*").alias("occurrences"))


def index_vocabulary(words: DataFrame) -> DataFrame:
    """Assign a 0-based ``word_id`` to the distinct words of each ``text_kind``, in code point order."""
    numbered = number_rows(
        words.select("text_kind", "word").distinct(), ["text_kind", "word"], "number"
    )
    kind_offsets = numbered.rows.groupBy("text_kind").agg(
        F.min("number").alias("start")
    )
    word_id = (col("number") - col("start")).alias("word_id")
    return numbered.rows.join(broadcast(kind_offsets), "text_kind").select(
        "text_kind", "word", word_id
    )

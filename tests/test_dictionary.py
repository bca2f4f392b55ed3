import random

import pytest

from clickloom.operators import dictionary
from clickloom.operators.article_texts import distinct_texts
from clickloom.sources.tables import read_table
from tests.brute_force import tokenize_by_longest_match
from tests.support import collect_sorted_rows, get_sample_data_path

parametrize_lexicon_limit = pytest.mark.parametrize(
    "limit", [1_000, 0], ids=["in the plan", "joined"]
)


def extract_distinct_words(texts_df, key_col, lexicon_df, limit):
    return dictionary.with_words(texts_df, lexicon_df, limit).selectExpr(
        key_col, "explode(array_distinct(words))"
    )


@parametrize_lexicon_limit
def test_longest_match_excludes_overlapping_words(table, limit):
    words = [
        "北京",
        "北京大学",
        "大学生",
        "生",
        "𠀀𠀁",
        "ab",
        "abcd",
        "\n生",
        "北京",
        "",
    ]
    texts = [
        (1, "北京大学生"),
        (2, "x大学生𠀀𠀁𠀀"),
        (3, "abcAB\n生abc"),
        (4, None),
        (5, ""),
        (6, "。"),
    ]
    result_df = extract_distinct_words(
        table(texts, "id int, body string"),
        "id",
        table(zip(words), "word string"),
        limit,
    )
    assert collect_sorted_rows(result_df) == [
        (1, "北京大学"),
        (1, "生"),
        (2, "大学生"),
        (2, "𠀀𠀁"),
        (3, "\n生"),
        (3, "ab"),
    ]


@parametrize_lexicon_limit
def test_mentions_include_nested_and_overlapping_terms(table, limit):
    terms_df = table(
        [("山西", 30), ("西安", 4), ("山西省", 4), ("", 1), (".", 2)],
        "term string, code int",
    )
    texts_df = table(
        [(1, "山西安山西省"), (2, "山 西"), (3, None), (4, "a.")], "id int, body string"
    )
    assert collect_sorted_rows(
        dictionary.find_mentioned_codes(texts_df, "id", terms_df, limit)
    ) == [(1, [4, 30]), (2, []), (3, []), (4, [2])]


def test_inlined_and_joined_lexicons_segment_articles_identically(spark):
    visits_df, lexicon_df = (
        read_table(spark, get_sample_data_path("sf0.001"), name)
        for name in ("news_visits", "lexicon")
    )
    inlined_df, joined_df = (
        extract_distinct_words(
            distinct_texts(visits_df), "text_kind", lexicon_df, limit
        )
        for limit in (10**6, 0)
    )
    assert collect_sorted_rows(inlined_df) == collect_sorted_rows(joined_df) != []


@parametrize_lexicon_limit
def test_matches_long_and_deeply_nested_words(table, limit):
    long_word = "".join(map(chr, range(0x4E00, 0x4E00 + 800)))
    lexicon_df = table(
        zip(
            [long_word, long_word[:400], *("a" * length for length in range(1, 600, 2))]
        ),
        "word string",
    )
    texts_df = table(
        [(1, f"{long_word}{long_word[:-1]}"), (2, "a" * 640)], "id int, body string"
    )
    result_df = dictionary.with_words(texts_df, lexicon_df, limit).select("id", "words")
    assert collect_sorted_rows(result_df) == [
        (1, [long_word, long_word[:400]]),
        (2, ["a" * 599, "a" * 41]),
    ]


@parametrize_lexicon_limit
@pytest.mark.parametrize(
    "words",
    [[], ["ab", "abc", "b", "c1", "1 ", "文𠀀", "\n"]],
    ids=["no words", "overlapping"],
)
def test_slots_match_reference_tokenizer(table, limit, words):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abc1 文𠀀é\u0301\n", k=length)) for length in range(60)
    ] + ["é" * 50_000]
    tokenized_df = dictionary.with_slots(
        table(enumerate(texts), "id int, body string"),
        table(zip(words), "word string"),
        limit,
    )
    actual = [
        [(position, token) for position, token in enumerate(slots, 1) if token]
        for *_, slots in collect_sorted_rows(tokenized_df)
    ]
    assert actual == [tokenize_by_longest_match(text, set(words)) for text in texts]

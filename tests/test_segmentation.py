"""Tagged words and vocabularies, by the lexicon and by segmenters that a caller brings."""

import re

import pytest
from pyspark.sql.functions import col

from clickloom import cli
from clickloom.operators.segmentation import (
    Segmenter,
    pattern_tokenizer,
    python_tokenizer,
)
from clickloom.plans.news import texts
from tests.support import (
    read_data_lines,
    get_physical_plan,
    collect_sorted_rows,
    write_source,
)

LEXICON = [
    ("北京", "ns", False),
    ("北京", "n", False),
    ("的", "uj", False),
    ("很", None, True),
    ("Spark", "en", False),
]
CONTENT = "北京的Spark很𠀀快, é 2014年 Flink"

BY_SCRIPT = pattern_tokenizer({"m": r"\d*", "en": "[A-Za-z]+", "n": r"\p{IsHan}{1,2}"})


def load_tagger():
    """Stands in for a trained model: a capitalised word is a name unless it opens the text."""

    def tag(text):
        return [
            (word, "nr" if at and word.istitle() else None)
            for at, word in enumerate(re.findall(r"\w+", text))
        ]

    return lambda batch: map(tag, batch)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    visits = [
        (seq, 1, 1, 0, title, CONTENT, None)
        for seq, title in ((7, None), (5, ""), (9, "北京"))
    ]
    return write_source(
        tmp_path_factory.mktemp("site"), news_visits=visits, lexicon=LEXICON
    )


def collect_content_words(vocabulary):
    return [
        word for kind, word, _ in collect_sorted_rows(vocabulary) if kind == "content"
    ]


def test_unlisted_runs_of_letters_are_words_with_positions(spark, site, tmp_path):
    assert collect_sorted_rows(
        texts.segment_and_tag_texts(spark, site, str(tmp_path))
    ) == [
        ("content", 5, 1, "北京", True, ["n", "ns"], True),
        ("content", 5, 3, "的", True, ["uj"], False),
        ("content", 5, 4, "Spark", True, ["en"], False),
        ("content", 5, 9, "很", True, [], False),
        ("content", 5, 10, "𠀀快", False, [], True),
        ("content", 5, 14, "é", False, [], False),
        ("content", 5, 20, "年", False, [], True),
        ("content", 5, 22, "Flink", False, [], True),
        ("title", 9, 1, "北京", True, ["n", "ns"], True),
    ]
    numbered = sorted(read_data_lines(tmp_path / "vocabulary" / "text_kind=content"))
    assert numbered == ["0\tFlink", "1\t北京", "2\t年", "3\t𠀀快"]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["北京"]),
        ({"stop_tags": ()}, ["Spark", "北京", "的"]),
        ({"stop_tags": ("ns",), "stop_words": ("的", "absent")}, ["Spark"]),
        ({"tokenizer": BY_SCRIPT}, ["2014", "北京", "年", "很𠀀", "快", "的"]),
        (
            {"tokenizer": BY_SCRIPT, "stop_tags": ("n",), "stop_words": ("2014",)},
            ["Flink", "Spark"],
        ),
    ],
    ids=["default", "no stop tags", "own stop lists", "own tokenizer", "all three"],
)
def test_a_callers_choices_change_the_vocabulary(spark, site, options, expected):
    assert (
        collect_content_words(texts.build_vocabulary(spark, site, **options))
        == expected
    )


def test_a_tokenizer_can_be_named_on_the_command_line(spark, site, tmp_path):
    cli.main(
        [
            "build-vocabulary",
            site,
            str(tmp_path),
            "--tokenizer",
            f"{__name__}:BY_SCRIPT",
            "--stop-tags",
            "n",
            "m",
        ]
    )
    assert sorted(read_data_lines(tmp_path / "vocabulary")) == ["0\tFlink", "1\tSpark"]


def test_patterns_give_positions_without_leaving_the_jvm(table):
    rows = table([(1, "𠀀 ab12\nc"), (2, None)], "id int, body string")
    words = (
        Segmenter(table([], "lexicon"), BY_SCRIPT)
        .tag_words(rows)
        .select("start_at", "word", "tags")
    )
    assert collect_sorted_rows(words) == [
        (1, "𠀀", ["n"]),
        (3, "ab", ["en"]),
        (5, "12", ["m"]),
        (8, "c", ["en"]),
    ]
    assert "Python" not in get_physical_plan(words)


def test_a_python_taggers_word_is_judged_in_its_context(table, no_broadcast):
    rows = table(
        [(1, "Spark 𠀀 Spark, Spark 很"), (2, None), (3, "")] * 100,
        "id int, body string",
    ).coalesce(1)
    segmenter = Segmenter(table(LEXICON, "lexicon"), python_tokenizer(load_tagger))
    assert collect_sorted_rows(segmenter.tag_words(rows).distinct()) == [
        (1, 1, "Spark", True, ["en"], False),
        (1, 7, "𠀀", False, [], True),
        (1, 9, "Spark", True, ["nr"], True),
        (1, 16, "Spark", True, ["nr"], True),
        (1, 22, "很", True, [], False),
    ]
    assert collect_sorted_rows(segmenter.count_words(rows)) == [
        (1, "Spark", 200),
        (1, "𠀀", 100),
    ]


def test_a_word_that_the_segmenter_respelt_has_no_position(table):
    lower_case = python_tokenizer(
        lambda: lambda batch: [zip(text.lower().split(), "nv") for text in batch]
    )
    words = Segmenter(table([], "lexicon"), lower_case).tag_words(
        table([("Data flows",)], "body string")
    )
    assert collect_sorted_rows(words.select("start_at", "word", "tags")) == [
        (None, "data", ["n"]),
        (6, "flows", ["v"]),
    ]


def test_interests_follow_the_callers_tokenizer(spark, site):
    interests = texts.extract_reader_interests(
        spark, site, tokenizer=BY_SCRIPT, stop_tags=("n", "m")
    )
    found = interests.filter(col("text_kind") == "content").select(
        "word", "word_id", "occurrences"
    )
    assert collect_sorted_rows(found) == [("Flink", 0, 3), ("Spark", 1, 3)]

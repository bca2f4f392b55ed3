import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from clickloom.llm import jobs
from clickloom.llm.line_dedup import DedupExemptions, DedupUnits, remove_duplicate_spans
from tests.llm.corpus import make_edge_case_rows, generate_prose, words_of
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

ALL_LINE_UNITS = DedupUnits(min_words=1, passage_words=None)


def collect_texts(df):
    return [text for _, text in collect_sorted_rows(df.select("doc_id", "text"))]


def remove_spans(text, spans):
    for start, end, *_ in reversed(spans):
        text = text[:start] + text[end:]
    return text


def remove_duplicate_lines(texts, min_words=1):
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            expected[-1] += line * (
                line.strip() not in seen or len(line.split()) < min_words
            )
            seen.add(line.strip())
    return expected


@pytest.mark.parametrize(
    "units, min_words",
    [(DedupUnits(), 1), (DedupUnits(min_words=3, passage_words=None), 3)],
)
def test_line_dedup_matches_sequential_scan_without_broadcast(
    documents, no_broadcast, units, min_words
):
    rng = random.Random(0)
    line_pool = [generate_prose(seed, 1 + seed % 9) for seed in range(150)]
    texts = [
        "".join(
            line + "\n" for line in [*rng.choices(line_pool, k=4), "a footer of all"]
        )
        for _ in range(90)
    ]
    assert collect_texts(
        remove_duplicate_spans(documents(texts), units)
    ) == remove_duplicate_lines(texts, min_words)


def test_job_removes_short_boilerplate_and_duplicate_short_line_documents(
    spark, documents, tmp_path
):
    texts = [
        "Home\nfirst story\nShare this page",
        "Home\nsecond story\nShare this page",
    ]
    documents([*texts, texts[0]]).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_texts(jobs.remove_repeated_text(spark, str(tmp_path))) == [
        texts[0],
        "second story\n",
        "",
    ]


def test_units_are_normalized_and_offsets_refer_to_original_text(documents):
    result_df = remove_duplicate_spans(
        documents(["Café ﬁne\nkeep", "😀 x\r\n  CAFÉ\tfine\r\nlast"]), ALL_LINE_UNITS
    )
    actual = collect_sorted_rows(
        result_df.select("doc_id", "text", "removed_spans", "removed_chars")
    )
    assert actual == [
        (0, "Café ﬁne\nkeep", [], 0),
        (1, "😀 x\r\n  last", [(7, 19, 2, "line")], 12),
    ]


def test_spans_report_kind_and_min_line_frequency(documents):
    passage = " ".join(f"w{i}" for i in range(45))
    texts = [
        f"menu\nlog in\na {passage} b",
        "menu\nlog in\nown\nmenu",
        f"c {passage} d",
    ]
    result_df = remove_duplicate_spans(documents(texts).union(documents(texts)))
    expected = [
        [],
        [(0, 12, 2, "line"), (16, 20, 3, "line")],
        [(2, len(passage) + 3, None, "passage")],
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "removed_spans")
    ) == sort_rows(2 * list(enumerate(expected)))
    assert "Arrow" not in get_physical_plan(result_df)


def test_exemptions_match_sequential_scan_with_global_counts(
    documents, no_broadcast, many_partitions
):
    rng = random.Random(1)
    line_pool = [generate_prose(seed, 1 + seed % 6) for seed in range(120)]
    lines_by_doc = [[*rng.choices(line_pool, k=4), "} ;", "Home"] for _ in range(90)]
    counts = Counter(line for lines in lines_by_doc for line in lines)
    seen = set()
    expected = []
    for lines in lines_by_doc:
        expected.append("")
        for line in lines:
            is_exempt = line == "} ;" or (len(line.split()) < 4 and counts[line] < 4)
            expected[-1] += f"{line}\n" * (line not in seen or is_exempt)
            seen.add(line)
    docs = documents("\n".join(lines) + "\n" for lines in lines_by_doc)
    assert (
        collect_texts(
            remove_duplicate_spans(
                docs, ALL_LINE_UNITS, sparing=DedupExemptions(True, 4, 4)
            )
        )
        == expected
    )


def test_job_keeps_closing_braces_outside_duplicate_passages(
    spark, documents, tmp_path
):
    code = "".join(f"if (a{i}) {{\n  b{i}();\n}}\n" for i in range(10))
    documents([code, code]).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_texts(jobs.remove_repeated_text(spark, str(tmp_path))) == [code, ""]


def test_removes_many_spans_from_long_text_and_preserves_byte_order_marks(documents):
    unique_lines = [f"\ufeff😀{i}\n" for i in range(30_000)]
    assert collect_texts(
        remove_duplicate_spans(
            documents(["é\n", "é\n".join(unique_lines)]), ALL_LINE_UNITS
        )
    ) == ["é\n", "".join(unique_lines)]


def test_rank_takes_precedence_over_doc_id(documents):
    rank = when(col("doc_id") > 0, -col("doc_id"))
    assert collect_texts(
        remove_duplicate_spans(
            documents(["a b", "a b", "a b\na b"]), ALL_LINE_UNITS, rank
        )
    ) == ["", "", "a b\n"]


def test_compares_whole_paragraphs_ignoring_line_wrapping(documents):
    docs = documents(["a b\nc d\n\ne", "a\nb c d\n \nc d"])
    assert collect_texts(
        remove_duplicate_spans(docs, DedupUnits("paragraph", 1, None))
    ) == ["a b\nc d\n\ne", "c d"]


@pytest.mark.parametrize("length, most_left", [(39, 39), (40, 0), (50, 0), (120, 0)])
def test_detects_duplicate_passages_starting_mid_line(documents, length, most_left):
    passages = [
        [f"p{passage_id}w{i}" for i in range(length)] for passage_id in range(20)
    ]
    texts = [
        f"{generate_prose(i, 30 + i)} {' '.join(passages[i % 20])} {generate_prose(-1 - i - 99, 25)}"
        for i in range(60)
    ]
    deduplicated = collect_texts(remove_duplicate_spans(documents(texts)))
    # Some texts end with the same one-word line, which is removed like any other duplicate line.
    texts = remove_duplicate_lines(texts)
    assert deduplicated[:20] == texts[:20] and (length > 39 or deduplicated == texts)
    for i in range(20, 60):
        passage = set(passages[i % 20])
        assert len(passage & set(words_of(deduplicated[i]))) <= most_left
        assert (
            set(words_of(texts[i])) - passage
            == set(words_of(deduplicated[i])) - passage
        )


def test_overlapping_passage_dedup_matches_sliding_window_scan(documents, no_broadcast):
    rng = random.Random(0)
    source_words = words_of(generate_prose(0, 9_000))
    excerpts = [
        source_words[start : start + rng.randint(30, 90)]
        for start in rng.choices(range(8_900), k=400)
    ]
    words_by_doc = [
        [*first, f"own{i}", *second]
        for i, (first, second) in enumerate(zip(excerpts[::2], excerpts[1::2]))
    ]
    seen, expected = set(), []
    for words in words_by_doc:
        removed_indices = set()
        for i in range(len(words) - 39):
            window = tuple(words[i : i + 40])
            removed_indices.update(range(i, i + 40) if window in seen else ())
            seen.add(window)
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    assert (
        list(
            map(
                words_of,
                collect_texts(
                    remove_duplicate_spans(documents(map(" ".join, words_by_doc)))
                ),
            )
        )
        == expected
    )


def test_edge_case_rows_are_unchanged(odd, documents):
    result_df = remove_duplicate_spans(odd)
    assert collect_sorted_rows(result_df.select(odd.columns[:5])) == sort_rows(
        make_edge_case_rows()
    )
    extra_columns_df = result_df.select(
        "removed_chars", "removed_spans", "row", "cut"
    ).distinct()
    assert collect_sorted_rows(extra_columns_df) == [(0, [], "mine", "mine")]
    assert remove_duplicate_spans(documents([])).isEmpty()


def test_job_leaves_no_long_duplicate_passages_in_sample(spark, sample):
    original_texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    passage_hashes = []
    for doc_id, text, spans, _ in jobs.remove_repeated_text(spark, sample).collect():
        assert remove_spans(original_texts[doc_id], spans) == text
        boundaries = [0, *(offset for span in spans for offset in span[:2]), None]
        for start, end in zip(boundaries[0::2], boundaries[1::2]):
            words = words_of(original_texts[doc_id][start:end])
            passage_hashes += [
                hash(tuple(words[i : i + 40])) for i in range(len(words) - 39)
            ]
    assert len(set(passage_hashes)) == len(passage_hashes) > 100_000

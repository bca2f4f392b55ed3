import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import jobs, range_maximum
from clickloom.llm.jobs_sql import BM25_TOP_DOCUMENTS_SQL
from clickloom.llm.lexical_index import TERM_PATTERN, LexicalIndex, build_index
from clickloom.llm.lexical_search import search
from clickloom.llm.range_maximum import ImpactLists
from tests.llm.corpus import run_corpus_sql, make_edge_case_rows, generate_prose
from tests.support import sort_rows, collect_sorted_rows

QUERIES_SCHEMA = "item_id long, text string"


def count_terms(text):
    return Counter(
        re.findall(
            TERM_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def brute_force_search(docs, queries, count):
    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, text, *_ in docs
        if (term_freqs := count_terms(text))
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    query_terms, rows = defaultdict(Counter), []
    for item_id, text in set(queries):
        query_terms[item_id] += count_terms(text)

    def score_term(term, term_freqs):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * term_freqs[term]
            // (
                1000 * term_freqs[term]
                + 12 * (75 + 25 * term_freqs.total() * len(doc_terms) // total_terms)
            )
        )

    for item_id, terms in query_terms.items():
        scored = [
            (
                sum(
                    terms[term] * score_term(term, term_freqs)
                    for term in terms.keys() & term_freqs
                ),
                doc_id,
            )
            for doc_id, term_freqs in doc_terms
        ]
        top_docs = sorted(
            scored, key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0)
        )[:count]
        rows += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_docs, 1)
            if score
        ]
    return sort_rows(rows)


def build_posting_lists(impacts):
    """Build posting lists from a term-document matrix and return them with the matrix rows in matching order."""
    impacts = impacts[np.argsort(-np.count_nonzero(impacts, axis=1))]
    lengths = np.count_nonzero(impacts, axis=1)
    doc_ids = impacts.nonzero()[1]
    return (
        ImpactLists(lengths, doc_ids, impacts[impacts > 0], impacts.shape[1]),
        impacts,
    )


def generate_random_impacts(seed, num_terms, num_docs, max_impact):
    rng = np.random.default_rng(seed)
    return rng.integers(1, max_impact + 1, (num_terms, num_docs)) * (
        rng.random((num_terms, num_docs)) < rng.random((num_terms, 1)) ** 2
    )


def test_range_maximum_query_returns_first_maximum_for_all_ranges():
    postings, impacts = build_posting_lists(generate_random_impacts(0, 12, 70, 9))
    offsets = np.cumsum([0, *np.count_nonzero(impacts, axis=1)])
    ranges = [
        (a, b)
        for low, high in zip(offsets, offsets[1:])
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    assert postings.peaks(*np.array(ranges).T).tolist() == [
        a + postings.impacts[a:b].argmax() for a, b in ranges
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0),
    st.integers(1, 6),
    st.integers(1, 90),
    st.sampled_from([1, 2, 999]),
    st.data(),
)
def test_interval_search_matches_full_sort(seed, num_terms, num_docs, max_impact, data):
    (postings, impacts), count = build_posting_lists(
        generate_random_impacts(seed, num_terms, num_docs, max_impact)
    ), data.draw(st.integers(1, 12))
    weights = np.random.default_rng(seed).integers(1, 4, num_terms)
    min_score = data.draw(st.integers(1, 3 * max_impact))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            range_maximum, "RANGES_PER_WAVE", data.draw(st.sampled_from([1, 16, 4096]))
        )
        actual = postings.best_documents(
            np.arange(num_terms), weights, count, min_score
        )
    expected = sorted(
        (-score, doc_id)
        for doc_id, score in enumerate(weights @ impacts)
        if score >= min_score
    )[:count]
    assert [(-score, doc_id) for doc_id, score in zip(*actual)] == expected


@pytest.mark.parametrize("rare_share", [0.002, 0], ids=["a rare term", "all tied"])
def test_search_prunes_most_documents(rare_share):
    has_rare_term = np.random.default_rng(0).random(50_000) < rare_share
    postings, _ = build_posting_lists(np.stack([np.full(50_000, 5), 5 * has_rare_term]))
    doc_ids, _ = postings.best_documents(np.arange(2), np.array([1, 9]), 20)
    assert doc_ids.tolist() == (
        np.flatnonzero(has_rare_term)[:20].tolist() or list(range(20))
    )
    assert postings.scored < 1_000


@pytest.mark.parametrize(
    "options",
    [{}, {"terms_per_block": 30, "pilot_every": 3}],
    ids=["at once", "in parts"],
)
def test_sharded_search_matches_global_ranking_with_duplicates_and_ties(
    spark, table, tmp_path, no_broadcast, options
):
    rng = random.Random(0)
    docs = [
        (doc_id, generate_prose(doc_id * bool(doc_id % 3), 25))
        for doc_id in rng.sample(range(-200, 200), 150)
    ]
    queries = [
        (item_id, generate_prose(item_id, 8).upper() + " an, an")
        for item_id in range(12)
    ]
    build_index(
        table(docs, "doc_id long, text string"), str(tmp_path), docs_per_shard=8
    )
    index = LexicalIndex.load(spark, str(tmp_path))
    assert index.n_shards > 18 and (index.n_docs, index.n_terms) == (150, 150 * 25)
    assert collect_sorted_rows(
        search(index, table(queries, QUERIES_SCHEMA), 4, **options)
    ) == brute_force_search(docs, queries, 4)


def test_edge_case_documents_and_queries_match_brute_force(table, odd):
    queries = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "unknown"),
        (None, generate_prose(1, 9)),
    ]
    queries += [(5, generate_prose(4, 3_000)), (6, "x" * 200_000)]
    queries += [
        (7, generate_prose(2, 9)),
        (7, generate_prose(2, 9)),
        (7, generate_prose(3, 4)),
        (8, "NAïVE_文字\x7f😀"),
        (9, "NAÏVE"),
    ]
    queries_df = table(queries, QUERIES_SCHEMA).selectExpr(
        "*", "0 AS term", "0 AS count", "0 AS doc_id"
    )
    index = build_index(odd.selectExpr("*", "0 AS position", "0 AS term"))
    actual = collect_sorted_rows(search(index, queries_df, pilot_every=1))
    assert actual == brute_force_search(make_edge_case_rows(), queries, 20)
    assert {item_id for item_id, *_ in actual} == {None, 5, 6, 7, 8}


def test_empty_index_or_queries_return_no_rows(table, documents):
    assert (
        search(build_index(documents([])), table([(1, "an")], QUERIES_SCHEMA)).count()
        == 0
    )
    assert (
        search(build_index(documents(["an"])), table([], QUERIES_SCHEMA)).count() == 0
    )


def test_job_matches_reference_sql(spark, sample):
    result_df = jobs.search_benchmark_items(spark, sample)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert (
        collect_sorted_rows(result_df)
        == run_corpus_sql(sample, BM25_TOP_DOCUMENTS_SQL)
        != []
    )

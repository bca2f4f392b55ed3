import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import jaccard, jobs, jobs_sql
from clickloom.llm.arrays import mix64
from clickloom.llm.components import connected_components
from clickloom.llm.pigeonhole import (
    Block,
    SegmentedSets,
    SegmentIndex,
    Similarity,
    allocate_lookups,
    find_verified_links,
)
from clickloom.llm.screening import screen_candidates
from clickloom.llm.shingles import ShingleSets, text_shingles
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    brute_force_similar_pairs,
    make_edge_case_rows,
    generate_prose,
    shingles_of,
    find_connected_components,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows


def make_edge_case_texts():
    """Build a loose cluster across a band boundary, a chain, near-threshold pairs, short texts and a shared passage."""
    base = generate_prose(0, 133).split()
    chain = generate_prose(1, 400).split()
    passage = generate_prose(2, 45)
    texts = [
        replace_random_words(" ".join(base[: 128 + seed % 6]), seed % 5, seed)
        for seed in range(260)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        generate_prose(seed, size + 4)
        for seed in (3, 4, 5)
        for size in (8 * seed, 6 * seed - seed % 2)
    ]
    texts += [
        f"{passage} {generate_prose(seed, seed % 30)}" for seed in range(100, 190)
    ]
    texts += [
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "w " * 9,
        "W " * 90,
        "",
        " ",
        None,
        None,
    ]
    texts += [texts[3]] * 40 + [generate_prose(seed, 50) for seed in range(200, 240)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def runs(spark, documents, odd, table, sample):
    """Run this module's similarity joins concurrently, since each one is mostly idle on tables this small."""
    duplicates = [
        (None, generate_prose(2, 60).upper(), *[None] * 3),
        (9, generate_prose(1, 40), *[None] * 3),
        (8, generate_prose(3, 30), *[None] * 3),
    ]
    edge_case_docs = documents(make_edge_case_texts())
    docs_with_duplicates = odd.unionByName(
        table(duplicates, DOCUMENTS_SCHEMA), allowMissingColumns=True
    )
    actions = {
        "components": lambda: collect_sorted_rows(
            jaccard.cluster_documents(edge_case_docs, block_shingles=3_000)
        ),
        "pairs": lambda: collect_sorted_rows(
            jaccard.find_similar_pairs(edge_case_docs, block_shingles=3_000)
        ),
        "loose pairs": lambda: collect_sorted_rows(
            jaccard.find_similar_pairs(edge_case_docs, Similarity(55, 2))
        ),
        "odd": lambda: collect_sorted_rows(
            jaccard.cluster_documents(docs_with_duplicates)
        ),
        "kept": lambda: jaccard.drop_near_duplicates(docs_with_duplicates).collect(),
        "empty": lambda: collect_sorted_rows(jaccard.cluster_documents(documents([]))),
        "sample": lambda: assert_matches_sql(
            jobs.link_near_duplicates(spark, sample),
            sample,
            jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
        ),
    }
    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def make_block(sets):
    nodes = np.array(list(sets))
    hashes = np.concatenate(
        [np.sort(mix64(np.array(list(members)))) for members in sets.values()]
    )
    return Block(
        nodes,
        nodes,
        ShingleSets(np.array([len(members) for members in sets.values()]), hashes),
    )


@pytest.mark.parametrize("percent", [50, 66, 75, 90, 100])
@pytest.mark.parametrize("universe", [4, 9, 20, 70, 300])
def test_pigeonhole_filter_has_no_false_negatives(percent, universe):
    rng = random.Random(universe)
    sets = {
        node: set(rng.sample(range(universe), rng.randint(universe // 3, universe)))
        for node in range(150)
    }
    left, right = (
        {node: sets[node] for node in sets if node % 2 == parity} for parity in (0, 1)
    )
    block_pairs = [(left, None), (right, None), (left, right), (right, left)]
    actual = [
        (min(a, b), max(a, b), *sizes)
        for block, probe_block in block_pairs
        for a, b, *sizes in find_verified_links(
            make_block(block),
            probe_block and make_block(probe_block),
            Similarity(percent),
            False,
        )
    ]
    assert sorted(actual) == brute_force_similar_pairs(sets, percent)


def test_lookup_allocation_avoids_shared_passage():
    texts = pa.array(
        [
            f"{generate_prose(0, 120)} {generate_prose(seed, 80)}"
            for seed in range(1, 200)
        ]
    )
    segmented_sets = SegmentedSets(text_shingles(texts, 5), Similarity())
    index = SegmentIndex(segmented_sets)
    set_ids, list_ids = allocate_lookups(segmented_sets, index.lengths, is_indexed=True)
    assert (list_ids % 2 == 1).any()
    assert (
        np.mean(
            [
                len(index.holders(list_ids[set_ids == set_id])) - 1
                for set_id in range(len(texts))
            ]
        )
        < 1
    )


def test_screening_keeps_only_near_duplicate_candidates(documents):
    texts = [
        f"{generate_prose(seed, 100)}\na footer that all of these share"
        for seed in range(200)
    ]
    docs = documents(
        [*texts, *[texts[0]] * 5, replace_random_words(texts[1], 1, 0)]
    ).repartition(3)
    assert collect_sorted_rows(
        screen_candidates(docs, Similarity()).suspects.select("id")
    ) == [(1,), (205,)]


def test_screening_counts_shingles_per_row_and_deduplicates_candidates(documents):
    texts = [
        replace_random_words(generate_prose(0, 100), 1, 0),
        *[generate_prose(0, 100)] * 50,
        None,
        "a b",
    ]
    members, candidates = screen_candidates(
        documents(texts).repartition(3), Similarity()
    )
    assert collect_sorted_rows(members.drop("text_key")) == list(
        enumerate(len(shingles_of(text)) for text in texts)
    )
    assert collect_sorted_rows(candidates.select("id")) == [(0,), (1,)]


def test_components_match_brute_force(runs):
    sets = dict(enumerate(map(shingles_of, make_edge_case_texts())))
    roots = find_connected_components(sets, brute_force_similar_pairs(sets))
    assert runs["components"].result() == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets
    ]


@pytest.mark.parametrize(
    "run, percent, width", [("pairs", 75, 5), ("loose pairs", 55, 2)]
)
def test_similar_pairs_match_brute_force(runs, run, percent, width):
    texts = make_edge_case_texts()
    assert runs[run].result() == brute_force_similar_pairs(
        {texts.index(text): shingles_of(text, width) for text in texts}, percent
    )


def test_deduplication_matches_brute_force_without_broadcast(documents, no_broadcast):
    sets = dict(enumerate(map(shingles_of, make_edge_case_texts())))
    deduped_rows = jaccard.drop_near_duplicates(
        documents(make_edge_case_texts())
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        set(find_connected_components(sets, brute_force_similar_pairs(sets)).values())
    )


def test_job_matches_reference_sql(runs):
    assert runs["sample"].result() > 0


def test_clustering_returns_one_row_per_edge_case_row(runs):
    blank = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 0, None)]
    clustered = [
        (None, 36, 9),
        (9, 36, 9),
        (4, 56, 4),
        (4, 56, 4),
        (None, 56, 4),
        (4, 26, 4),
        (8, 26, 4),
    ]
    singletons = [
        (-5, len(shingles_of(generate_prose(4, 60_000))), -5),
        (2**63 - 2, 1, 2**63 - 2),
        (6, 2, 6),
    ]
    assert runs["odd"].result() == sort_rows(blank + clustered + singletons)
    assert runs["empty"].result() == []


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(runs):
    expected = {
        row for row in make_edge_case_rows() if row[1] != generate_prose(1, 40)
    } | {(9, generate_prose(1, 40), None, None, None)}
    deduped_rows = runs["kept"].result()
    assert sort_rows(row[:5] for row in deduped_rows) == sort_rows(expected)
    assert {
        (row.row, row.id, row.text_key) for row in deduped_rows if row.doc_id != 9
    } == {("mine",) * 3}


def test_connected_components_merges_chain_and_star_graphs_across_tasks(
    table, no_broadcast
):
    nodes = random.Random(1).sample(range(-(10**15), 10**15), 700)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:600]),
    ]
    edges += [*zip(nodes[600::2], nodes[601::2]), (nodes[0], nodes[0]), edges[0]]
    roots = dict(
        connected_components(
            table(edges, "a long, b long"), edges_per_task=150
        ).collect()
    )
    assert find_connected_components(nodes, roots.items()) == find_connected_components(
        nodes, edges
    )
    assert len(set(roots.values())) == 52

"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import duckdb

from clickloom.sources.tables import table_path
from tests.support import sort_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "an be ci do el fa gu hi jo ka lu me no pi ra so tu vi wa ze".split()

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "text_key",
        "text_hash",
        "tag",
        "group",
        "count",
        "rank",
        "score",
        "slot",
        "shard",
        "rate",
        "epoch",
    ),
    *(
        "topic",
        "pii_kinds",
        "n_pii",
        "token_ids",
        "license",
        "removed_chars",
        "repeats",
        "cut",
        "n_words",
        "kept",
    ),
)


def generate_prose(seed: int, num_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    words = generate_prose(seed, num_words).split()
    variants = (
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(num_words // 6)),
    )
    return variants[seed % len(variants)]


def make_document_rows(
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "web",
    first_id: int = 0,
) -> list[tuple]:
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a reused ID."""
    return [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\r\n\x0b\x0c", "en", None, 6),
        (None, generate_prose(1, 40), "en", "web", 1),
        (None, None, None, None, None),
        (4, generate_prose(2, 60), "de", "news", 1),
        (4, generate_prose(2, 60), "de", "news", 1),
        (4, generate_prose(3, 30), "de", "news", 1),
        (-5, generate_prose(4, 60_000), "en", "web", 1),
        (2**63 - 2, "x" * 200_000, "en", "web", 1),
        (6, "naïve   𝔘nicode  İ\x00 文字 😀", "", "", 1),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    sets: dict[int, set], threshold_percent: int = 75
) -> list[tuple[int, int, int, int]]:
    """Return both keys, the intersection size and the union size of every pair that meets the Jaccard threshold."""
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pairs = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(source: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in a source directory and return the sorted rows."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(table_path(source, name)).create_view(name)
    return sort_rows(connection.sql(query).fetchall())

"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tests.support import run_sql


def compute_roc_and_pr_auc(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the ROC AUC, computed over all positive-negative pairs, and the precision-recall AUC."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    roc_auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    thresholds = np.unique(scores)[::-1]
    recall = [np.mean(positives >= threshold) for threshold in thresholds]
    precision = [labels[scores >= threshold].mean() for threshold in thresholds]
    return roc_auc, np.trapezoid([precision[0], *precision], [0, *recall])


def count_visits(source_dir: str) -> Counter:
    return Counter(
        run_sql(source_dir, "SELECT user_id, news_id FROM news_visits").fetchall()
    )


def get_unvisited_pairs(visited) -> set[tuple[int, int]]:
    users, articles = ({pair[axis] for pair in visited} for axis in (0, 1))
    return {(user, article) for user in users for article in articles} - set(visited)


def to_dense_matrix(entries: dict[tuple[int, int], float]) -> np.ndarray:
    """Build a dense matrix over the row and column indices present in ``entries``, in ascending order."""
    rows, columns = (
        np.unique([coords[axis] for coords in entries], return_inverse=True)[1]
        for axis in (0, 1)
    )
    matrix = np.zeros((rows.max() + 1, columns.max() + 1))
    matrix[rows, columns] = list(entries.values())
    return matrix


def tokenize_by_longest_match(text: str, lexicon: set[str]) -> list[tuple[int, str]]:
    """Split text into longest lexicon matches, unmatched letter runs and single characters, with 1-based positions."""
    tokens, pos, in_run, max_word_len = [], 0, False, max(map(len, lexicon), default=0)
    while pos < len(text):
        word = next(
            (
                text[pos:end]
                for end in range(pos + max_word_len, pos, -1)
                if text[pos:end] in lexicon
            ),
            None,
        )
        was_in_run = in_run
        in_run = not word and text[pos].isalpha()
        if was_in_run and in_run:
            tokens[-1] = tokens[-1][0], tokens[-1][1] + text[pos]
        else:
            tokens.append((pos + 1, word or text[pos]))
        pos += len(word or text[pos])
    return tokens

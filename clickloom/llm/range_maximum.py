"""Top-k document retrieval from the posting lists of one index shard, using range-maximum queries.

Each list has a sparse table (Bender and Farach-Colton, 2000) that finds the maximum impact in any range of positions
in constant time. The weighted sum of those maxima is an upper bound on the score of every document in an interval.
The search takes the intervals with the highest bounds, scores the document with the highest weighted impact in each,
and splits the interval at that document. It stops when no remaining interval can improve the top k.
"""

from __future__ import annotations

import numpy as np

from clickloom.llm.arrays import lengths_to_offsets

# The top intervals are split in batches of about this many range queries, to amortize NumPy overhead.
RANGES_PER_WAVE = 4_096

# Column indices of an interval array. ``STOP`` is exclusive, and ``PEAK`` is the document to split at.
START, PEAK, STOP, BOUND = range(4)


class ImpactLists:
    """Concatenated posting lists, ordered from longest to shortest. Each has ascending ``docs`` below ``n_docs``.

    With this ordering, the lists that need a given sparse table level form a prefix, so the shared levels use no more
    memory than separate tables would.
    """

    def __init__(
        self, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int
    ):
        self.n_docs, self.scored = n_docs, 0
        # Append a zero-impact sentinel posting to represent empty ranges.
        self.keys = np.append(
            np.repeat(np.arange(len(lengths)) * n_docs, lengths) + docs,
            len(lengths) * n_docs,
        )
        self.impacts = np.append(impacts, 0).astype(np.int32)

        levels = [np.arange(len(docs) + 1, dtype=np.int32)]
        span = 1
        while n_postings := lengths[lengths >= 2 * span].sum():
            size = n_postings - 2 * span + 1
            levels.append(
                self._greater(levels[-1][:size], levels[-1][span : span + size])
            )
            span *= 2
        self.table = np.concatenate(levels)
        self.level_starts = lengths_to_offsets(list(map(len, levels)))
        self.level_of = np.maximum(np.frexp(np.arange(n_docs + 1))[1] - 1, 0)

    def peaks(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the position of the first maximum impact in each range. A range must lie within a single list."""
        level = self.level_of[stops - starts]
        offset = self.level_starts[level]
        max_positions = self._greater(
            self.table[offset + starts], self.table[offset + stops - (1 << level)]
        )
        return np.where(stops > starts, max_positions, len(self.impacts) - 1)

    def best_documents(
        self, list_ids: np.ndarray, weights: np.ndarray, count: int, least: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` documents that score ``least`` or more, along with their scores.

        A score is the sum of weight times impact across the lists. Ties are broken by lowest document index.
        """
        key_offsets = list_ids[:, None] * self.n_docs
        batch_size = max(1, RANGES_PER_WAVE // len(list_ids))
        docs = scores = np.empty(0, np.int64)
        list_boundaries = np.searchsorted(self.keys, key_offsets + [0, self.n_docs])
        queue = self._intervals(
            [0], [self.n_docs], list_boundaries[:, :1], list_boundaries[:, 1:], weights
        )
        queue = queue[queue[:, BOUND] >= least]

        while len(queue):
            queue = queue[np.lexsort((queue[:, START], -queue[:, BOUND]))]
            batch = queue[:batch_size]
            queue = queue[batch_size:]
            batch = batch[np.argsort(batch[:, START])]
            positions = np.searchsorted(
                self.keys, key_offsets[:, :, None] + batch[:, :BOUND]
            )
            starts = positions[:, :, START]
            pivots = positions[:, :, PEAK]
            stops = positions[:, :, STOP]
            has_posting = self.keys[pivots] == key_offsets + batch[:, PEAK]
            self.scored += len(batch)

            docs = np.concatenate([docs, batch[:, PEAK]])
            scores = np.concatenate(
                [scores, weights @ (self.impacts[pivots] * has_posting)]
            )
            top_indices = np.lexsort((docs, -scores))[
                : min(count, np.count_nonzero(scores >= least))
            ]
            docs = docs[top_indices]
            scores = scores[top_indices]

            subintervals = self._intervals(
                np.concatenate([batch[:, START], batch[:, PEAK] + 1]),
                np.concatenate([batch[:, PEAK], batch[:, STOP]]),
                np.hstack([starts, pivots + has_posting]),
                np.hstack([pivots, stops]),
                weights,
            )
            queue = np.vstack([queue, subintervals])
            threshold = (
                least
                if len(docs) < count
                else scores[-1] + (queue[:, START] > docs[-1])
            )
            queue = queue[queue[:, BOUND] >= threshold]
        return docs, scores

    def _intervals(
        self,
        start_docs,
        stop_docs,
        starts: np.ndarray,
        stops: np.ndarray,
        weights: np.ndarray,
    ):
        """Build an interval array. ``starts`` and ``stops`` delimit each interval's postings, with one row per list."""
        max_positions = self.peaks(starts, stops)
        weighted_impacts = weights[:, None] * self.impacts[max_positions]
        pivots = max_positions[
            weighted_impacts.argmax(axis=0), np.arange(max_positions.shape[1])
        ]
        return np.column_stack(
            [
                start_docs,
                self.keys[pivots] % self.n_docs,
                stop_docs,
                weighted_impacts.sum(axis=0),
            ]
        )

    def _greater(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[right] > self.impacts[left], right, left)

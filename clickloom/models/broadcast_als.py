"""Alternating least squares for many users and few items, without shuffling user factors.

Ratings are grouped by user once, and item factors are broadcast. In each iteration, a task solves for its users'
factors and immediately accumulates their terms into the items' normal equations. Only these partial sums are shuffled,
so a task's shuffle output depends on the number of items rather than on its number of users or ratings.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickloom.concurrency import run_concurrently, map_concurrently
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import NumberedTable, index_ids
from clickloom.sizing import compute_task_count
from clickloom.workspace import materialize

MIN_RATINGS_PER_TASK = 100_000
MOST_RATINGS_PER_TASK = 2_000_000
ITEMS_PER_SLICE = 1_024

# Each task holds the normal equations for every item and model. This is the budget for their total element count.
MOST_SUMS_PER_TASK = 16_000_000

# Keys with the same rating count, plus matrices of the opposite side's ids and of the ratings, with one row per key.
RatingGroup = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RatingsByUser:
    """Materialized ratings with one row per user; ``rated`` holds the dense item indices and their ratings."""

    item: str
    rows: DataFrame
    items: NumberedTable

    @classmethod
    def of(cls, ratings: DataFrame, item: str) -> RatingsByUser:
        spark = ratings.sparkSession
        item_index, count = run_concurrently(
            spark, lambda: index_ids(ratings, item, "item"), ratings.count
        )
        indexed_df = join_lookup(
            ratings.dropna(subset="user_id"), item_index.rows, [item]
        )
        n_tasks = compute_task_count(
            spark, count, MIN_RATINGS_PER_TASK, MOST_RATINGS_PER_TASK
        )
        # Each iteration waits for its last task, so round up the partition count to keep cores busy in the last wave.
        repartitioned_df = indexed_df.repartition(
            n_tasks + -n_tasks % min(n_tasks, spark.sparkContext.defaultParallelism),
            "user_id",
        )
        rated_expr = expr(
            "sort_array(collect_list(struct(int(item) AS item, float(rating) AS rating))) AS rated"
        )
        return cls(
            item,
            materialize(repartitioned_df.groupBy("user_id").agg(rated_expr)),
            item_index,
        )

    def fit(self, settings: AlsSettings) -> FactorModel:
        return self.fit_each([settings])[0]

    def fit_each(self, grid: Sequence[AlsSettings]) -> list[FactorModel]:
        """Fit all models with one scan per iteration. Settings that differ only in iterations share a training run.

        Each iteration starts from materialized ratings and item factors, so a lost executor costs only part of one.
        """
        factors, final_factors = {
            _training_run_key(settings): _random_factors(self.items.count, settings)
            for settings in grid
        }, {}
        for iteration in range(
            1, max((settings.iterations for settings in grid), default=0) + 1
        ):
            active_runs = (
                _training_run_key(settings)
                for settings in grid
                if settings.iterations >= iteration
            )
            factors = self._iterate({run: factors[run] for run in active_runs})
            final_factors |= {
                settings: factors[_training_run_key(settings)]
                for settings in grid
                if settings.iterations == iteration
            }
        return map_concurrently(
            self.rows.sparkSession,
            lambda settings: self._model(settings, final_factors[settings]),
            grid,
        )

    def _iterate(
        self, factors_by_run: Mapping[AlsSettings, np.ndarray]
    ) -> dict[AlsSettings, np.ndarray]:
        """Run one ALS iteration and return the updated item factors for each training run."""
        n_items = self.items.count
        runs = list(factors_by_run)
        broadcast_factors = self.rows.sparkSession.sparkContext.broadcast(
            list(factors_by_run.values())
        )
        triu_indices = [np.triu_indices(run.factors, m=run.factors + 1) for run in runs]

        def sum_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((n_items, run.factors, run.factors + 1)) for run in runs]
            for batch in batches:
                users, items, ratings = _flatten_ratings(batch)
                by_user = _group_by_rating_count(users, items, ratings)
                by_item = _group_by_rating_count(items, users, ratings)
                for run, item_factors, run_sums in zip(
                    runs, broadcast_factors.value, sums
                ):
                    _accumulate_normal_equations(
                        run_sums,
                        by_item,
                        _solve_factors(len(batch), by_user, item_factors, run),
                        run,
                    )
            packed = np.hstack(
                [run_sums[:, *triu] for run_sums, triu in zip(sums, triu_indices)]
            )
            nonzero_items = np.flatnonzero(packed.any(axis=1))
            yield pa.record_batch(
                {"item": nonzero_items, "sums": _lists(packed[nonzero_items])}
            )

        def solve_slice(partials: pa.Table) -> pa.Table:
            partials, solutions = partials.sort_by("item"), []
            items, offsets = np.unique(partials["item"].to_numpy(), return_index=True)
            packed = np.add.reduceat(
                pc.list_flatten(partials["sums"]).to_numpy().reshape(len(partials), -1),
                offsets,
            )
            for run, triu in zip(runs, triu_indices):
                sums = np.zeros((len(items), run.factors, run.factors + 1))
                sums[:, *triu], packed = np.hsplit(packed, [len(triu[0])])
                sums[:, :, :-1] += np.triu(sums[:, :, :-1], 1).mT
                solutions.append(_solve_normal_equations(sums))
            return pa.table(
                {
                    "item": items,
                    "factors": _lists(np.hstack(solutions).astype(np.float32)),
                }
            )

        partials_df = self.rows.select("rated").mapInArrow(
            sum_equations, "item bigint, sums array<double>"
        )
        slices = partials_df.withColumn(
            "slice", expr(f"item div {ITEMS_PER_SLICE}")
        ).groupBy("slice")
        solved = slices.applyInArrow(
            solve_slice, "item bigint, factors array<float>"
        ).toArrow()
        broadcast_factors.destroy()
        end_offsets = np.cumsum([run.factors for run in runs])
        factors = np.zeros((n_items, end_offsets[-1]))
        factors[solved["item"].to_numpy()] = (
            pc.list_flatten(solved["factors"]).to_numpy().reshape(-1, end_offsets[-1])
        )
        return {
            run: run_factors.copy()
            for run, run_factors in zip(runs, np.hsplit(factors, end_offsets[:-1]))
        }

    def _model(self, settings: AlsSettings, item_factors: np.ndarray) -> FactorModel:
        """Solve for the user factors given ``item_factors`` and materialize both as a model."""

        def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                factors = _solve_factors(
                    len(batch),
                    _group_by_rating_count(*_flatten_ratings(batch)),
                    item_factors,
                    settings,
                )
                yield pa.record_batch(
                    {
                        "user_id": batch["user_id"],
                        "user_factors": _lists(factors.astype(np.float32)),
                    }
                )

        schema = (
            f"user_id {dict(self.rows.dtypes)['user_id']}, user_factors array<float>"
        )
        users = materialize(self.rows.mapInArrow(solve_users, schema))
        item_table = pa.table(
            {
                "item": np.arange(len(item_factors)),
                "item_factors": _lists(item_factors.astype(np.float32)),
            }
        )
        items = materialize(
            self.items.rows.join(
                users.sparkSession.createDataFrame(item_table), "item"
            ).drop("item")
        )
        return FactorModel(
            self.item, settings, users, items, users.count(), self.items.count
        )


def can_use_broadcast_solver(items: int, grid: Sequence[AlsSettings]) -> bool:
    """Return whether the item count is small enough for this solver to fit the whole grid at once."""
    return (
        items
        * sum(
            run.factors * (run.factors + 1) for run in set(map(_training_run_key, grid))
        )
        <= MOST_SUMS_PER_TASK
    )


def _training_run_key(settings: AlsSettings) -> AlsSettings:
    return replace(settings, iterations=1)


def _random_factors(count: int, settings: AlsSettings) -> np.ndarray:
    factors = np.random.default_rng(settings.seed % 2**64).standard_normal(
        (count, settings.factors)
    )
    return factors / np.linalg.norm(factors, axis=1, keepdims=True)


def _flatten_ratings(
    users: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch into parallel arrays of user row indices, item indices and ratings."""
    items, ratings = (field.to_numpy() for field in users["rated"].flatten().flatten())
    return (
        pc.list_parent_indices(users["rated"]).to_numpy(),
        items.astype(np.int64),
        ratings.astype(np.float64),
    )


def _group_by_rating_count(
    keys: np.ndarray, other_ids: np.ndarray, ratings: np.ndarray
) -> list[RatingGroup]:
    """Group keys by rating count, so each group's equations can be built with one batched matrix multiplication."""
    counts = np.bincount(keys)[keys]
    order = np.argsort(counts << 32 | keys)
    groups = np.split(order, np.flatnonzero(np.diff(counts[order])) + 1)
    index_matrices = (
        group.reshape(-1, counts[group[0]]) for group in groups if len(group)
    )
    return [
        (keys[indices[:, 0]], other_ids[indices], ratings[indices])
        for indices in index_matrices
    ]


def _accumulate_normal_equations(
    sums: np.ndarray,
    groups: Sequence[RatingGroup],
    fixed_factors: np.ndarray,
    settings: AlsSettings,
) -> None:
    """Add the ratings' terms to each key's normal equations in place. The last column is the right-hand side."""
    diagonal = np.arange(settings.factors)
    for keys, other_ids, ratings in groups:
        factors = weighted = fixed_factors.take(other_ids, axis=0)
        targets, support = ratings, ratings.shape[1]
        if settings.implicit:
            weights = settings.confidence * np.abs(ratings)
            is_positive = ratings > 0
            weighted = factors * weights[:, :, None]
            targets = is_positive * (1 + weights)
            support = is_positive.sum(1, keepdims=True)
        terms = factors.mT @ np.concatenate([weighted, targets[:, :, None]], axis=2)
        terms[:, diagonal, diagonal] += settings.regularisation * support
        sums[keys] += terms
    if settings.implicit:
        # Add the Gram matrix: every user-item pair also contributes a zero target with unit weight.
        sums[:, :, :-1] += fixed_factors.T @ fixed_factors


def _solve_factors(
    count: int,
    groups: Sequence[RatingGroup],
    fixed_factors: np.ndarray,
    settings: AlsSettings,
) -> np.ndarray:
    sums = np.zeros((count, settings.factors, settings.factors + 1))
    _accumulate_normal_equations(sums, groups, fixed_factors, settings)
    return _solve_normal_equations(sums)


def _solve_normal_equations(sums: np.ndarray) -> np.ndarray:
    """Solve each key's system. A zero right-hand side yields a zero vector, even if the matrix is singular."""
    lhs, rhs = sums[:, :, :-1], sums[:, :, -1:]
    lhs[~rhs.any(axis=(1, 2))] = np.eye(sums.shape[1])
    return np.linalg.solve(lhs, rhs)[:, :, 0]


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )

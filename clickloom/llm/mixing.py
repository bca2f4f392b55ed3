"""Resample a corpus to target token shares along several dimensions at once, using iterative proportional fitting.

Tokens are summed per cell (a combination of categories such as source, language and topic), and each cell has a
weight. Raking rescales the weights one dimension at a time until all marginals meet their targets (Deming and
Stephan, 1940). Each cell's documents are then sampled at a rate equal to its weight, up to a cap. The cells stay in a
DataFrame throughout, so a dimension can have any number of categories.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from clickloom.concurrency import map_concurrently
from clickloom.functions.hashing import uniform
from clickloom.llm.columns import WORD_PATTERN, array_literal, text_or_empty
from clickloom.operators.joins import join_lookup
from clickloom.workspace import materialize

log = logging.getLogger(__name__)

# Label used in targets for documents with a null category.
UNKNOWN = "(unknown)"

# Rake up to this many cells in a single partition. Shuffling would add several tasks per shuffle partition to each sweep.
CELLS_IN_ONE_TASK = 100_000


@dataclass(frozen=True)
class Marginal:
    """The target token shares for one column.

    ``shares`` maps categories to weights, and ``rest`` is the combined weight of all other categories.
    Without ``shares``, a category's weight is its token count raised to the power ``smoothing``: 1 keeps the natural
    distribution and 0 makes it uniform. In both cases the weights are normalized to sum to 1.
    """

    column: str
    shares: Mapping[str, float] | None = None
    rest: float = 0.0
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if min([self.rest, *(self.shares or {}).values()]) < 0:
            raise ValueError(f"the shares of {self.column} must not be negative")

    def category(self) -> Column:
        """Return a document's category: the column value, or its 1-based index in ``shares`` if set (0 if unlisted)."""
        value = coalesce(col(self.column).cast("string"), lit(UNKNOWN))
        return (
            value
            if self.shares is None
            else array_position(array_literal(self.shares, "string"), value)
        )

    def weight(self, category: Column, tokens: Column) -> Column:
        if self.shares is None:
            return tokens**self.smoothing
        return array_literal([self.rest, *self.shares.values()], "double")[category]


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling ``rates`` per cell. ``gap`` is the maximum relative error against a target in the last sweep.

    ``outcome`` is ``infeasible`` if the rates converged without meeting the targets, and ``unfinished`` if the sweep
    limit was reached before convergence.
    """

    marginals: Sequence[Marginal]
    rates: DataFrame
    gap: float
    outcome: Literal["met", "infeasible", "unfinished"]


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    budget: float = 0.5,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int | None = None,
) -> Mixture:
    """Fit sampling rates by raking, so that ``budget`` times the corpus's tokens are sampled in the target shares.

    Rates are capped at ``max_epochs``. ``tokens`` defaults to the word count, so null and empty texts have zero
    weight. The share of a named category with no tokens is redistributed to the others. If the targets cannot all be
    met, fitting continues until the rates converge and the remaining error is logged. Long texts are counted in full,
    and empty input meets any targets.
    """
    if budget <= 0 or max_epochs <= 0 or (max_sweeps is not None and max_sweeps < 1):
        raise ValueError("budget, max_epochs and max_sweeps must be positive")
    keys = _key_names(marginals)
    rate = least("weight", lit(float(max_epochs)))
    token_count = coalesce(
        F.sum(word_count() if tokens is None else tokens), lit(0)
    ).alias("tokens")
    cell_tokens = materialize(
        docs.groupBy(*_category_columns(marginals)).agg(token_count)
    )
    single_partition = cell_tokens.count() <= CELLS_IN_ONE_TASK
    cells = cell_tokens = cell_tokens.coalesce(1) if single_partition else cell_tokens
    token_targets = map_concurrently(
        docs.sparkSession,
        lambda pair: _compute_token_targets(cell_tokens, *pair, budget),
        zip(keys, marginals),
    )
    for key, targets in zip(keys, token_targets):
        cells = cells.join(broadcast(targets) if single_partition else targets, key)
    cells = materialize(cells.withColumn("weight", lit(float(budget))))

    relative_error = array_max(array(*(f"{key}_miss" for key in keys)))
    # Ignore cells without tokens: no target constrains their rates, which drift for as long as the targets conflict.
    rate_delta = when(col("tokens") > 0, F.abs(rate - col("earlier")))
    for sweep in count(1):
        cells = cells.withColumn("earlier", rate)
        for key in keys:
            cells = _rake(cells, key, rate, single_partition)
        cells = materialize(cells)
        maxima = cells.agg(F.max(relative_error), F.max(rate_delta)).first()
        max_error, max_delta = (value or 0.0 for value in maxima)
        outcome = (
            "met"
            if max_error <= tolerance
            else "infeasible" if max_delta <= tolerance * budget / 10 else "unfinished"
        )
        if outcome != "unfinished" or sweep == max_sweeps:
            break
    if outcome != "met":
        log.warning(
            "the mixture is %s after %d sweeps; the largest miss is %.1f%%",
            outcome,
            sweep,
            100 * max_error,
        )
    return Mixture(
        marginals, cells.select(*keys, rate.alias("rate")), max_error, outcome
    )


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Sample the documents that the mixture was fitted on, returning one row per copy with ``rate`` and ``epoch``.

    A document with rate 1.3 always appears in epoch 0, and in epoch 1 with probability 0.3. Sampling hashes the
    ``identity`` columns, so it is deterministic across retries and rows with the same identity get the same random draw.
    Null and empty texts are sampled at their cell's rate. Input columns named ``rate`` or ``epoch`` are replaced.
    """
    draw = uniform(identity, seed, "mixture").alias("draw")
    keyed_docs = docs.select(
        struct("*").alias("row"), draw, *_category_columns(mixture.marginals)
    )
    num_copies = floor(col("rate") + col("draw")).cast("int")
    epochs = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    sampled = join_lookup(
        keyed_docs, mixture.rates, _key_names(mixture.marginals), "left"
    ).withColumn("epoch", explode(epochs))
    passthrough_columns = (
        col("row")[name].alias(name) for name in docs.drop("rate", "epoch").columns
    )
    return sampled.select(*passthrough_columns, "rate", "epoch")


def _key_names(marginals: Sequence[Marginal]) -> list[str]:
    return [f"key{i}" for i in range(len(marginals))]


def _category_columns(marginals: Sequence[Marginal]) -> list[Column]:
    return [
        marginal.category().alias(key)
        for marginal, key in zip(marginals, _key_names(marginals))
    ]


def _compute_token_targets(
    cells: DataFrame, key: str, marginal: Marginal, budget: float
) -> DataFrame:
    """Return the target token count for each category of one dimension, or null for categories with no tokens."""
    category_tokens = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    weight = when(col("tokens") > 0, marginal.weight(col(key), col("tokens")))
    total_tokens, total_weight = category_tokens.agg(
        F.sum("tokens"), F.sum(weight)
    ).first()
    if total_tokens and not total_weight:
        raise ValueError(f"no wanted category of {marginal.column} has any tokens")
    return category_tokens.select(
        key,
        (weight * (budget * total_tokens / total_weight if total_tokens else 0)).alias(
            f"{key}_target"
        ),
    )


def _rake(
    cells: DataFrame, key: str, rate: Column, single_partition: bool
) -> DataFrame:
    """Scale the weights along one dimension by each category's ratio of target to currently expected tokens."""
    expected_tokens = F.sum(col("tokens") * rate)
    if single_partition:
        cells = cells.coalesce(1).withColumn(
            "reached", expected_tokens.over(Window.partitionBy(key))
        )
    else:
        cells = cells.join(
            cells.groupBy(key).agg(expected_tokens.alias("reached")), key
        )
    scale_factor = coalesce(try_divide(f"{key}_target", "reached"), lit(1.0))
    relative_error = F.abs(try_divide("reached", f"{key}_target") - 1)
    return cells.withColumns(
        {"weight": col("weight") * scale_factor, f"{key}_miss": relative_error}
    ).drop("reached")

"""Quality filtering: two fixed rules, followed by outlier detection on text statistics within each peer group.

Typical values vary by language and source, and low-quality documents would skew the ordinary mean and covariance. A
minimum covariance determinant (MCD) estimate is therefore fitted per language and source on all documents that pass
the fixed rules. Each document is scored by its Mahalanobis distance from that estimate, adjusted for the higher
sampling variance of short texts. Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickloom.llm.columns import text_or_empty
from clickloom.llm.robust_covariance import (
    adjust_for_noise,
    chi_square_quantile,
    fit_mcd,
    sigma_points,
    with_distance,
)
from clickloom.llm.text_statistics import REPEAT_WINDOW, text_statistics
from clickloom.operators.joins import join_lookup
from clickloom.sizing import spread
from clickloom.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maps each feature expression to its per-document sampling variance. Rates are square-root transformed, which
# stabilizes the variance at 1 / (4 * trials) even at a rate of zero, where most documents lie. Length is deliberately
# not a feature: an unusually long text is not lower in quality.
FEATURES = {
    "ln(word_chars / n_words)": "1 / word_chars",
    "sqrt(n_symbols / n_words)": "1 / (4 * n_words)",
    "sqrt(n_upper_words / n_words)": "1 / (4 * n_words)",
    "asin(sqrt(n_dup_lines / n_lines))": "1 / (4 * n_lines)",
    "asin(sqrt(n_repeat_words / n_words))": f"{REPEAT_WINDOW} / (4 * n_words)",
}

# Ridge regularization: a constant standard deviation added to every feature.
RIDGE = 0.01

# Log-determinant convergence tolerance for language-level fits. It can be loose: they add only a few points per source.
FIT_TOLERANCE = 1.0

REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def evaluate_quality(
    docs: DataFrame, support: float = 0.75, confidence: float = 0.999
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and squared ``distance`` for each input row.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty ones) or over 30% repeated words;
    these are rejected and have a null distance. Other texts are kept if their distance is within the chi-square
    quantile at ``confidence``. Each source is fitted together with ten sigma points from its language's model, so
    smaller sources shrink more towards the language-level estimate. A null language or source forms its own group.
    Long texts are not truncated, duplicate rows are each counted and get the same result, and empty input gives empty
    output. Only the ``doc_id``, ``lang``, ``source`` and ``text`` columns are used.
    """
    group_keys = _peer_group_key("lang").alias("language"), _peer_group_key(
        "lang", "source"
    ).alias("group")
    doc_stats = spread(docs.select("doc_id", "lang", "source", "text"), "doc_id")
    doc_stats = doc_stats.select(
        "doc_id", *group_keys, inline(array(text_statistics(text_or_empty())))
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features, variances = (
        when(~base_failed, array(*map(expr, exprs)))
        for exprs in (FEATURES, FEATURES.values())
    )
    doc_stats = materialize(
        doc_stats.withColumns(
            {"base_failed": base_failed, "point": features, "noise": variances}
        )
    )

    passing_docs = doc_stats.filter(~col("base_failed"))
    ridge = [RIDGE] * len(FEATURES)
    language_models = fit_mcd(
        passing_docs.selectExpr("language AS `group`", "point", "noise"),
        ridge,
        support,
        FIT_TOLERANCE,
    )
    language_priors = language_models.select(
        col("group").alias("language"), sigma_points(len(FEATURES)).alias("points")
    )
    group_priors = join_lookup(
        passing_docs.select("language", "group").distinct(),
        language_priors,
        ["language"],
    )
    points = passing_docs.select("group", "point", "noise").union(
        group_priors.selectExpr("`group`", "explode(points)", "NULL")
    )
    group_models = fit_mcd(materialize(points), ridge, support)

    docs_with_models = adjust_for_noise(
        join_lookup(doc_stats, group_models, ["group"], "left"), len(FEATURES)
    )
    scored_docs = with_distance(docs_with_models, len(FEATURES))
    is_kept = ~col("base_failed") & (
        col("distance") <= chi_square_quantile(confidence, len(FEATURES))
    )
    results = scored_docs.withColumns(
        {"kept": is_kept, "distance": F.round("distance", 6)}
    )
    return results.select(
        "doc_id", *REPORTED_COLUMNS, "base_failed", "kept", "distance"
    )


def _peer_group_key(*columns: str) -> Column:
    return xxhash64(to_json(struct(*columns)))

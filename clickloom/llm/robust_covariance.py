"""Minimum-covariance-determinant estimates for many groups at once, in built-in functions only.

A concentration step (Rousseeuw and Van Driessen, 1999) refits mean and covariance on the share of a group's points
nearest to the current fit, which never raises the determinant. Here a step is one aggregation over all points:
moments are summed per narrow band of distance, and the nearest bands are then added up. So no group is ever sorted
or gathered, however large. As in the regularised form of Boudt et al. (2020), the diagonal is raised, which keeps
the fit defined when most points agree in a coordinate: by the group's own typical measuring error, and a small ridge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
)

from clickloom.operators.joins import join_lookup
from clickloom.workspace import materialize

# Squared distances within one band differ by about one part in this many.
BANDS_PER_LOG_UNIT = 64

MODEL_COLUMNS = ("centre", "factor", "log_det", "blur")


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.05,
) -> DataFrame:
    """Fit every ``group`` of ``points``, whose column ``point`` holds one double per entry of ``floors``.

    ``support`` is the share of each group that its fit rests on, and ``floors`` are the standard deviations of the
    ridge. If points have a column ``noise`` with the variances of their measuring errors, the group's geometric mean
    of those is added too. Two starts, the coordinate-wise median and the mean, are concentrated until no log
    determinant falls by more than ``tolerance``, and the smaller determinant wins. The result has one row per
    group: its ``centre``, the rows of the Cholesky ``factor`` of its covariance end to end, ``log_det``, and as
    ``blur`` the variances that were added.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"support must be at least 0.5 and below 1, not {support}")
    models = materialize(_starts(points, floors))
    is_gaining = True
    while is_gaining:
        models = materialize(
            _run_concentration_step(
                join_lookup(points, models, ["group"]), len(floors), support
            )
        )
        (is_gaining,) = models.agg(bool_or(col("gain") > tolerance)).first()
    best = min_by(struct(*MODEL_COLUMNS), struct(F.round("log_det", 9), "start"))
    return models.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def with_distance(rows: DataFrame, width: int) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``point`` under the row's model."""
    for i in range(width):
        explained = "".join(
            f" - factor[{_packed_index(i, j)}] * _z{j}" for j in range(i)
        )
        rows = rows.withColumn(
            f"_z{i}",
            expr(
                f"(point[{i}] - centre[{i}]{explained}) / factor[{_packed_index(i, i)}]"
            ),
        )
    solved = [f"_z{i}" for i in range(width)]
    return rows.withColumn(
        "distance", expr(" + ".join(f"{z} * {z}" for z in solved))
    ).drop(*solved)


def adjust_for_noise(rows: DataFrame, width: int) -> DataFrame:
    """Widen each row's model by as much as the row's own ``noise`` exceeds the ``blur`` that the model has already."""

    def covariance(i: int, j: int) -> str:
        fitted = " + ".join(
            f"factor[{_packed_index(i, k)}] * factor[{_packed_index(j, k)}]"
            for k in range(j + 1)
        )
        return f"{fitted} + greatest(noise[{i}] - blur[{i}], 0)" if i == j else fitted

    return _with_cholesky_factor(rows, width, covariance)


def sigma_points(width: int) -> Column:
    """Two points per coordinate that together have exactly the centre and the covariance of the row's model."""

    def point(axis: int, step: float) -> str:
        offsets = (
            f" + {step}D * factor[{_packed_index(i, axis)}]" if i >= axis else ""
            for i in range(width)
        )
        return f"array({', '.join(f'centre[{i}]{offset}' for i, offset in enumerate(offsets))})"

    return array(
        *(
            expr(point(axis, sign * math.sqrt(width)))
            for axis in range(width)
            for sign in (1, -1)
        )
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """The share of a chi-square distribution below ``value``, by the series of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _starts(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Medians are read from counts on a grid a tenth of a floor wide, so that they do not depend on partitioning."""
    step = lit([floor / 10 for floor in floors])[col("axis")]
    noise = (
        get("noise", col("axis"))
        if "noise" in points.columns
        else lit(None).cast("double")
    )
    values = points.select("*", posexplode("point").alias("axis", "value")).withColumn(
        "log_noise", log(noise)
    )
    counts = values.groupBy(
        "group", "axis", (rint(col("value") / step) * step).alias("value")
    ).agg(
        count("*").alias("count"),
        count("log_noise").alias("measured"),
        F.sum("log_noise").alias("log_noise"),
    )
    blur = (
        expr("coalesce(exp(try_divide(sum(log_noise), sum(measured))), 0)")
        + (10 * step) ** 2
    )
    axis = Window.partitionBy("group", "axis")
    is_upper_half = 2 * F.sum("count").over(axis.orderBy("value")) >= F.sum(
        "count"
    ).over(axis)
    centres = (
        counts.withColumn("upper", when(is_upper_half, col("value")))
        .groupBy("group", "axis")
        .agg(
            F.min("upper").alias("median"),
            expr("sum(value * count) / sum(count) AS mean"),
            blur.alias("blur"),
        )
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("axis", "median", "mean", "blur"))).alias(
                "axes"
            )
        )
    )
    return centres.select(
        "group",
        posexplode(array("axes.median", "axes.mean")).alias("start", "centre"),
        array(
            *(
                sqrt(col("axes.blur")[i]) * int(i == j)
                for i, j in _lower_triangle_indices(len(floors))
            )
        ).alias("factor"),
        col("axes.blur").alias("blur"),
        lit(math.inf).alias("lowest"),
    )


def _run_concentration_step(
    modelled: DataFrame, width: int, support: float
) -> DataFrame:
    """One step for every group and start. ``gain`` is by how much it beat the ``lowest`` log determinant so far."""
    moments = {f"m{i}": f"point[{i}]" for i in range(width)}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _lower_triangle_indices(width)
    }
    band = F.floor(BANDS_PER_LOG_UNIT * log(col("distance") + 1e-3)).alias("band")
    bands = (
        with_distance(modelled, width)
        .groupBy("group", "start", "blur", "lowest", band)
        .agg(
            count("*").alias("size"),
            *(expr(f"sum({term})").alias(name) for name, term in moments.items()),
        )
    )

    # The band in which the support ends counts in part, which also settles ties.
    fit = Window.partitionBy("group", "start")
    nearer = F.sum("size").over(fit.orderBy("band")) - col("size")
    weight = _clip_to_unit_interval(
        (ceil(support * F.sum("size").over(fit)) - nearer) / col("size")
    )
    means = (
        bands.withColumn("weight", weight)
        .groupBy("group", "start", "blur", "lowest")
        .agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * size)").alias(name)
                for name in moments
            )
        )
    )

    # Trimming shrinks the covariance of normal data by a known factor.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, width), width + 2
    )

    def covariance(i: int, j: int) -> str:
        return f"{consistency}D * (m{i}_{j} - m{i} * m{j})" + (
            f" + blur[{i}]" if i == j else ""
        )

    means = _with_cholesky_factor(means, width, covariance)
    log_det = 2 * sum(log(col("factor")[_packed_index(i, i)]) for i in range(width))
    return means.select(
        "group",
        "start",
        array(*(f"m{i}" for i in range(width))).alias("centre"),
        "factor",
        log_det.alias("log_det"),
        "blur",
        least("lowest", log_det).alias("lowest"),
        (col("lowest") - log_det).alias("gain"),
    )


def _with_cholesky_factor(
    rows: DataFrame, width: int, covariance: Callable[[int, int], str]
) -> DataFrame:
    """Set ``factor`` to the Cholesky factor of the matrix whose entries ``covariance`` gives as SQL."""
    for i, j in _lower_triangle_indices(width):
        rest = covariance(i, j) + "".join(f" - _l{i}_{k} * _l{j}_{k}" for k in range(j))
        rows = rows.withColumn(
            f"_l{i}_{j}", expr(f"sqrt({rest})" if i == j else f"({rest}) / _l{j}_{j}")
        )
    entries = [f"_l{i}_{j}" for i, j in _lower_triangle_indices(width)]
    return rows.withColumn("factor", array(*entries)).drop(*entries)


def _clip_to_unit_interval(value: Column) -> Column:
    return greatest(lit(0.0), least(lit(1.0), value))


def _lower_triangle_indices(width: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(width) for j in range(i + 1)]


def _packed_index(i: int, j: int) -> int:
    return i * (i + 1) // 2 + j

"""Minimum covariance determinant (MCD) estimates for any number of groups, in SQL.

Fitting uses concentration steps (Rousseeuw and Van Driessen, 1999): select the fraction of a group
nearest to the current estimate and re-estimate from it. The covariance is regularised (Boudt et
al., 2020), so constant features and single-row groups need no special handling.

Each step is one aggregation over all vectors. Their moments are summed into narrow distance bins,
which are selected in ascending order, with a fractional weight for the last. Vectors are never
sampled or sorted, and a task emits at most a few hundred rows per group, regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    rint,
    struct,
)

from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import materialize, temporary_tables

GRID_SCALE = 1024
BINS_PER_DOUBLING = 16
MIN_GAIN = 0.01


def chi_square_probability(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + term) * math.log(half_value)
            - half_value
            - math.lgamma(shape + term + 1)
        )
        for term in range(100 + int(value))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_probability`` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_probability(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def quantize(value: Column) -> Column:
    """Round to a binary grid so that sums are order-independent and medians use little memory."""
    return rint(value * GRID_SCALE) / GRID_SCALE


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``center`` under ``precision``."""
    terms = [
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(dimensions)
    ]
    return expr(f"greatest({' + '.join(terms)}, 0D)")


def _moment_terms(dimensions: int) -> dict[str, str]:
    first_moments = {f"m{i}": f"vector[{i}]" for i in range(dimensions)}
    return first_moments | {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(dimensions)
    }


def _covariance_sql(min_spread: Sequence[float], factor: float) -> str:
    """Build SQL for the row-major regularised covariance from the means of ``_moment_terms``."""
    entries = [
        f"{factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_spread[i] ** 2}D"
        for i, j in product(range(len(min_spread)), repeat=2)
    ]
    return f"array({', '.join(entries)})"


def _invert_covariance(estimates: DataFrame, size: int) -> DataFrame:
    """Replace ``covariance`` with ``precision`` and ``log_det`` using the sweep operator."""
    pivot = f"swept.cells[k * {size} + k]"
    sweep_sql = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', covariance, 'log_det', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (cell, n) -> CASE
                    WHEN n = k * {size} + k THEN -1 / cell
                    WHEN n div {size} = k OR n % {size} = k THEN cell / {pivot}
                    ELSE cell - swept.cells[n - n % {size} + k]
                        * swept.cells[k * {size} + n % {size}] / {pivot}
                END),
                'log_det', swept.log_det + ln({pivot})),
            swept -> named_struct(
                'precision', transform(swept.cells, cell -> -cell), 'log_det', swept.log_det))
    """
    inverted = estimates.withColumn("inverse", expr(sweep_sql))
    return inverted.select("*", "inverse.*").drop("covariance", "inverse")


def _initial_estimates(vectors: DataFrame, min_spread: Sequence[float]) -> DataFrame:
    """Return two estimates per group: mean and covariance, median and small diagonal covariance."""
    axes = range(len(min_spread))
    moments = vectors.groupBy("group").agg(
        *[
            expr(f"avg({term}) AS {name}")
            for name, term in _moment_terms(len(axes)).items()
        ],
        array(*[expr(f"median(vector[{axis}])") for axis in axes]).alias("medians"),
    )
    means = f"array({', '.join(f'm{axis}' for axis in axes)})"
    stack_sql = (
        f"stack(2, 'mean', {means}, {_covariance_sql(min_spread, 1.0)},"
        f" 'median', medians, {_covariance_sql(min_spread, 0.0)}) AS (start, center, covariance)"
    )
    return _invert_covariance(moments.selectExpr("group", stack_sql), len(axes))


def _concentration_step(
    vectors: DataFrame,
    estimates: DataFrame,
    min_spread: Sequence[float],
    support: float,
) -> DataFrame:
    """Run one concentration step per estimate; ``last_log_det`` holds the previous ``log_det``."""
    dimensions = len(min_spread)
    terms = _moment_terms(dimensions)
    distance_bin = floor(BINS_PER_DOUBLING * log2(1 + squared_distance(dimensions)))
    bins = (
        join_dimension(vectors, estimates, "group", "inner")
        .groupBy("group", "start", "log_det", distance_bin.alias("shell"))
        .agg(
            count("*").alias("n"),
            *[expr(f"sum({terms[name]}) AS {name}") for name in terms],
        )
    )
    window = Window.partitionBy("group", "start")
    support_size = ceil(support * F.sum("n").over(window))
    n_preceding = F.sum("n").over(window.orderBy("shell")) - col("n")
    moments = (
        bins.withColumn(
            "share", least((support_size - n_preceding) / col("n"), lit(1.0))
        )
        .filter("share > 0")
        .groupBy("group", "start", col("log_det").alias("last_log_det"))
        .agg(
            *[expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms]
        )
    )
    # Consistency correction: truncating a normal sample shrinks its covariance by this factor.
    squared_radius = chi_square_quantile(support, dimensions)
    consistency_factor = support / chi_square_probability(
        squared_radius, dimensions + 2
    )
    center = array(*[f"m{axis}" for axis in range(dimensions)])
    covariance = expr(_covariance_sql(min_spread, consistency_factor))
    updated = moments.withColumns({"center": center, "covariance": covariance})
    return _invert_covariance(updated.drop(*terms), dimensions)


def fit_robust_covariance(
    vectors: DataFrame,
    min_spread: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Return the MCD estimate (``center``, ``precision`` and ``log_det``) for each ``group``.

    ``vectors`` must have a non-null ``group`` and a ``vector`` array rounded with ``quantize``.
    ``min_spread`` gives a positive standard deviation per dimension, whose square is added to the
    variance. ``support`` is the fraction of each group used for the estimate. Iteration stops when
    no determinant changes by more than about 1%.
    """
    if not 0.5 <= support < 1 or min(min_spread) <= 0:
        raise ValueError(
            "support must be from 0.5 to below 1, and every min_spread positive"
        )
    with temporary_tables(vectors.sparkSession, "concentration") as store:
        estimates = store(_initial_estimates(vectors, min_spread))
        for _ in range(max_steps):
            estimates = store(
                _concentration_step(vectors, estimates, min_spread, support)
            )
            if estimates.filter(f"abs(last_log_det - log_det) > {MIN_GAIN}").isEmpty():
                break
        min_det_estimate = F.min(struct("log_det", "center", "precision")).alias(
            "tightest"
        )
        best = (
            estimates.groupBy("group")
            .agg(min_det_estimate)
            .select("group", "tightest.*")
        )
        return materialize(best, "robust-covariance")

"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The estimate is based on the subset of a group whose covariance has the smallest determinant. It is
found with concentration steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to the
previous estimate, refit, and stop when the determinant no longer decreases. Of three initial
estimates, the best one after two steps is iterated to convergence.

As in the regularized estimator of Boudt et al. (2020), each coordinate is scaled by a robust
per-group scale estimate, and a ridge term on that scale keeps the covariance invertible. The ridge
is 1% of the variance. It is larger only when ties are so frequent that a subset could consist
entirely of tied rows and have zero variance.

Each step is one aggregation of moments by group and narrow distance bucket ("shell"). This reduces
a group of any size to a few hundred rows before the shuffle, so it is never sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations_with_replacement, count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.distributions import chi_squared_critical_value, chi_squared_sf
from oddsmill.operators.joins import skew_join, union_all
from oddsmill.operators.merge import first_per_key
from oddsmill.runtime.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_with_metrics,
)

# Shells are log-spaced: each spans 2% of the squared distance.
_SHELLS_PER_LOG = 50
# A group has converged when a step lowers its determinant by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01
# Reweighting excludes rows beyond the distance with this tail probability under normality.
_REWEIGHTING_TAIL = 0.025
_TRIAL_STEPS, _LEAST_RIDGE = 2, 0.01
# Histogram bin width. Values in the same bin count as ties.
_RESOLUTION = 0.001
# Ratio of the standard deviation to the median absolute deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@leaves_only_its_result
def fit_robustly(
    members: DataFrame, size: int, support: float, reweight: bool = True
) -> DataFrame:
    """Compute MCD estimates per ``stratum`` for the `size`-dimensional vector column ``x``.

    Returns each stratum's ``center`` and its ``precision`` matrix as a row-major array. `support`
    is the fraction of a stratum in the subset; rows tied at its boundary get fractional weights.
    With `reweight`, a final fit uses all rows that are not outliers under the subset's estimate.
    `members` is read on every iteration, so it should be a plain scan.
    """
    support_weight_sql = f"greatest(0D, least(n, {support}D * total - nearer)) / n"
    active_fits = materialize(_starts(members, size))
    converged_fits = []
    for step in count(1):
        fits = _refit(members, active_fits, size, support_weight_sql, support)
        if step == _TRIAL_STEPS:
            fits = first_per_key(fits, ["stratum"], ["log_determinant", "start"])
        fits = fits.withColumn("moving", F.col("moving") | (step < _TRIAL_STEPS))
        fits, metrics = materialize_with_metrics(fits, moving=F.count_if("moving"))
        active_fits = fits.filter("moving")
        converged_fits.append(fits.filter("NOT moving"))
        if not metrics["moving"]:
            break
    fits = union_all(converged_fits)
    if reweight:
        max_shell = _SHELLS_PER_LOG * math.log(
            chi_squared_critical_value(_REWEIGHTING_TAIL, size)
        )
        inlier_weight_sql = f"IF(shell <= {max_shell}D OR nearer = 0, 1D, 0D)"
        fits = _refit(members, fits, size, inlier_weight_sql, 1 - _REWEIGHTING_TAIL)
    return fits.select("stratum", "center", "precision")


def truncated_covariance_ratio(fraction: float, size: int) -> float:
    """Return the covariance ratio of the central `fraction` of a normal sample to the whole."""
    return (
        1 - chi_squared_sf(chi_squared_critical_value(1 - fraction, size), size + 2)
    ) / fraction


def squared_mahalanobis_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center``, given ``precision``."""
    row_terms = (
        f"d[{i}] * ({' + '.join(f'precision[{i * size + j}] * d[{j}]' for j in range(size))})"
        for i in range(size)
    )
    centered_sql = "zip_with(x, center, (value, middle) -> value - middle)"
    return F.expr(
        f"abs(transform(array({centered_sql}), d -> {' + '.join(row_terms)})[0])"
    )


def _starts(members: DataFrame, size: int) -> DataFrame:
    """Build initial fits centered on each stratum's three quartiles, using fine-grained histograms.

    Each coordinate's scale is estimated from the median of its nonzero absolute deviations.
    """
    partition_sql = "PARTITION BY stratum, pos"
    quartile_exprs = (
        f"min(IF(4 * so_far >= {quartile} * total, value, NULL))"
        for quartile in (1, 2, 3)
    )
    mad_sql = "min(IF(off > 0 AND 2 * off_so_far >= all_off, off, NULL))"
    coordinate_stats = (
        members.selectExpr("stratum", "posexplode(x)")
        .groupBy(
            "stratum",
            "pos",
            F.expr(f"rint(col / {_RESOLUTION}D) * {_RESOLUTION}D").alias("value"),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_sql} ORDER BY value) AS so_far",
            f"sum(count) OVER ({partition_sql}) AS total",
        )
        .selectExpr(
            "*",
            f"abs(value - min(IF(2 * so_far >= total, value, NULL)) OVER ({partition_sql})) off",
        )
        .selectExpr(
            "*",
            f"sum(IF(off > 0, count, 0)) OVER ({partition_sql} ORDER BY off) AS off_so_far",
            f"sum(IF(off > 0, count, 0)) OVER ({partition_sql}) AS all_off",
        )
        .groupBy("stratum", "pos")
        .agg(
            F.expr(f"{_array_sql(quartile_exprs)} AS quartiles"),
            F.expr(
                f"pow(coalesce({_MAD_SCALE_FACTOR}D * {mad_sql}, 1), 2) AS variance"
            ),
            F.expr("least(1, 2 * (max(count) - 1) / max(total)) AS ties"),
        )
        .selectExpr("*", f"variance * greatest({_LEAST_RIDGE}D, ties * ties) AS ridge")
    )
    precision_exprs = (
        f"1 / sides[{i}].variance" if i == j else "0D"
        for i, j in product(range(size), repeat=2)
    )
    return (
        coordinate_stats.groupBy("stratum")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(pos, quartiles, variance, ridge))) AS sides"
            )
        )
        .selectExpr("*", "explode(sequence(0, 2)) AS start")
        .selectExpr(
            "stratum",
            "start",
            "transform(sides, one -> one.quartiles[start]) AS center",
            f"{_array_sql(precision_exprs)} AS precision",
            "sides.ridge AS ridge",
            "double('inf') AS log_determinant",
        )
    )


def _refit(
    members: DataFrame, fits: DataFrame, size: int, weight_sql: str, fraction: float
) -> DataFrame:
    """Re-estimate each fit from its per-shell moments, weighted by `weight_sql`.

    `weight_sql` may reference the shell index ``shell``, its row count ``n``, the row count of
    closer shells ``nearer`` and the stratum's row count ``total``. `fraction` is the central
    fraction of a normal sample that these weights would retain.
    """
    moments = {f"sum_{i}": f"x[{i}]" for i in range(size)} | {
        f"sum_{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(size), 2)
    }
    shell = F.floor(
        _SHELLS_PER_LOG * F.log(squared_mahalanobis_distance(size) + 1e-3)
    ).alias("shell")
    means = (
        skew_join(members, fits, ["stratum"], "inner")
        .groupBy("stratum", "start", shell)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({sql}) {name}") for name, sql in moments.items()),
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY stratum, start ORDER BY shell) - n AS nearer",
            "sum(n) OVER (PARTITION BY stratum, start) AS total",
        )
        .withColumn("weight", F.expr(weight_sql))
        .groupBy("stratum", "start")
        .agg(
            *(
                F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            )
        )
        .join(
            fits.select("stratum", "start", "ridge", "log_determinant"),
            ["stratum", "start"],
        )
    )
    truncation_ratio = truncated_covariance_ratio(fraction, size)
    covariance_sql = _array_sql(
        f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j}) / {truncation_ratio}D"
        + (i == j) * f" + ridge[{i}]"
        for i, j in product(range(size), repeat=2)
    )
    center_sql = _array_sql(f"sum_{i}" for i in range(size))
    return means.selectExpr(
        "*", f"{_invert_matrix_sql(covariance_sql, size)} AS inverse"
    ).selectExpr(
        "stratum",
        "start",
        f"{center_sql} AS center",
        "inverse.matrix AS precision",
        "ridge",
        f"log_determinant - inverse.log_determinant > {_CONVERGENCE_TOLERANCE}D AS moving",
        "inverse.log_determinant",
    )


def _invert_matrix_sql(matrix_sql: str, size: int) -> str:
    """Build SQL for the Gauss-Jordan inverse and log determinant of a positive definite matrix."""
    pivot = f"state.matrix[k * {size + 1}]"
    row = f"(place DIV {size})"
    column = f"(place % {size})"
    pivot_row_entry = f"state.matrix[k * {size} + {column}]"
    pivot_column_entry = f"state.matrix[{row} * {size} + k]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('matrix', CAST({matrix_sql} AS array<double>), 'log_determinant', 0D),
        (state, k) -> named_struct(
            'matrix', transform(state.matrix, (entry, place) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                WHEN {row} = k THEN entry / {pivot}
                WHEN {column} = k THEN -entry / {pivot}
                ELSE entry - {pivot_column_entry} * {pivot_row_entry} / {pivot} END),
            'log_determinant', state.log_determinant + ln({pivot})))"""


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"

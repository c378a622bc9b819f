"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999). Starting
from medians and quartiles, each concentration step refits a group to the rows nearest under its previous fit, lowering
the determinant until convergence. A step is a single aggregation: rows are summed into narrow distance bins (shells),
and the innermost bins are selected, the last one fractionally. A group's rows are therefore never sorted or collected
in one task.

Small groups have too few rows for a reliable covariance estimate, so each fit is shrunk towards that of a parent group,
similar to Boudt et al., "The Minimum Regularized Covariance Determinant Estimator" (2020). The shrinkage weights decay
smoothly as the group grows.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.workspace import store
from liftledger.operators.joins import skew_join

# ``whitening`` is the inverse Cholesky factor of the covariance, in row-major order.
_FIT_SCHEMA = "center array<double>, whitening array<double>, log_determinant double"
_SHELLS_PER_DOUBLING = 16
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_CONVERGENCE_TOLERANCE = 0.05
# Row counts at which a group's own center and covariance get about the same weight as its parent's.
_ROWS_FOR_CENTER, _ROWS_FOR_COVARIANCE = 20, 50
_MAX_BROADCAST_GROUPS = 50_000


def chi_square_quantile(n_dims: int, normal_quantile: float) -> float:
    """Convert a standard normal quantile to a chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * n_dims)
    return n_dims * (1 - variance + normal_quantile * variance**0.5) ** 3


def consistency_factor(n_dims: int, support_fraction: float) -> float:
    """Return the variance ratio of normal data to its innermost ``support_fraction`` (Croux and Haesbroeck, 1999)."""
    normal = NormalDist()
    variance = 2 / (9 * (n_dims + 2))
    cutoff = chi_square_quantile(n_dims, normal.inv_cdf(support_fraction))
    return support_fraction / normal.cdf(
        ((cutoff / (n_dims + 2)) ** (1 / 3) - 1 + variance) / variance**0.5
    )


def fit_groups(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 8,
) -> DataFrame:
    """Fit an MCD estimate to the innermost ``support_fraction`` of each ``group`` in ``points``.

    The ``point`` column is an array of doubles. If a ``parent`` column is present and not null, the group's fit is
    shrunk towards that parent's. ``min_stddevs`` is the minimum standard deviation of each coordinate, which keeps the
    covariance nonsingular even if most points are identical. The result carries a broadcast hint if there are at most
    ``_MAX_BROADCAST_GROUPS`` groups.
    """
    if "parent" not in points.columns:
        points = points.withColumn(
            "parent", F.lit(None).cast(points.schema["group"].dataType)
        )
    fits = store(_fit_from_quartiles(points, min_stddevs))
    maybe_broadcast = (
        F.broadcast if fits.count() <= _MAX_BROADCAST_GROUPS else lambda df: df
    )
    for _ in range(max_steps):
        fits = store(
            _run_concentration_step(
                points, maybe_broadcast(fits), min_stddevs, support_fraction
            )
        )
        if fits.filter(F.abs("change") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    return maybe_broadcast(fits)


def with_distances(points: DataFrame, fits: DataFrame, n_dims: int) -> DataFrame:
    """Join each point to its group's fit and add the squared Mahalanobis ``distance``."""
    joined_df = skew_join(points, fits, "group")
    centered_exprs = [f"(point[{axis}] - center[{axis}])" for axis in range(n_dims)]
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * n_dims + axis}] * {centered_exprs[axis]}"
            for axis in range(row + 1)
        )
        for row in range(n_dims)
    )
    return joined_df.withColumn(
        "distance", F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
    )


def _fit_from_quartiles(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    def compute_quartiles(axis: int) -> Column:
        # Round to a grid to limit memory use, since an exact percentile keeps every distinct value.
        grid_step = min_stddevs[axis] / 4
        return F.percentile(
            F.rint(F.col("point")[axis] / grid_step) * grid_step, [0.25, 0.5, 0.75]
        )

    axes = range(len(min_stddevs))
    quartiles_df = points.groupBy("group").agg(
        F.array(*map(compute_quartiles, axes)).alias("quartiles")
    )
    lower, median, upper = (
        [F.col("quartiles")[axis][index] for axis in axes] for index in range(3)
    )
    stddevs = [
        F.hypot((upper[axis] - lower[axis]) / _NORMAL_IQR, min_stddevs[axis])
        for axis in axes
    ]
    return quartiles_df.select(
        "group",
        F.array(*median).alias("center"),
        F.array(
            *(
                1 / stddevs[row] if row == axis else F.lit(0.0)
                for row in axes
                for axis in axes
            )
        ).alias("whitening"),
        F.lit(float("inf")).alias("log_determinant"),
    )


def _run_concentration_step(
    points: DataFrame,
    fits: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one concentration step. The moments are the sums of all pairwise products of ``[1, *point]``."""
    factors = [F.lit(1.0), *(F.col("point")[axis] for axis in range(len(min_stddevs)))]
    moments = F.array(
        *(
            F.sum(left * right)
            for left, right in combinations_with_replacement(factors, 2)
        )
    )
    shell = F.floor(_SHELLS_PER_DOUBLING * F.log2(1 + F.col("distance"))).alias("shell")
    distances_df = with_distances(points, fits, len(min_stddevs))
    shells = distances_df.groupBy("group", "parent", "log_determinant", shell).agg(
        moments.alias("moments")
    )
    parent_fits = fits.select(
        F.col("group").alias("parent"),
        F.struct("center", "whitening").alias("parent_fit"),
    )

    def refit_group(group: pa.Table) -> pa.Table:
        return _refit(group.sort_by("shell"), np.array(min_stddevs), support_fraction)

    schema = f"group {points.schema['group'].dataType.simpleString()}, {_FIT_SCHEMA}, change double"
    return (
        skew_join(shells, parent_fits, "parent")
        .groupBy("group")
        .applyInArrow(refit_group, schema)
    )


def _refit(
    shells: pa.Table, min_stddevs: np.ndarray, support_fraction: float
) -> pa.Table:
    moments = np.array(shells["moments"].to_pylist())
    counts = moments[:, 0]
    cumulative_counts = np.cumsum(moments[:, 0])
    shell_weights = (
        (np.ceil(support_fraction * cumulative_counts[-1]) - cumulative_counts + counts)
        / counts
    ).clip(0, 1)
    means = np.zeros((len(min_stddevs) + 1,) * 2)
    upper_indices = np.triu_indices(len(means))
    means[upper_indices] = means.T[upper_indices] = (
        shell_weights @ moments / (shell_weights @ counts)
    )
    center = means[0, 1:]
    covariance = (means[1:, 1:] - np.outer(center, center)) * consistency_factor(
        len(min_stddevs), support_fraction
    )
    if parent_fit := shells["parent_fit"][0].as_py():
        center, covariance = _shrink_toward_parent(
            center, covariance, cumulative_counts[-1], parent_fit
        )

    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(min_stddevs, min_stddevs)
    )
    cholesky_factor = np.linalg.cholesky(
        eigenvectors
        * eigenvalues.clip(1)
        @ eigenvectors.T
        * np.outer(min_stddevs, min_stddevs)
    )
    log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
    return pa.table(
        {
            "group": shells["group"][:1],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "change": [log_determinant - shells["log_determinant"][0].as_py()],
        }
    )


def _shrink_toward_parent(
    center: np.ndarray, covariance: np.ndarray, n_rows: float, parent_fit: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink a group's center and covariance towards its parent's fit.

    With only a few rows the parent dominates, while a few dozen are enough to estimate the group's own center. In
    between, the covariance is inflated to cover both centers.
    """
    center_weight = 1 / (1 + (_ROWS_FOR_CENTER / n_rows) ** 4)
    covariance_weight = center_weight * n_rows / (n_rows + _ROWS_FOR_COVARIANCE)
    whitening = np.reshape(parent_fit["whitening"], covariance.shape)
    center_diff = center - parent_fit["center"]
    shrunk_covariance = covariance_weight * covariance + (
        1 - covariance_weight
    ) * np.linalg.inv(whitening.T @ whitening)
    return center - (
        1 - center_weight
    ) * center_diff, shrunk_covariance + center_weight * (1 - center_weight) * np.outer(
        center_diff, center_diff
    )

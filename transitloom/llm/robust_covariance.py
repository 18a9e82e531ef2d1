"""Minimum covariance determinant (MCD) estimation for many strata at once, in pure Spark SQL.

The estimate is the mean and covariance of the most concentrated `support` fraction of a stratum's points. It is
computed by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise median.
Each step computes distances under the current estimate, selects the closest fraction of points and refits on them.

Each step takes one scan. Moments are aggregated into narrow distance bins before the shuffle, which reduces a
stratum of any size to a few hundred rows.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.scratch import store

# Each estimate is about 0.5 KB. Above this many strata, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_STRATA = 50_000
_SHELLS_PER_LOG_UNIT = 32
# Stop iterating once no stratum's determinant decreases by more than roughly this fraction.
_CONVERGENCE_TOLERANCE = 0.02


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of the `point` column under the `estimate` column."""
    deltas = [f"(point[{i}] - estimate.center[{i}])" for i in range(n_dimensions)]
    terms = (
        f"{1 if i == j else 2} * estimate.precision[{i * n_dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    )
    return F.greatest(
        F.expr(" + ".join(terms)), F.when(F.col("estimate").isNotNull(), 0.0)
    )


def estimate_robust_covariance(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    min_points: int = 50,
    max_steps: int = 20,
) -> DataFrame:
    """Return a lookup table of `stratum` and `estimate` (`center`, row-major `precision`, `log_determinant`).

    `points` must contain `stratum` and `point`, an array of doubles within a modest range. Strata with fewer than
    `min_points` are omitted. `min_stddevs` gives a standard deviation per dimension whose square is added to the
    diagonal, keeping the covariance invertible when most points have the same value.
    """
    n = len(min_stddevs)
    # Round to limit the number of distinct values the exact median must hold in memory.
    medians = F.array(
        *(F.median(F.rint(F.col("point")[i] * 100)) / 100 for i in range(n))
    )
    initial_precision = [
        1 / min_stddevs[i] ** 2 if i == j else 0.0
        for i, j in product(range(n), repeat=2)
    ]
    initial_estimate = F.struct(
        medians.alias("center"),
        F.lit(initial_precision).alias("precision"),
        F.lit(float("inf")).alias("log_determinant"),
    )
    strata = points.groupBy("stratum").agg(
        initial_estimate.alias("estimate"), F.count("*").alias("n_points")
    )
    estimates = store(
        strata.filter(F.col("n_points") >= min_points).withColumn(
            "settled", F.lit(False)
        )
    )
    maybe_broadcast = (
        F.broadcast if estimates.count() <= _MAX_BROADCAST_STRATA else lambda df: df
    )

    for _ in range(max_steps):
        unconverged = estimates.filter("NOT settled")
        if unconverged.isEmpty():
            break
        updated = _run_concentration_step(
            points.join(maybe_broadcast(unconverged), "stratum"), min_stddevs, support
        )
        estimates = store(updated.unionByName(estimates.filter("settled")))
    return maybe_broadcast(estimates.select("stratum", "estimate"))


def _run_concentration_step(
    points: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    n = len(min_stddevs)
    moments = {f"m{i}": f"point[{i}]" for i in range(n)}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(n), 2)
    }
    distance_bin = F.floor(
        F.log1p(squared_mahalanobis_distance(n)) * _SHELLS_PER_LOG_UNIT
    )
    bin_moments = points.groupBy(
        "stratum",
        "n_points",
        F.col("estimate.log_determinant").alias("before"),
        distance_bin.alias("shell"),
    ).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )

    # The bin that straddles the support cutoff gets a fractional weight.
    n_closer = "sum(n) OVER (PARTITION BY stratum ORDER BY shell) - n"
    weighted_bins = bin_moments.selectExpr(
        "*",
        f"greatest(0, least(1, ({support}D * n_points - ({n_closer})) / n)) AS share",
    )
    means = weighted_bins.groupBy("stratum", "n_points", "before").agg(
        *(F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in moments)
    )

    # Consistency correction: using only the central points of a normal distribution underestimates its covariance.
    correction = support / _chi_square_cdf(chi_square_quantile(support, n), n + 2)
    covariance = (
        F.expr(f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}") * correction
        + (min_stddevs[i] ** 2 if i == j else 0.0)
        for i, j in product(range(n), repeat=2)
    )
    inverted = means.withColumn("inverse", _invert_matrix(F.array(*covariance), n))
    center = ", ".join(f"m{i}" for i in range(n))
    return inverted.selectExpr(
        "stratum",
        f"struct(array({center}) AS center, inverse.matrix AS precision, inverse.log_determinant) AS estimate",
        "n_points",
        f"inverse.log_determinant > before - {_CONVERGENCE_TOLERANCE} AS settled",
    )


def _invert_matrix(matrix: Column, n: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct of the inverse `matrix` and the input's `log_determinant`.
    """

    def apply_pivot(state: Column, k: Column) -> Column:
        entries = state["matrix"]
        pivot = entries[k * n + k]

        def update_entry(entry: Column, index: Column) -> Column:
            row = F.floor(index / n).cast("int")
            column = index % n
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, entry / pivot)
                .when(column == k, -entry / pivot)
                .otherwise(
                    entry - entries[row * n + k] * entries[k * n + column] / pivot
                )
            )

        log_determinant = state["log_determinant"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("matrix"),
            log_determinant.alias("log_determinant"),
        )

    initial_state = F.struct(
        matrix.alias("matrix"), F.lit(0.0).alias("log_determinant")
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), initial_state, apply_pivot)

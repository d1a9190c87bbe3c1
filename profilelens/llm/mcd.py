"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its points with the
smallest covariance determinant, which makes it robust to outliers. It is computed by concentration
steps (Rousseeuw and Van Driessen, 1999): select the points closest to the current estimate, refit
on them, and repeat until the determinant converges. Each group is initialized twice, from its
sample moments and from its quartiles, and the result with the lower determinant is used.

Every covariance is regularized by adding the identity matrix, so a constant feature cannot make it
singular. Features should be scaled so that 1 is the smallest meaningful standard deviation.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelens.llm.shuffles import lookup_join, num_partitions_for, stage

# Points are ranked with a log-scale histogram of squared distances, at this many bins per log unit.
_BINS_PER_LOG = 64
_GROUPS_PER_FILE = 20_000
_POOLED_GROUP = 0


def robust_distances(
    points: DataFrame,
    feature_cols: Sequence[str],
    support_fraction: float = 0.75,
    min_group_size: int = 50,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Compute the robust Mahalanobis `distance` of each point within its group.

    `points` must be materialized and have a `doc_id` and a non-zero `group`. Estimates use
    `support_fraction` of a group's points. Groups smaller than `min_group_size` fall back to the
    pooled estimate over all points; if the pool is also too small, the result is empty.
    Iteration stops once every log-determinant changes by less than `tolerance`.
    """
    n_features = len(feature_cols)
    points = points.select(
        "doc_id",
        "group",
        *(F.col(name).alias(f"x{i}") for i, name in enumerate(feature_cols)),
    )
    pooled = points.withColumn(
        "group", F.explode(F.array("group", F.lit(_POOLED_GROUP)))
    )
    counts = pooled.groupBy("group").agg(F.count("*").alias("n_rows"))
    groups = stage(counts.filter(F.col("n_rows") >= min_group_size))
    n_groups = groups.count()
    correction = consistency_factor(support_fraction, n_features)

    def join_on_group(
        df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(df, lookup, "group", 2 * n_groups, how)

    def materialize(estimates: DataFrame) -> DataFrame:
        return stage(estimates.coalesce(num_partitions_for(n_groups, _GROUPS_PER_FILE)))

    estimates = materialize(
        _initial_estimates(join_on_group(pooled, groups), n_features)
    )
    for _ in range(max_steps):
        distances = _with_squared_distance(join_on_group(pooled, estimates), n_features)
        estimates = materialize(
            _run_concentration_step(distances, n_features, support_fraction, correction)
        )
        if estimates.filter(
            F.abs(F.col("log_det") - F.col("previous")) >= tolerance
        ).isEmpty():
            break

    rank = F.row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    best_estimates = estimates.withColumn("rank", rank).filter("rank = 1")
    reference_group = F.when(F.isnull("n_rows"), _POOLED_GROUP).otherwise(
        F.col("group")
    )
    joined = join_on_group(
        join_on_group(points, groups, "left").withColumn("group", reference_group),
        best_estimates,
    )
    distance = F.sqrt("squared").alias("distance")
    return _with_squared_distance(joined, n_features).select("doc_id", distance)


def consistency_factor(support_fraction: float, n_features: int) -> float:
    """Return the factor that corrects MCD's underestimate of the covariance of normal data."""
    if not 0.5 <= support_fraction < 1:
        raise ValueError(
            "the support must be at least a half and less than all of the points"
        )
    low, high = 0.0, 10.0 * n_features + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _chi_square_cdf(mid, n_features) < support_fraction
            else (low, mid)
        )
    return support_fraction / _chi_square_cdf(low, n_features + 2)


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using its power series."""
    powers = (dof / 2 + n for n in range(int(value) + 50))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _moment_terms(n_features: int) -> dict[str, str]:
    """Return the SQL terms whose sums are sufficient statistics for the mean and covariance."""
    sums = {f"sum{i}": f"x{i}" for i in range(n_features)}
    return {
        "n": "1D",
        **sums,
        **{
            f"sum{i}_{j}": f"x{i} * x{j}"
            for i, j in _lower_triangle_indices(n_features)
        },
    }


def _sum_expressions(terms: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _initial_estimates(points: DataFrame, n_features: int) -> DataFrame:
    # Round to limit cardinality, since an exact percentile holds every distinct value in memory.
    quartiles = [
        F.percentile(F.rint(8 * F.col(f"x{i}")) / 8, [0.25, 0.5, 0.75]).alias(f"q{i}")
        for i in range(n_features)
    ]
    summary = points.groupBy("group").agg(
        *_sum_expressions(_moment_terms(n_features)), *quartiles
    )
    moment_estimates = _estimates_from_moments(
        summary.withColumn("start", F.lit(0)), n_features, 1.0
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    quartile_estimates = _build_estimates(
        summary.withColumn("start", F.lit(1)),
        n_features,
        mean=lambda i: f"q{i}[1]",
        covariance=lambda i, j: (
            f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
        ),
    )
    return moment_estimates.unionByName(quartile_estimates)


def _run_concentration_step(
    distances: DataFrame, n_features: int, support_fraction: float, correction: float
) -> DataFrame:
    """Refit the estimates on the closest points, keeping the old log-determinant as `previous`.

    Points are pre-aggregated by bin before the shuffle, so a task only receives a group's
    histogram. The bin at the support cutoff gets a fractional weight, which also handles ties.
    """
    keys = ("group", "start", "previous")
    bin_number = F.floor(F.log1p("squared") * _BINS_PER_LOG).alias("bin")
    window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(window.orderBy("bin")) - F.col("n")
    bin_weight = F.least(
        (support_fraction * F.sum("n").over(window) - n_closer) / F.col("n"), F.lit(1.0)
    )
    moments = (
        distances.withColumn("previous", F.col("log_det"))
        .groupBy(*keys, bin_number)
        .agg(*_sum_expressions(_moment_terms(n_features)))
        .withColumn("part", bin_weight)
        .filter("part > 0")
        .groupBy(*keys)
        .agg(
            *_sum_expressions(
                {name: f"part * {name}" for name in _moment_terms(n_features)}
            )
        )
    )
    return _estimates_from_moments(moments, n_features, correction, "previous")


def _estimates_from_moments(
    moments: DataFrame, n_features: int, correction: float, *passthrough_cols: str
) -> DataFrame:
    return _build_estimates(
        moments,
        n_features,
        lambda i: f"sum{i} / n",
        lambda i, j: f"{correction}D * (sum{i}_{j} - sum{i} * sum{j} / n) / n",
        *passthrough_cols,
    )


def _build_estimates(
    df: DataFrame,
    n_features: int,
    mean: Callable[[int], str],
    covariance: Callable[[int, int], str],
    *passthrough_cols: str,
) -> DataFrame:
    """Compute the means, and the Cholesky factor (`root`) and `log_det` of covariance + I."""
    columns = [f"{mean(i)} AS mean{i}" for i in range(n_features)]
    for i, j in _lower_triangle_indices(n_features):
        residual = " - ".join(
            [covariance(i, j), *(f"root{i}_{k} * root{j}_{k}" for k in range(j))]
        )
        entry = f"sqrt({residual} + 1)" if i == j else f"({residual}) / root{j}_{j}"
        columns.append(f"{entry} AS root{i}_{j}")
    log_det = " + ".join(f"2 * ln(root{i}_{i})" for i in range(n_features))
    return df.selectExpr(
        "group", "start", *passthrough_cols, *columns, f"{log_det} AS log_det"
    )


def _with_squared_distance(df: DataFrame, n_features: int) -> DataFrame:
    """Whiten each point by forward substitution and add its `squared` Mahalanobis distance."""
    whitened = []
    for i in range(n_features):
        residual = " - ".join(
            [f"x{i} - mean{i}", *(f"root{i}_{k} * z{k}" for k in range(i))]
        )
        whitened.append(f"({residual}) / root{i}_{i} AS z{i}")
    squared_distance = " + ".join(f"z{i} * z{i}" for i in range(n_features))
    return df.selectExpr("*", *whitened, f"{squared_distance} AS squared")

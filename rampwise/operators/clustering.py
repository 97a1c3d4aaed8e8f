"""Deterministic k-means that is independent of how the input is partitioned.

MLlib seeds its centroids per partition, so the same points in a different file layout produce
different clusters. Here, sampling is based on a hash of each point. Each pass scans all points for
several trials at once, and only centroids and their statistics are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from rampwise.functions.columns import quoted

NUM_TRIALS = 10
# After this many Lloyd iterations, only the trial with the lowest squared error continues.
TRIAL_ITERATIONS = 4


def k_means(
    points: DataFrame,
    feature_columns: Sequence[str],
    num_clusters: int,
    identity: Sequence[str] | None = None,
    tolerance: float = 0.005,
    max_passes: int = 200,
) -> Column:
    """Return an expression for each point's zero-based cluster index. Scans `points` once per pass.

    Initial centroids and replacements for empty clusters are sampled from all points as in
    k-means++. Lloyd's algorithm runs until the fraction of reassigned points is at most
    `tolerance`, and raises `ArithmeticError` if it does not converge within `max_passes`. Fewer
    than `num_clusters` clusters are returned only if there are too few distinct points. Sampling
    hashes the `identity` columns: pass the raw columns if the features have floating-point noise.
    """
    space = _FeatureSpace(
        points,
        list(map(quoted, feature_columns)),
        list(map(quoted, identity or feature_columns)),
    )
    # Shape: (trial, cluster, feature). Infinity marks an uninitialized centroid.
    centroids = np.full((NUM_TRIALS, num_clusters, len(feature_columns)), np.inf)
    for cluster in range(num_clusters):
        for trial, point in space.draw(centroids, seed=cluster):
            centroids[trial, cluster] = point
    if np.isinf(centroids).any():
        return space.nearest(centroids[:1], lit(0))

    prev_centroids = None
    for iteration in range(max_passes):
        means, sizes, reassigned, costs = space.lloyd_pass(centroids, prev_centroids)
        if len(centroids) == 1 and reassigned.sum() <= tolerance * sizes.sum():
            return space.nearest(prev_centroids, lit(0))
        prev_centroids = centroids if sizes.all() else None
        centroids = means
        if not sizes.all():
            for trial, point in space.draw(centroids, seed=num_clusters + iteration):
                centroids[trial, np.flatnonzero(sizes[trial] == 0)[:1]] = point
        if iteration + 1 == TRIAL_ITERATIONS:
            prev_centroids = None
            centroids = centroids[[costs.sum(axis=1).astype(np.float32).argmin()]]
    raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")


@dataclass(frozen=True)
class _FeatureSpace:
    points: DataFrame
    axes: list[str]
    identity: list[str]

    def nearest(self, centroids: np.ndarray, trial: Column) -> Column:
        return _argmin(self._distances(centroids, trial))

    def draw(self, centroids: np.ndarray, seed: int) -> list:
        """Sample one point per trial, weighted by squared distance to its nearest centroid."""
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), "_trial", *self.identity), 12
        )
        weight = least(array_min("_distances"), lit(1e300))
        sampling_key = try_divide(-log((hash_bits + 0.5) / float(1 << 52)), weight)
        sampled_point = min_by(array(*self.axes), sampling_key).alias("point")
        return (
            self._in_trials(centroids)
            .groupBy("_trial")
            .agg(sampled_point)
            .dropna()
            .collect()
        )

    def lloyd_pass(
        self, centroids: np.ndarray, prev_centroids: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the mean, size, reassigned point count and cost for each trial and cluster."""
        prev_cluster = (
            lit(-1)
            if prev_centroids is None
            else self.nearest(prev_centroids, col("_trial"))
        )
        stats_df = (
            self._in_trials(centroids)
            .withColumn("_cluster", _argmin(col("_distances")))
            .groupBy("_trial", "_cluster")
            .agg(
                array(*map(avg, self.axes)),
                count("*"),
                count_if(col("_cluster") != prev_cluster),
                F.sum(array_min("_distances")),
            )
        )
        means = np.full_like(centroids, np.inf)
        stats = np.zeros((3, *centroids.shape[:2]))
        for trial, cluster, mean, *cluster_stats in stats_df.collect():
            means[trial, cluster], stats[:, trial, cluster] = mean, cluster_stats
        return means, *stats

    def _in_trials(self, centroids: np.ndarray) -> DataFrame:
        trials = self.points.withColumn(
            "_trial", expr(f"explode(sequence(0, {len(centroids) - 1}))")
        )
        return trials.withColumn(
            "_distances", self._distances(centroids, col("_trial"))
        )

    def _distances(self, centroids: np.ndarray, trial: Column) -> Column:
        """Return an array of squared distances to the trial's centroids.

        Centroids are embedded as array literals so that all passes reuse the same generated code.
        """

        def compute_offset(axis: str, per_trial: np.ndarray) -> Column:
            literals = ", ".join(f"double('{value!r}')" for value in per_trial.tolist())
            return col(axis) - get(expr(f"array({literals})"), trial)

        by_cluster = centroids.transpose(1, 2, 0)
        return array(
            *(
                sum(d * d for d in map(compute_offset, self.axes, centroid))
                for centroid in by_cluster
            )
        )


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")

"""Clustering of flights by workload, so that each cluster can have its own handling plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count

from rampwise.functions.columns import alias_columns
from rampwise.operators.clustering import k_means
from rampwise.operators.distributions import with_z_scores
from rampwise.operators.ranking import top_n_rows
from rampwise.schema import DAY, ROW_ID, WORKLOAD_FEATURES
from rampwise.sources.scratch import materialize


def cluster_by_workload(
    flights: DataFrame,
    features: Sequence[str] = WORKLOAD_FEATURES,
    num_clusters: int = 5,
) -> DataFrame:
    """Cluster scorable flights using k-means on their z-scored features.

    Clusters are numbered in order of their lowest `row_id`. `distance` is the Euclidean distance
    to the cluster centroid.
    """
    scorable = materialize(
        flights.dropna(subset=[DAY, *features]).select(ROW_ID, *features)
    )
    points = materialize(with_z_scores(scorable, features))
    z_columns = [f"{name}_z" for name in features]
    members = points.withColumn(
        "cluster", k_means(points, z_columns, num_clusters, identity=features)
    )

    aggregations = {"first_flight": F.min(ROW_ID), "cluster_flights": count("*")}
    aggregations |= {f"{column}_mean": avg(column) for column in z_columns}
    clusters = members.groupBy("cluster").agg(*alias_columns(aggregations))
    ranked_clusters = top_n_rows(clusters, [col("first_flight")], num_clusters)
    squared_distance = " + ".join(
        f"pow({column} - {column}_mean, 2)" for column in z_columns
    )
    return members.join(broadcast(ranked_clusters), "cluster").selectExpr(
        ROW_ID,
        "int(place) AS cluster_id",
        "cluster_flights",
        f"sqrt({squared_distance}) AS distance",
    )

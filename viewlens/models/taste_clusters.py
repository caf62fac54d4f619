"""Segment the audience with k-means over each contract's content type shares.

MLlib's k-means uses random initialization. This implementation initializes clusters by most-watched
type and refines them from there, so cluster ids and their meaning are stable across runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    least,
)

from viewlens.functions.content import CONTENT_TYPES, TYPE_COLUMNS, total_seconds
from viewlens.models.artefacts import load_json, save_json
from viewlens.operators.viewing import type_totals

SHARES = [TYPE_COLUMNS[content_type] for content_type in CONTENT_TYPES]
CLUSTERS = range(len(SHARES))


def content_type_shares(views: DataFrame) -> DataFrame:
    """Compute each type's share of a contract's positive durations, for contracts that have any."""
    totals = type_totals(views.filter("TotalDuration > 0"))
    return totals.withColumns({name: col(name) / total_seconds() for name in SHARES})


@dataclass(frozen=True)
class Centroids:
    """The centroid vector of each cluster, with components in the order of ``SHARES``."""

    mixes: dict[int, list[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Centroids:
        """Load centroids written by ``save``."""
        saved = load_json(spark, folder, "centres")
        return cls(
            {
                int(cluster_id): [centroid[name] for name in SHARES]
                for cluster_id, centroid in saved.items()
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the centroids to ``<folder>/centres.json``, with shares keyed by content type."""
        payload = {
            cluster_id: dict(zip(SHARES, centroid))
            for cluster_id, centroid in self.mixes.items()
        }
        save_json(spark, folder, "centres", payload)

    def distances(self) -> Column:
        """Return an array of a row's squared distances to the centroids; null for missing ones."""
        exprs = ["CAST(NULL AS DOUBLE)" for _ in CLUSTERS]
        for cluster_id, centroid in self.mixes.items():
            exprs[cluster_id] = " + ".join(
                f"pow({name} - {x!r}D, 2)" for name, x in zip(SHARES, centroid)
            )
        return expr(f"array({', '.join(exprs)})")

    def nearest(self) -> Column:
        """Return the id of the cluster whose centroid is nearest to the row."""
        distances = self.distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def _clamped_mean(share: str) -> Column:
    """Return the mean clamped to [min, max], so identical values have no rounding error."""
    return least(greatest(avg(share), F.min(share)), F.max(share))


def _update_centroids(
    shares_df: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centroids, float]:
    """Return the new centroids and the fraction of contracts that changed cluster."""
    stats = (
        shares_df.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            array(*map(_clamped_mean, SHARES)).alias("mix"),
            count("*").alias("members"),
            count_if(col("cluster") != previous_cluster).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in stats) / max(
        1, sum(row.members for row in stats)
    )
    return (
        Centroids({row.cluster: row.mix for row in sorted(stats)}),
        reassigned_fraction,
    )


def _reseed_empty_cluster(shares_df: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster with the point farthest from all centroids, if its distance > 0."""
    empty_ids = [
        cluster_id for cluster_id in CLUSTERS if cluster_id not in centroids.mixes
    ]
    if not empty_ids:
        return centroids
    min_distances = shares_df.select(
        array_min(centroids.distances()).alias("gap"), *SHARES
    )
    farthest = (
        min_distances.filter(col("gap") > 0).orderBy(desc("gap"), *SHARES).first()
    )
    return (
        Centroids(centroids.mixes | {empty_ids[0]: list(farthest[1:])})
        if farthest
        else centroids
    )


def fit_clusters(
    shares_df: DataFrame, tolerance: float = 0.005
) -> tuple[DataFrame, Centroids]:
    """Return each contract's ``cluster`` and squared ``distance`` to it, along with the centroids.

    Iterates until the fraction of contracts nearer to another centroid is at most ``tolerance``.
    Each iteration is one aggregation over ``shares_df``, which should be materialized.
    """
    cluster = (array_position(array(*SHARES), greatest(*SHARES)) - 1).cast("int")
    centroids, _ = _update_centroids(shares_df, cluster, cluster)
    while True:
        reseeded = _reseed_empty_cluster(shares_df, centroids)
        next_centroids, reassigned_fraction = _update_centroids(
            shares_df, reseeded.nearest(), cluster
        )
        if reseeded == centroids and reassigned_fraction <= tolerance:
            break
        cluster = reseeded.nearest()
        centroids = next_centroids
    distance = get(centroids.distances(), "cluster").alias("distance")
    return (
        shares_df.withColumn("cluster", cluster).select(
            "Contract", "cluster", distance
        ),
        centroids,
    )

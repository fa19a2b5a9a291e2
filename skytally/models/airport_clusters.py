"""Cluster airports by their mix of delay causes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from skytally.functions.labels import DELAY_CAUSES
from skytally.operators.marts import AIRPORT_DELAY_CAUSES
from skytally.session import run_concurrently
from skytally.sources.scratch import materialize

CAUSE_SHARE_COLUMNS = {
    f"{cause.removesuffix('_delay')}_share": f"sum_{cause}" for cause in DELAY_CAUSES
}


def cluster_by_cause_mix(
    airport_delay_causes: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Return the share of each cause and a zero-based ``cluster_id`` per airport with delay minutes in any year.

    Airports are weighted equally. k-means can converge to a poor local optimum, so the best of ``n_init``
    seeded runs is kept. There are fewer than ``n_clusters`` clusters only if there are fewer distinct mixes.
    """
    total_expr = " + ".join(CAUSE_SHARE_COLUMNS.values())
    cause_shares = materialize(
        AIRPORT_DELAY_CAUSES.merge_years(airport_delay_causes, ["origin"], None)
        .filter(f"{total_expr} > 0")
        .selectExpr(
            "origin",
            *(
                f"{minutes} / ({total_expr}) AS {share}"
                for share, minutes in CAUSE_SHARE_COLUMNS.items()
            ),
        )
        .sortWithinPartitions("origin"),
        "cause-mixes",
    )
    centroids = [
        tuple(row)
        for row in cause_shares.drop("origin").distinct().take(n_clusters + 1)
    ]
    if len(centroids) > n_clusters:
        centroids = _fit_best_centroids(cause_shares, n_clusters, n_init)
    return cause_shares.withColumn("cluster_id", _nearest_centroid(sorted(centroids)))


def _fit_best_centroids(
    cause_shares: DataFrame, n_clusters: int, n_init: int
) -> list[tuple[float, ...]]:
    features = cause_shares.select(
        array_to_vector(array(*CAUSE_SHARE_COLUMNS)).alias("features")
    )

    def fit_kmeans(seed: int) -> tuple[int, float, list[tuple[float, ...]]]:
        model = KMeans(k=n_clusters, seed=seed, initSteps=n_clusters).fit(features)
        n_empty_clusters = n_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return (
            n_empty_clusters,
            model.summary.trainingCost,
            [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
        )

    return min(run_concurrently(cause_shares.sparkSession, fit_kmeans, range(n_init)))[
        -1
    ]


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    """Return the index of the centroid nearest to the row's cause shares."""
    distances = ", ".join(
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(CAUSE_SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances or 0}), array_min(array({distances or 0}))) - 1)"
    )

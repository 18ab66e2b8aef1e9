"""K-means clustering of licensing footprints, the sets of markets in which tracks are available."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import markets
from trackmill.operators.joins import join_skewed
from trackmill.registry import query
from trackmill.sinks.commit import replace_table
from trackmill.sources.tables import read_table
from trackmill.workspace import materialize, new_scratch_path

MAX_MARKETS = 10_000

# A cluster's mean vector: maps each market to the fraction of the cluster's tracks available there.
Centroid = dict[str, float]


def cluster_footprints(tracks: DataFrame, output: str, k: int = 8) -> DataFrame:
    """Assign tracks to at most ``k`` clusters and return each track's squared distance to its centroid.

    Tracks without markets are excluded. Cluster sizes and per-market track shares are written to ``output/clusters``.
    Iterations run on distinct footprints weighted by track count, so identical footprints always share a cluster,
    and stop when the sum of squared distances no longer decreases.
    """
    track_markets = tracks.select(
        "uri", F.sort_array(markets()).alias("markets")
    ).filter("size(markets) > 0")
    footprints = materialize(
        track_markets.groupBy("markets").agg(F.expr("count(*) AS weight"))
    )

    centroids = _init_centroids(footprints, k)
    cost = float("inf")
    while True:
        assignments = footprints.withColumn(
            "distances", _squared_distances(centroids)
        ).selectExpr(
            "markets",
            "weight",
            "int(array_position(distances, array_min(distances)) - 1) AS cluster_no",
        )
        previous_cost = cost
        centroids, cost = _compute_centroids(_build_cluster_profiles(assignments), k)
        if cost >= previous_cost:
            break

    clustered = materialize(
        assignments.withColumn(
            "sq_distance", F.get(_squared_distances(centroids), "cluster_no")
        )
    )
    replace_table(_build_cluster_profiles(clustered), output, "clusters")
    return join_skewed(track_markets, clustered, ["markets"]).selectExpr(
        "uri AS track_uri", "size(markets) AS n_markets", "cluster_no", "sq_distance"
    )


def _init_centroids(footprints: DataFrame, k: int) -> list[Centroid]:
    """Choose up to ``k`` initial centroids, starting with the most common footprint.

    Each subsequent seed is the footprint with the largest weighted squared distance to its nearest existing seed.
    """
    seeds, distances = [], []
    for _ in range(k):
        cost = F.col("weight") * (F.array_min(F.array(*distances)) if distances else 1)
        (next_seed,) = (
            footprints.filter(cost > 0)
            .select(F.max(F.struct(cost, "markets"))["markets"])
            .first()
        )
        if next_seed is None:
            break
        seeds.append(dict.fromkeys(next_seed, 1.0))
        seed_col = F.from_json(F.lit(json.dumps(next_seed)), "array<string>")
        distances.append(
            F.size("markets")
            + len(next_seed)
            - 2 * F.size(F.array_intersect("markets", seed_col))
        )
    return seeds


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return squared distances from the multi-hot ``markets`` vector to each centroid (infinite for empty clusters)."""
    squared_norms = np.array(
        [
            sum(share**2 for share in centroid.values()) or np.inf
            for centroid in centroids
        ]
    )

    def compute_batch_distances(footprints: pa.Array) -> pa.Array:
        encoded_markets = footprints.flatten().dictionary_encode()
        market_codes = encoded_markets.dictionary.to_pylist()
        vectors = np.zeros((len(footprints), len(market_codes)))
        vectors[
            footprints.value_parent_indices().to_numpy(),
            encoded_markets.indices.to_numpy(),
        ] = 1
        shares = np.array(
            [
                [centroid.get(market, 0.0) for centroid in centroids]
                for market in market_codes
            ]
        )
        distances = np.round(squared_norms + vectors @ (1 - 2 * shares), 10)
        return pa.array(list(np.abs(distances)), pa.list_(pa.float64()))

    return F.arrow_udf(compute_batch_distances, "array<double>")("markets")


def _build_cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's ``n_tracks`` and ``share`` per ``market``. A temporary null market holds the total."""
    return (
        assignments.selectExpr(
            "cluster_no",
            "weight",
            "explode(array_append(markets, string(NULL))) AS market",
        )
        .groupBy("cluster_no", "market")
        .agg(F.expr("sum(weight) AS weight"))
        .withColumn("n_tracks", F.expr("max(weight) OVER (PARTITION BY cluster_no)"))
        .filter("market IS NOT NULL")
        .selectExpr("cluster_no", "n_tracks", "market", "weight / n_tracks AS share")
    )


def _compute_centroids(profiles: DataFrame, k: int) -> tuple[list[Centroid], float]:
    """Return the centroids and the within-cluster sum of squared distances over all tracks."""
    rows = profiles.take(k * MAX_MARKETS + 1)
    if len(rows) > k * MAX_MARKETS:
        raise ValueError(f"the tracks name more than {MAX_MARKETS} markets")
    centroids, cost = [{} for _ in range(k)], 0.0
    for cluster_no, n_tracks, market, share in sorted(rows):
        centroids[cluster_no][market] = share
        cost += n_tracks * share * (1 - share)
    return centroids, cost


@query
def market_footprint_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the tracks by the markets in which they are available."""
    output = output or new_scratch_path(spark, "footprints")
    return cluster_footprints(read_table(spark, data_dir, "track_catalog"), output)

"""Artist graph structure: connected components, shortest paths, centrality and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import artist_uris
from trackmill.operators.graph.cliques import count_neighbours, explode_memberships
from trackmill.operators.graph.communities import modularity_communities
from trackmill.operators.graph.components import connected_components
from trackmill.operators.graph.distances import distances_from
from trackmill.operators.graph.pagerank import pagerank
from trackmill.operators.joins import join_skewed
from trackmill.plans.catalog.credits import explode_track_credits
from trackmill.plans.network.ties import build_artist_cliques, get_shared_tracks
from trackmill.registry import query
from trackmill.sources.tables import read_table
from trackmill.workspace import run_concurrently, materialize


def find_components(tracks: DataFrame) -> DataFrame:
    """Return each artist with the minimum URI and size of its connected component.

    Linking a track's artists in a star gives the same components as linking all pairs, with only one edge per credit.
    """
    stars = tracks.select(
        F.array_min(artist_uris()).alias("src"), artist_uris().alias("members")
    )
    edges = stars.selectExpr("src", "explode(members) AS dst")
    return connected_components(edges).toDF("artist_uri", "component_uri", "n_artists")


@query
def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return find_components(read_table(spark, data_dir, "track_catalog"))


def compute_hop_distances(tracks: DataFrame) -> DataFrame:
    """Return each artist's ``hops`` from the most credited artist and its shortest-path predecessor, ``via_uri``.

    The smallest URI breaks ties between predecessors. The search runs on the bipartite artist-track graph, which
    needs two edges per credit and avoids generating artist pairs.
    """
    artists = (
        explode_track_credits(tracks)
        .groupBy("artist_uri")
        .agg(F.expr("count(*) AS n_tracks"))
    )
    source = (
        artists.orderBy(F.desc("n_tracks"), "artist_uri")
        .limit(1)
        .selectExpr("'a' || artist_uri AS node")
    )
    shared_credits = explode_track_credits(get_shared_tracks(tracks)).select(
        "uri", "artist_uri"
    )
    edges = shared_credits.selectExpr(
        "'a' || artist_uri AS artist", "'t' || uri AS track"
    ).selectExpr("stack(2, artist, track, track, artist) AS (src, dst)")
    distances = (
        distances_from(edges, source)
        .filter("node LIKE 'a%'")
        .selectExpr("substr(node, 2) AS artist_uri", "int(distance div 2) AS hops")
    )
    predecessors = (
        join_skewed(shared_credits, distances, ["artist_uri"])
        .withColumn(
            "nearest", F.expr("min(struct(hops, artist_uri)) OVER (PARTITION BY uri)")
        )
        .groupBy("artist_uri")
        .agg(
            F.expr("min(if(nearest.hops < hops, nearest.artist_uri, NULL)) AS via_uri")
        )
    )
    return (
        artists.select("artist_uri")
        .join(distances, "artist_uri", "left")
        .join(predecessors, "artist_uri", "left")
    )


@query
def artist_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's collaboration distance from the most credited artist."""
    return compute_hop_distances(read_table(spark, data_dir, "track_catalog"))


def score_influence(tracks: DataFrame) -> DataFrame:
    """Return the degree and PageRank of each artist with collaborators, weighting PageRank by shared track count."""
    members = explode_memberships(build_artist_cliques(tracks))
    degrees, scores = run_concurrently(
        tracks.sparkSession,
        lambda: materialize(count_neighbours(members)),
        lambda: pagerank(members),
    )
    return degrees.join(scores, "node").toDF("artist_uri", "n_links", "score")


@query
def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's centrality in the collaboration graph."""
    return score_influence(read_table(spark, data_dir, "track_catalog"))


def detect_artist_communities(tracks: DataFrame) -> DataFrame:
    """Return each artist that has collaborators with the minimum URI and size of its community."""
    return modularity_communities(
        explode_memberships(build_artist_cliques(tracks))
    ).toDF("artist_uri", "community_uri", "n_artists")


@query
def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who mostly collaborate with each other."""
    return detect_artist_communities(read_table(spark, data_dir, "track_catalog"))

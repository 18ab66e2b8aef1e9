"""Artist collaborations and guest appearances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import album_artist_uris, artist_uris
from trackmill.operators.graph.edges import with_endpoint_values
from trackmill.operators.pairs import explode_pairs
from trackmill.plans.catalog.credits import explode_track_credits
from trackmill.registry import query
from trackmill.sources.tables import read_table


def get_shared_tracks(tracks: DataFrame) -> DataFrame:
    """Return tracks with two or more artists, adding their sorted artist URIs as ``members``."""
    return tracks.withColumn("members", F.sort_array(artist_uris())).filter(
        "size(members) >= 2"
    )


def build_artist_cliques(tracks: DataFrame, *keys: str) -> DataFrame:
    """Group shared tracks into cliques by ``members`` and any extra ``keys``, with the track count as ``weight``."""
    return (
        get_shared_tracks(tracks)
        .groupBy("members", *keys)
        .agg(F.expr("count(*) AS weight"))
    )


def summarize_collaborations(tracks: DataFrame) -> DataFrame:
    """Return the shared track count, album count, mean popularity and Jaccard index for each pair of collaborators.

    The output requires every pair, so tracks are pre-aggregated by album and artist set to expand each group only once.
    """
    album_cliques = (
        get_shared_tracks(tracks)
        .groupBy("members", F.expr("album.uri AS album_uri"))
        .agg(
            F.expr("count(*) AS n_tracks"),
            F.expr("sum(popularity) AS total"),
            F.expr("count(popularity) AS n_rated"),
        )
        .selectExpr("* EXCEPT (members)", "members AS src", "members AS dst")
    )
    pairs = (
        explode_pairs(album_cliques, "src", "dst")
        .filter("src < dst")
        .groupBy("src", "dst")
        .agg(
            F.expr("sum(n_tracks) AS n_tracks"),
            F.expr("count(DISTINCT album_uri) AS n_albums"),
            F.expr("try_divide(sum(total), sum(n_rated)) AS mean_popularity"),
        )
    )
    credit_counts = (
        explode_track_credits(tracks)
        .groupBy(F.expr("artist_uri AS node"))
        .agg(F.expr("count(*) AS n_credits"))
    )
    return with_endpoint_values(pairs, credit_counts, "n_credits").selectExpr(
        "src AS artist_a",
        "dst AS artist_b",
        "n_tracks",
        "n_albums",
        "mean_popularity",
        "n_tracks / (src_n_credits + dst_n_credits - n_tracks) AS jaccard",
    )


@query
def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of artists who share tracks, with the strength of each collaboration."""
    return summarize_collaborations(read_table(spark, data_dir, "track_catalog"))


def find_guest_artists(tracks: DataFrame) -> DataFrame:
    """Count tracks and albums per guest and album artist (host). A guest is credited on a track but not its album."""
    appearances = tracks.select(
        F.array_except(artist_uris(), album_artist_uris()).alias("guest_uri"),
        album_artist_uris().alias("host_uri"),
        F.expr("album.uri AS album_uri"),
        "uri",
    )
    return (
        explode_pairs(appearances, "guest_uri", "host_uri")
        .groupBy("guest_uri", "host_uri")
        .agg(
            F.expr("count(*) AS n_tracks"),
            F.expr("count(DISTINCT album_uri) AS n_albums"),
        )
    )


@query
def guest_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists who appear on other artists' albums."""
    return find_guest_artists(read_table(spark, data_dir, "track_catalog"))

"""Catalog summaries by artist, by album, and by popularity and duration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import (
    HAS_DURATION,
    HAS_POPULARITY,
    popularity_sort_key,
    markets,
)
from trackmill.operators.joins import split_groups
from trackmill.plans.catalog.credits import get_artist_markets, explode_track_credits
from trackmill.registry import query
from trackmill.sources.tables import read_table

# For albums with up to this many tracks, the market lists are collected into one row of at most a few megabytes.
LARGE_ALBUM_TRACKS = 2_048


def summarize_artists(tracks: DataFrame) -> DataFrame:
    """Compute per-artist track, lead credit, album and market counts, total duration, mean popularity and top track."""
    totals = (
        explode_track_credits(tracks)
        .groupBy("artist_uri")
        .agg(
            F.expr("count(*) AS n_tracks"),
            F.expr("count_if(credit_no = 1) AS n_lead"),
            F.expr("count(DISTINCT album.uri) AS n_albums"),
            F.expr("sum(duration_ms) AS total_duration_ms"),
            F.expr("avg(popularity) AS mean_popularity"),
            F.min(popularity_sort_key()).alias("top_track"),
        )
    )
    market_counts = (
        get_artist_markets(tracks)
        .groupBy("artist_uri")
        .agg(F.expr("count(*) AS n_markets"))
    )
    return totals.join(market_counts, "artist_uri", "left").selectExpr(
        "artist_uri",
        "n_tracks",
        "n_lead",
        "n_albums",
        "coalesce(n_markets, 0) AS n_markets",
        "total_duration_ms",
        "mean_popularity",
        "top_track.uri AS top_track_uri",
    )


@query
def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's tracks, albums, markets and popularity."""
    return summarize_artists(read_table(spark, data_dir, "track_catalog"))


def summarize_albums(tracks: DataFrame) -> DataFrame:
    """Compute per-album track and artist counts, duration, popularity, and full and partial market availability.

    An album's tracks usually share one market list, so identical lists are counted and then compared as arrays. Lists
    are only exploded into one row per market for albums that are too large for a single task.
    """
    album_tracks = tracks.selectExpr("*", "album.uri AS album_uri").filter(
        "album_uri IS NOT NULL"
    )
    small, large = split_groups(
        album_tracks, "album_uri", F.count("*") > LARGE_ALBUM_TRACKS
    )
    albums = _compare_market_lists(_aggregate_market_lists(small)).unionByName(
        _count_by_market(_aggregate_market_lists(large))
    )
    artist_counts = (
        explode_track_credits(album_tracks)
        .groupBy("album_uri")
        .agg(F.expr("count(DISTINCT artist_uri) AS n_artists"))
    )
    return albums.join(artist_counts, "album_uri", "left").selectExpr(
        "album_uri",
        "n_tracks",
        "coalesce(n_artists, 0) AS n_artists",
        "total_duration_ms",
        "mean_popularity",
        "n_markets_whole",
        "n_markets - n_markets_whole AS n_markets_partial",
    )


def _aggregate_market_lists(album_tracks: DataFrame) -> DataFrame:
    """Aggregate track counts, duration and popularity by album and distinct market list."""
    return album_tracks.groupBy("album_uri", "available_markets").agg(
        F.expr("count(*) AS n_offered"),
        F.expr("sum(duration_ms) AS duration_ms"),
        F.expr("sum(popularity) AS popularity"),
        F.expr("count(popularity) AS n_rated"),
    )


def _aggregate_album_totals(market_lists: DataFrame, *aggregates: Column) -> DataFrame:
    return market_lists.groupBy("album_uri").agg(
        F.expr("sum(n_offered) AS n_tracks"),
        F.expr("sum(duration_ms) AS total_duration_ms"),
        F.expr("try_divide(sum(popularity), sum(n_rated)) AS mean_popularity"),
        *aggregates,
    )


def _compare_market_lists(market_lists: DataFrame) -> DataFrame:
    """Return album totals with the market lists' union (``n_markets``) and intersection (``n_markets_whole``) sizes."""
    sizes = {
        "n_markets": F.size(F.reduce("lists", F.get("lists", 0), F.array_union)),
        "n_markets_whole": F.size(
            F.reduce("lists", F.get("lists", 0), F.array_intersect)
        ),
    }
    return (
        _aggregate_album_totals(market_lists, F.collect_list(markets()).alias("lists"))
        .withColumns(sizes)
        .drop("lists")
    )


def _count_by_market(market_lists: DataFrame) -> DataFrame:
    """Compute the same result as :func:`_compare_market_lists` without collecting an album's lists in one task."""
    coverage = (
        market_lists.select(
            "album_uri", F.explode(markets()).alias("market"), "n_offered"
        )
        .groupBy("album_uri", "market")
        .agg(F.expr("sum(n_offered) AS n_offered"))
        .groupBy("album_uri", "n_offered")
        .agg(F.expr("count(*) AS n_markets"))
        .groupBy("album_uri")
        .agg(
            F.expr("sum(n_markets) AS n_markets"),
            F.expr("max(n_offered) AS most_offered"),
            F.expr("max_by(n_markets, n_offered) AS n_best_markets"),
        )
    )
    return (
        _aggregate_album_totals(market_lists)
        .join(coverage, "album_uri", "left")
        .fillna(0, ["n_markets"])
        .withColumn(
            "n_markets_whole", F.expr("if(most_offered = n_tracks, n_best_markets, 0)")
        )
        .drop("most_offered", "n_best_markets")
    )


@query
def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each album and count the markets where it is fully or partially available."""
    return summarize_albums(read_table(spark, data_dir, "track_catalog"))


def cross_tabulate(tracks: DataFrame) -> DataFrame:
    """Compute the track count and mean market count by popularity and duration band. ``*`` marks a subtotal."""
    banded = tracks.select(
        F.expr(
            f"if({HAS_POPULARITY}, string(popularity div 10 * 10), 'unknown') AS popularity_band"
        ),
        F.expr(f"""CASE WHEN duration_ms >= 600000 THEN '10+'
                        WHEN {HAS_DURATION} THEN string(duration_ms div 60000)
                        ELSE 'unknown' END AS minutes_band"""),
        F.size(markets()).alias("n_markets"),
    )
    return (
        banded.cube("popularity_band", "minutes_band")
        .agg(F.expr("count(*) AS n_tracks"), F.expr("avg(n_markets) AS mean_markets"))
        .fillna("*")
    )


@query
def popularity_duration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the catalog by popularity and duration, with all subtotals."""
    return cross_tabulate(read_table(spark, data_dir, "track_catalog"))

"""Track availability and statistics by market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import HAS_DURATION, markets
from trackmill.operators.pairs import compare_sets
from trackmill.operators.ranking import top_k
from trackmill.plans.catalog.credits import get_artist_markets
from trackmill.registry import query
from trackmill.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def summarize_markets(tracks: DataFrame) -> DataFrame:
    """Compute each market's track, exclusive track and artist counts, catalog share and median popularity.

    The median is exact. It is computed from track counts per popularity value, which avoids sorting the tracks.
    """
    track_markets = tracks.select("popularity", markets().alias("markets")).selectExpr(
        "popularity",
        "size(markets) = 1 AS is_exclusive",
        "explode_outer(markets) AS market",
    )
    totals = (
        track_markets.filter("market IS NOT NULL")
        .groupBy("market", "popularity")
        .agg(
            F.expr("count(*) AS n_tracks"),
            F.expr("count_if(is_exclusive) AS n_exclusive"),
        )
        .groupBy("market")
        .agg(
            F.expr("sum(n_tracks) AS n_tracks"),
            F.expr("sum(n_exclusive) AS n_exclusive"),
            F.expr("percentile(popularity, 0.5, n_tracks) AS median_popularity"),
        )
    )
    artist_counts = (
        get_artist_markets(tracks)
        .groupBy("market")
        .agg(F.expr("count(*) AS n_artists"))
    )
    return (
        totals.join(artist_counts, "market", "left")
        .fillna(0, ["n_artists"])
        .withColumn(
            "catalog_share", F.col("n_tracks") / tracks.selectExpr("count(*)").scalar()
        )
        .select(
            "market",
            "n_tracks",
            "catalog_share",
            "n_exclusive",
            "n_artists",
            "median_popularity",
        )
    )


@query
def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catalog coverage and track popularity for each market."""
    return summarize_markets(read_table(spark, data_dir, "track_catalog"))


def rank_tracks_by_market(tracks: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most popular tracks in each market.

    A track can only qualify if it is in the top ``k`` among tracks with an identical market list. That filter is
    applied first, so only the remaining candidates are exploded by market.
    """
    rated_tracks = tracks.filter("popularity IS NOT NULL").selectExpr(
        "uri AS track_uri",
        "name AS track_name",
        "popularity",
        "available_markets",
        "hash(available_markets) AS slot",
    )
    candidates = top_k(
        rated_tracks, ["slot", "available_markets"], "popularity", "track_uri", k
    )
    track_markets = candidates.withColumn("market", F.explode(markets()))
    ranked = top_k(track_markets, ["market"], "popularity", "track_uri", k)
    return ranked.select("market", "rank_no", "track_uri", "track_name", "popularity")


@query
def market_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 50 most popular tracks in each market."""
    return rank_tracks_by_market(read_table(spark, data_dir, "track_catalog"))


def compare_markets(tracks: DataFrame) -> DataFrame:
    """For each pair of markets, count the tracks available in both and in only one of the two."""
    return compare_sets(tracks.select(F.sort_array(markets()).alias("sets")), "market")


@query
def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog overlap for each pair of markets."""
    return compare_markets(read_table(spark, data_dir, "track_catalog"))


def estimate_duration_quantiles(
    tracks: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate track duration percentiles per market, with a relative rank error of at most 0.001."""
    quantiles = F.percentile_approx(
        "duration_ms", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        tracks.filter(HAS_DURATION)
        .select(F.explode(markets()).alias("market"), "duration_ms")
        .groupBy("market")
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.expr("count(*) AS n_tracks"),
            quantiles.alias("duration_ms"),
        )
        .selectExpr("market", "n_tracks", "inline(arrays_zip(pct, duration_ms))")
        .select("market", "pct", "n_tracks", "duration_ms")
    )


@query
def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of track durations in each market."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "track_catalog"))

"""Detection of re-releases: tracks that are the same recording under different URIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackmill.functions.text import strip
from trackmill.functions.tracks import HAS_DURATION, artist_uris, popularity_sort_key
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import sessionize_intervals
from trackmill.registry import query
from trackmill.sources.tables import read_table

MAX_DIFFERENCE_MS = 2_000


def group_rereleases(
    tracks: DataFrame, max_difference_ms: int = MAX_DIFFERENCE_MS
) -> DataFrame:
    """Return tracks that match at least one other, with ``main_uri`` (the group's most popular) and ``group_size``.

    Tracks match if they share a title and lead artist and their durations differ by at most ``max_difference_ms``.
    Matches are grouped transitively. Durations are binned so that all tracks in a bin match, and only the bins are
    merged, which avoids pairwise track comparisons.
    """
    match_keys = ["title", "lead"]
    candidates = tracks.filter(HAS_DURATION).select(
        "uri",
        "duration_ms",
        popularity_sort_key().alias("position"),
        strip(F.lower("name")).alias("title"),
        F.get(artist_uris(), 0).alias("lead"),
        F.expr(f"duration_ms div {max_difference_ms + 1} AS cell"),
    )
    candidates = candidates.filter("title != '' AND lead IS NOT NULL")
    duration_bins = candidates.groupBy(*match_keys, "cell").agg(
        F.expr("min(duration_ms) AS low"),
        F.expr("max(duration_ms) AS high"),
        F.expr("count(*) AS n_tracks"),
        F.expr("min(position) AS best"),
    )
    group_window = Window.partitionBy(*match_keys, "chain_no")
    groups = sessionize_intervals(duration_bins, match_keys, max_difference_ms).select(
        *match_keys,
        "cell",
        F.min("best").over(group_window)["uri"].alias("main_uri"),
        F.sum("n_tracks").over(group_window).alias("group_size"),
    )
    return join_skewed(
        candidates, groups.filter("group_size >= 2"), [*match_keys, "cell"]
    ).selectExpr("uri AS track_uri", "main_uri", "group_size")


@query
def rerelease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group releases of the same recording and select a canonical track for each group."""
    return group_rereleases(read_table(spark, data_dir, "track_catalog"))

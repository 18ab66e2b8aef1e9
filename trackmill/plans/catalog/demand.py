"""Artist demand, measured by track references in the URI files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.ranking import top_k
from trackmill.plans.catalog.credits import explode_track_credits
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sources.tables import read_table


def rank_artists_by_demand(
    lines: DataFrame, tracks: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` artists per bucket by the number of valid lines that reference their tracks.

    Lines are pre-aggregated by URI, so a hot track is joined only once per bucket.
    """
    demand = (
        get_valid_lines(lines)
        .groupBy("bucket", "uri")
        .agg(F.expr("count(*) AS n_lines"))
        .join(explode_track_credits(tracks).select("uri", "artist_uri"), "uri")
        .groupBy("bucket", "artist_uri")
        .agg(F.expr("sum(n_lines) AS n_lines"), F.expr("count(*) AS n_tracks"))
    )
    ranked = top_k(demand, ["bucket"], "n_lines", "artist_uri", k)
    return ranked.select("bucket", "rank_no", "artist_uri", "n_lines", "n_tracks")


@query
def artist_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 artists whose tracks appear most often in each bucket's URI files."""
    return rank_artists_by_demand(
        read_table(spark, data_dir, "uri_lines"),
        read_table(spark, data_dir, "track_catalog"),
    )

"""Detection of conflicting artist names in track credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.joins import join_skewed
from trackmill.registry import query
from trackmill.sources.tables import read_table
from trackmill.workspace import materialize


def find_name_conflicts(tracks: DataFrame) -> DataFrame:
    """Return (artist, non-empty name) pairs where the artist has multiple names or multiple artists share the name.

    ``n_credits`` counts the pair's credits, ``n_names`` the artist's names and ``n_namesakes`` the artists with that
    name. Grouping the flat CSV by name would split artists with multiple names and merge artists that share one.
    """
    credit_counts = materialize(
        tracks.selectExpr("inline(artists)")
        .filter("uri IS NOT NULL AND name != ''")
        .groupBy(F.expr("uri AS artist_uri"), F.expr("name AS artist_name"))
        .agg(F.expr("count(*) AS n_credits"))
    )
    name_counts = credit_counts.groupBy("artist_uri").agg(F.expr("count(*) AS n_names"))
    artist_counts = credit_counts.groupBy("artist_name").agg(
        F.expr("count(*) AS n_namesakes")
    )
    joined = join_skewed(
        join_skewed(credit_counts, name_counts, ["artist_uri"]),
        artist_counts,
        ["artist_name"],
    )
    return joined.filter("n_names > 1 OR n_namesakes > 1").select(
        *credit_counts.columns, "n_names", "n_namesakes"
    )


@query
def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists credited under several names, and names that several artists share."""
    return find_name_conflicts(read_table(spark, data_dir, "track_catalog"))

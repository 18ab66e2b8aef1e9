"""Normalization of nested track records into relational tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import album_artist_uris, markets
from trackmill.operators.joins import join_skewed
from trackmill.plans.catalog.credits import explode_track_credits
from trackmill.registry import query
from trackmill.sinks.commit import replace_tables
from trackmill.sources.tables import read_table
from trackmill.workspace import new_scratch_path

# Maps each primary key column to its table. In any other table, the column is a foreign key.
PRIMARY_KEY_TABLES = {
    "track_uri": "tracks",
    "album_uri": "albums",
    "artist_uri": "artists",
}


def resolve_artist_names(tracks: DataFrame) -> DataFrame:
    """Return each track or album artist with its most frequent non-empty name, breaking ties lexicographically."""
    track_artists = tracks.selectExpr("inline(artists)").selectExpr(
        "uri AS artist_uri", "nullif(name, '') AS name"
    )
    album_artists = tracks.selectExpr("explode(album.artists.uri)", "NULL")
    return (
        track_artists.union(album_artists)
        .filter("artist_uri IS NOT NULL")
        .groupBy("artist_uri", "name")
        .agg(F.expr("count(*) AS n_uses"))
        .groupBy("artist_uri")
        .agg(F.expr("min(struct(name IS NULL, -n_uses, name)).name AS artist_name"))
    )


def build_normalized_tables(tracks: DataFrame) -> dict[str, DataFrame]:
    """Build the track, album and artist tables, and the track-artist, album-artist and track-market junction tables."""
    keyed_tracks = tracks.selectExpr("*", "uri AS track_uri", "album.uri AS album_uri")
    album_tracks = keyed_tracks.filter("album_uri IS NOT NULL")
    return {
        "tracks": keyed_tracks.selectExpr(
            "track_uri", "name AS track_name", "popularity", "duration_ms", "album_uri"
        ),
        "albums": album_tracks.select("album_uri").distinct(),
        "artists": resolve_artist_names(tracks),
        "track_artists": explode_track_credits(keyed_tracks).select(
            "track_uri", "artist_uri", "credit_no"
        ),
        "album_artists": album_tracks.select(
            "album_uri", F.explode(album_artist_uris()).alias("artist_uri")
        ).distinct(),
        "track_markets": keyed_tracks.select(
            "track_uri", F.explode(markets()).alias("market")
        ),
    }


def find_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return duplicate primary keys and orphaned foreign keys across all tables."""
    key_occurrences = [
        table.selectExpr(
            f"'{key}' AS key_name",
            f"{key} AS uri",
            f"{int(name == parent_table)} AS n_rows",
        )
        for name, table in tables.items()
        for key, parent_table in PRIMARY_KEY_TABLES.items()
        if key in table.columns
    ]
    return (
        reduce(DataFrame.union, key_occurrences)
        .filter("uri IS NOT NULL")
        .groupBy("key_name", "uri")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .filter("n_rows != 1")
    )


def normalize_catalog(tracks: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write and return the six normalized tables. Raises if the written tables have duplicate or orphaned keys."""
    tables = replace_tables(
        tracks.sparkSession, output, build_normalized_tables(tracks)
    )
    if violations := find_key_violations(tables).take(5):
        raise ValueError(
            f"the tables in {output} have broken keys, such as {violations}"
        )
    return tables


@query
def catalog_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the catalog into relational tables and join them to return the track credits."""
    output = output or new_scratch_path(spark, "relational")
    tables = normalize_catalog(read_table(spark, data_dir, "track_catalog"), output)
    track_credits = tables["track_artists"].join(tables["tracks"], "track_uri")
    return join_skewed(track_credits, tables["artists"], ["artist_uri"]).select(
        "track_uri", "artist_uri", "credit_no", "artist_name", "album_uri"
    )

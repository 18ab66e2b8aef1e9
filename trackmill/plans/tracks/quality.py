"""Data quality checks for fetched records: field profiling, validation rules and JSON schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.json_text import json_members
from trackmill.functions.tracks import HAS_DURATION, HAS_POPULARITY, artist_uris
from trackmill.functions.uris import is_track_uri
from trackmill.plans.tracks.records import ORIGIN_COLUMNS, extract_track_records
from trackmill.registry import query
from trackmill.schemas import TRACK_FIELDS
from trackmill.sinks.commit import replace_split_tables
from trackmill.sources.tables import read_track_file_lines
from trackmill.workspace import new_scratch_path

# Maps each profiled field to its SQL size function. Numeric fields map to None and use the value itself.
_PROFILED_FIELDS = {
    "uri": "length",
    "name": "length",
    "popularity": None,
    "duration_ms": None,
    "album.uri": "length",
    "album.artists": "array_size",
    "artists": "array_size",
    "available_markets": "array_size",
}


def profile_fields(tracks: DataFrame) -> DataFrame:
    """Compute null counts, empty counts and min/max sizes for each field in a single aggregation."""

    def profile_sql(field: str, size_function: str | None) -> str:
        size_sql = f"bigint({size_function or ''}({field}))"
        n_empty_sql = f"count_if({size_sql} = 0)" if size_function else "0L"
        return f"""struct('{field}' AS field_name, count(*) AS n_records, count_if({field} IS NULL) AS n_null,
                          {n_empty_sql} AS n_empty, min({size_sql}) AS min_size, max({size_sql}) AS max_size)"""

    return tracks.selectExpr(
        f"inline(array({', '.join(profile_sql(*field) for field in _PROFILED_FIELDS.items())}))"
    )


@query
def track_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the fetched track records."""
    return profile_fields(extract_track_records(read_track_file_lines(spark, data_dir)))


def broken_rules() -> Column:
    """Return the names of the validation rules a track fails. A rule that evaluates to null counts as failed."""
    rules = {
        "bad_uri": is_track_uri("uri"),
        "no_name": F.expr("name != ''"),
        "bad_popularity": F.expr(HAS_POPULARITY),
        "bad_duration": F.expr(HAS_DURATION),
        "no_album": F.expr("album.uri IS NOT NULL"),
        "no_artist": F.size(artist_uris()) > 0,
    }
    return F.array_compact(
        F.array(
            *(
                F.when(is_valid, None).otherwise(name)
                for name, is_valid in rules.items()
            )
        )
    )


def validate_tracks(tracks: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables ``passed`` and ``quarantine`` (one row per invalid record, with its failed rules)."""
    validated = tracks.withColumn("broken_rules", broken_rules())
    return replace_split_tables(
        validated, "size(broken_rules) = 0", output, "passed", "quarantine"
    )


@query
def track_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine fetched records that fail validation and return one row per rule violation."""
    output = output or new_scratch_path(spark, "gate")
    _, quarantine = validate_tracks(
        extract_track_records(read_track_file_lines(spark, data_dir)), output
    )
    return quarantine.selectExpr(
        *ORIGIN_COLUMNS, "explode(broken_rules) AS rule_name", "uri"
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Return the record count and the first and last ``written_at`` for each top-level key and JSON type."""
    return (
        json_members(lines)
        .groupBy("key_name", "json_type")
        .agg(
            F.col("key_name").isin(*TRACK_FIELDS).alias("in_schema"),
            F.expr("count(*) AS n_records"),
            F.expr("min(written_at) AS first_written_at"),
            F.expr("max(written_at) AS last_written_at"),
        )
    )


@query
def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the service's top-level JSON keys, including keys outside the track schema."""
    return profile_json_keys(read_track_file_lines(spark, data_dir))

"""Post-lookup checks: run summaries, unexported tracks and stale URIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.json_text import parse_json_lines
from trackmill.operators.joins import join_skewed
from trackmill.plans.lookup.calls import (
    IS_ANSWERED,
    IS_REFUSED,
    N_TRACKS,
    get_answered_requests,
)
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sources.tables import read_calls, read_table, read_track_file_lines


def summarize_runs(calls: DataFrame) -> DataFrame:
    """Return each run's time span, calls by outcome, URI and track counts, and throughput (null for zero duration)."""
    duration_seconds = "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6"
    return (
        calls.groupBy("run_id", "bucket")
        .agg(
            F.expr("min(called_at) AS started_at"),
            F.expr("max(called_at) AS ended_at"),
            F.expr("count(*) AS n_calls"),
            F.expr(f"count_if({IS_ANSWERED}) AS n_answered"),
            F.expr(f"count_if({IS_REFUSED}) AS n_refused"),
            F.expr("sum(size(requested)) AS n_uris"),
            F.expr(f"sum({N_TRACKS}) AS n_tracks"),
        )
        .selectExpr(
            "*", f"try_divide(n_tracks, {duration_seconds}) AS tracks_per_second"
        )
    )


@query
def lookup_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long each lookup run took and how many tracks it fetched."""
    return summarize_runs(read_calls(spark, data_dir))


def find_unexported_tracks(calls: DataFrame, track_lines: DataFrame) -> DataFrame:
    """Return tracks fetched from the service but missing from the JSON lines, with their response counts."""
    fetched = calls.filter(IS_ANSWERED).selectExpr(
        "explode(tracks.uri) AS uri", "called_at"
    )
    exported = parse_json_lines(track_lines, "struct<uri: string>").selectExpr(
        "record.uri", "NULL"
    )
    return (
        fetched.union(exported)
        .filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(
            F.expr("count(*) AS n_answers"),
            F.expr("max(called_at) AS last_answered_at"),
            F.expr("any(called_at IS NULL) AS is_exported"),
        )
        .filter("NOT is_exported")
        .drop("is_exported")
    )


@query
def unexported_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks that were fetched but never written to the JSON output."""
    return find_unexported_tracks(
        read_calls(spark, data_dir), read_track_file_lines(spark, data_dir)
    )


def find_stale_uris(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Return URIs written to files after their last successful call, with those lines' count and latest write time."""
    line_counts = (
        get_valid_lines(lines)
        .groupBy("uri", "written_at")
        .agg(F.expr("count(*) AS n_lines"))
    )
    last_successes = (
        get_answered_requests(calls)
        .groupBy("uri")
        .agg(F.expr("max(called_at) AS last_answered_at"))
    )
    return (
        join_skewed(line_counts, last_successes, ["uri"])
        .filter("written_at > last_answered_at")
        .groupBy("uri", "last_answered_at")
        .agg(
            F.expr("sum(n_lines) AS n_lines_since"),
            F.expr("max(written_at) AS last_written_at"),
        )
    )


@query
def stale_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """List URIs referenced again since their last successful call, as candidates for a refresh."""
    return find_stale_uris(
        read_table(spark, data_dir, "uri_lines"), read_calls(spark, data_dir)
    )

"""Analyze the lookup service call log: responses, failures, refusals (HTTP 403 or 429) and client load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.times import utc_day
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import slice_by_range, with_preceding_aggregates
from trackmill.operators.ranking import latest_per_key
from trackmill.registry import query
from trackmill.sources.service import (
    DEFAULT_RETRY_AFTER_SECONDS,
    FORBIDDEN_BACKOFF_SECONDS,
)
from trackmill.sources.tables import read_calls

# Null-safe comparisons: both are false, not null, for a call that received no response.
IS_ANSWERED = "http_status <=> 200"
IS_REFUSED = "(http_status <=> 429 OR http_status <=> 403)"
N_TRACKS = (
    f"if({IS_ANSWERED} AND tracks IS NOT NULL, array_size(array_compact(tracks)), 0)"
)

MILESTONE_INTERVAL = 10_000
LOAD_WINDOW_SECONDS = 30


def get_answered_requests(calls: DataFrame) -> DataFrame:
    """Return ``bucket``, ``called_at`` and ``uri`` for each URI in a successful call, even if no track was found."""
    return calls.filter(IS_ANSWERED).selectExpr(
        "bucket", "called_at", "explode(requested) AS uri"
    )


def pair_requests_with_responses(calls: DataFrame) -> DataFrame:
    """Explode ``requested`` for successful calls, pairing each URI with the ``track`` at the same response index.

    ``has_answer`` is false if the response has no entry at that index; otherwise a null track means an unknown URI.
    """
    requests = calls.filter(IS_ANSWERED).selectExpr(
        "*", "posexplode(requested) AS (item_no, requested_uri)"
    )
    return requests.selectExpr(
        "call_id",
        "item_no",
        "bucket",
        "called_at",
        "requested_uri",
        "item_no < coalesce(array_size(tracks), 0) AS has_answer",
        "get(tracks, item_no) AS track",
    )


@query
def lookup_response_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batched responses into one row per requested URI, found or not."""
    calls = read_calls(spark, data_dir, "name", "popularity", "duration_ms", "album")
    return pair_requests_with_responses(calls).selectExpr(
        "* EXCEPT (has_answer, track)",
        "track IS NOT NULL AS found",
        "track.uri AS track_uri",
        "track.name",
        "track.popularity",
        "track.duration_ms",
        "track.album.uri AS album_uri",
    )


def number_written_tracks(
    calls: DataFrame, milestone_interval: int = MILESTONE_INTERVAL
) -> DataFrame:
    """Number the tracks written by each run, flagging every ``milestone_interval``-th track and the last one.

    Offsets are computed before the track arrays are exploded, so only one row per call is sorted.
    """
    writes = calls.filter(IS_ANSWERED).selectExpr(
        "run_id", "call_id", "called_at", "array_compact(tracks).uri AS uris"
    )
    writes, ordering = slice_by_range(writes, ["run_id"], ["called_at", "call_id"])
    with_offsets = with_preceding_aggregates(
        writes, ordering, sums={"n_before": "array_size(uris)"}
    )
    totals = writes.groupBy("run_id").agg(F.expr("sum(array_size(uris)) AS n_written"))
    return (
        join_skewed(with_offsets, totals, ["run_id"])
        .selectExpr("*", "posexplode(uris) AS (position, track_uri)")
        .withColumn("record_no", F.expr("n_before + position + 1"))
        .selectExpr(
            "run_id",
            "record_no",
            "call_id",
            "called_at",
            "track_uri",
            f"record_no % {milestone_interval} = 0 AS is_milestone",
            "record_no = n_written AS is_last",
        )
    )


@query
def write_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the tracks written by each lookup run, flagging every 10,000th."""
    return number_written_tracks(read_calls(spark, data_dir))


def find_failed_uris(calls: DataFrame) -> DataFrame:
    """Return each bucket's URIs whose latest call failed, with the failure count since their last success."""
    requests = calls.selectExpr(
        "bucket",
        "explode(array_distinct(requested)) AS uri",
        "called_at",
        "call_id",
        "http_status",
    ).filter("uri IS NOT NULL")
    key_cols = ["bucket", "uri"]
    last_successes = (
        requests.filter(IS_ANSWERED)
        .groupBy(*key_cols)
        .agg(F.expr("max(struct(called_at, call_id)) AS last_answer"))
    )
    unresolved_failures = join_skewed(
        requests.filter(f"NOT {IS_ANSWERED}"), last_successes, key_cols, "left"
    ).filter("last_answer IS NULL OR struct(called_at, call_id) > last_answer")
    return latest_per_key(
        unresolved_failures, key_cols, ["called_at", "call_id"], n_failures=F.count("*")
    ).selectExpr(
        *key_cols,
        "n_failures",
        "call_id AS last_call_id",
        "called_at AS last_failed_at",
        "http_status AS last_status",
        "last_answer.called_at AS last_answered_at",
    )


@query
def lost_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URIs from refused or failed calls that were never successfully retried."""
    return find_failed_uris(read_calls(spark, data_dir))


def find_refusal_streaks(calls: DataFrame) -> DataFrame:
    """Return each run's streaks of consecutive refused calls, with skipped URI counts and backoff seconds.

    Uses gaps and islands: refusals belong to the same streak if the same number of non-refused calls precede them.
    """
    outcomes = calls.selectExpr(
        "run_id",
        "call_id",
        "called_at",
        "client_no",
        f"{IS_REFUSED} AS refused",
        "size(requested) AS n_uris",
        f"if(http_status = 403, {FORBIDDEN_BACKOFF_SECONDS}, coalesce(retry_after, {DEFAULT_RETRY_AFTER_SECONDS})) AS wait_seconds",
    )
    outcomes, ordering = slice_by_range(outcomes, ["run_id"], ["called_at", "call_id"])
    return (
        with_preceding_aggregates(
            outcomes, ordering, sums={"streak": "int(NOT refused)"}
        )
        .filter("refused")
        .groupBy("run_id", "streak")
        .agg(
            F.expr("min_by(call_id, struct(called_at, call_id)) AS first_call_id"),
            F.expr("min(called_at) AS started_at"),
            F.expr("max(called_at) AS ended_at"),
            F.expr("count(*) AS n_calls"),
            F.expr("count(DISTINCT client_no) AS n_clients"),
            F.expr("sum(n_uris) AS n_uris"),
            F.expr("sum(wait_seconds) AS wait_seconds"),
        )
        .drop("streak")
    )


@query
def lookup_refusal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive refused calls in each run."""
    return find_refusal_streaks(read_calls(spark, data_dir))


def measure_client_usage(
    calls: DataFrame, window_seconds: int = LOAD_WINDOW_SECONDS
) -> DataFrame:
    """Return call counts by outcome and the peak calls in any one window, per client and UTC day.

    Each call emits a +1 event, followed by a -1 event one window later. The running sum of these events gives the
    client's load at every call in one pass, whereas a sliding window frame would recount each window.
    """
    start_events = calls.selectExpr(
        "client_no",
        "call_id",
        "called_at",
        "1 AS step",
        f"{IS_ANSWERED} AS answered",
        f"{IS_REFUSED} AS refused",
        f"{N_TRACKS} AS n_tracks",
    )
    window_end = f"called_at + INTERVAL {window_seconds} SECONDS"
    end_events = calls.selectExpr(
        "client_no", "call_id", f"{window_end} AS called_at", "-1 AS step"
    )
    events = start_events.unionByName(end_events, allowMissingColumns=True)
    events, ordering = slice_by_range(
        events, ["client_no"], ["called_at", "step", "call_id"]
    )
    return (
        with_preceding_aggregates(events, ordering, sums={"load_before": "step"})
        .filter("step = 1")
        .groupBy("client_no", utc_day("called_at").alias("utc_day"))
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count_if(answered) AS n_answered"),
            F.expr("count_if(refused) AS n_refused"),
            F.expr("count_if(NOT answered AND NOT refused) AS n_failed"),
            F.expr("sum(n_tracks) AS n_tracks"),
            F.expr("max(load_before) + 1 AS peak_load"),
        )
    )


@query
def lookup_client_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each client's daily calls, refusals and peak rate."""
    return measure_client_usage(read_calls(spark, data_dir))

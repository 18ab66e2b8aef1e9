"""Fetch the tracks listed in URI files from the remote service and export them as JSON lines."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill import schemas
from trackmill.functions.uris import URI_FOLDER
from trackmill.operators.chunks import split_into_chunks
from trackmill.plans.lookup.buckets import is_listed_bucket, output_name
from trackmill.plans.lookup.calls import IS_ANSWERED, get_answered_requests
from trackmill.plans.uri_files.validation import get_bucket_uris, get_valid_lines
from trackmill.registry import query
from trackmill.sinks.commit import ROUTE_COL, append_once
from trackmill.sinks.run_log import RunLog
from trackmill.sources.service import CHUNK_SIZE, Client, RateLimitConfig, call_service
from trackmill.sources.tables import read_table
from trackmill.workspace import Metrics, write_with_metrics, temporary_copy

log = logging.getLogger(__name__)

_CALL_LOG_SCHEMA = f"{schemas.CALL}, chunk_no bigint, attempt_no int, is_final boolean, track_json array<string>"


def build_request_chunks(uris: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Split distinct ``(bucket, uri)`` rows into requests: ``bucket``, ``chunk_no``, ``n_uris`` and ``uris``."""
    chunks = split_into_chunks(uris, "bucket", "uri", chunk_size)
    return chunks.selectExpr(
        "bucket", "chunk_no", "size(members) AS n_uris", "members AS uris"
    )


@query
def lookup_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bucket's distinct valid URIs into requests of up to 50."""
    return build_request_chunks(
        get_bucket_uris(read_table(spark, data_dir, "uri_lines"))
    )


def fetch_tracks(
    lines: DataFrame,
    buckets: Sequence[str],
    clients: Sequence[Client],
    rate_limit: RateLimitConfig,
    output: str,
    folder: str = URI_FOLDER,
    send_requests: Callable[
        [DataFrame, Sequence[Client], RateLimitConfig], DataFrame
    ] = call_service,
) -> DataFrame:
    """Fetch the listed buckets' tracks from the service and add them, whole, to ``output/tracks_bucket_N.json``.

    The chunks are fetched in waves. A wave's calls are logged in ``output/calls`` before its tracks are appended,
    and a later run only asks for URIs that the log shows no answer for, so a stop costs at most one wave. Returns one
    row per URI of this run, with its ``outcome``: found, unknown to the service, or unanswered. ``send`` turns a
    wave's chunks into its calls, with the columns that :func:`call_service` gives.
    """
    spark = lines.sparkSession
    call_log = _open_call_log(spark, output)
    run_id, batch_ids = call_log.next_number(), []

    def append_tracks(batch_id: str) -> Metrics:
        responses = call_log.read(batch_id).withColumn(ROUTE_COL, output_name(buckets))
        tracks = responses.selectExpr(
            ROUTE_COL, "explode(array_compact(track_json)) AS line_text"
        )

        def write(path: str) -> Metrics:
            return write_with_metrics(
                tracks,
                lambda df: df.write.partitionBy(ROUTE_COL).text(path),
                n_tracks="count(*)",
            )

        return append_once(spark, output, f"fetch-{batch_id}", write)

    if last_batch_id := call_log.last_run():
        append_tracks(last_batch_id)
    pending_chunks = build_request_chunks(
        _find_unanswered_uris(lines, buckets, folder, call_log.read_all())
    )
    # Sort by chunk_no so that file statistics let each batch skip the other batches' chunks.
    with temporary_copy(spark, pending_chunks.orderBy("chunk_no")) as chunks:
        (n_chunks,) = chunks.selectExpr("coalesce(max(chunk_no) + 1, 0)").first()
        for start in range(0, n_chunks, rate_limit.chunks_per_wave):
            batch_chunks = chunks.filter(
                F.col("chunk_no").between(start, start + rate_limit.chunks_per_wave - 1)
            )
            calls = send_requests(batch_chunks, clients, rate_limit)
            batch_ids.append(
                call_log.add(_to_call_log_rows(calls, run_id, call_log.next_number()))
            )
            log.info(
                "wave %s: fetched %d tracks",
                batch_ids[-1],
                append_tracks(batch_ids[-1])["n_tracks"],
            )
    return _get_request_outcomes(call_log.read(*batch_ids))


def read_call_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the calls logged by all fetches into ``output``, the input to every job that analyzes lookup calls."""
    return _open_call_log(spark, output).read_all()


def _to_call_log_rows(calls: DataFrame, run_id: int, batch_no: int) -> DataFrame:
    """Add parsed ``tracks``, ``run_id`` and a ``call_id`` made globally unique by the batch number in its high bits."""
    return calls.withColumns(
        {
            "call_id": F.monotonically_increasing_id() + (batch_no << 44),
            "run_id": F.lit(run_id).cast("bigint"),
            "tracks": F.transform(
                "track_json", lambda text: F.from_json(text, schemas.TRACK)
            ),
        }
    )


def _open_call_log(spark: SparkSession, output: str) -> RunLog:
    return RunLog(spark, f"{output}/calls", _CALL_LOG_SCHEMA)


def _find_unanswered_uris(
    lines: DataFrame, buckets: Sequence[str], folder: str, calls: DataFrame
) -> DataFrame:
    valid_uris = get_valid_lines(
        lines.filter(is_listed_bucket(buckets)), folder
    ).selectExpr("bucket", "uri", "false AS answered")
    all_uris = valid_uris.union(
        get_answered_requests(calls).selectExpr("bucket", "uri", "true")
    )
    return (
        all_uris.groupBy("bucket", "uri")
        .agg(F.expr("any(answered) AS answered"))
        .filter("NOT answered")
    )


def _get_request_outcomes(calls: DataFrame) -> DataFrame:
    requests = calls.filter("is_final").selectExpr(
        "*", "posexplode(requested) AS (item_no, uri)"
    )
    return requests.selectExpr(
        "bucket",
        "uri",
        "chunk_no",
        "attempt_no AS n_attempts",
        "client_no",
        f"""CASE WHEN NOT ({IS_ANSWERED}) THEN 'unanswered'
                 WHEN get(track_json, item_no) IS NULL THEN 'unknown'
                 ELSE 'found' END AS outcome""",
        "get(track_json, item_no) AS track_json",
    )

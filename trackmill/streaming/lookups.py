"""Streaming jobs that prepare lookup requests and monitor lookup latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmill.functions.payloads import with_valid_uri
from trackmill.functions.times import DAY, MICROS_PER_SECOND
from trackmill.functions.uris import URI_FOLDER
from trackmill.operators.joins import (
    join_with_size_hint,
    join_skewed,
    measure_size_bytes,
)
from trackmill.operators.ranking import latest_per_key
from trackmill.plans.lookup.calls import get_answered_requests
from trackmill.plans.lookup.remote import build_request_chunks
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sinks.commit import (
    append_once,
    commit_once,
    list_committed_names,
    read_appended,
)
from trackmill.sinks.merged_table import MergedTable
from trackmill.sources.service import CHUNK_SIZE
from trackmill.sources.tables import read_calls, stream_table
from trackmill.storage import Storage
from trackmill.streaming.runner import (
    DEFAULT_INTERVAL,
    format_batch_name,
    deduplicate_stream,
    start_materialized_batches,
)
from trackmill.workspace import new_scratch_path

_CHUNK_SCHEMA = (
    "bucket string, chunk_no bigint, emitted boolean, n_uris int, uris array<string>"
)


def start_new_uris(
    records: DataFrame,
    calls: DataFrame,
    output: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each valid URI to ``output/uris`` on first occurrence, unless the static call log shows it as answered.

    The log is first filtered to the batch's unseen URIs, so for a small batch it is scanned but not shuffled.
    """
    answered_uris = get_answered_requests(calls).select("uri")

    def append_batch(unseen_uris: DataFrame, batch_id: int) -> None:
        known_uris = join_with_size_hint(
            answered_uris, unseen_uris, ["uri"], measure_size_bytes(unseen_uris)
        ).distinct()
        new_uris = unseen_uris.join(known_uris, "uri", "left_anti")
        append_once(
            unseen_uris.sparkSession,
            f"{output}/uris",
            format_batch_name(batch_id),
            new_uris.write.parquet,
        )

    uris = deduplicate_stream(with_valid_uri(records).select("uri").dropna(), ["uri"])
    return start_materialized_batches(uris, append_batch, output, interval)


def read_new_uris(spark: SparkSession, output: str) -> DataFrame:
    """Read the URIs emitted so far."""
    return read_appended(spark, f"{output}/uris", "uri string")


@query
def stream_new_uris(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the URIs from the topics that have not already been answered or emitted."""
    output = output or new_scratch_path(spark, "new-uris")
    records = stream_table(spark, data_dir, "topic_records")
    start_new_uris(
        records, read_calls(spark, data_dir), output, interval=None
    ).awaitTermination()
    return read_new_uris(spark, output)


def start_chunking(
    lines: DataFrame,
    output: str,
    interval: str | None = DEFAULT_INTERVAL,
    chunk_size: int = CHUNK_SIZE,
    folder: str = URI_FOLDER,
) -> StreamingQuery:
    """Emit a request chunk to ``output/chunks`` whenever a bucket accumulates ``chunk_size`` new URIs.

    Each batch writes its full chunks, its pending URIs, and a placeholder row with the next chunk number for each
    previously seen bucket. A batch therefore only reads the previous batch's folder, and no single task has to hold
    all of a bucket's URIs.
    """

    def emit_chunks(new_uris: DataFrame, batch_id: int) -> None:
        spark = new_uris.sparkSession
        previous_chunks = read_appended(
            spark, f"{output}/chunks/{format_batch_name(batch_id - 1)}", _CHUNK_SCHEMA
        )
        pending_uris = previous_chunks.filter("NOT emitted").selectExpr(
            "bucket", "explode(uris) AS uri"
        )
        chunk_offsets = previous_chunks.groupBy("bucket").agg(
            F.expr("max(chunk_no + int(emitted)) AS first_no")
        )
        chunks = join_skewed(
            build_request_chunks(new_uris.union(pending_uris), chunk_size),
            chunk_offsets,
            ["bucket"],
            "left",
        ).selectExpr(
            "bucket",
            "coalesce(first_no, 0) + chunk_no AS chunk_no",
            f"n_uris = {chunk_size} AS emitted",
            "n_uris",
            "uris",
        )
        output_df = chunks.union(
            chunk_offsets.selectExpr("bucket", "first_no", "false", "0", "array()")
        )
        commit_once(
            spark,
            f"{output}/chunks/{format_batch_name(batch_id)}",
            output_df.write.parquet,
        )

    uris = deduplicate_stream(
        get_valid_lines(lines, folder).select("bucket", "uri"), ["bucket", "uri"]
    )
    return start_materialized_batches(uris, emit_chunks, output, interval)


def read_chunks(spark: SparkSession, output: str) -> DataFrame:
    """Read the chunks emitted so far, plus each bucket's pending URIs with ``emitted`` set to false."""
    batch_paths = [
        f"{output}/chunks/{name}"
        for name in list_committed_names(Storage(spark, output), f"{output}/chunks")
    ]
    pending_chunks = (
        spark.read.schema(_CHUNK_SCHEMA)
        .parquet(*batch_paths[-1:])
        .filter("NOT emitted AND n_uris > 0")
    )
    return (
        spark.read.schema(_CHUNK_SCHEMA)
        .parquet(*batch_paths)
        .filter("emitted")
        .union(pending_chunks)
    )


@query
def stream_lookup_chunks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the URI files and emit a request chunk for every 50 new URIs in a bucket."""
    output = output or new_scratch_path(spark, "chunks")
    start_chunking(
        stream_table(spark, data_dir, "uri_lines"), output, interval=None
    ).awaitTermination()
    return read_chunks(spark, output)


def _match_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "uri string, first_msg_time timestamp, answered_at timestamp, batch bigint"
    return MergedTable(
        spark,
        f"{output}/matches",
        schema,
        lambda df: latest_per_key(df, ["uri"], ["batch"]),
    )


def start_matching(
    records: DataFrame,
    calls: DataFrame,
    output: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_wait: int = DAY,
) -> StreamingQuery:
    """Match each URI's earliest message to the first response in the call stream within ``max_wait`` seconds.

    A late message can move a URI's earliest timestamp back arbitrarily far, so the state store keeps that timestamp and
    the URI's distinct response times, one per run that fetched it. Each batch only updates the URIs it contains.
    """
    match_table = _match_table(records.sparkSession, output)
    within_max_wait_sql = f"unix_micros(called_at) - unix_micros(first_msg_time) BETWEEN 0 AND {max_wait * MICROS_PER_SECOND}"
    answered_at_sql = f"array_min(filter(answer_times, called_at -> {within_max_wait_sql})) AS answered_at"

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        matches = updates.filter("first_msg_time IS NOT NULL").selectExpr(
            "*", f"{batch_id}L AS batch"
        )
        match_table.merge(format_batch_name(batch_id), matches)

    messages = with_valid_uri(records).select("uri", "msg_time")
    uri_timestamps = (
        messages.unionByName(
            get_answered_requests(calls).select("uri", "called_at"),
            allowMissingColumns=True,
        )
        .filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(
            F.min("msg_time").alias("first_msg_time"),
            F.collect_set("called_at").alias("answer_times"),
        )
        .selectExpr("uri", "first_msg_time", answered_at_sql)
    )
    return start_materialized_batches(
        uri_timestamps, upsert_batch, output, interval, mode="update"
    )


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read each URI's first message time and, if answered in time, its response time and latency in milliseconds."""
    wait_ms_sql = (
        "(unix_micros(answered_at) - unix_micros(first_msg_time)) div 1000 AS wait_ms"
    )
    return (
        _match_table(spark, output)
        .read()
        .selectExpr("uri", "first_msg_time", "answered_at", wait_ms_sql)
    )


@query
def stream_lookup_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the message stream against the call stream to find which URIs are answered within a day."""
    output = output or new_scratch_path(spark, "matches")
    records = stream_table(spark, data_dir, "topic_records")
    calls = stream_table(spark, data_dir, "lookup_responses")
    start_matching(records, calls, output, interval=None).awaitTermination()
    return read_matches(spark, output)

"""Streaming topic metrics: windowed counts, trending tracks and producer sessions.

Aggregates are stored in merged tables rather than in streaming state, so arbitrarily late rows are still counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmill.functions.payloads import decode_messages, with_valid_uri
from trackmill.functions.times import MICROS_PER_SECOND, MINUTE, period_index
from trackmill.operators.joins import join_with_size_hint
from trackmill.operators.ordered import sessionize_intervals
from trackmill.operators.ranking import latest_per_key, top_k
from trackmill.registry import query
from trackmill.schemas import RECORD_ID
from trackmill.sinks.merged_table import MergedTable
from trackmill.sources.tables import stream_table
from trackmill.streaming.redeliveries import start_deduplicated_batches
from trackmill.streaming.runner import (
    DEFAULT_INTERVAL,
    format_batch_name,
    start_batches,
)
from trackmill.workspace import new_scratch_path

COUNT_WINDOW = "300 seconds"
TREND_STEP_SECONDS = 15 * MINUTE
STEPS_PER_TREND_WINDOW = 4
N_TRENDING = 5
SESSION_GAP_SECONDS = 300

_BYTES_PER_WINDOW = 16


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )


def _count_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "topic string, window_start timestamp, n_messages bigint, n_bytes bigint, n_without_uri bigint"
    return MergedTable(
        spark,
        f"{output}/windows",
        schema,
        lambda df: _sum_by(df, "topic", "window_start"),
    )


def start_window_counts(
    records: DataFrame, output: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Incrementally count messages, bytes and messages without a track URI per topic and 300-second window."""
    increments = decode_messages(records).selectExpr(
        "topic",
        f"window(msg_time, '{COUNT_WINDOW}').start AS window_start",
        "1 AS n_messages",
        "coalesce(octet_length(msg_value), 0) AS n_bytes",
        "int(track_uri IS NULL) AS n_without_uri",
    )
    table = _count_table(records.sparkSession, output)
    return start_batches(
        increments,
        lambda batch_df, batch_id: table.merge(format_batch_name(batch_id), batch_df),
        output,
        interval,
    )


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts per topic and window."""
    return _count_table(spark, output).read()


@query
def stream_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each topic's messages, bytes and unusable payloads in 300-second tumbling windows."""
    output = output or new_scratch_path(spark, "window-counts")
    start_window_counts(
        stream_table(spark, data_dir, "topic_records"), output, interval=None
    ).awaitTermination()
    return read_window_counts(spark, output)


def _mention_count_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of message counts per 15-minute step and URI, sorted by time to enable data skipping."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return _sum_by(df, "step", "uri").sortWithinPartitions("step")

    return MergedTable(
        spark,
        f"{output}/counts",
        "step bigint, uri string, n_messages bigint",
        sum_counts,
    )


def _trending_table(spark: SparkSession, output: str) -> MergedTable:
    schema = (
        "first_step bigint, rank_no int, uri string, n_messages bigint, batch bigint"
    )
    merge_keys = ["first_step", "rank_no"]
    return MergedTable(
        spark,
        f"{output}/charts",
        schema,
        lambda df: latest_per_key(df, merge_keys, ["batch"]),
    )


def start_trending(
    records: DataFrame, output: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain the five most mentioned tracks per one-hour window, sliding every 15 minutes.

    Each message is counted once, in its 15-minute step. Only the windows affected by a batch are re-ranked.
    """
    spark = records.sparkSession
    count_table = _mention_count_table(spark, output)
    trending_table = _trending_table(spark, output)
    overlap_steps = STEPS_PER_TREND_WINDOW - 1
    windows_sql = f"explode(sequence(step - {overlap_steps}, step)) AS first_step"

    def update_rankings(new_records: DataFrame, batch_id: int) -> None:
        batch_df = new_records.withColumn(
            "step", period_index("msg_time", TREND_STEP_SECONDS)
        )
        messages = (
            with_valid_uri(batch_df)
            .filter("uri IS NOT NULL")
            .selectExpr("step", "uri", "1 AS n_messages")
        )
        metrics = count_table.merge(
            format_batch_name(batch_id), messages, first="min(step)", last="max(step)"
        )
        if not metrics["n_rows"]:
            return
        min_step = metrics["first"] - overlap_steps
        max_step = metrics["last"] + overlap_steps
        counts_in_range = (
            count_table.read_loads()
            .filter(F.col("step").between(min_step, max_step))
            .selectExpr(windows_sql, "uri", "n_messages")
        )
        affected_windows = batch_df.selectExpr(windows_sql).distinct()
        mentions = join_with_size_hint(
            counts_in_range,
            affected_windows,
            ["first_step"],
            (max_step - min_step) * _BYTES_PER_WINDOW,
        )
        top_tracks = top_k(
            _sum_by(mentions, "first_step", "uri"),
            ["first_step"],
            "n_messages",
            "uri",
            N_TRENDING,
        )
        trending_table.merge(
            format_batch_name(batch_id),
            top_tracks.selectExpr("*", f"{batch_id}L AS batch"),
        )

    return start_deduplicated_batches(
        records.select(*RECORD_ID, "msg_time", "msg_value"),
        update_rankings,
        output,
        interval,
    )


def read_trending(spark: SparkSession, output: str) -> DataFrame:
    """Read the current top tracks for each window."""
    window_start_sql = (
        f"timestamp_seconds(first_step * {TREND_STEP_SECONDS}) AS window_start"
    )
    return (
        _trending_table(spark, output)
        .read()
        .selectExpr(window_start_sql, "rank_no", "uri", "n_messages")
    )


@query
def stream_trending_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the five most mentioned tracks per one-hour sliding window, across all topics."""
    output = output or new_scratch_path(spark, "trending")
    start_trending(
        stream_table(spark, data_dir, "topic_records"), output, interval=None
    ).awaitTermination()
    return read_trending(spark, output)


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    merged_spans = spans.groupBy("topic", "partition_no", group_col).agg(
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
        F.expr("sum(n_messages) AS n_messages"),
        F.expr("sum(n_bytes) AS n_bytes"),
    )
    return merged_spans.drop(group_col)


def _merge_sessions(spans: DataFrame) -> DataFrame:
    sessionized_spans = sessionize_intervals(
        spans, ["topic", "partition_no"], SESSION_GAP_SECONDS * MICROS_PER_SECOND
    )
    return _merge_spans(sessionized_spans, "chain_no")


def _session_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "topic string, partition_no int, low bigint, high bigint, n_messages bigint, n_bytes bigint"
    return MergedTable(spark, f"{output}/sessions", schema, _merge_sessions)


def start_sessions(
    records: DataFrame, output: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Sessionize each topic partition's messages, starting a new session after a gap of more than 300 seconds.

    Spark's ``session_window`` would sort a partition's messages in one task. Instead, they are pre-aggregated into one
    span per 300 seconds and only the spans are sessionized, so a late record can also merge two stored sessions.
    """
    table = _session_table(records.sparkSession, output)

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        message_spans = batch_df.selectExpr(
            "*", "unix_micros(msg_time) AS low", "low AS high", "1 AS n_messages"
        )
        binned_spans = message_spans.withColumn(
            "cell", period_index("msg_time", SESSION_GAP_SECONDS)
        )
        table.merge(format_batch_name(batch_id), _merge_spans(binned_spans, "cell"))

    record_sizes = records.selectExpr(
        *RECORD_ID, "msg_time", "coalesce(octet_length(msg_value), 0) AS n_bytes"
    )
    return start_deduplicated_batches(record_sizes, update_sessions, output, interval)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all sessions, including each partition's open session."""
    time_cols = [
        "timestamp_micros(low) AS started_at",
        "timestamp_micros(high) AS ended_at",
    ]
    return (
        _session_table(spark, output)
        .read()
        .selectExpr("topic", "partition_no", *time_cols, "n_messages", "n_bytes")
    )


@query
def stream_producer_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect producer runs by sessionizing the messages in each topic partition."""
    output = output or new_scratch_path(spark, "sessions")
    start_sessions(
        stream_table(spark, data_dir, "topic_records"), output, interval=None
    ).awaitTermination()
    return read_sessions(spark, output)

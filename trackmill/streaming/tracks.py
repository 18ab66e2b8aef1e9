"""Streaming jobs that keep the track tables up to date."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmill import schemas
from trackmill.functions.payloads import with_valid_uri
from trackmill.functions.tracks import FLAT_COLUMNS, flat_columns
from trackmill.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_salted,
    measure_size_bytes,
)
from trackmill.operators.ranking import latest_per_key
from trackmill.plans.lookup.calls import pair_requests_with_responses
from trackmill.registry import query
from trackmill.sinks.commit import append_once, read_appended
from trackmill.sinks.merged_table import MergedTable
from trackmill.sources.tables import read_table, stream_table
from trackmill.streaming.runner import (
    DEFAULT_INTERVAL,
    format_batch_name,
    start_batches,
    start_materialized_batches,
)
from trackmill.workspace import Metrics, write_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


def start_flat_tracks(
    records_df: DataFrame,
    catalog: DataFrame,
    output: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append a flat track row to the table at ``output`` for each message whose URI is in the static catalog.

    Each micro-batch is decoded and materialized, and its size determines the join strategy. Small batches are
    broadcast to avoid shuffling the catalog; large batches use a salted join to handle skew from hot tracks.
    """
    flat_catalog_df = catalog.select(*flat_columns())

    def append_batch(messages_df: DataFrame, batch_id: int) -> None:
        def write(path: str) -> Metrics:
            if measure_size_bytes(messages_df) <= MAX_BROADCAST_BYTES:
                joined_df = flat_catalog_df.join(F.broadcast(messages_df), "track_uri")
            else:
                joined_df = join_salted(
                    messages_df,
                    flat_catalog_df,
                    ["track_uri"],
                    spread_by=schemas.RECORD_ID,
                )
            tracks_df = joined_df.select(*schemas.RECORD_ID, *FLAT_COLUMNS)
            n_matched = write_with_metrics(
                tracks_df, lambda df: df.write.parquet(path), n_rows="count(*)"
            )["n_rows"]
            n_messages = messages_df.count()
            return {"n_messages": n_messages, "n_unmatched": n_messages - n_matched}

        log.info(
            "batch %d: %s",
            batch_id,
            append_once(
                messages_df.sparkSession, output, format_batch_name(batch_id), write
            ),
        )

    decoded_df = with_valid_uri(records_df).selectExpr(
        *schemas.RECORD_ID, "uri AS track_uri"
    )
    return start_materialized_batches(decoded_df, append_batch, output, interval)


def read_flat_tracks(spark: SparkSession, output: str) -> DataFrame:
    """Read the flat track rows appended so far, including the ID columns of their source messages."""
    return read_appended(
        spark, output, f"{schemas.RECORD_IDENTITY}, {schemas.FLAT_TRACK}"
    )


@query
def stream_flat_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream topic messages directly into flat track rows."""
    output = output or new_scratch_path(spark, "flat-tracks")
    records_df = stream_table(spark, data_dir, "topic_records")
    start_flat_tracks(
        records_df, read_table(spark, data_dir, "track_catalog"), output, interval=None
    ).awaitTermination()
    return read_flat_tracks(spark, output)


def _latest_response_table(spark: SparkSession, output: str) -> MergedTable:
    schema = f"uri string, called_at timestamp, call_id bigint, item_no int, track struct<{schemas.TRACK}>"
    order_cols = ["called_at", "call_id", "item_no"]
    return MergedTable(
        spark,
        f"{output}/tracks",
        schema,
        lambda df: latest_per_key(df, ["uri"], order_cols),
    )


def start_current_tracks(
    calls: DataFrame, output: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert the latest response for each requested URI into ``output/tracks``.

    A response with a null track is a delete. It is kept as a tombstone so an older response cannot restore the track.
    """
    responses_df = pair_requests_with_responses(calls).filter(
        "has_answer AND requested_uri IS NOT NULL"
    )
    changes_df = responses_df.selectExpr(
        "requested_uri AS uri", "called_at", "call_id", "item_no", "track"
    )
    table = _latest_response_table(calls.sparkSession, output)
    return start_batches(
        changes_df,
        lambda df, batch_id: table.merge(format_batch_name(batch_id), df),
        output,
        interval,
    )


def read_current_tracks(spark: SparkSession, output: str) -> DataFrame:
    """Read the tracks that were found in their latest lookup response, with the timestamp of that call."""
    found_df = _latest_response_table(spark, output).read().filter("track IS NOT NULL")
    return found_df.select(
        "uri", *(f"track.{field}" for field in schemas.TRACK_DETAIL_FIELDS), "called_at"
    )


@query
def stream_track_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream of lookup responses into a table of current tracks."""
    output = output or new_scratch_path(spark, "current-tracks")
    start_current_tracks(
        stream_table(spark, data_dir, "lookup_responses"), output, interval=None
    ).awaitTermination()
    return read_current_tracks(spark, output)

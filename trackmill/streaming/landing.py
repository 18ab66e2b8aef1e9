"""Streaming ingestion of topic records: exactly-once landing, and routing to valid and dead-letter tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackmill import schemas
from trackmill.functions.payloads import with_valid_uri
from trackmill.functions.times import utc_day
from trackmill.registry import query
from trackmill.sinks.commit import ROUTE_COL, append_once, read_appended
from trackmill.sources.tables import stream_table
from trackmill.streaming.redeliveries import start_deduplicated_batches
from trackmill.streaming.runner import (
    DEFAULT_INTERVAL,
    format_batch_name,
    start_batches,
)
from trackmill.workspace import Metrics, write_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


def start_landing(
    records: DataFrame, output: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append each raw record exactly once to the ``output/records`` table, adding a ``utc_day`` column.

    A batch's files span only a few days, so readers can skip files using Parquet statistics. Partitioning by day would
    multiply the file count of every batch that contains late records.
    """

    def append_batch(new_records: DataFrame, batch_id: int) -> None:
        dated_records = new_records.withColumn("utc_day", utc_day("msg_time"))
        append_once(
            new_records.sparkSession,
            f"{output}/records",
            format_batch_name(batch_id),
            dated_records.write.parquet,
        )

    return start_deduplicated_batches(records, append_batch, output, interval)


def read_landed(spark: SparkSession, output: str) -> DataFrame:
    """Read the records in the landing table."""
    return read_appended(
        spark, f"{output}/records", f"{schemas.TOPIC_RECORD}, utc_day date"
    )


@query
def stream_topic_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a replayable, deduplicated copy of the topics."""
    output = output or new_scratch_path(spark, "landing")
    start_landing(
        stream_table(spark, data_dir, "topic_records"), output, interval=None
    ).awaitTermination()
    return read_landed(spark, output)


def start_validation(
    records: DataFrame, output: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append each record to ``output/valid`` with its URI, or to ``output/dead_letters`` with its value and a reason.

    A single write populates both tables, so each batch is decoded once and committed to both atomically.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_records = with_valid_uri(batch_df).selectExpr(
            *schemas.RECORD_ID,
            "uri",
            "if(uri IS NULL, msg_value, NULL) AS msg_value",
            """CASE WHEN status = 'unreadable' THEN 'unreadable'
                    WHEN track_uri IS NULL THEN 'no_track_uri'
                    WHEN uri IS NULL THEN 'invalid_uri' END AS reason""",
            f"if(uri IS NULL, 'dead_letters', 'valid') AS {ROUTE_COL}",
        )

        def write_batch(path: str) -> Metrics:
            return write_with_metrics(
                routed_records,
                lambda df: df.write.partitionBy(ROUTE_COL).parquet(path),
                n_valid="count(uri)",
                n_dead_letters="count(reason)",
            )

        log.info(
            "batch %d: %s",
            batch_id,
            append_once(
                batch_df.sparkSession, output, format_batch_name(batch_id), write_batch
            ),
        )

    return start_batches(records, append_batch, output, interval)


def read_valid_uris(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid URIs emitted so far, with their record ID columns."""
    return read_appended(
        spark, f"{output}/valid", f"{schemas.RECORD_IDENTITY}, uri string"
    )


def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Read the dead-letter table of records without a valid URI."""
    return read_appended(
        spark,
        f"{output}/dead_letters",
        f"{schemas.RECORD_IDENTITY}, msg_value binary, reason string",
    )


@query
def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the messages as they arrive and return the dead-letter table."""
    output = output or new_scratch_path(spark, "validation")
    start_validation(
        stream_table(spark, data_dir, "topic_records"), output, interval=None
    ).awaitTermination()
    return read_dead_letters(spark, output)

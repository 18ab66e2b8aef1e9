"""Stream track URIs from topics to text files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackmill.functions.payloads import decode_messages
from trackmill.functions.uris import URI_FOLDER
from trackmill.registry import query
from trackmill.sinks.commit import append_once
from trackmill.sources.files import read_partitioned_text
from trackmill.sources.tables import stream_table
from trackmill.streaming.runner import (
    DEFAULT_INTERVAL,
    format_batch_name,
    start_batches,
)
from trackmill.workspace import Metrics, write_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


def get_topic_folder(output: str, topic: str) -> str:
    """Return a topic's partition directory, which the lookup job can read as a bucket."""
    return f"{output}/topic={topic}"


def start_uri_files(
    records_df: DataFrame,
    output: str,
    interval: str | None = DEFAULT_INTERVAL,
    single_file: bool = False,
) -> StreamingQuery:
    """Append each message's ``track_uri``, unchanged, as a line to ``output/topic=<name>/track_uris/part*.txt``.

    Messages without one are counted and write nothing, and a batch without lines writes no file. With
    ``single_file``, a batch writes one file per topic instead of one per task.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = decode_messages(batch_df).select("topic", "track_uri")
        if single_file:
            messages_df = messages_df.repartition("topic")

        def write(path: str) -> Metrics:
            return write_with_metrics(
                messages_df,
                lambda df: df.filter("track_uri IS NOT NULL")
                .write.partitionBy("topic")
                .text(path),
                n_messages="count(*)",
                n_without_uri="count_if(track_uri IS NULL)",
            )

        metrics = append_once(
            batch_df.sparkSession,
            output,
            format_batch_name(batch_id),
            write,
            subfolder=URI_FOLDER,
        )
        log.info("batch %d: %s", batch_id, metrics)

    return start_batches(records_df, append_batch, output, interval)


def read_uri_files(spark: SparkSession, output: str) -> DataFrame:
    """Read all lines written so far as ``topic`` and ``line_text`` columns."""
    lines_df = read_partitioned_text(spark, output, "topic string")
    return lines_df.selectExpr("coalesce(topic, '') AS topic", "value AS line_text")


@query
def topic_to_uri_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topics into URI text files and return the lines of these files."""
    output = output or new_scratch_path(spark, "uri-files")
    start_uri_files(
        stream_table(spark, data_dir, "topic_records"), output, interval=None
    ).awaitTermination()
    return read_uri_files(spark, output)

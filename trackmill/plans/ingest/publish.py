"""Publish archives, raw files and stored URI lines to topics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.payloads import decode_messages, encode_message
from trackmill.functions.uris import is_direct_child
from trackmill.operators.joins import join_skewed
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sinks.commit import commit_once
from trackmill.sources.archives import read_archive_objects
from trackmill.sources.tables import read_table
from trackmill.sources.topics import TableTopics, Topics, publish_once
from trackmill.workspace import (
    Metrics,
    materialize,
    write_with_metrics,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# The topics' message size limit, and the default source folder and target topic for raw files.
MAX_MESSAGE_BYTES = 2 * 1024 * 1024
RAW_FOLDER = "raw"
RAW_TOPIC = "my_topic"


def classify_objects(
    archives: DataFrame, *extra_cols: str, max_bytes: int = MAX_MESSAGE_BYTES
) -> DataFrame:
    """Read the archive objects and add their publish ``status``: sent, oversize or unreadable."""
    status_expr = f"""CASE WHEN read_error IS NOT NULL THEN 'unreadable'
                      WHEN n_bytes > {max_bytes} THEN 'oversize'
                      ELSE 'sent' END"""
    return read_archive_objects(archives, *extra_cols).withColumn(
        "status", F.expr(status_expr)
    )


def objects_to_messages(objects: DataFrame, topic: str | Column) -> DataFrame:
    """Convert archive objects to unkeyed messages, preserving their order within each file."""
    return objects.select(
        F.lit(topic).alias("topic"),
        F.expr("NULL AS msg_key"),
        F.expr("payload AS msg_value"),
        F.expr("concat(bucket, '/', file_name) AS source"),
        F.expr("object_index AS position"),
    )


def publish_archives(
    archives: DataFrame,
    topics: Topics,
    topic: str | Column,
    run_folder: str,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> tuple[DataFrame, Metrics]:
    """Publish each archive object byte for byte, in file order; return all objects and the counts by status.

    ``topic`` is a name or an expression over ``bucket``. The archives are read once and staged in
    ``run_folder/objects``, where the ``status=oversize`` partition quarantines objects too large to send and
    ``status=unreadable`` records where and why a read failed. Rerunning with the same ``run_folder`` only completes
    that run.
    """
    spark = archives.sparkSession
    classified = classify_objects(archives, "track_uri", "payload", max_bytes=max_bytes)

    def write_objects(path: str) -> Metrics:
        metric_exprs = {
            f"n_{status}": f"count_if(status = '{status}')"
            for status in ("sent", "oversize", "unreadable")
        }
        return write_with_metrics(
            classified,
            lambda df: df.write.partitionBy("status").parquet(path),
            **metric_exprs,
        )

    counts = commit_once(spark, f"{run_folder}/objects", write_objects)
    objects = spark.read.schema(classified.schema).parquet(f"{run_folder}/objects")
    publish_once(
        topics,
        objects_to_messages(objects.filter("status = 'sent'"), topic),
        f"{run_folder}/published",
    )
    log.info("published archives: %s", counts)
    return objects, counts


@query
def archive_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive objects to a topic and list each as sent, oversize or unreadable."""
    output = output or new_scratch_path(spark, "publish")
    topics = TableTopics(spark, f"{output}/topics")
    objects, _ = publish_archives(
        read_table(spark, data_dir, "archive_files"), topics, "track-ids", output
    )
    return objects.select(
        "bucket", "file_name", "object_index", "status", "n_bytes", "track_uri"
    )


def publish_files(
    files: DataFrame, topics: Topics, topic: str = RAW_TOPIC, folder: str = RAW_FOLDER
) -> int:
    """Publish the raw bytes of each file directly under ``folder`` as one message; return the file count."""
    messages = files.filter(is_direct_child(folder)).selectExpr(
        "NULL AS msg_key",
        "content AS msg_value",
        "file_name AS source",
        "0L AS position",
    )
    n_files = topics.publish(messages.withColumn("topic", F.lit(topic)))
    log.info("sent %d files to %s", n_files, topic)
    return n_files


@query
def raw_objects_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each file in the raw folder as one message and list the size and digest of the topic's messages."""
    output = output or new_scratch_path(spark, "topics")
    topics = TableTopics(spark, output)
    publish_files(read_table(spark, data_dir, "raw_objects"), topics)
    return topics.read().selectExpr(
        "topic",
        "msg_key IS NOT NULL AS has_key",
        "bigint(octet_length(msg_value)) AS n_bytes",
        "md5(msg_value) AS value_md5",
    )


def republish_uri_lines(
    lines: DataFrame, buckets: DataFrame, topics: Topics
) -> DataFrame:
    """Publish each valid URI line, with its source file name, to its bucket's topic; return the messages.

    The messages are materialized, so the lines are read once and the returned rows match the published ones.
    """
    routed = join_skewed(
        get_valid_lines(lines), buckets.select("bucket", "topic"), ["bucket"]
    )
    value = encode_message(track_uri="uri", other_field="file_name").alias("msg_value")
    encoded = materialize(
        routed.select("bucket", "file_name", "line_no", "topic", value)
    )
    messages = encoded.selectExpr(
        "topic",
        "NULL AS msg_key",
        "msg_value",
        "concat(bucket, '/', file_name) AS source",
        "line_no AS position",
    )
    log.info("refilled the topics with %d messages", topics.publish(messages))
    return encoded


@query
def payload_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the topics from the URI files and return each message with its decoded URI."""
    output = output or new_scratch_path(spark, "topics")
    messages = republish_uri_lines(
        read_table(spark, data_dir, "uri_lines"),
        read_table(spark, data_dir, "source_buckets"),
        TableTopics(spark, output),
    )
    return decode_messages(messages).select(*messages.columns, "track_uri")

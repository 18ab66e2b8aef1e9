"""Topic recovery: backfill undelivered archive objects and repair malformed messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.json_text import parse_message_text
from trackmill.functions.payloads import encode_message, with_valid_uri
from trackmill.functions.text import strip
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import slice_by_range, with_preceding_aggregates
from trackmill.plans.ingest.publish import classify_objects, objects_to_messages
from trackmill.plans.messages.decode import IS_MESSAGE_TEXT, track_messages
from trackmill.plans.uri_files.repair import suggest_uri_repairs
from trackmill.registry import query
from trackmill.schemas import RECORD_ID, RECORD_IDENTITY
from trackmill.sinks.run_log import RunLog
from trackmill.sources.tables import read_table
from trackmill.sources.topics import TableTopics, Topics, publish_once
from trackmill.workspace import new_scratch_path, temporary_copy

log = logging.getLogger(__name__)

_RECOVERED_SCHEMA = f"{RECORD_IDENTITY}, flaw string, uri string, other_field string"


def find_missing_objects(
    archives: DataFrame, buckets: DataFrame, records: DataFrame
) -> DataFrame:
    """Return sendable objects missing from their bucket's ``topic``, with location, ``track_uri`` and ``payload``.

    Messages do not identify their source object. If a topic has ``n`` messages for a track, that track's first ``n``
    objects, ordered by bucket, file and object index, are treated as delivered. Only tracks with missing messages are
    sorted.
    """
    keys = ["topic", "track_uri"]
    order_cols = ["bucket", "file_name", "object_index"]
    sendable = classify_objects(archives, "track_uri", "payload").filter(
        "status = 'sent' AND track_uri IS NOT NULL"
    )
    routed = join_skewed(
        sendable, buckets.select("bucket", "topic"), ["bucket"]
    ).select(*keys, *order_cols, "payload")
    with temporary_copy(archives.sparkSession, routed) as objects:
        incomplete_tracks = (
            objects.selectExpr(*keys, "false AS arrived")
            .union(track_messages(records).selectExpr(*keys, "true"))
            .groupBy(*keys)
            .agg(
                F.expr("count_if(arrived) AS n_arrived"),
                F.expr("count_if(NOT arrived) AS n_archived"),
            )
            .filter("n_arrived < n_archived")
        )
        candidates, ordering = slice_by_range(
            join_skewed(objects, incomplete_tracks, keys), keys, order_cols
        )
    numbered = with_preceding_aggregates(candidates, ordering, sums={"n_before": "1"})
    return numbered.filter("n_before >= n_arrived").select(
        *order_cols, *keys, "payload"
    )


def backfill_topics(
    archives: DataFrame, buckets: DataFrame, records: DataFrame, target: Topics
) -> DataFrame:
    """Publish archived objects missing from ``records``, byte for byte, and return their location, topic and track.

    Reruns are idempotent as long as ``records`` includes the contents of ``target``.
    """
    missing = find_missing_objects(archives, buckets, records)
    log.info(
        "sent %d missing objects",
        target.publish(objects_to_messages(missing, F.col("topic"))),
    )
    return missing.drop("payload")


@query
def topic_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archived objects that never reached their topic."""
    target = TableTopics(spark, output or new_scratch_path(spark, "topics"))
    return backfill_topics(
        read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "source_buckets"),
        read_table(spark, data_dir, "topic_records").unionByName(target.read()),
        target,
    )


def repair_messages(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repair records without a valid URI, returning one row per record and matching catalog ``uri``.

    ``flaw`` is ``sent_as_text`` for a valid URI sent in JSON text or a dict repr, and otherwise names the URI's defect.
    Only the record ID columns and ``msg_value`` are required, so a dead-letter table is also valid input.
    """
    invalid = (
        with_valid_uri(records)
        .filter("uri IS NULL")
        .withColumn("message_text", F.expr("string(msg_value)"))
    )
    dead_letters = invalid.selectExpr(
        *RECORD_ID,
        "struct(track_uri, other_field) AS decoded",
        f"if({IS_MESSAGE_TEXT}, message_text, NULL) AS message_text",
    )
    repaired = (
        parse_message_text(dead_letters.distinct())
        .withColumn("stripped", strip(F.coalesce("decoded.track_uri", "track_uri")))
        .select("*", F.inline(suggest_uri_repairs("stripped")))
        .selectExpr(
            *RECORD_ID,
            "if(uri = stripped, 'sent_as_text', flaw) AS flaw",
            "uri",
            "coalesce(decoded.other_field, other_field) AS other_field",
        )
    )
    return join_skewed(repaired, catalog.select("uri"), ["uri"]).select(
        *repaired.columns
    )


def recover_dead_letters(
    records: DataFrame,
    catalog: DataFrame,
    target: Topics,
    output: str,
    suffix: str = "-recovered",
) -> DataFrame:
    """Publish repaired records to ``<topic><suffix>`` and return the records recovered in this run.

    Each run logs its records to ``output/recovered`` and then publishes from that log. Later runs skip logged records
    and complete any interrupted publish. A null ``other_field`` is sent as an empty string.
    """
    spark = records.sparkSession
    run_log = RunLog(spark, f"{output}/recovered", _RECOVERED_SCHEMA)

    def publish_run(run: str) -> None:
        messages = run_log.read(run).select(
            F.concat("topic", F.lit(suffix)).alias("topic"),
            F.expr("NULL AS msg_key"),
            encode_message(
                track_uri="uri", other_field=F.coalesce("other_field", F.lit(""))
            ).alias("msg_value"),
            F.expr("string(partition_no) AS source"),
            F.expr("msg_offset AS position"),
        )
        log.info(
            "run %s recovered %d messages",
            run,
            publish_once(target, messages, f"{output}/published/{run}"),
        )

    if last_run := run_log.last_run():
        publish_run(last_run)
    run = run_log.add(
        repair_messages(records, catalog).join(
            run_log.read_all(), list(RECORD_ID), "left_anti"
        )
    )
    publish_run(run)
    return run_log.read(run)


@query
def dead_letter_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and republish messages that were sent as text or contain a malformed URI."""
    output = output or new_scratch_path(spark, "recovery")
    records = read_table(spark, data_dir, "topic_records")
    catalog = read_table(spark, data_dir, "track_catalog")
    return recover_dead_letters(
        records, catalog, TableTopics(spark, f"{output}/topics"), output
    )

"""Reconciliation of adjacent ingest stages to locate data loss and duplication.

Stages are unioned and counted in a single aggregation, so partial aggregation reduces hot URIs before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.payloads import with_valid_uri
from trackmill.functions.text import strip
from trackmill.functions.uris import is_track_uri
from trackmill.operators.joins import join_skewed
from trackmill.plans.ingest.publish import classify_objects
from trackmill.plans.lookup.calls import get_answered_requests
from trackmill.plans.messages.decode import track_messages
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sources.tables import read_calls, read_table


def _with_bucket(records: DataFrame, buckets: DataFrame) -> DataFrame:
    return join_skewed(records, buckets.select("bucket", "topic"), ["topic"])


def _filter_listed_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    return join_skewed(df, buckets.select("bucket"), ["bucket"])


def reconcile_archives(
    buckets: DataFrame, archives: DataFrame, records: DataFrame
) -> DataFrame:
    """Compare archived object counts with topic message counts per bucket and track."""
    archived = (
        classify_objects(_filter_listed_buckets(archives, buckets), "track_uri")
        .filter("track_uri IS NOT NULL")
        .select("bucket", "track_uri", "status")
    )
    delivered = track_messages(_with_bucket(records, buckets), "bucket").selectExpr(
        "bucket", "track_uri", "'arrived'"
    )
    return (
        archived.union(delivered)
        .groupBy("bucket", "track_uri")
        .agg(
            F.expr("count_if(status = 'sent') AS n_sendable"),
            F.expr("count_if(status = 'oversize') AS n_oversize"),
            F.expr("count_if(status = 'arrived') AS n_arrived"),
        )
        .selectExpr(
            "*",
            """CASE WHEN n_arrived < n_sendable THEN 'missing'
                    WHEN n_arrived > n_sendable THEN 'surplus'
                    ELSE 'matched' END AS status""",
        )
    )


@query
def archive_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived objects that are missing from or duplicated in their topic."""
    return reconcile_archives(
        read_table(spark, data_dir, "source_buckets"),
        read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "topic_records"),
    )


def reconcile_stages(
    buckets: DataFrame, records: DataFrame, lines: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count each bucket's distinct valid URIs by the stages they appear in: topic, URI files and answered calls."""
    topic_uris = with_valid_uri(_with_bucket(records, buckets)).filter(
        "uri IS NOT NULL"
    )
    answered_uris = (
        get_answered_requests(calls)
        .withColumn("uri", strip("uri"))
        .filter(is_track_uri("uri"))
    )
    downstream_uris = get_valid_lines(lines).selectExpr(
        "bucket", "uri", "'files' AS stage"
    )
    downstream_uris = downstream_uris.union(
        answered_uris.selectExpr("bucket", "uri", "'calls'")
    )
    return (
        _filter_listed_buckets(downstream_uris, buckets)
        .union(topic_uris.selectExpr("bucket", "uri", "'topic'"))
        .groupBy("bucket", "uri")
        .agg(
            F.expr("any(stage = 'topic') AS in_topic"),
            F.expr("any(stage = 'files') AS in_files"),
            F.expr("any(stage = 'calls') AS answered"),
        )
        .groupBy("bucket", "in_topic", "in_files", "answered")
        .agg(F.expr("count(*) AS n_uris"))
    )


@query
def stage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where URIs are lost between the topic, text file and lookup stages."""
    return reconcile_stages(
        read_table(spark, data_dir, "source_buckets"),
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "uri_lines"),
        read_calls(spark, data_dir),
    )

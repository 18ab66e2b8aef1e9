"""Topic partition health metrics: offset gaps, load and lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.times import MICROS_PER_SECOND
from trackmill.operators.ordered import (
    Ordering,
    with_preceding_aggregates,
    with_previous_row,
)
from trackmill.registry import query
from trackmill.schemas import RECORD_ID
from trackmill.sources.tables import read_table

LATE_AFTER_SECONDS = 300

_PARTITION_KEY = ("topic", "partition_no")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the timestamps before and after each gap."""
    offsets = records.groupBy(*RECORD_ID).agg(F.expr("max(msg_time) AS msg_time"))
    return (
        with_previous_row(
            offsets,
            Ordering.by_position(_PARTITION_KEY, "msg_offset"),
            "msg_offset",
            "msg_time",
        )
        .filter("msg_offset - previous.msg_offset > 1")
        .selectExpr(
            *_PARTITION_KEY,
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS n_missing",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


@query
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets that are missing from each topic partition."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def summarize_partitions(
    records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarize each partition's record count, redeliveries, share of topic records, payload sizes and lateness.

    Lateness is how far a record's timestamp lags the maximum timestamp at lower offsets.
    """
    deliveries = records.groupBy(*RECORD_ID).agg(
        F.expr("count(*) AS n_deliveries"),
        F.expr("max(unix_micros(msg_time)) AS micros"),
        F.expr("bigint(max(coalesce(octet_length(msg_value), 0))) AS n_bytes"),
    )
    return (
        with_preceding_aggregates(
            deliveries,
            Ordering.by_position(_PARTITION_KEY, "msg_offset"),
            maxima={"newest": "micros"},
        )
        .withColumn("lateness", F.expr("greatest(newest - micros, 0)"))
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("sum(n_deliveries - 1) AS n_redelivered"),
            F.expr("count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share"),
            F.expr("sum(n_bytes) AS total_bytes"),
            F.expr("max(n_bytes) AS max_bytes"),
            F.expr(
                f"count_if(lateness > {late_after_seconds * MICROS_PER_SECOND}) AS n_late"
            ),
            F.expr("max(lateness) div 1000 AS max_lateness_ms"),
        )
    )


@query
def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic partition's load, payload sizes, redeliveries and lateness."""
    return summarize_partitions(read_table(spark, data_dir, "topic_records"))

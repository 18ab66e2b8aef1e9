"""Deduplicate redelivered records, however late they arrive, without keeping per-record state.

Offsets within a partition are mostly contiguous, so seen offsets are stored as ranges. A range never crosses an offset
block boundary, which bounds how much a task has to sort even if the stream is skewed toward one partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmill.operators.ordered import sessionize_intervals
from trackmill.schemas import RECORD_ID
from trackmill.sinks.merged_table import MergedTable
from trackmill.streaming.runner import BatchHandler, format_batch_name, start_batches
from trackmill.workspace import temporary_copy

BLOCK_BITS = 16

_BLOCK_KEYS = ["topic", "partition_no", "block"]
_OFFSET_RANGE_SCHEMA = (
    "topic string, partition_no int, block bigint, low bigint, high bigint"
)


def start_deduplicated_batches(
    records: DataFrame, handler: BatchHandler, output: str, interval: str | None
) -> StreamingQuery:
    """Call ``handler(new_records, batch_id)`` with a materialized copy of each batch's previously unseen records.

    Records are marked as seen only after the handler returns. The handler must commit its output once per
    ``batch_id``, because a batch replayed after that point is empty.
    """
    seen_table = seen_offsets(records.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = _get_seen_offsets_in_range(
            seen_table.read_loads(), _to_offset_ranges(batch_df)
        )
        unseen_records = batch_df.dropDuplicates(list(RECORD_ID)).join(
            seen_ids.hint("merge"), list(RECORD_ID), "anti"
        )
        with temporary_copy(records.sparkSession, unseen_records) as new_records:
            handler(new_records, batch_id)
            seen_table.merge(
                format_batch_name(batch_id), _to_offset_ranges(new_records)
            )

    return start_batches(records, process_batch, output, interval)


def seen_offsets(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of offsets seen by the job at ``output``, as inclusive ranges from ``low`` to ``high``."""
    return MergedTable(
        spark,
        f"{output}/seen_offsets",
        _OFFSET_RANGE_SCHEMA,
        _merge_offset_ranges,
        max_loads=8,
    )


def _to_offset_ranges(records: DataFrame) -> DataFrame:
    block_sql = f"shiftright(msg_offset, {BLOCK_BITS}) AS block"
    return records.selectExpr(
        "topic", "partition_no", block_sql, "msg_offset AS low", "msg_offset AS high"
    )


def _merge_offset_ranges(ranges: DataFrame) -> DataFrame:
    grouped_ranges = sessionize_intervals(ranges, _BLOCK_KEYS, max_gap=1).groupBy(
        *_BLOCK_KEYS, "chain_no"
    )
    return grouped_ranges.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    ).drop("chain_no")


def _get_seen_offsets_in_range(
    seen_ranges: DataFrame, batch_ranges: DataFrame
) -> DataFrame:
    """Return the previously seen offsets, if any, between the batch's minimum and maximum offset in each block."""
    bounds = batch_ranges.groupBy(*_BLOCK_KEYS).agg(
        F.min("low").alias("first"), F.max("high").alias("last")
    )
    offsets_sql = (
        "explode(sequence(greatest(low, first), least(high, last))) AS msg_offset"
    )
    return (
        bounds.join(seen_ranges, _BLOCK_KEYS)
        .filter("low <= last AND high >= first")
        .selectExpr("topic", "partition_no", offsets_sql)
    )

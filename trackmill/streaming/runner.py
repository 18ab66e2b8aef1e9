"""Shared helpers for streaming jobs: triggers, checkpoints and deduplication."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackmill.workspace import temporary_copy

DEFAULT_INTERVAL = "300 seconds"

# Deduplication state never expires, so it must be stored off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], object]


def start_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed after a restart.

    The query triggers every ``interval`` until stopped. If that is None, it processes the available data and stops.
    """
    conf = stream_df.sparkSession.conf
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(handler)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    unset_keys = [key for key in _ROCKSDB_STATE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_materialized_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Like :func:`start_batches`, but for stateful streams, which must be evaluated exactly once per micro-batch.

    The handler receives a materialized copy that it can read repeatedly or not at all. Joins on the copy use adaptive
    query execution, which Spark disables for the stateful batch itself.
    """

    def handle_materialized_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(stream_df.sparkSession, batch_df) as materialized_df:
            handler(materialized_df, batch_id)

    return start_batches(stream_df, handle_materialized_batch, output, interval, mode)


def format_batch_name(batch_id: int) -> str:
    """Return the commit name for a micro-batch's output."""
    return f"batch-{batch_id:010d}"


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Rows with the same key must be identical.

    A streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so deduplicate locally first.
    """
    return stream_df.mapInArrow(
        _deduplicate_within_batches, stream_df.schema
    ).dropDuplicates(list(keys))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_table = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_table.cast(batch.schema).to_batches()

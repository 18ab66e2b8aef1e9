"""Message topics backed by either a Parquet table or a Kafka cluster.

Both backends return records with the ``schemas.TOPIC_RECORD`` schema and publish messages with the columns ``topic``,
``msg_key``, ``msg_value``, ``source`` and ``position``. Messages from the same source go to the same partition,
ordered by position.
"""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill import schemas
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import (
    POSITIONS_PER_SLICE,
    Ordering,
    get_shuffle_partitions,
    with_preceding_aggregates,
)
from trackmill.sinks.commit import (
    get_append_folder,
    append_once,
    commit_once,
    list_committed_names,
    finish_append,
    read_appended,
)
from trackmill.sources.tables import stream_parquet
from trackmill.storage import Storage
from trackmill.workspace import Metrics, empty, write_with_metrics, generate_unique_name

DEFAULT_PARTITIONS = 8

_PARTITION_KEYS = ["topic", "partition_no"]
_END_OFFSETS_SCHEMA = "topic string, partition_no int, end_offset bigint"
_END_OFFSETS_SQL = "to_json(collect_list(if(is_last, struct(topic, partition_no, msg_offset + 1 AS end_offset), NULL)))"
# Kafka producer defaults. The size of the largest message is added to each when writing.
_MAX_REQUEST_BYTES = 1 << 20
_BUFFER_BYTES = 32 << 20


class Topics(Protocol):
    """Messaging interface used by the jobs. Reads cover all topics unless ``names`` is given."""

    def read(self, names: Sequence[str] = ()) -> DataFrame:
        """Read the records currently in the topics."""

    def read_stream(self, names: Sequence[str] = ()) -> DataFrame:
        """Stream the records from the earliest offsets."""

    def publish(self, messages: DataFrame, load_name: str | None = None) -> int:
        """Publish all messages and return the message count."""


def publish_once(topics: Topics, messages: DataFrame, commit_dir: str) -> int:
    """Publish the messages unless ``commit_dir`` marks them as already published, and return the message count.

    The load name is committed first, so table-backed topics can detect a retry if the job fails just after publishing.
    """
    load_name = commit_once(
        messages.sparkSession, f"{commit_dir}/named", lambda _: generate_unique_name()
    )
    return commit_once(
        messages.sparkSession,
        f"{commit_dir}/sent",
        lambda _: topics.publish(messages, load_name),
    )


def _partition_for_source(n_partitions: int | Column) -> Column:
    return F.pmod(F.xxhash64("source"), n_partitions).cast("int")


@dataclass(frozen=True)
class TableTopics:
    """Topics stored as a Parquet table at ``path``. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    n_partitions: int = DEFAULT_PARTITIONS
    files_per_batch: int | None = None

    def read(self, names: Sequence[str] = ()) -> DataFrame:
        return _filter_topics(
            read_appended(self.spark, self.path, schemas.TOPIC_RECORD, nested=True),
            names,
        )

    def read_stream(self, names: Sequence[str] = ()) -> DataFrame:
        return _filter_topics(
            stream_parquet(
                self.spark, self.path, schemas.TOPIC_RECORD, self.files_per_batch
            ),
            names,
        )

    def publish(self, messages: DataFrame, load_name: str | None = None) -> int:
        """Append the messages atomically, skipping the load if ``load_name`` was already published.

        Each load stores the end offsets of all partitions, so the next load does not scan earlier records. The new
        end offsets are collected as write metrics, so the load is not read back either.
        """
        load_name, end_offsets = load_name or generate_unique_name(), empty(
            self.spark, _END_OFFSETS_SCHEMA
        )
        loads = list_committed_names(
            Storage(self.spark, self.path), get_append_folder(self.path)
        )
        if loads:
            finish_append(self.spark, self.path, loads[-1])
            end_offsets = self.spark.read.schema(_END_OFFSETS_SCHEMA).parquet(
                f"{get_append_folder(self.path, loads[-1])}/_notes/ends"
            )

        def write_load(folder: str) -> Metrics:
            metrics = write_with_metrics(
                self._as_records(messages, end_offsets),
                lambda df: df.drop("is_last").write.parquet(folder),
                n_messages="count(*)",
                ends=_END_OFFSETS_SQL,
            )
            offsets_array = F.from_json(
                F.lit(metrics.pop("ends")), f"array<struct<{_END_OFFSETS_SCHEMA}>>"
            )
            load_end_offsets = self.spark.range(1, numPartitions=1).select(
                F.inline(offsets_array)
            )
            new_end_offsets = (
                end_offsets.union(load_end_offsets)
                .groupBy(*_PARTITION_KEYS)
                .agg(F.max("end_offset").alias("end_offset"))
            )
            new_end_offsets.write.parquet(f"{folder}/_notes/ends")
            return metrics

        commit_name = {load.partition("-")[2]: load for load in loads}.get(
            load_name, f"{len(loads):010d}-{load_name}"
        )
        return append_once(
            self.spark, self.path, commit_name, write_load, f"load-{commit_name}"
        )["n_messages"]

    def _as_records(self, messages: DataFrame, end_offsets: DataFrame) -> DataFrame:
        source_hash_sql = f"pmod(hash(source), {get_shuffle_partitions(messages)})"
        slice_key = F.expr(
            f"struct({source_hash_sql}, position div {POSITIONS_PER_SLICE})"
        )
        numbered_messages = with_preceding_aggregates(
            messages.withColumn(
                "partition_no", _partition_for_source(self.n_partitions)
            ),
            Ordering(_PARTITION_KEYS, ["source", "position"], slice_key),
            sums={"n_before": "1"},
            totals={"n_sent": "1"},
        )
        return join_skewed(
            numbered_messages, end_offsets, _PARTITION_KEYS, "left"
        ).selectExpr(
            *_PARTITION_KEYS,
            "coalesce(end_offset, 0) + n_before AS msg_offset",
            "current_timestamp() AS msg_time",
            "0 AS time_type",
            "binary(msg_key) AS msg_key",
            "msg_value",
            "n_before + 1 = n_sent AS is_last",
        )


def _filter_topics(records: DataFrame, names: Sequence[str]) -> DataFrame:
    return records.filter(F.col("topic").isin(list(names))) if names else records


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the Spark Kafka connector.

    Sources are hashed across all partitions of their topic, or the first ``n_partitions``. ``options`` are passed to
    the connector and override the defaults below, e.g. ``{"kafka.acks": "1"}`` or ``{"startingOffsets": "latest"}``.
    Delivery is at-least-once: a retried task resends its messages.
    """

    spark: SparkSession
    servers: str
    n_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, names: Sequence[str] = ()) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.reader_options(names)).load()
        )

    def read_stream(self, names: Sequence[str] = ()) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(names))
            .load()
        )

    def publish(self, messages: DataFrame, load_name: str | None = None) -> int:
        topic_stats = (
            messages.groupBy("topic")
            .agg(F.count("*"), F.max(F.octet_length("msg_value")))
            .collect()
        )
        if topic_stats:
            kafka_df = to_kafka(
                messages,
                {
                    topic: self.n_partitions or self.count_partitions(topic)
                    for topic, *_ in topic_stats
                },
            )
            max_message_bytes = max(n_bytes or 0 for *_, n_bytes in topic_stats)
            kafka_df.write.save(
                format="kafka", **self.writer_options(max_message_bytes)
            )
        return sum(n_messages for _, n_messages, _ in topic_stats)

    def count_partitions(self, topic: str) -> int:
        """Fetch the topic's partition count using the Kafka client bundled with the connector."""
        jvm = self.spark._jvm
        options = self.writer_options()
        config = {
            key.removeprefix("kafka."): value
            for key, value in options.items()
            if key.startswith("kafka.")
        }
        serializer = jvm.org.apache.kafka.common.serialization.ByteArraySerializer()
        with closing(
            jvm.org.apache.kafka.clients.producer.KafkaProducer(
                config, serializer, serializer
            )
        ) as producer:
            return producer.partitionsFor(topic).size()

    def reader_options(self, names: Sequence[str]) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(names)} if names else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            **subscription,
            **self.options,
        }

    def writer_options(self, max_message_bytes: int = 0) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "kafka.linger.ms": "5",
            "kafka.batch.size": str(160 << 10),
            "kafka.max.request.size": str(max_message_bytes + _MAX_REQUEST_BYTES),
            "kafka.buffer.memory": str(max_message_bytes + _BUFFER_BYTES),
            **self.options,
        }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return kafka_df.selectExpr(
        "topic",
        "`partition` AS partition_no",
        "`offset` AS msg_offset",
        "`timestamp` AS msg_time",
        "timestampType AS time_type",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka(messages: DataFrame, partitions_by_topic: Mapping[str, int]) -> DataFrame:
    """Convert messages to Kafka sink rows. Kafka orders by arrival, so each source must be sent by a single task."""
    n_partitions = F.create_map(
        *(F.lit(item) for pair in partitions_by_topic.items() for item in pair)
    )[F.col("topic")]
    return (
        messages.repartition("topic", "source")
        .sortWithinPartitions("topic", "source", "position")
        .withColumn("partition", _partition_for_source(n_partitions))
        .selectExpr(
            "topic", "`partition`", "binary(msg_key) AS key", "msg_value AS value"
        )
    )

"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os
import pickle
import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import brute_force, laws
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    at,
    read_folder_lines,
    collect_rows,
    stop_at_move,
    list_visible_files,
    write_files,
)
from trackmill.operators import joins
from trackmill.registry import get_reference_sql
from trackmill.sinks.commit import sum_append_metrics
from trackmill.sources import files
from trackmill.sources.tables import SCHEMAS, stream_table
from trackmill.streaming import (
    landing,
    lookups,
    monitors,
    redeliveries,
    tracks,
    uri_files,
)

# Streaming input tables for each job.
STREAM_INPUT_TABLES = {
    landing.stream_topic_landing: ["topic_records"],
    landing.stream_dead_letters: ["topic_records"],
    lookups.stream_new_uris: ["topic_records"],
    lookups.stream_lookup_match: ["topic_records", "lookup_responses"],
    monitors.stream_window_counts: ["topic_records"],
    monitors.stream_trending_tracks: ["topic_records"],
    monitors.stream_producer_sessions: ["topic_records"],
    tracks.stream_flat_tracks: ["topic_records"],
    tracks.stream_track_upsert: ["lookup_responses"],
    uri_files.topic_to_uri_files: ["topic_records"],
}


class StreamFeeder:
    """Writes streaming tables to a data directory in shuffled batches and runs queries into a sibling directory."""

    def __init__(
        self, tables, folder: Path, streaming_tables: list[str], n_parts: int = 2
    ):
        self.spark = tables.spark
        self.data = folder / "data"
        self.output = folder / "output"
        self.parts = [{} for _ in range(n_parts)]
        for name in SCHEMAS:
            rows = tables[name]
            Random(5).shuffle(rows)
            for part_index in range(n_parts) if name in streaming_tables else [0]:
                self.parts[part_index][name] = (
                    rows[part_index::n_parts] if name in streaming_tables else rows
                )

    def deliver(self, batch: dict | None = None) -> None:
        for name, rows in (batch or self.parts.pop(0)).items():
            table_dir = self.data / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow_table(rows, SCHEMAS[name]),
                table_dir / f"{len(list_visible_files(table_dir))}.parquet",
            )

    def run(self, query):
        return query(self.spark, str(self.data), str(self.output))

    def lose_last_commit(self) -> None:
        """Simulate a crash after writing a micro-batch but before committing it to the checkpoint."""
        commits_dir = self.output / "_checkpoint" / "commits"
        for file in commits_dir.glob(f"*{len(list_visible_files(commits_dir)) - 1}*"):
            file.unlink()


@pytest.mark.parametrize("query", STREAM_INPUT_TABLES, ids=lambda query: query.__name__)
def test_results_are_unaffected_by_late_data_restarts_and_batch_replay(
    handmade, tmp_path, query
):
    feeder = StreamFeeder(handmade, tmp_path, STREAM_INPUT_TABLES[query])
    feeder.deliver()
    feeder.run(query)
    feeder.deliver()
    feeder.run(query)
    feeder.lose_last_commit()
    expected = (
        handmade.by_sql(query)
        if get_reference_sql(query)
        else getattr(brute_force, query.__name__)(handmade)
    )
    assert_same_rows(feeder.run(query), expected)


@pytest.mark.parametrize("query", [tracks.stream_flat_tracks, lookups.stream_new_uris])
def test_batch_above_broadcast_threshold_returns_same_rows(
    handmade, monkeypatch, query
):
    for module in (joins, tracks):
        monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        handmade.run(query), getattr(brute_force, query.__name__)(handmade)
    )


def test_emitted_chunks_are_immutable_and_pending_uris_survive_restarts(
    handmade, tmp_path
):
    feeder, emitted = StreamFeeder(handmade, tmp_path, ["uri_lines"]), []
    feeder.parts.insert(1, {"uri_lines": feeder.parts[0]["uri_lines"]})
    while feeder.parts:
        feeder.deliver()
        if not feeder.parts:
            with stop_at_move(into="chunks"):
                feeder.run(lookups.stream_lookup_chunks)
        chunks = collect_rows(feeder.run(lookups.stream_lookup_chunks))
        assert all(chunk in chunks for chunk in emitted)
        emitted = [chunk for chunk in chunks if chunk["emitted"]]
        assert emitted and all(
            chunk["emitted"] == (chunk["n_uris"] == 50) for chunk in chunks
        )
    laws.check_chunks(chunks, handmade)


def test_restart_between_sink_writes_leaves_each_record_in_exactly_one_sink(
    spark, handmade, tmp_path
):
    feeder = StreamFeeder(handmade, tmp_path, [], n_parts=1)
    feeder.deliver()
    with stop_at_move(into="/valid/"):
        feeder.run(landing.stream_dead_letters)
    assert_same_rows(
        feeder.run(landing.stream_dead_letters),
        brute_force.stream_dead_letters(handmade),
    )
    valid_uris = [
        message["uri"] for message in brute_force.messages(handmade) if message["uri"]
    ]
    assert sorted(
        row.uri for row in landing.read_valid_uris(spark, str(feeder.output)).collect()
    ) == sorted(valid_uris)


def test_unmatched_messages_are_counted(spark, handmade, tmp_path):
    n_rows = tracks.stream_flat_tracks(
        spark, str(handmade.folder), str(tmp_path)
    ).count()
    n_messages = len(handmade["topic_records"])
    assert sum_append_metrics(spark, str(tmp_path)) == {
        "n_messages": n_messages,
        "n_unmatched": n_messages - n_rows,
    }


def test_running_consumer_writes_no_file_for_batch_without_uris(
    spark, handmade, tmp_path
):
    messages = brute_force.messages(handmade)
    messages_without_uri = [
        message for message in messages if message["track_uri"] is None
    ]
    feeder = StreamFeeder(handmade, tmp_path, [])
    feeder.deliver({"topic_records": messages_without_uri})
    streaming_query = uri_files.start_uri_files(
        stream_table(spark, str(feeder.data), "topic_records"), str(feeder.output)
    )
    try:
        while streaming_query.isActive and not streaming_query.lastProgress:
            time.sleep(0.1)
        assert streaming_query.isActive and not list_visible_files(feeder.output)
    finally:
        streaming_query.stop()

    feeder.deliver(
        {
            "topic_records": [
                message | {"topic": "ids"} for message in messages if message["uri"]
            ][:3]
        }
    )
    feeder.run(uri_files.topic_to_uri_files)
    assert len(read_folder_lines(feeder.output)) == 3
    assert all(
        file.match("topic=ids/track_uris/part*.txt")
        for file in list_visible_files(feeder.output)
    )
    assert sum_append_metrics(spark, str(feeder.output)) == {
        "n_messages": len(messages_without_uri) + 3,
        "n_without_uri": len(messages_without_uri),
    }


def backdate(file: Path, days: int) -> None:
    written_at = time.time() - days * 86_400
    os.utime(file, (written_at, written_at))


def test_table_files_are_processed_regardless_of_age(handmade, tmp_path):
    feeder = StreamFeeder(handmade, tmp_path, ["topic_records"])
    feeder.deliver()
    feeder.run(monitors.stream_window_counts)
    feeder.deliver()
    backdate(feeder.data / "topic_records.parquet" / "1.parquet", days=400)
    assert_same_rows(
        feeder.run(monitors.stream_window_counts),
        brute_force.stream_window_counts(handmade),
    )


def test_uri_files_are_processed_regardless_of_age(spark, tmp_path):
    bucket = tmp_path / "north"
    output = str(tmp_path / "output")
    for name, age_in_days in (("new", 0), ("restored", 400)):
        write_files(bucket, {f"track_uris/part-{name}.txt": f"music:track:{name}"})
        backdate(bucket / f"track_uris/part-{name}.txt", age_in_days)
        lines_df = files.stream_uri_lines(spark, {"north": str(bucket)})
        lookups.start_chunking(lines_df, output, interval=None).awaitTermination()
    assert lookups.read_chunks(spark, output).first().uris == [
        "music:track:new",
        "music:track:restored",
    ]


def test_backlog_is_committed_in_bounded_micro_batches(handmade, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES", 1)
    feeder = StreamFeeder(handmade, tmp_path, ["topic_records"], n_parts=3)
    while feeder.parts:
        feeder.deliver()
    assert_same_rows(
        feeder.run(uri_files.topic_to_uri_files),
        brute_force.topic_to_uri_files(handmade),
    )
    assert len(list_visible_files(feeder.output / "_checkpoint" / "commits")) == 3


def feed_micro_batches(handmade, folder: Path, n_batches: int, size: int):
    """Build a stream where each micro-batch has new records with unique URIs plus a redelivery of offset 0."""
    feeder = StreamFeeder(handmade, folder, [])
    for base_offset in range(0, n_batches * size, size):
        payloads = {
            n: pickle.dumps({"track_uri": f"music:track:{n}"})
            for n in [0, *range(base_offset + 1, base_offset + size + 1)]
        }
        record = {"topic": "ids", "partition_no": 0, "msg_time": at(0)}
        feeder.deliver(
            {
                "topic_records": [
                    record | {"msg_offset": n, "msg_value": payload}
                    for n, payload in payloads.items()
                ]
            }
        )
    return stream_table(
        handmade.spark, str(feeder.data), "topic_records", files_per_batch=1
    ), str(feeder.output)


def test_seen_offsets_state_stays_compact(spark, handmade, tmp_path, monkeypatch):
    monkeypatch.setattr(redeliveries, "BLOCK_BITS", 12)
    records_df, output = feed_micro_batches(handmade, tmp_path, n_batches=9, size=1000)
    landing.start_landing(records_df, output, interval=None).awaitTermination()
    assert sorted(
        row.msg_offset for row in landing.read_landed(spark, output).collect()
    ) == list(range(9001))
    assert redeliveries.seen_offsets(spark, output).read_loads().count() == 4


def test_matching_updates_state_only_for_uris_in_each_batch(handmade, tmp_path):
    records_df, output = feed_micro_batches(handmade, tmp_path, n_batches=4, size=50)
    calls_df = stream_table(
        handmade.spark, str(handmade.folder), "lookup_responses"
    ).filter("call_id < 0")
    streaming_query = lookups.start_matching(
        records_df, calls_df, output, interval=None
    )
    streaming_query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated
        for progress in streaming_query.recentProgress
    ] == [51] * 4

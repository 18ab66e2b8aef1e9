"""Tests for archive conversion, archive salvage and incremental ingestion. The corrupt archives are synthetic."""

import base64
import json
import math
import pickle
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader

from tests import brute_force
from tests.support import (
    assert_same_rows,
    pick,
    collect_rows,
    stop_at_move,
    list_visible_files,
    write_files,
    write_tables,
)
from trackmill.functions import documents
from trackmill.functions.documents import to_document
from trackmill.plans.ingest.archives import archives_to_json, salvage_archives
from trackmill.plans.ingest.incremental import IncrementalIngest
from trackmill.sources.archives import open_archives
from trackmill.sources.tables import read_bucket_topics
from trackmill.sources.topics import TableTopics

KEYS = st.none() | st.booleans() | st.integers() | st.floats() | st.text() | st.binary()
PLAIN_DATA = st.recursive(
    KEYS | st.sets(KEYS),
    lambda inner: st.tuples(inner, inner) | st.dictionaries(KEYS, inner),
)


def as_json_value(value):
    if isinstance(value, dict) and all(isinstance(key, str) for key in value):
        return {key: as_json_value(entry) for key, entry in value.items()}
    if isinstance(value, (dict, list, tuple, set, frozenset)):
        return [
            as_json_value(entry)
            for entry in (value.items() if isinstance(value, dict) else value)
        ]
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    return None if isinstance(value, float) and not math.isfinite(value) else value


def count_values(value):
    entries = value.values() if isinstance(value, dict) else value
    return sum(map(count_values, entries)) if isinstance(value, (dict, list)) else 1


@given(PLAIN_DATA)
def test_to_document_serializes_any_plain_value(value):
    document = to_document(value)
    expected = as_json_value(value)
    assert (json.loads(document.text), document.n_values) == (
        expected,
        count_values(expected),
    )


def test_to_document_inlines_shared_references():
    shared = {"a": [1, None]}
    document = to_document([shared, {2: shared}])
    assert (document.text, document.n_values) == (
        '[{"a":[1,null]},[[2,{"a":[1,null]}]]]',
        5,
    )


def test_to_document_handles_deep_nesting_and_big_ints_but_reports_cycles_and_oversized_output(
    monkeypatch,
):
    nested, cyclic, exponential = [10**5000], [], []
    for _ in range(100_000):
        nested = [nested]
        exponential = [exponential, exponential]
    cyclic.append({"again": cyclic})
    assert to_document(nested).text == "[" * 100_001 + "1" + "0" * 5000 + "]" * 100_001
    monkeypatch.setattr(documents, "MAX_CHARACTERS", 1 << 20)
    assert (
        "itself" in to_document(cyclic).problem
        and "large" in to_document(exponential).problem
    )


def test_archives_to_json_converts_every_readable_object(tables):
    expected = [
        pick(archive, "bucket", "file_name")
        | {"object_index": index, "track_uri": brute_force.get_string_field(value)}
        | {
            "document": as_json_value(value),
            "n_values": count_values(as_json_value(value)),
        }
        for archive in tables["archive_files"]
        for index, (value, n_bytes) in enumerate(
            brute_force.iter_objects(archive["content"])
        )
        if n_bytes
    ]
    converted = tables.run(archives_to_json)
    assert_same_rows(
        [row | {"document": json.loads(row["document"])} for row in converted], expected
    )


@pytest.mark.parametrize("split_bytes", [90, 1 << 20])
def test_salvage_recovers_all_readable_objects_across_segments(
    spark, tmp_path, split_bytes
):
    first, second, third = (
        b"".join(pickle.dumps({"track_uri": f"{prefix}{n}"}) for n in range(9))
        for prefix in "abc"
    )
    contents = {
        "sound": first,
        "twice": first
        + b"\xff\x80\x04junk" * 40
        + second
        + pickle.dumps(len)
        + third
        + first[:9],
        "hopeless": b"\xff" * 200,
    }
    archives = open_archives(
        spark,
        {"north": write_files(tmp_path / "north", contents)},
        split_bytes=split_bytes,
    )
    rows = [
        {"bucket": "north", "file_name": name, "content": content}
        for name, content in contents.items()
    ]
    expected = brute_force.archive_salvage(
        write_tables(spark, tmp_path, {"archive_files": rows})
    )
    assert_same_rows(salvage_archives(archives, str(tmp_path / "output")), expected)
    (volume,) = list_visible_files(tmp_path / "output")
    assert (
        volume.match("archives/north/twice/*")
        and volume.read_bytes() == first + second + third
    )


def test_incremental_ingest_adds_only_new_records_after_interruption_at_any_stage(
    spark, handmade, tmp_path
):
    topics = TableTopics(spark, str(tmp_path / "topics"))
    records = handmade.frame("topic_records")
    ingest = IncrementalIngest(
        spark, topics, read_bucket_topics(spark, str(handmade.folder)), str(tmp_path)
    )
    archives = handmade.frame("archive_files")
    catalog = handmade.frame("track_catalog")
    topics.publish(
        records.selectExpr(
            "topic",
            "msg_key",
            "msg_value",
            "'other' AS source",
            "msg_offset AS position",
        )
    )
    ingest.run(archives.filter("bucket != 'north'"), catalog)
    for stage in (
        "/topics/load-",
        "/track_uris/",
        "/runs/found/",
        "/tracks_bucket_",
        "/bucket_1/part",
        "/finished/",
    ):
        with stop_at_move(into=stage):
            ingest.run(archives, catalog)
    n_messages = topics.read().count()
    assert (
        ingest.run(archives, catalog)["n_tracks"] == {}
        and topics.read().count() == n_messages
    )

    written = collect_rows(ingest.read_csv())
    assert {row["run_no"] for row in written} == {1, 2}
    assert_same_rows(
        written,
        brute_force.incremental_ingest(
            handmade, lambda row: row["bucket"] != "north", bool
        ),
    )


def test_buckets_sharing_a_topic_read_uris_in_a_single_scan(spark, handmade, tmp_path):
    topics = TableTopics(spark, str(tmp_path / "topics"))
    records = handmade.frame("topic_records")
    topic_by_bucket = read_bucket_topics(spark, str(handmade.folder))
    assert len(set(topic_by_bucket.values())) < len(topic_by_bucket)
    ingest = IncrementalIngest(spark, topics, topic_by_bucket, str(tmp_path))
    topics.publish(
        records.selectExpr(
            "topic",
            "msg_key",
            "msg_value",
            "'other' AS source",
            "msg_offset AS position",
        )
    )
    with patch.object(
        DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
    ) as read_spy:
        ingest.run(handmade.frame("archive_files"), handmade.frame("track_catalog"))

    scans = [
        sorted(call.args[1])
        for call in read_spy.call_args_list
        if "/uri_files/" in str(call.args[1])
    ]
    assert scans == [sorted(map(str, list_visible_files(tmp_path / "uri_files")))]
    assert_same_rows(ingest.read_csv(), brute_force.incremental_ingest(handmade, bool))

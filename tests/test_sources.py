"""Tests for file, archive and topic sources. The corrupt archives are synthetic."""

import io
import pickle
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    frame,
    collect_rows,
    session_settings,
    list_visible_files,
    write_files,
)
from trackmill import schemas
from trackmill.sources import archives
from trackmill.sources.archives import read_archive_objects, open_archives
from trackmill.sources.files import (
    read_json_lines,
    read_partitioned_text,
    read_uri_lines,
)
from trackmill.sources.listing import list_files, read_whole_files
from trackmill.sources.topics import KafkaTopics, TableTopics, from_kafka, to_kafka

MESSAGE_SCHEMA = (
    "topic string, msg_key string, msg_value binary, source string, position bigint"
)


def test_uri_lines_preserve_bucket_and_line_number_across_splits(spark, tmp_path):
    long_file_lines = [f"line {i}" for i in range(3000)]
    north_files = {
        "track_uris/part 1+%41.txt": "\n".join(long_file_lines),
        "track_uris/other.txt": "x",
        "part-0.txt": "x",
    }
    roots = {
        "north": write_files(tmp_path / "n o", north_files),
        "absent": str(tmp_path / "absent"),
        "unreachable": "unknown-store://bucket",
        "south": write_files(tmp_path / "s", {"track_uris/part/a=1/b": "a\r\n\rb\n"})
        + "/",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines = read_uri_lines(spark, roots).drop("written_at").collect()
    assert sorted(map(tuple, lines)) == [
        *(
            ("north", "track_uris/part 1+%41.txt", line_no, text)
            for line_no, text in enumerate(long_file_lines, 1)
        ),
        *(
            ("south", "track_uris/part/a=1/b", line_no, text)
            for line_no, text in enumerate(["a", "", "b"], 1)
        ),
    ]


def test_read_json_lines_accepts_files_and_directories(spark, tmp_path):
    names = ["a.json", "b.json/part-0.json", "old/c.json", "d.JSON", "_staging/e.json"]
    lines_df = read_json_lines(
        spark, write_files(tmp_path, dict.fromkeys(names, "{}")), numbered=False
    )
    assert sorted(row.file_name for row in lines_df.collect()) == names[:2]


def test_read_partitioned_text_handles_empty_output(spark, tmp_path):
    lines_df = read_partitioned_text(
        spark, write_files(tmp_path, {"_SUCCESS": ""}), "utc_day date"
    )
    assert (lines_df.columns, lines_df.collect()) == (["value", "utc_day"], [])


def test_empty_and_hidden_files_are_listed_and_read(spark, tmp_path):
    files = {
        "raw/a b+%20.bin": b"\x00\xff",
        "raw/empty": b"",
        "raw/sub/empty": b"",
        "raw/sub/c.gz": b"not packed",
    }
    files |= {"raw/_b.pkl": b"b", "raw/.c": b"c", "raw/_sub/deep/d": b"d"}
    root = write_files(tmp_path, files | {"other/d": b"x"})
    assert sorted(
        read_whole_files(spark, root, "raw").drop("written_at").collect()
    ) == sorted(files.items())
    listed = list_files(spark, root, "raw").select("file_name", "n_bytes").collect()
    assert sorted(listed) == sorted(
        (name, len(content)) for name, content in files.items()
    )
    assert [row.file_name for row in list_files(spark, root, "other/d").collect()] == [
        "other/d"
    ]


@pytest.mark.parametrize("protocol", range(6))
def test_guess_object_start_supports_every_pickle_protocol(protocol):
    payload = pickle.dumps({"track_uri": "a.b"}, protocol)
    assert archives._guess_object_start(
        io.BytesIO(payload * 3), 5, 3 * len(payload)
    ) == len(payload)


@pytest.mark.parametrize("split_bytes", [37, 1000, 1 << 20])
def test_archive_reads_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    def build_archive(count):
        return b"".join(
            pickle.dumps({"track_uri": f"t{i}"}, [4, 2, 0][i % 3]) for i in range(count)
        )

    contents = {
        "plain": build_archive(60),
        "false boundaries": build_archive(3)
        + pickle.dumps(build_archive(40))
        + build_archive(5),
        "broken": build_archive(25) + b"\xffjunk." + build_archive(40),
        "cut off": build_archive(30)[:-4],
        "empty": b"",
    }
    files = open_archives(
        spark, {"north": write_files(tmp_path, contents)}, split_bytes=split_bytes
    )
    archives_df = frame(
        spark,
        [("north", name, at(0), content) for name, content in contents.items()],
        schemas.ARCHIVE_FILE,
    )
    monkeypatch.setattr("trackmill.sources.archives.LARGE_CONTENT_BYTES", split_bytes)
    monkeypatch.setattr("trackmill.sources.archives._BUFFER_BYTES", 100)
    expected = [
        {
            "file_name": name,
            "object_index": index,
            "n_bytes": n_bytes,
            "track_uri": brute_force.get_string_field(value),
        }
        for name, content in contents.items()
        for index, (value, n_bytes) in enumerate(brute_force.iter_objects(content))
    ]
    for source in (files, archives_df):
        assert_same_rows(
            read_archive_objects(source, "track_uri").drop("bucket", "read_error"),
            expected,
        )


def test_large_archive_row_is_decoded_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    read_objects = archives.read_objects

    def read_and_count_objects(stream, start, stop):
        with open(
            tmp_path / str(TaskContext.get().taskAttemptId()), "a"
        ) as counter_file:
            for obj in read_objects(stream, start, stop):
                counter_file.write("x")
                yield obj

    monkeypatch.setattr(archives, "read_objects", read_and_count_objects)
    monkeypatch.setattr(archives, "LARGE_CONTENT_BYTES", 1000)
    monkeypatch.setattr(archives, "_BUFFER_BYTES", 500)
    content = b"".join(pickle.dumps({"track_uri": f"t{i}"}) for i in range(2000))
    archives_df = frame(
        spark, [("north", "large", at(0), content)], schemas.ARCHIVE_FILE
    )
    objects = (
        read_archive_objects(archives_df, "track_uri")
        .select("object_index", "track_uri")
        .collect()
    )
    assert sorted(objects) == [(i, f"t{i}") for i in range(2000)]
    assert (
        max(counter_file.stat().st_size for counter_file in tmp_path.iterdir()) < 1200
    )


def test_table_topic_preserves_source_order_and_contiguous_offsets(spark, tmp_path):
    def build_messages(positions):
        rows = [
            ("ids", None, f"{source} {n:09d}".encode(), source, n)
            for n in positions
            for source in "abcde"
        ]
        return frame(spark, rows, MESSAGE_SCHEMA)

    topics = TableTopics(spark, str(tmp_path / "topics"), n_partitions=2)
    assert topics.publish(build_messages([2**20, 3, 2**18, 0]), "first") == 20
    assert topics.publish(build_messages([2**21])) == 5
    assert topics.publish(build_messages([1]), "first") == 20
    assert topics.read(["other"]).isEmpty()

    records = sorted(
        collect_rows(topics.read(["ids"])), key=lambda record: record["msg_offset"]
    )
    assert len(records) == 25
    for partition_records in brute_force.group_rows(records, "partition_no").values():
        assert [record["msg_offset"] for record in partition_records] == list(
            range(len(partition_records))
        )
        for source in b"abcde":
            values = [
                record["msg_value"]
                for record in partition_records
                if record["msg_value"][0] == source
            ]
            assert values == sorted(values) and len(values) in (0, 5)


def test_kafka_columns_and_options_match_connector_names(spark):
    sent_df = to_kafka(
        frame(
            spark,
            [("ids", "k", b"2", "a", 2), ("ids", None, b"1", "a", 1)],
            MESSAGE_SCHEMA,
        ),
        {"ids": 1},
    )
    assert collect_rows(sent_df) == [
        {"topic": "ids", "partition": 0, "key": None, "value": b"1"},
        {"topic": "ids", "partition": 0, "key": b"k", "value": b"2"},
    ]
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    received_df = from_kafka(
        frame(spark, [(None, b"1", "ids", 2, 7, at(0), 0)], kafka_schema)
    )
    assert_same_rows(
        received_df,
        frame(spark, [("ids", 2, 7, at(0), 0, None, b"1")], schemas.TOPIC_RECORD),
    )

    topics = KafkaTopics(spark, "broker.invalid:9092", options={"kafka.acks": "1"})
    assert (
        topics.reader_options(["a", "b"]).items()
        >= {"subscribe": "a,b", "startingOffsets": "earliest"}.items()
    )
    assert topics.writer_options()["kafka.acks"] == "1"


def test_publish_does_not_scan_existing_records(spark, tmp_path):
    topics = TableTopics(spark, str(tmp_path))
    messages_df = frame(spark, [("ids", None, b"", "a", 0)], MESSAGE_SCHEMA)
    topics.publish(messages_df)
    original_files = {file: file.read_bytes() for file in list_visible_files(tmp_path)}
    write_files(
        tmp_path, dict.fromkeys(original_files, "made unreadable for this test")
    )
    topics.publish(messages_df)
    write_files(tmp_path, original_files)
    assert sorted(row.msg_offset for row in topics.read().collect()) == [0, 1]


def test_publish_does_not_reread_written_records(spark, tmp_path):
    topics = TableTopics(spark, str(tmp_path))
    messages_df = frame(spark, [("ids", None, b"", "a", 0)], MESSAGE_SCHEMA)
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as mock_read:
        topics.publish(messages_df)
        topics.publish(messages_df)
    assert [
        call.args[1].endswith("/_notes/ends") for call in mock_read.call_args_list
    ] == [True]


def test_offsets_stay_contiguous_after_edge_case_repeated_and_empty_loads(
    spark, tmp_path
):
    topic_names = ["ids", "", "007", 'é "quoted"\\\n']
    source_positions = [
        ("a", 0),
        ("a", 0),
        ("a", 2**20),
        ("b", None),
        (None, -3),
        (None, None),
    ]
    rows = [
        (name, None, None, *position)
        for name in (*topic_names, None)
        for position in source_positions
    ]
    topics = TableTopics(spark, str(tmp_path), n_partitions=2)
    n_sent = [
        topics.publish(frame(spark, load, MESSAGE_SCHEMA))
        for load in ([], rows, [], rows[:1], rows)
    ]
    assert n_sent == [0, 24, 0, 1, 24]

    records = collect_rows(spark.read.parquet(*map(str, list_visible_files(tmp_path))))
    assert list(records[0]) == topics.read().columns and {
        record["topic"] for record in records
    } == set(topic_names)
    for partition_records in brute_force.group_rows(
        records, "topic", "partition_no"
    ).values():
        assert sorted(record["msg_offset"] for record in partition_records) == list(
            range(len(partition_records))
        )


def test_kafka_defaults_use_all_partitions_preserve_file_order_and_allow_large_messages(
    spark,
):
    rows = [
        ("ids", None, f"{file_id} {n}".encode(), str(file_id), n)
        for n in (2, 0, 1)
        for file_id in range(40)
    ]
    messages_df = frame(
        spark, [*rows, ("large", None, bytes(5 << 20), "x", 0)], MESSAGE_SCHEMA
    )
    with (
        patch.object(
            KafkaTopics,
            "count_partitions",
            lambda _, topic: {"ids": 4, "large": 1}[topic],
        ),
        patch.object(DataFrameWriter, "save", autospec=True) as mock_save,
    ):
        assert (
            KafkaTopics(spark, "broker.invalid:9092").publish(messages_df)
            == len(rows) + 1
        )
    assert int(mock_save.call_args.kwargs["kafka.max.request.size"]) > 5 << 20
    sent_rows = [
        row
        for row in collect_rows(mock_save.call_args.args[0]._df)
        if row["topic"] == "ids"
    ]
    assert {row["partition"] for row in sent_rows} == {0, 1, 2, 3}
    for file_id in range(40):
        file_rows = [
            row for row in sent_rows if row["value"].startswith(b"%d " % file_id)
        ]
        assert [row["value"][-1:] for row in file_rows] == [b"0", b"1", b"2"] and len(
            {row["partition"] for row in file_rows}
        ) == 1

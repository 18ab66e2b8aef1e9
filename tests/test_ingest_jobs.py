"""Tests for the topic and file output of the ingest jobs, including after interruptions and reruns."""

import csv
import json
import pickle
from collections import Counter

import pytest

from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    read_folder_lines,
    pick,
    collect_rows,
    stop_at_move,
    list_visible_files,
)
from trackmill.plans.ingest.archives import inspect_archives, pack_files
from trackmill.plans.ingest.chain import archives_to_flat_tracks, run_ingest
from trackmill.plans.ingest.publish import payload_encode, publish_archives
from trackmill.plans.lookup.export import (
    export_tracks,
    lookup_resume,
    read_exported_tracks,
    uri_files_to_track_json,
)
from trackmill.plans.lookup.reports import bucket_run_report
from trackmill.plans.tracks.flat import (
    dedup_flat_csv,
    export_flat_csv,
    track_json_to_csv,
)
from trackmill.plans.uri_files.dedup import uri_files_compact, uri_global_dedup
from trackmill.plans.uri_files.validation import text_object_lines
from trackmill.schemas import TRACK_FIELDS
from trackmill.sinks.flat_csv import read_flat_csv
from trackmill.sources.archives import read_archive_objects, open_archives
from trackmill.sources.tables import read_bucket_names, read_track_file_lines
from trackmill.sources.topics import TableTopics


def test_publish_sends_each_object_once_in_order_and_quarantines_oversized_objects(
    spark, handmade, tmp_path
):
    topics = TableTopics(spark, str(tmp_path / "topics"), n_partitions=1)
    args = (handmade.frame("archive_files"), topics, "ids", str(tmp_path))
    with stop_at_move(into="published"):
        publish_archives(*args)
    objects, counts = publish_archives(*args)

    expected = list(brute_force.archive_to_topic(handmade))
    assert counts == Counter(f"n_{row['status']}" for row in expected)
    records = collect_rows(topics.read(["ids"]).orderBy("msg_offset"))
    assert [record["msg_key"] for record in records] == [None] * counts["n_sent"]
    partition_bytes = b"".join(record["msg_value"] for record in records)
    for archive in handmade["archive_files"]:
        remaining, sent = archive["content"], b""
        for row in group_rows(expected, "bucket", "file_name")[
            archive["bucket"], archive["file_name"]
        ]:
            sent += remaining[: row["n_bytes"]] if row["status"] == "sent" else b""
            remaining = remaining[row["n_bytes"] :]
        assert sent in partition_bytes
    (quarantined,) = objects.filter("status = 'oversize'").collect()
    assert pickle.loads(quarantined.payload)["track_uri"] == quarantined.track_uri


def test_inspect_archives_reports_final_object_count_per_file(handmade, tmp_path):
    _, files = inspect_archives(handmade.frame("archive_files"), str(tmp_path))
    expected = [
        pick(rows[0], "bucket", "file_name")
        | {
            "n_objects": sum(row["readable"] for row in rows),
            "read_to_end": rows[-1]["readable"],
        }
        for rows in group_rows(
            brute_force.archive_inspect(handmade), "bucket", "file_name"
        ).values()
    ]
    assert_same_rows(files, expected)


@pytest.mark.parametrize("volume_bytes", [300, 1 << 20])
def test_pack_files_concatenates_files_into_daily_archives(
    handmade, tmp_path, volume_bytes
):
    layout = collect_rows(
        pack_files(handmade.frame("raw_objects"), str(tmp_path), volume_bytes).filter(
            "packed"
        )
    )
    contents = {file["file_name"]: file["content"] for file in handmade["raw_objects"]}
    for day, rows in group_rows(layout, "utc_day").items():
        volumes = list_visible_files(tmp_path / "archives" / str(day))
        expected = b"".join(
            contents[name] for name in sorted(row["file_name"] for row in rows)
        )
        assert b"".join(volume.read_bytes() for volume in volumes) == expected
        assert (
            len(volumes) == max(row["byte_offset"] for row in rows) // volume_bytes + 1
        )

    objects = read_archive_objects(
        open_archives(handmade.spark, {"own": str(tmp_path)}, "archives", 200),
        "payload",
    )
    assert sorted(
        objects.select("file_name", "object_index", "payload").collect()
    ) == sorted(
        (f"archives/{row['utc_day']}", row["object_index"], contents[row["file_name"]])
        for row in layout
    )


def test_payload_encode_publishes_returned_messages(spark, handmade, tmp_path):
    messages = payload_encode(spark, str(handmade.folder), str(tmp_path))
    records = TableTopics(spark, str(tmp_path)).read().filter("msg_key IS NULL")
    assert_same_rows(
        records.select("topic", "msg_value"), messages.select("topic", "msg_value")
    )
    assert not any("uri_lines" in file for file in messages.inputFiles())


def test_non_text_files_are_reported(spark, handmade, tmp_path):
    text_object_lines(spark, str(handmade.folder), str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path / "not_text"))) == [
        {"file_name": "raw/latin.txt"}
    ]


def test_compaction_rerun_overwrites_daily_files(spark, handmade, tmp_path):
    for _ in range(2):
        uri_files_compact(spark, str(handmade.folder), str(tmp_path))
    assert sorted(read_folder_lines(tmp_path)) == sorted(
        row["uri"] for row in handmade.by_sql(uri_files_compact)
    )


def test_lookup_writes_complete_json_lines_and_overwrites_on_rerun(
    spark, handmade, tmp_path
):
    buckets = read_bucket_names(spark, str(handmade.folder))
    args = (
        handmade.frame("uri_lines"),
        handmade.frame("track_catalog"),
        buckets,
        str(tmp_path),
    )
    export_tracks(*args, once_overall=True)
    catalog_uris = {track["uri"] for track in handmade["track_catalog"]}
    owners = [
        (row["owner_bucket"], row["uri"])
        for row in handmade.by_sql(uri_global_dedup)
        if row["uri"] in catalog_uris
    ]
    written = read_exported_tracks(spark, buckets, str(tmp_path))
    assert sorted(written.select("bucket", "uri").collect()) == sorted(owners)

    report = export_tracks(*args)
    assert report == {
        row["bucket"]: pick(row, "status", "n_rejected") | {"n_tracks": row["n_found"]}
        for row in handmade.by_sql(bucket_run_report)
    }
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == sum(
        stats["n_rejected"] for stats in report.values()
    )
    for name, tracks in group_rows(
        handmade.by_sql(uri_files_to_track_json), "output_name"
    ).items():
        assert_same_rows(
            map(json.loads, read_folder_lines(tmp_path / name)),
            [pick(track, *TRACK_FIELDS) for track in tracks],
        )
    assert any(
        "Été \U0001f3b5" in line
        for line in read_folder_lines(tmp_path / "tracks_bucket_1.json")
    )


def test_rerun_clears_output_for_empty_bucket_but_preserves_it_for_unreachable_bucket(
    spark, handmade, tmp_path
):
    buckets = read_bucket_names(spark, str(handmade.folder))
    lines = handmade.frame("uri_lines")
    args = (handmade.frame("track_catalog"), buckets, str(tmp_path))
    expected = handmade.by_sql(uri_files_to_track_json)
    export_tracks(lines, *args)
    report = export_tracks(
        lines.filter("bucket != 'north'"), *args, unreachable=["north"]
    )
    assert report["north"]["status"] == "unreachable"
    assert_same_rows(read_exported_tracks(spark, buckets, str(tmp_path)), expected)

    export_tracks(lines.filter("bucket != 'north'"), *args)
    remaining = [track for track in expected if track["bucket"] != "north"]
    assert_same_rows(read_exported_tracks(spark, buckets, str(tmp_path)), remaining)
    assert len(remaining) < len(expected)


def test_resumed_lookup_appends_each_pending_track_once(spark, handmade, tmp_path):
    (tmp_path / "tracks_bucket_1.json").mkdir()
    (tmp_path / "tracks_bucket_1.json" / "part-earlier.json").write_text(
        '{"uri": "earlier"}\n'
    )
    with stop_at_move(2, into="tracks_bucket"):
        lookup_resume(spark, str(handmade.folder), str(tmp_path))
    assert lookup_resume(spark, str(handmade.folder), str(tmp_path)).isEmpty()
    written = read_exported_tracks(
        spark, read_bucket_names(spark, str(handmade.folder)), str(tmp_path)
    )
    matched = [
        pick(row, "bucket", "uri")
        for row in handmade.by_sql(lookup_resume)
        if row["found"]
    ]
    assert_same_rows(
        written.select("bucket", "uri"),
        [*matched, {"bucket": "north", "uri": "earlier"}],
    )


def test_csv_export_uses_standard_format_appends_on_rerun_and_can_be_deduplicated(
    spark, handmade, tmp_path
):
    lines = read_track_file_lines(spark, str(handmade.folder)).repartition(3)
    output_dir = tmp_path / "appended"
    expected = handmade.by_sql(track_json_to_csv)
    assert export_flat_csv(lines, str(output_dir), single_file=True)[
        "n_records"
    ] == len(expected)
    (csv_path,) = list_visible_files(output_dir)
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == list(expected[0])
    assert sorted(rows) == sorted(
        ["" if value is None else str(value) for value in row.values()]
        for row in expected
    )

    export_flat_csv(lines, str(output_dir))
    row_counts = Counter(
        tuple(row.values()) for row in expected * 2 if row["track_uri"]
    )
    variant_counts = Counter(row[1] for row in row_counts)
    deduped = dedup_flat_csv(spark, str(output_dir), str(tmp_path))
    assert set(map(tuple, deduped.collect())) == {
        (*row, n, variant_counts[row[1]]) for row, n in row_counts.items()
    }
    assert Counter(
        map(tuple, read_flat_csv(spark, str(tmp_path / "csv")).collect())
    ) == Counter(set(row_counts))


def test_second_export_appends_and_returns_only_new_rows(spark, handmade, tmp_path):
    expected = handmade.by_sql(track_json_to_csv)
    track_json_to_csv(spark, str(handmade.folder), str(tmp_path))
    assert_same_rows(
        track_json_to_csv(spark, str(handmade.folder), str(tmp_path)), expected
    )
    assert_same_rows(read_flat_csv(spark, str(tmp_path)), expected * 2)


def test_pipeline_recovers_from_interruption_at_every_stage(spark, handmade, tmp_path):
    for stage in ("/published", "/track_uris/", "/tracks_bucket_", "/csv/part"):
        with stop_at_move(into=stage):
            archives_to_flat_tracks(spark, str(handmade.folder), str(tmp_path))
    flat_tracks = archives_to_flat_tracks(spark, str(handmade.folder), str(tmp_path))
    assert_same_rows(flat_tracks, brute_force.archives_to_flat_tracks(handmade))


def test_pipeline_reads_only_its_own_topics_from_shared_topic_table(
    spark, handmade, tmp_path
):
    topics = TableTopics(spark, str(tmp_path / "shared"))
    archives = handmade.frame("archive_files")
    publish_archives(archives, topics, "foreign", str(tmp_path / "other"))
    buckets = read_bucket_names(spark, str(handmade.folder))
    report = run_ingest(
        archives,
        handmade.frame("track_catalog"),
        buckets,
        str(tmp_path / "run"),
        topics,
        "own-",
    )
    n_pipeline_messages = topics.read().filter("topic LIKE 'own-%'").count()
    assert (
        report["stream"]["n_messages"]
        == report["publish"]["n_sent"]
        == n_pipeline_messages
    )
    assert_same_rows(
        read_flat_csv(spark, str(tmp_path / "run/csv")),
        brute_force.archives_to_flat_tracks(handmade),
    )

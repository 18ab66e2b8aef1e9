"""Check that backfills and dead-letter recovery publish exactly once. The malformed messages are synthetic test data."""

import pickle

from tests import brute_force
from tests.support import assert_same_rows, frame, pick, collect_rows, stop_at_move
from trackmill.plans.messages.recovery import (
    dead_letter_recovery,
    repair_messages,
    topic_backfill,
)
from trackmill.plans.uri_files.repair import repair_lines
from trackmill.schemas import RECORD_IDENTITY, URI_LINE
from trackmill.sources.topics import TableTopics


def test_backfill_publishes_missing_messages_and_is_idempotent(
    spark, handmade, tmp_path
):
    topic_backfill(spark, str(handmade.folder), str(tmp_path))
    assert topic_backfill(spark, str(handmade.folder), str(tmp_path)).isEmpty()
    published = [
        {
            "topic": record["topic"],
            "track_uri": pickle.loads(record["msg_value"])["track_uri"],
        }
        for record in collect_rows(TableTopics(spark, str(tmp_path)).read())
    ]
    assert_same_rows(
        published,
        [
            pick(row, "topic", "track_uri")
            for row in brute_force.topic_backfill(handmade)
        ],
    )


def test_repairs_only_messages_referencing_known_tracks(spark):
    flaw_by_payload = {
        b'{"track_uri": " music:track:a1 "}': "sent_as_text",
        b"{'track_uri': 'a1'}": "bare_id",
        pickle.dumps({"track_uri": "Music:Track:a1"}): "prefix_case",
        pickle.dumps({"track_uri": "https://listen.invalid/track/a1?x=1"}): "link",
        pickle.dumps({"track_uri": "music:track:a1music:track:b2"}): "missing_line_end",
    }
    ignored_payloads = [
        pickle.dumps({"track_uri": uri})
        for uri in ("music:track:a1", "music:album:a1", "b2", "", None)
    ]
    payloads = [
        *flaw_by_payload,
        *ignored_payloads,
        b'{"track_uri": "music:track:a1"',
        b"{\xff}",
        b"",
        None,
    ]
    duplicated_rows = [
        ("ids", 0, offset, payload) for offset, payload in enumerate(payloads)
    ] * 2
    records_df = frame(spark, duplicated_rows, f"{RECORD_IDENTITY}, msg_value binary")
    repaired_df = repair_messages(
        records_df, frame(spark, [("music:track:a1",)], "uri string")
    )
    assert sorted(repaired_df.select("msg_offset", "flaw").collect()) == list(
        enumerate(flaw_by_payload.values())
    )


def test_concatenated_uris_are_split_and_deduplicated(spark):
    concatenated_uris = "".join(
        f"music:track:{track_id}"
        for track_id in ("a1", "b2", "unknown", "a1", "c3:0:30")
    )
    uris = [(f"music:track:{track_id}",) for track_id in ("a1", "b2", "c3")]
    catalog_df = frame(spark, uris, "uri string")
    records_df = frame(
        spark,
        [("ids", 0, 0, pickle.dumps({"track_uri": concatenated_uris}))],
        f"{RECORD_IDENTITY}, msg_value binary",
    )
    lines_df = frame(
        spark,
        [
            {
                "bucket": "north",
                "file_name": "track_uris/part.txt",
                "line_text": concatenated_uris,
            }
        ],
        URI_LINE,
    )
    for repaired_df in (
        repair_messages(records_df, catalog_df),
        repair_lines(lines_df, catalog_df),
    ):
        assert (
            sorted(
                repaired_df.filter("flaw = 'missing_line_end'").select("uri").collect()
            )
            == uris
        )


def test_dead_letters_are_published_exactly_once_after_interruptions(
    spark, handmade, tmp_path
):
    for commit_point in ("/topics/load-", "/sent"):
        with stop_at_move(into=commit_point):
            dead_letter_recovery(spark, str(handmade.folder), str(tmp_path))
    assert dead_letter_recovery(spark, str(handmade.folder), str(tmp_path)).isEmpty()
    records = collect_rows(TableTopics(spark, str(tmp_path / "topics")).read())
    expected = [
        {
            "topic": f"{row['topic']}-recovered",
            "track_uri": row["uri"],
            "other_field": row["other_field"] or "",
        }
        for row in brute_force.dead_letter_recovery(handmade)
    ]
    assert_same_rows(
        [
            pick(record, "topic") | pickle.loads(record["msg_value"])
            for record in records
        ],
        expected,
    )

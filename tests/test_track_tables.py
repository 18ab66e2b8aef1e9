"""Tests for track tables: loads, upserts, catalog syncs and normalization."""

import pytest

from tests.brute_force import group_rows
from tests.support import assert_same_rows, collect_rows, stop_at_move
from trackmill.plans.catalog.normalize import (
    find_key_violations,
    build_normalized_tables,
)
from trackmill.plans.tracks.quality import validate_tracks, track_quality_gate
from trackmill.plans.tracks.records import ORIGIN_COLUMNS, extract_track_records
from trackmill.plans.tracks.table import TrackTable, track_table_upsert
from trackmill.schemas import TRACK_FIELDS
from trackmill.sources.tables import read_track_file_lines


@pytest.fixture
def lines(spark, handmade):
    return read_track_file_lines(spark, str(handmade.folder))


def test_each_record_passes_validation_or_is_quarantined_once(
    handmade, lines, tmp_path
):
    valid_df, quarantine_df = validate_tracks(
        extract_track_records(lines), str(tmp_path)
    )
    assert_same_rows(
        valid_df.union(quarantine_df).drop("broken_rules"), extract_track_records(lines)
    )
    assert sorted(quarantine_df.select(*ORIGIN_COLUMNS).collect()) == sorted(
        group_rows(handmade.by_sql(track_quality_gate), *ORIGIN_COLUMNS)
    )


def test_upsert_is_order_independent_idempotent_and_atomic(
    spark, handmade, lines, tmp_path
):
    table = TrackTable(spark, str(tmp_path))
    table.upsert(lines.filter("file_name = 'c.json'"))
    rows_before = collect_rows(table.read())
    with stop_at_move():
        table.upsert(lines)
    assert_same_rows(table.read(), rows_before)
    for file_names in ("'late.json', 'b.json'", "'a.json', 'c.json'"):
        table.upsert(lines.filter(f"file_name IN ({file_names})"))
    assert_same_rows(table.read(), handmade.by_sql(track_table_upsert))


def test_sync_matches_catalog_after_interruption_and_is_idempotent(
    spark, handmade, lines, tmp_path
):
    table = TrackTable(spark, str(tmp_path))
    catalog_df = handmade.frame("track_catalog")
    table.upsert(lines)
    with stop_at_move(into="load-sync"):
        table.sync(catalog_df)
    assert {row.change_type for row in table.sync(catalog_df).collect()} == {
        "unchanged"
    }
    table.upsert(lines)
    assert_same_rows(table.read().select(*TRACK_FIELDS), catalog_df)


def test_key_validation_detects_orphaned_foreign_keys_and_duplicate_keys(handmade):
    tables = build_normalized_tables(handmade.frame("track_catalog"))
    tables["artists"] = tables["artists"].filter("artist_uri != 'music:artist:various'")
    tables["albums"] = tables["albums"].union(
        tables["albums"].filter("album_uri = 'music:album:1'")
    )
    assert sorted(find_key_violations(tables).collect()) == [
        ("album_uri", "music:album:1", 2),
        ("artist_uri", "music:artist:various", 0),
    ]

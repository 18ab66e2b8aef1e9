"""Tests for album summaries: edge-case tracks, regular and large albums, and shuffle volume."""

import pytest

from tests.support import assert_same_rows, count_shuffled_rows, frame
from trackmill import schemas
from trackmill.plans.catalog import summaries
from trackmill.plans.catalog.summaries import summarize_albums

SUMMARY_SCHEMA = (
    "album_uri string, n_tracks bigint, n_artists bigint, total_duration_ms bigint, mean_popularity double, "
    "n_markets_whole bigint, n_markets_partial bigint"
)


def track(album_uri, markets, *artists, **fields):
    credits = [{"uri": uri} for uri in artists]
    return {
        "uri": "same",
        "album": {"uri": album_uri},
        "available_markets": markets,
        "artists": credits,
    } | fields


@pytest.mark.parametrize("large_from", [0, 2, 100])
def test_edge_case_tracks_aggregate_identically_for_regular_and_large_albums(
    spark, monkeypatch, large_from
):
    monkeypatch.setattr(summaries, "LARGE_ALBUM_TRACKS", large_from)
    tracks = [
        *[
            track(
                "mixed",
                ["DE", "FR", "FR", None],
                "a",
                "a",
                None,
                popularity=10,
                duration_ms=2**31 - 1,
            )
        ]
        * 2,
        track("mixed", ["FR", "de", "DE", ""], "b", popularity=70, duration_ms=-4),
        track("mixed", ["FR"], "a"),
        track("one unknown", ["DE"], "a", popularity=-1),
        track("one unknown", None, artists=None),
        track("nowhere", None),
        track("nowhere", []),
        track("nowhere", [None], artists=[None]),
        track("", ["DE", "FR"]),
        track(None, ["DE"], "a"),
        {},
    ]
    rows = [
        ("mixed", 4, 2, 2**32 - 6, 30.0, 1, 3),
        ("one unknown", 2, 1, None, -1.0, 0, 1),
        ("nowhere", 3, 0, None, None, 0, 0),
        ("", 1, 0, None, None, 2, 0),
    ]
    summary = summarize_albums(frame(spark, tracks, schemas.TRACK))
    expected = frame(spark, rows, SUMMARY_SCHEMA)
    assert summary.dtypes == expected.dtypes
    assert_same_rows(summary, expected)


def test_empty_catalog_returns_no_albums(spark):
    assert summarize_albums(frame(spark, [], schemas.TRACK)).isEmpty()


def test_markets_are_not_shuffled_as_individual_rows(spark):
    markets = [f"M{i}" for i in range(80)]
    tracks = [
        track(f"album {album}", markets[start:], "a")
        for album in range(20)
        for start in (0, 0, 1)
    ]
    assert count_shuffled_rows(
        summarize_albums(frame(spark, tracks, schemas.TRACK))
    ) <= 3 * len(tracks)

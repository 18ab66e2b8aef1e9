"""Tests for market change detection: edge-case responses, short and long timelines, and shuffle behavior."""

import re
from unittest.mock import patch

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    at,
    count_shuffled_rows,
    frame,
    get_query_plan,
    session_settings,
)
from trackmill import schemas
from trackmill.plans.tracks import history
from trackmill.plans.tracks.history import detect_market_changes

CHANGE_SCHEMA = "uri string, changed_at timestamp, market string, change_type string, previous_at timestamp"


def make_call(call_id, called_at, *results, http_status=200):
    tracks = [
        result and {"uri": result[0], "available_markets": result[1]}
        for result in results
    ]
    return {
        "call_id": call_id,
        "called_at": called_at,
        "http_status": http_status,
        "tracks": tracks,
    }


@pytest.mark.parametrize("longest_unsliced", [0, 4, 100])
def test_edge_case_responses_yield_same_changes_for_short_and_long_timelines(
    spark, monkeypatch, longest_unsliced
):
    monkeypatch.setattr(history, "POSITIONS_PER_SLICE", longest_unsliced)
    calls = [
        make_call(0, None, ("b", ["US"])),
        *[make_call(1, at(0), ("a", ["DE", "FR", None]), None, (None, ["DE"]))] * 2,
        make_call(2, at(1), ("a", [None, "FR", "DE", "DE"]), ("b", []), (None, ["FR"])),
        make_call(4, at(2), ("a", None)),
        make_call(3, at(2), ("a", ["US"])),
        make_call(
            5, at(3), ("a", ["US"]), ("a", [None, "FR", "de", "de"]), ("once", ["DE"])
        ),
        make_call(6, at(4), ("a", []), http_status=429),
        make_call(7, at(5), ("a", []), http_status=None),
        make_call(8, at(6)) | {"tracks": None},
        make_call(9, at(7), ("b", [""])),
    ]
    expected = [
        ("a", at(3), "de", "added", at(1)),
        ("a", at(3), "DE", "removed", at(1)),
        ("b", at(1), "US", "removed", None),
        ("b", at(7), "", "added", at(1)),
    ]
    assert_same_rows(
        detect_market_changes(frame(spark, calls, schemas.CALL)),
        frame(spark, expected, CHANGE_SCHEMA),
    )


def test_empty_input_returns_no_changes(spark):
    assert detect_market_changes(frame(spark, [], schemas.CALL)).isEmpty()


def test_market_arrays_in_short_timelines_are_shuffled_and_sorted_once(spark):
    calls = [
        make_call(n, at(n), *((f"track {track}", [f"M{n}"]) for track in range(20)))
        for n in range(3)
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = get_query_plan(detect_market_changes(frame(spark, calls, schemas.CALL)))
    # Only the long timelines are materialized to Parquet, and their operators come last in the plan.
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|Window|Scan parquet)\b", plan, re.MULTILINE
    )
    assert operators[: operators.index("Scan parquet")] == [
        "Exchange",
        "Sort",
        "Window",
    ]
    assert (
        count_shuffled_rows(detect_market_changes(frame(spark, calls, schemas.CALL)))
        == 60
    )


def test_only_long_timelines_are_sliced(spark, monkeypatch):
    monkeypatch.setattr(history, "POSITIONS_PER_SLICE", 5)
    calls = [
        make_call(n, at(n), ("hot", ["DE"]), (f"track {n % 4}", ["DE"]))
        for n in range(20)
    ]
    with patch.object(
        history, "slice_by_range", wraps=history.slice_by_range
    ) as slice_spy:
        detect_market_changes(frame(spark, calls, schemas.CALL))
    assert [row.uri for row in slice_spy.call_args.args[0].collect()] == ["hot"] * 20

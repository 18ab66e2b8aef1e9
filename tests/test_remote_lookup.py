"""Tests for fetching tracks from the remote lookup service. The service, responses and credentials are fake."""

import base64
import io
import json
from urllib import request
from urllib.error import HTTPError

import pytest

from tests.support import (
    at,
    frame,
    read_folder_lines,
    collect_rows,
    stop_at_move,
    write_files,
)
from trackmill import schemas
from trackmill.plans.lookup.calls import find_failed_uris, pair_requests_with_responses
from trackmill.plans.lookup.remote import fetch_tracks, read_call_log
from trackmill.sources.files import read_uri_lines
from trackmill.sources.service import (
    LookupResponse,
    HttpClient,
    RateLimitConfig,
    call_service,
)

URIS = [f"music:track:{number}" for number in range(120)]


def make_successful_lookup():
    return lambda uris: LookupResponse(
        200, [None if uri.endswith("7") else {"uri": uri, "extra": "é"} for uri in uris]
    )


def make_failing_lookup(status, retry_after=None):
    return lambda uris: LookupResponse(status, retry_after=retry_after)


def make_recording_sleep(log_path):
    def sleep(seconds):
        with open(log_path, "a") as log_file:
            print(seconds, file=log_file)

    return sleep


@pytest.fixture
def lines(spark):
    rows = [
        ("north", "track_uris/part-0.txt", line_no, at(0), uri)
        for line_no, uri in enumerate([*URIS, *URIS, "junk"])
    ]
    return frame(spark, rows, schemas.URI_LINE)


def test_failed_chunk_is_retried_on_next_client_after_backoff(spark, tmp_path):
    clients = [
        make_failing_lookup(429, 7),
        make_failing_lookup(429),
        make_failing_lookup(403),
        make_failing_lookup(None),
        make_successful_lookup(),
    ]
    rows = [("north", chunk_no, URIS[:50]) for chunk_no in range(3)]
    chunks_df = frame(spark, rows, "bucket string, chunk_no long, uris array<string>")
    rate_limit = RateLimitConfig(
        n_tasks=1,
        uris_between_rests=100,
        rest_seconds=99,
        sleep=make_recording_sleep(tmp_path / "waits"),
    )
    calls = (
        call_service(chunks_df, clients, rate_limit)
        .select("client_no", "http_status", "is_final")
        .collect()
    )
    assert calls == [
        (1, 429, False),
        (2, 429, False),
        (3, 403, False),
        (4, None, False),
        *[(5, 200, True)] * 3,
    ]
    assert read_folder_lines(tmp_path) == ["7", "1", "30", "8", "99"]


def test_rate_limit_quota_is_divided_across_tasks(spark, tmp_path):
    rows = [("north", chunk_no, URIS[:50]) for chunk_no in range(40)]
    chunks_df = frame(spark, rows, "bucket string, chunk_no long, uris array<string>")
    rate_limit = RateLimitConfig(
        n_tasks=4,
        uris_between_rests=200,
        rest_seconds=99,
        sleep=make_recording_sleep(tmp_path / "waits"),
    )
    assert (
        len(call_service(chunks_df, [make_successful_lookup()], rate_limit).collect())
        == 40
    )
    assert read_folder_lines(tmp_path) == ["99"] * (40 - 4)


def test_interrupted_fetch_resumes_without_duplicate_requests_or_writes(
    spark, lines, tmp_path
):
    fetch_args = (
        lines,
        ["absent", "north"],
        [make_successful_lookup()],
        RateLimitConfig(chunks_per_wave=1),
        str(tmp_path),
    )
    with stop_at_move(2, into="tracks_bucket"):
        fetch_tracks(*fetch_args)
    assert fetch_tracks(*fetch_args).count() == 20
    assert fetch_tracks(*fetch_args).isEmpty()

    known_uris = [uri for uri in URIS if not uri.endswith("7")]
    expected_lines = [
        json.dumps({"uri": uri, "extra": "é"}, ensure_ascii=False) for uri in known_uris
    ]
    assert sorted(read_folder_lines(tmp_path / "tracks_bucket_2.json")) == sorted(
        expected_lines
    )
    calls_df = read_call_log(spark, str(tmp_path))
    assert calls_df.selectExpr(
        "count(*)", "count(DISTINCT call_id)", "count(DISTINCT run_id)"
    ).first() == (3, 3, 2)
    assert sorted(
        row["track"]["uri"]
        for row in collect_rows(pair_requests_with_responses(calls_df))
        if row["track"]
    ) == sorted(known_uris)


def test_failed_uris_are_reported_and_retried_on_next_run(spark, lines, tmp_path):
    def fetch_outcome_counts(client):
        rate_limit = RateLimitConfig(max_attempts=2, sleep=lambda seconds: None)
        outcomes_df = fetch_tracks(
            lines, ["north"], [client], rate_limit, str(tmp_path)
        )
        return dict(outcomes_df.groupBy("outcome").count().collect())

    assert fetch_outcome_counts(make_failing_lookup(503)) == {"unanswered": 120}
    assert (
        find_failed_uris(read_call_log(spark, str(tmp_path)))
        .filter("n_failures = 2")
        .count()
        == 120
    )
    assert fetch_outcome_counts(make_successful_lookup()) == {
        "found": 108,
        "unknown": 12,
    }


def test_malformed_id_does_not_fail_other_uris(lines, tmp_path):
    successful_lookup = make_successful_lookup()
    malformed_uri = URIS[33]

    def strict_client(uris):
        return LookupResponse(400) if malformed_uri in uris else successful_lookup(uris)

    outcomes = collect_rows(
        fetch_tracks(
            lines, ["north"], [strict_client], RateLimitConfig(), str(tmp_path)
        )
    )
    assert sorted(row["uri"] for row in outcomes) == sorted(URIS)
    assert [row["uri"] for row in outcomes if row["outcome"] == "unanswered"] == [
        malformed_uri
    ]


def test_http_client_authenticates_fetches_by_id_and_reports_failures(monkeypatch):
    responses = [
        {"access_token": "first"},
        {"tracks": [{"uri": URIS[0]}, None]},
        HTTPError("", 429, "", {"Retry-After": "5"}, None),
        TimeoutError(),
        HTTPError("", 401, "", {}, None),
        {"access_token": "second"},
        {"tracks": []},
    ]
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(
            (http_request.full_url, http_request.get_header("Authorization"))
        )
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    # Dummy credentials for testing only.
    monkeypatch.setenv("CLIENT_ONE", "made-up-id:made-up-secret")
    client = HttpClient(
        "https://service.invalid/tracks", "https://service.invalid/token", "CLIENT_ONE"
    )
    assert [client(URIS[:2]) for _ in range(5)] == [
        LookupResponse(200, [{"uri": URIS[0]}, None]),
        LookupResponse(429, retry_after=5),
        LookupResponse(None),
        LookupResponse(401),
        LookupResponse(200, []),
    ]
    encoded_credentials = base64.b64encode(b"made-up-id:made-up-secret").decode()
    assert sent_requests[0] == (
        "https://service.invalid/token",
        f"Basic {encoded_credentials}",
    )
    assert sent_requests[1] == (
        "https://service.invalid/tracks?ids=0%2C1",
        "Bearer first",
    )
    assert sent_requests[-1][1] == "Bearer second"


def test_fetch_tolerates_invalid_utf8_line(spark, tmp_path):
    # The second line is intentionally invalid UTF-8.
    root = write_files(
        tmp_path / "north",
        {"track_uris/part-0.txt": b"music:track:a\nmusic:track:\xff"},
    )
    lines_df = read_uri_lines(spark, {"north": root}, numbered=False)
    clients = [lambda uris: LookupResponse(200, [None] * len(uris))]
    outcomes_df = fetch_tracks(
        lines_df, ["north"], clients, RateLimitConfig(), str(tmp_path / "tracks")
    )
    assert sorted(row["uri"] for row in collect_rows(outcomes_df)) == [
        "music:track:a",
        "music:track:\ufffd",
    ]

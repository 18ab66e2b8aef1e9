"""The remote track service as a source: tasks send it chunks of URIs and log every call."""

import base64
import json
import os
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib import parse, request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# The service's limits: URIs per call, and seconds to wait after a 403 and after a 429 that names no time.
CHUNK_SIZE = 50
FORBIDDEN_BACKOFF_SECONDS = 30
DEFAULT_RETRY_AFTER_SECONDS = 1

_CALL_LOG_SCHEMA = pa.schema(
    {
        "bucket": pa.string(),
        "chunk_no": pa.int64(),
        "attempt_no": pa.int32(),
        "is_final": pa.bool_(),
        "client_no": pa.int32(),
        "called_at": pa.timestamp("us", "UTC"),
        "requested": pa.list_(pa.string()),
        "http_status": pa.int32(),
        "retry_after": pa.int32(),
        "track_json": pa.list_(pa.string()),
    }
)


class LookupResponse(NamedTuple):
    """The outcome of a call. The status is None if nothing came back; a track is None for an unknown URI."""

    http_status: int | None
    tracks: list[dict | None] | None = None
    retry_after: int | None = None


Client = Callable[[list[str]], LookupResponse]


@dataclass
class HttpClient:
    """A client of a service that answers ``GET <tracks_url>?ids=a,b`` with ``{"tracks": [...]}``.

    It signs in by OAuth client credentials, which it reads as ``id:secret`` from the environment variable named
    ``credentials_variable`` on the executor. So no secret is part of a plan, a task or a log.
    """

    tracks_url: str
    token_url: str
    credentials_variable: str
    timeout_seconds: float = 30
    _token: str | None = field(default=None, init=False, repr=False)

    def __call__(self, uris: list[str]) -> LookupResponse:
        ids = parse.urlencode({"ids": ",".join(uri.rpartition(":")[2] for uri in uris)})
        try:
            self._token = self._token or self._sign_in()
            return LookupResponse(
                200,
                self._send(f"{self.tracks_url}?{ids}", f"Bearer {self._token}")[
                    "tracks"
                ],
            )
        except HTTPError as error:
            if error.code == 401:
                self._token = None
            retry_after = error.headers.get("Retry-After", "")
            return LookupResponse(
                error.code,
                retry_after=int(retry_after) if retry_after.isdecimal() else None,
            )
        except (OSError, HTTPException, json.JSONDecodeError):
            return LookupResponse(None)

    def _sign_in(self) -> str:
        credentials = base64.b64encode(
            os.environ[self.credentials_variable].encode()
        ).decode()
        return self._send(
            self.token_url, f"Basic {credentials}", b"grant_type=client_credentials"
        )["access_token"]

    def _send(self, url: str, authorization: str, body: bytes | None = None) -> dict:
        call = request.Request(url, body)
        call.add_unredirected_header("Authorization", authorization)
        with request.urlopen(call, timeout=self.timeout_seconds) as response:
            return json.load(response)


@dataclass(frozen=True)
class RateLimitConfig:
    """How hard to press the service: tasks calling at once, tries per chunk, and a regular rest.

    The tasks share ``uris_between_rests``, so more of them do not raise the rate that it allows. A fetch stores its
    progress after every wave of ``chunks_per_wave`` chunks of each bucket.
    """

    n_tasks: int = 4
    max_attempts: int = 8
    uris_between_rests: int = 10_000
    rest_seconds: float = 30
    chunks_per_wave: int = 5_000
    sleep: Callable[[float], object] = time.sleep


def get_retry_delay(answer: LookupResponse, attempt_no: int) -> int | None:
    """How long to wait before asking for the same chunk again, or None if that would change nothing."""
    if answer.http_status == 429:
        return (
            DEFAULT_RETRY_AFTER_SECONDS
            if answer.retry_after is None
            else answer.retry_after
        )
    if answer.http_status == 403:
        return FORBIDDEN_BACKOFF_SECONDS
    if answer.http_status in (None, 401) or answer.http_status >= 500:
        return 2 ** (attempt_no - 1)
    return None


def call_service(
    chunks: DataFrame, clients: Sequence[Client], pacing: RateLimitConfig
) -> DataFrame:
    """Request each chunk ``(bucket, chunk_no, uris)`` and return one row per call, with the tracks as JSON texts.

    After a refusal or a passing failure the task waits as long as the service asks, turns to the next client and
    asks for the same chunk again. One malformed id makes the service reject a whole request, so a rejected one is
    halved until that id stands alone. ``is_final`` marks the last call for its URIs, answered or not. Evaluating the
    result makes the calls, so write it out once and work on the copy.
    """

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = _RateLimitedCaller(
            clients, pacing, client_index=TaskContext.get().partitionId() % len(clients)
        )
        for batch in batches:
            for chunk in batch.to_pylist():
                yield from caller.request(chunk)

    requests = chunks.selectExpr("bucket", "chunk_no", "uris AS requested")
    return requests.repartition(pacing.n_tasks, "bucket", "chunk_no").mapInArrow(
        call, from_arrow_schema(_CALL_LOG_SCHEMA)
    )


@dataclass
class _RateLimitedCaller:
    """Makes one task's calls, and remembers whose turn it is and when a rest is due."""

    clients: Sequence[Client]
    pacing: RateLimitConfig
    client_index: int
    n_since_rest: int = 0

    def request(self, chunk: dict) -> Iterator[pa.RecordBatch]:
        uris = chunk["requested"]
        self._rest_if_due(len(uris))
        for attempt_no in range(1, self.pacing.max_attempts + 1):
            attempt = {
                "attempt_no": attempt_no,
                "client_no": self.client_index + 1,
                "called_at": datetime.now(UTC),
            }
            answer = self.clients[self.client_index](uris)
            if answer.http_status == 400 and len(uris) > 1:
                yield _build_call_log_row(chunk | attempt, answer, is_final=False)
                for half in (uris[: len(uris) // 2], uris[len(uris) // 2 :]):
                    yield from self.request(chunk | {"requested": half})
                return
            wait = get_retry_delay(answer, attempt_no)
            yield _build_call_log_row(
                chunk | attempt,
                answer,
                is_final=wait is None or attempt_no == self.pacing.max_attempts,
            )
            if wait is None:
                return
            # A refusal holds for the next chunk too; backing off only serves another attempt at this one.
            if attempt_no < self.pacing.max_attempts or answer.http_status in (
                403,
                429,
            ):
                self.pacing.sleep(wait)
            self.client_index = (self.client_index + 1) % len(self.clients)

    def _rest_if_due(self, n_uris: int) -> None:
        if self.n_since_rest * self.pacing.n_tasks >= self.pacing.uris_between_rests:
            self.pacing.sleep(self.pacing.rest_seconds)
            self.n_since_rest = 0
        self.n_since_rest += n_uris


def _build_call_log_row(
    call: dict, answer: LookupResponse, is_final: bool
) -> pa.RecordBatch:
    outcome = {
        "is_final": is_final,
        "http_status": answer.http_status,
        "retry_after": answer.retry_after,
    }
    if answer.tracks is not None:
        outcome["track_json"] = [
            _to_json_line(track) if track else None for track in answer.tracks
        ]
    return pa.RecordBatch.from_pylist([call | outcome], _CALL_LOG_SCHEMA)


def _to_json_line(track: dict) -> bytes:
    """The track as UTF-8 JSON, in which only a lone surrogate needs an escape."""
    return json.dumps(track, ensure_ascii=False).encode(errors="backslashreplace")

"""Small edge-case tables with nulls at every nesting level, duplicates, ties, boundary values and one hot track key.

All data is synthetic, and the corrupt payloads and lines are intentional.
"""

import json
import pickle
from collections import OrderedDict
from random import Random

from tests.support import at

HOT_URI = "music:track:hot"
TRACKS = [HOT_URI, *(f"music:track:t{i}{'ab7'[i % 3]}" for i in range(140))]
ARTISTS = [f"music:artist:{i:02d}" for i in range(24)]
BUCKETS = ["north", "south", "east & 100%", "unlisted"]
TOPICS = ["ids-north", "ids-shared", "007"]
NAMES = [
    *[
        "Echo",
        " echo\t",
        "ECHO",
        "Été \U0001f3b5",
        "～",
        "a, b",
        'say "hi"',
        "back\\slash\\",
    ],
    *["two\nlines", "cr\rlf\r\n", "#1", "track_name", "", None],
]
MARKETS = ["AA", "AB", "AZ", "BA", "ab", "A", "", "ÄÖ", None]
EDGE_CASE_URIS = [
    *[
        "",
        " \t",
        f" {HOT_URI}\t",
        f"\u3000{TRACKS[1]}\u00a0",
        f"{TRACKS[2]}\u200b",
        f"\u200b{TRACKS[2]}",
        "music:track:",
    ],
    *[
        "music:track:a:b",
        "music:track:gone",
        "music:track:never",
        "MUSIC:TRACK:hot",
        "music:album:1",
        f"{HOT_URI}:",
    ],
]
MALFORMED_URIS = [
    *["t9a", "t9a", "nobody", "music:track: t10b", "music:album:t9a"],
    *[f"{TRACKS[20]}{TRACKS[21]}", f"{TRACKS[22]}:0:30"],
    *[
        "https://listen.invalid/de/track/t12a?from=/track/hot",
        "https://listen.invalid/album/t12a",
    ],
]
# Offsets from START_TIME that fall on, just before and just after the jobs' time thresholds.
TIME_OFFSETS_SECONDS = [
    0,
    0,
    30,
    29.999999,
    60,
    300,
    600.000001,
    899.999999,
    900,
    1795,
    1800,
    1810,
    3600,
    86_400,
    86_400.000001,
]
UNREADABLE_PAYLOADS = [
    b"\xff\x00junk",
    pickle.dumps({"track_uri": HOT_URI})[:-5],
    pickle.dumps(OrderedDict(track_uri=HOT_URI)),
]
MESSAGE_TEXTS = {
    '{"track_uri": "music:track:\\u00e9", "other_field": "x", "rank": 1}': (
        True,
        "music:track:é",
        "x",
    ),
    "{'track_uri': 'a', 'other_field': \"it's\"}": (True, "a", "it's"),
    '{"track_uri": 5, "other_field": {"a": [1, true]}}': (True, "5", '{"a":[1,true]}'),
    '{"Track_Uri": "a", "other_field": null}': (True, None, None),
    "{'track_uri': 'a', 'other_field': None}": (False, None, None),
    '{"track_uri": "a", "other': (False, None, None),
    '{"track_uri": "a"} and more': (False, None, None),
}


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    catalog = _build_catalog(rng)
    return {
        "source_buckets": [
            {"bucket": "south", "list_order": 30, "topic": "ids-shared"},
            {"bucket": "absent", "list_order": 20, "topic": "ids-absent"},
            {"bucket": "north", "list_order": -5, "topic": "ids-north"},
            {"bucket": "east & 100%", "list_order": 99, "topic": "ids-shared"},
            {"bucket": "strays-only", "list_order": 100, "topic": "ids-strays"},
        ],
        "archive_files": _archives(rng),
        "raw_objects": _build_raw_objects(rng),
        "topic_records": _build_topic_records(rng),
        "uri_lines": _build_uri_lines(rng),
        "track_catalog": catalog,
        "lookup_responses": _build_lookup_calls(rng),
        "track_lines": _build_track_lines(rng, catalog),
    }


def _random_uri(rng: Random) -> str:
    return rng.choice(
        [HOT_URI, HOT_URI, rng.choice(EDGE_CASE_URIS), *rng.sample(TRACKS, 3)]
    )


def _random_timestamp(rng: Random):
    return at(rng.choice([rng.choice(TIME_OFFSETS_SECONDS), rng.randrange(9000)]))


def _random_list(rng: Random, make_item, max_length: int) -> list | None:
    if rng.random() < 0.1:
        return None
    return [
        None if rng.random() < 0.1 else make_item()
        for _ in range(rng.randint(0, max_length))
    ]


def _random_track(rng: Random, uri: str | None) -> dict:
    artist_pool = [
        ARTISTS[0],
        None,
        *rng.choice([ARTISTS[:4], ARTISTS[4:10], ARTISTS[10:16]]),
    ]
    album = {
        "uri": rng.choice([None, *(f"music:album:{i}" for i in range(40))]),
        "artists": _random_list(
            rng, lambda: {"uri": rng.choice([*artist_pool, "music:artist:various"])}, 2
        ),
    }
    return {
        "uri": uri,
        "name": rng.choice(NAMES[:3] * 3 + NAMES),
        "popularity": rng.choice(
            [None, -1, 0, 100, 101, 50, 50, *rng.sample(range(100), 5)]
        ),
        "duration_ms": rng.choice(
            [
                None,
                0,
                59_999,
                60_000,
                62_000,
                64_001,
                66_001,
                599_999,
                600_000,
                2**31 - 1,
            ]
        ),
        "album": None if rng.random() < 0.1 else album,
        "artists": _random_list(
            rng, lambda: {"name": rng.choice(NAMES), "uri": rng.choice(artist_pool)}, 4
        ),
        "available_markets": _random_list(rng, lambda: rng.choice(MARKETS), 12),
    }


def _build_catalog(rng: Random) -> list[dict]:
    catalog = [_random_track(rng, uri) for uri in TRACKS]
    chained_and_isolated_groups = [
        *(ARTISTS[i : i + 2] for i in range(15, 20)),
        ARTISTS[21:23],
        ARTISTS[23:],
    ]
    for track, artist_uris in zip(catalog[1:], chained_and_isolated_groups):
        track["artists"] = [
            {"name": None, "uri": artist_uri} for artist_uri in artist_uris
        ]
    catalog[-1] = {"uri": TRACKS[-1]}
    catalog[-2]["popularity"] = -(2**31)
    return catalog


def _random_payload(rng: Random) -> bytes:
    record = {
        "track_uri": _random_uri(rng),
        "other_field": rng.choice(["feed", "é", None, 5]),
    }
    edge_cases = [
        *[
            None,
            HOT_URI,
            [record],
            {},
            {"track_uri": 5},
            {"track_uri": HOT_URI.encode()},
            {"track_uri": f"{TRACKS[3]}\r"},
        ],
        {"track_uri": f"{TRACKS[4]}\r\n{TRACKS[5]}\n"},
        {"track_uri": TRACKS[6], "flags": (True, 1.5, {3})},
    ]
    if rng.random() < 0.2:
        return pickle.dumps(rng.choice(edge_cases), 4)
    return pickle.dumps(record, rng.choice([0, 2, 4, 4, 5]))


def _build_payload_of_size(n_bytes: int, uri: str) -> bytes:
    overhead = len(pickle.dumps({"track_uri": uri, "other_field": ""}, 2))
    return pickle.dumps(
        {"track_uri": uri, "other_field": "x" * (n_bytes - overhead)}, 2
    )


def _archives(rng: Random) -> list[dict]:
    def build_payloads(count: int) -> bytes:
        return b"".join(_random_payload(rng) for _ in range(count))

    max_bytes = 2 * 1024 * 1024
    contents = [
        build_payloads(3)
        + _build_payload_of_size(max_bytes + 1, TRACKS[-1])
        + _build_payload_of_size(max_bytes, TRACKS[-2])
        + build_payloads(3),
        b"",
        *(
            build_payloads(8) + unreadable + build_payloads(2)
            for unreadable in UNREADABLE_PAYLOADS
        ),
        build_payloads(5)[:-1],
        *(build_payloads(count) for count in (1, 40, 90)),
    ]
    return [
        {
            "bucket": BUCKETS[i % 4],
            "file_name": f"archives/{i // 4}.bin",
            "written_at": at(0),
            "content": data,
        }
        for i, data in enumerate(contents)
    ]


def _build_raw_objects(rng: Random) -> list[dict]:
    rare_line_separators = "\x0bc\x0cd\x1ce\x1df\x1eg\x85h\u2028i\u2029"
    files = {
        f"raw/{rng.getrandbits(20):x}.pkl": _random_payload(rng) for _ in range(40)
    }
    files |= {
        f"raw/bad-{i}.pkl": content for i, content in enumerate(UNREADABLE_PAYLOADS)
    }
    files |= {
        "raw/two.pkl": pickle.dumps(1) * 2,
        "raw/same (1)+%20.pkl": pickle.dumps(1),
        "raw/retry/same.pkl": pickle.dumps(1),
        "raw_old/same.txt": b"N.",
        "raw/empty.txt": b"",
        "raw/only-end.txt": b"\r\n",
        "raw/latin.txt": "café".encode("latin-1"),
        "raw/ends.txt": f"\ufeff{HOT_URI}\r\n\r\r\n a:b {rare_line_separators}music:track:\n\n".encode(),
        "raw/uris.txt": "\n".join(EDGE_CASE_URIS).encode(),
    }
    return [
        {"file_name": name, "written_at": _random_timestamp(rng), "content": content}
        for name, content in files.items()
    ]


def _build_topic_records(rng: Random) -> list[dict]:
    edge_cases = [
        None,
        b"",
        b"{\xff}",
        pickle.dumps({"track_uri": HOT_URI}) + b"rest",
        *UNREADABLE_PAYLOADS,
    ]
    values = (
        edge_cases
        + [text.encode() for text in MESSAGE_TEXTS]
        + [_random_payload(rng) for _ in range(320)]
    )
    rng.shuffle(values)
    records, last_offsets = [], {}
    for value in values:
        partition = rng.choice(TOPICS), rng.choice([0, 0, 0, 1])
        last_offsets[partition] = last_offsets.get(partition, 2**18 - 4) + rng.choice(
            [1] * 12 + [2, 7, 2**18, 2**32]
        )
        record_id = dict(
            zip(
                ("topic", "partition_no", "msg_offset"),
                (*partition, last_offsets[partition]),
            )
        )
        records.append(
            record_id
            | {"msg_time": _random_timestamp(rng), "time_type": 0, "msg_value": value}
        )
    return records + rng.choices(records, k=40)


def _build_uri_lines(rng: Random) -> list[dict]:
    def sample_uris(count: int) -> list[str]:
        return [_random_uri(rng) for _ in range(count)]

    files = {
        (bucket, f"track_uris/part-{i}.txt"): sample_uris(50)
        for bucket in BUCKETS
        for i in range(2)
    }
    replayed_lines = files["north", "track_uris/part-0.txt"]
    files |= {
        ("north", "track_uris/part-all.txt"): TRACKS + EDGE_CASE_URIS,
        ("north", "track_uris/part-again.txt"): replayed_lines[::-1],
        ("north", "track_uris/partial/again.txt"): replayed_lines,
        ("south", "track_uris/part-again.txt"): replayed_lines,
        ("south", "track_uris/part-aab.txt"): ["a", "a", "b"],
        ("south", "track_uris/part-abb.txt"): ["a", "b", "b"],
        ("south", "track_uris/part-damaged.txt"): MALFORMED_URIS,
        ("south", "track_uris/part-0.csv"): sample_uris(5),
        ("south", "trackXuris/part-0.txt"): sample_uris(5),
        ("strays-only", "track_uris/Part-0.txt"): sample_uris(5),
    }
    return [
        {
            "bucket": bucket,
            "file_name": name,
            "line_no": line_no,
            "written_at": written_at,
            "line_text": text,
        }
        for ((bucket, name), lines), written_at in (
            (file, _random_timestamp(rng)) for file in files.items()
        )
        for line_no, text in enumerate(lines, 1)
    ]


def _build_lookup_calls(rng: Random) -> list[dict]:
    def build_lookup_result(uri: str | None) -> dict | None:
        if uri not in (*TRACKS, "music:track:gone", None) or rng.random() < 0.15:
            return None
        stable_fields = {
            "name": "Echo",
            "duration_ms": None,
            "popularity": rng.choice([None, 10, 10, 10, 10, 20, 90]),
        }
        return _random_track(rng, uri) | stable_fields

    calls = []
    for call_id in rng.sample(range(1000), 150):
        requested_uris = [
            rng.choice([None, TRACKS[1], *[_random_uri(rng)] * 6])
            for _ in range(rng.randint(0, 6))
        ]
        tracks = [build_lookup_result(uri) for uri in requested_uris]
        calls.append(
            {
                "call_id": call_id,
                "run_id": rng.choice([1, 1, 1, 2, 3, call_id]),
                "bucket": rng.choice(BUCKETS),
                "client_no": rng.choice([1, 1, 2]),
                "called_at": _random_timestamp(rng),
                "requested": requested_uris,
                "http_status": rng.choice([200] * 7 + [429, 429, 429, 403, 500, None]),
                "retry_after": rng.choice([None, 0, 7]),
                "tracks": rng.choice(
                    [tracks] * 6
                    + [
                        None,
                        tracks[:-1],
                        [*tracks, build_lookup_result("music:track:gone")],
                    ]
                ),
            }
        )
    return calls


def _build_track_lines(rng: Random, catalog: list[dict]) -> list[dict]:
    def build_record() -> dict:
        track = rng.choice(
            [
                rng.choice(catalog),
                _random_track(rng, rng.choice([None, *[_random_uri(rng)] * 9])),
            ]
        )
        invalid_fields = {
            rng.choice(["popularity", "duration_ms"]): rng.choice(
                [1.5, 7.0, "7", 2**31, True]
            )
        }
        extra_fields = {
            "explicit": rng.choice([True, False, None]),
            "URI": "x",
            "links": rng.choice([{}, [1], -2]),
        }
        return track | rng.choice([{}, {}, invalid_fields, extra_fields])

    lines = [
        json.dumps(build_record(), ensure_ascii=rng.random() < 0.5) for _ in range(160)
    ]
    lines += [
        json.dumps(
            [
                build_record(),
                build_record() | {"uri": HOT_URI},
                build_record() | {"uri": HOT_URI},
            ]
        )
        for _ in range(3)
    ]
    lines += [
        "",
        " \t",
        "null",
        "5",
        '"text"',
        "[]",
        " {} ",
        "[null]",
        '[{"uri": "x"}, 3]',
        "<html>",
        "{'uri': 'x'}",
    ]
    lines += [
        lines[0][:-1],
        lines[1][:40],
        lines[2] + " x",
        lines[3] + "," + lines[4],
        '{"error": {"status": 429}}',
    ]
    rng.shuffle(lines)
    files = {
        "a.json": 0,
        "b.json": 0,
        "c.json": 2000,
        "late.json": -90_000,
        "old/a.json": 9000,
        "d.JSON": 9000,
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "written_at": at(seconds),
            "line_text": text,
        }
        for i, (name, seconds) in enumerate(files.items())
        for line_no, text in enumerate(lines[i::4], 1)
    ]

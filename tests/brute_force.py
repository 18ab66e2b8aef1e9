"""Pure-Python reference implementations of queries that SQL cannot express, written for clarity over speed."""

import io
import json
import pickle
import pickletools
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import permutations
from urllib.parse import urlsplit

from tests.support import Tables, pick

PREFIX = "music:track:"
RECORD_ID = ("topic", "partition_no", "msg_offset")
MAX_MESSAGE_BYTES = 2_097_152
UNREADABLE = object()


def read_object_at(data: bytes | None, start: int = 0):
    """Unpickle the object at offset ``start`` and return ``(object, n_bytes)``, or ``(UNREADABLE, None)``."""
    stream = io.BytesIO(data)
    stream.seek(start)
    try:
        opcodes = {opcode.name for opcode, _, _ in pickletools.genops(stream)}
        if opcodes & {"GLOBAL", "STACK_GLOBAL", "INST", "EXT1", "EXT2", "EXT4"}:
            return UNREADABLE, None
        return pickle.loads(data[start : stream.tell()]), stream.tell() - start
    except Exception:
        return UNREADABLE, None


def iter_objects(content: bytes):
    offset = 0
    while offset < len(content):
        value, n_bytes = read_object_at(content, offset)
        yield value, n_bytes
        offset += n_bytes or len(content)


def get_string_field(value, key: str = "track_uri") -> str | None:
    return (
        value[key]
        if isinstance(value, dict) and isinstance(value.get(key), str)
        else None
    )


def valid_uri(text: str | None) -> str | None:
    uri = (text or "").strip()
    return uri if re.fullmatch("music:track:[^:]*", uri) else None


def group_rows(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def messages(tables: Tables, once: bool = False) -> list[dict]:
    records = tables["topic_records"]
    if once:
        records = [
            duplicates[0] for duplicates in group_rows(records, *RECORD_ID).values()
        ]
    for record in records:
        value, _ = read_object_at(record["msg_value"])
        record |= {
            "value": value,
            "track_uri": get_string_field(value),
            "other_field": get_string_field(value, "other_field"),
        }
        record["uri"] = valid_uri(record["track_uri"])
    return records


def valid_lines(tables: Tables) -> list[dict]:
    part_file_lines = (
        line
        for line in tables["uri_lines"]
        if re.fullmatch(r"track_uris/part.*\.txt", line["file_name"])
    )
    return [
        line | {"uri": uri}
        for line in part_file_lines
        if (uri := valid_uri(line["line_text"]))
    ]


def answered(tables: Tables) -> list[dict]:
    successful_calls = (
        call for call in tables["lookup_responses"] if call["http_status"] == 200
    )
    return [
        pick(call, "bucket", "called_at") | {"uri": uri}
        for call in successful_calls
        for uri in call["requested"]
    ]


def get_artist_uris(track: dict) -> list[str]:
    return list(
        dict.fromkeys(
            entry["uri"]
            for entry in track["artists"] or []
            if entry and entry["uri"] is not None
        )
    )


def get_markets(track: dict) -> frozenset[str]:
    return frozenset(track["available_markets"] or []) - {None}


def links(tracks: list[dict]) -> dict[str, Counter]:
    """Build the artist adjacency map, weighted by shared track count; isolated artists are omitted."""
    adjacency = defaultdict(Counter)
    for track in tracks:
        for artist, neighbor in permutations(get_artist_uris(track), 2):
            adjacency[artist][neighbor] += 1
    return dict(adjacency)


def compute_hop_distances(source: str, adjacency: dict) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for artist in queue:
        for neighbor in set(adjacency.get(artist, ())) - hops.keys():
            hops[neighbor] = hops[artist] + 1
            queue.append(neighbor)
    return hops


def flatten_track(track: dict) -> dict:
    def concat_values(entries, key=None):
        values = (entry[key] if key and entry else entry for entry in entries or [])
        return ", ".join(value for value in values if value is not None)

    album = track["album"] or {}
    return pick(track, "popularity", "duration_ms") | {
        "track_name": track["name"],
        "track_uri": track["uri"],
        "album_uri": album.get("uri"),
        "album_artist_uris": concat_values(album.get("artists"), "uri"),
        "artist_names": concat_values(track["artists"], "name"),
        "artist_uris": concat_values(track["artists"], "uri"),
        "available_markets": concat_values(track["available_markets"]),
    }


def floor_time(timestamp: datetime, seconds: int) -> datetime:
    return timestamp - (timestamp - datetime.fromtimestamp(0, UTC)) % timedelta(
        seconds=seconds
    )


def archive_to_topic(tables):
    for archive in tables["archive_files"]:
        for index, (value, n_bytes) in enumerate(iter_objects(archive["content"])):
            status = (
                "unreadable"
                if value is UNREADABLE
                else "oversize" if n_bytes > MAX_MESSAGE_BYTES else "sent"
            )
            metadata = {
                "object_index": index,
                "status": status,
                "n_bytes": n_bytes,
                "track_uri": get_string_field(value),
            }
            yield pick(archive, "bucket", "file_name") | metadata


def archive_inspect(tables):
    for archive in tables["archive_files"]:
        for object_no, (value, _) in enumerate(iter_objects(archive["content"]), 1):
            readable = value is not UNREADABLE
            yield pick(archive, "bucket", "file_name") | {
                "object_no": object_no,
                "readable": readable,
                "object_type": type(value).__name__ if readable else None,
                "printed_length": len(str(value)) if readable else None,
            }


def archives_to_flat_tracks(tables):
    source_buckets = {row["bucket"] for row in tables["source_buckets"]}
    catalog = {track["uri"]: track for track in tables["track_catalog"]}
    sent_rows = (
        row
        for row in archive_to_topic(tables)
        if row["status"] == "sent" and row["bucket"] in source_buckets
    )
    lookup_keys = {
        (row["bucket"], valid_uri(line))
        for row in sent_rows
        for line in re.split("[\r\n]", row["track_uri"] or "")
    }
    for _, uri in lookup_keys:
        if uri in catalog:
            yield {
                name: None if value == "" else value
                for name, value in flatten_track(catalog[uri]).items()
            }


def incremental_ingest(tables, *run_filters):
    catalog = {track["uri"]: track for track in tables["track_catalog"]}
    written_keys = set()
    archives = group_rows(tables["archive_files"], "bucket", "file_name")
    by_topic = group_rows(messages(tables), "topic")
    topic_by_bucket = {row["bucket"]: row["topic"] for row in tables["source_buckets"]}
    sent_rows = [row for row in archive_to_topic(tables) if row["status"] == "sent"]
    for run_no, is_visible in enumerate(run_filters, 1):
        visible_rows = [
            row
            for row in sent_rows
            if is_visible(archives[row["bucket"], row["file_name"]][0])
        ]
        for bucket, topic in topic_by_bucket.items():
            for row in by_topic[topic] + [
                row
                for row in visible_rows
                if topic_by_bucket.get(row["bucket"]) == topic
            ]:
                for uri in map(valid_uri, re.split("[\r\n]", row["track_uri"] or "")):
                    if uri in catalog and (bucket, uri) not in written_keys:
                        written_keys.add((bucket, uri))
                        columns = {
                            name: None if value == "" else value
                            for name, value in flatten_track(catalog[uri]).items()
                        }
                        yield {"bucket": bucket, "run_no": run_no} | columns


def archive_salvage(tables):
    for archive in tables["archive_files"]:
        content, rows, offset, status = archive["content"], [], 0, "intact"
        while offset < len(content):
            value, n_bytes = read_object_at(content, offset)
            if value is UNREADABLE:
                header_offsets = (
                    match.start()
                    for match in re.compile(rb"\x80[\x02-\x05]").finditer(
                        content, offset + 1
                    )
                )
                next_offset = next(
                    (pos for pos in header_offsets if read_object_at(content, pos)[1]),
                    len(content),
                )
                n_bytes = next_offset - offset
                status = "recovered"
            segment = {
                "byte_offset": offset,
                "n_bytes": n_bytes,
                "status": "damaged" if value is UNREADABLE else status,
            }
            rows.append(
                pick(archive, "bucket", "file_name")
                | segment
                | {"track_uri": get_string_field(value)}
            )
            offset += n_bytes
        yield from rows if status == "recovered" else ()


def raw_objects_to_archives(tables):
    dated_rows = [
        row | {"day": row["written_at"].date()} for row in tables["raw_objects"]
    ]
    for day, files in group_rows(dated_rows, "day").items():
        sizes = []
        for file in sorted(files, key=lambda file: file["file_name"]):
            n_bytes = len(file["content"])
            packed = read_object_at(file["content"])[1] == n_bytes
            position = {
                "object_index": len(sizes) if packed else None,
                "byte_offset": sum(sizes) if packed else None,
            }
            yield {
                "file_name": file["file_name"],
                "packed": packed,
                "n_bytes": n_bytes,
                "utc_day": day,
            } | position
            sizes += [n_bytes] * packed


def text_object_lines(tables):
    for file in tables["raw_objects"]:
        try:
            lines = (
                file["content"].decode().splitlines()
                if file["file_name"].endswith(".txt")
                else []
            )
        except UnicodeDecodeError:
            continue
        for line_no, line in enumerate(lines, 1):
            validation = {
                "uri": line.strip(),
                "n_parts": line.count(":") + 1,
                "is_valid": valid_uri(line) is not None,
            }
            yield {
                "file_name": file["file_name"],
                "line_no": line_no,
                "line_text": line,
            } | validation


def message_text_parse(tables):
    for record in messages(tables, once=True):
        text = (record["msg_value"] or b"").decode(errors="replace")
        if not text.startswith("{") or text.encode() != record["msg_value"]:
            continue
        double_quoted = re.sub(
            r""""(?:\\.|[^"])*"|'([^']*)'""",
            lambda m: m[0] if m[1] is None else f'"{m[1]}"',
            text,
        )
        try:
            parsed = json.loads(double_quoted)
        except ValueError:
            parsed = None
        row = pick(record, *RECORD_ID) | {
            "message_text": text,
            "well_formed": parsed is not None,
        }
        for key in ("track_uri", "other_field"):
            value = (parsed or {}).get(key)
            row[key] = (
                value
                if isinstance(value, str | None)
                else json.dumps(value, separators=(",", ":"))
            )
        yield row


def topic_compact_latest(tables):
    for (_, track_uri), group in group_rows(
        messages(tables, once=True), "topic", "track_uri"
    ).items():
        latest = max(
            group,
            key=lambda message: (
                message["msg_time"],
                message["partition_no"],
                message["msg_offset"],
            ),
        )
        if track_uri is not None:
            yield pick(latest, *RECORD_ID, "track_uri", "msg_time", "other_field") | {
                "n_messages": len(group)
            }


def archive_topic_reconcile(tables):
    archived = group_rows(archive_to_topic(tables), "bucket")
    arrived = group_rows(messages(tables, once=True), "topic")
    for source in tables["source_buckets"]:
        for track_uri, rows in group_rows(
            archived[source["bucket"]] + arrived[source["topic"]], "track_uri"
        ).items():
            n = Counter(row.get("status", "arrived") for row in rows)
            status = (
                "missing"
                if n["arrived"] < n["sent"]
                else "surplus" if n["arrived"] > n["sent"] else "matched"
            )
            counts = {
                "n_sendable": n["sent"],
                "n_oversize": n["oversize"],
                "n_arrived": n["arrived"],
            }
            if track_uri is not None:
                yield {
                    "bucket": source["bucket"],
                    "track_uri": track_uri,
                    "status": status,
                } | counts


def topic_backfill(tables):
    topic_by_bucket = {row["bucket"]: row["topic"] for row in tables["source_buckets"]}
    unmatched_counts = Counter(
        (message["topic"], message["track_uri"])
        for message in messages(tables, once=True)
    )
    for row in sorted(
        archive_to_topic(tables), key=lambda row: (row["bucket"], row["file_name"])
    ):
        if (
            row["status"] == "sent"
            and row["track_uri"] is not None
            and row["bucket"] in topic_by_bucket
        ):
            join_key = topic_by_bucket[row["bucket"]], row["track_uri"]
            unmatched_counts[join_key] -= 1
            if unmatched_counts[join_key] < 0:
                yield pick(row, "bucket", "file_name", "object_index", "track_uri") | {
                    "topic": join_key[0]
                }


def diagnose_malformed_uri(text: str) -> tuple[str, set[str]]:
    """Return the error type and candidate track ids for a malformed track URI."""
    text = "".join(
        char
        for char in text
        if char != "\t" and not unicodedata.category(char).startswith(("Z", "Cf"))
    )
    if text.startswith(("http://", "https://")):
        return "link", {urlsplit(text).path.rpartition("/track/")[2]}
    if not text.lower().startswith(PREFIX):
        return "bare_id", {text}
    suffix = text[len(PREFIX) :]
    if not text.startswith(PREFIX):
        return "prefix_case", {suffix}
    error_type = (
        "missing_line_end"
        if PREFIX in suffix
        else "extra_parts" if ":" in suffix else "invisible_characters"
    )
    return error_type, {
        re.match("[0-9A-Za-z]*", part)[0] for part in suffix.split(PREFIX)
    }


def dead_letter_recovery(tables):
    catalog_uris = {track["uri"] for track in tables["track_catalog"]}
    text_messages = group_rows(message_text_parse(tables), *RECORD_ID)
    for message in messages(tables, once=True):
        (fields,) = text_messages.get(
            tuple(message[key] for key in RECORD_ID), [message]
        )
        stripped_uri = (fields["track_uri"] or "").strip()
        error_type, track_ids = diagnose_malformed_uri(stripped_uri)
        for uri in (
            catalog_uris & {PREFIX + track_id for track_id in track_ids}
            if message["uri"] is None
            else ()
        ):
            recovered = {
                "flaw": "sent_as_text" if uri == stripped_uri else error_type,
                "uri": uri,
            }
            yield pick(message, *RECORD_ID) | recovered | pick(fields, "other_field")


def stage_reconcile(tables):
    by_topic = group_rows(messages(tables), "topic")
    lines = group_rows(valid_lines(tables), "bucket")
    requests = group_rows(answered(tables), "bucket")
    for source in tables["source_buckets"]:
        bucket = source["bucket"]
        stages = [by_topic[source["topic"]], lines[bucket], requests[bucket]]
        uri_sets = [{valid_uri(row["uri"]) for row in rows} - {None} for rows in stages]
        for membership, n_uris in Counter(
            tuple(uri in uris for uris in uri_sets) for uri in set.union(*uri_sets)
        ).items():
            yield dict(
                zip(("in_topic", "in_files", "answered"), membership),
                bucket=bucket,
                n_uris=n_uris,
            )


def message_popularity_as_of(tables):
    history_by_uri = defaultdict(dict)
    for call in sorted(tables["lookup_responses"], key=lambda call: call["call_id"]):
        for track in (
            filter(None, call["tracks"] or []) if call["http_status"] == 200 else []
        ):
            history_by_uri[track["uri"]][call["called_at"]] = track["popularity"]
    for message in messages(tables, once=True):
        if message["track_uri"] is not None:
            history = history_by_uri[message["track_uri"]]
            known_at = max(
                (time for time in history if time <= message["msg_time"]), default=None
            )
            snapshot = {"known_at": known_at, "popularity": history.get(known_at)}
            yield pick(message, *RECORD_ID, "msg_time", "track_uri") | snapshot


def artist_components(tables):
    adjacency = links(tables["track_catalog"])
    unvisited = {
        artist for track in tables["track_catalog"] for artist in get_artist_uris(track)
    }
    while unvisited:
        members = compute_hop_distances(root := min(unvisited), adjacency)
        yield from (
            {"artist_uri": artist, "component_uri": root, "n_artists": len(members)}
            for artist in members
        )
        unvisited -= members.keys()


def artist_hops(tables):
    adjacency = links(tables["track_catalog"])
    track_counts = Counter(
        artist for track in tables["track_catalog"] for artist in get_artist_uris(track)
    )
    hops = compute_hop_distances(
        max(sorted(track_counts), key=track_counts.get, default=""), adjacency
    )
    for artist in track_counts:
        predecessors = [
            neighbor
            for neighbor in adjacency.get(artist, ())
            if artist in hops and hops[neighbor] < hops[artist]
        ]
        yield {
            "artist_uri": artist,
            "hops": hops.get(artist),
            "via_uri": min(predecessors, default=None),
        }


def topic_to_uri_files(tables):
    for message in messages(tables):
        if message["track_uri"] is not None:
            for line in f"{message['track_uri']}\n".encode().splitlines():
                yield {"topic": message["topic"], "line_text": line.decode()}


def stream_dead_letters(tables):
    for message in messages(tables):
        reason = "no_track_uri" if message["track_uri"] is None else "invalid_uri"
        if message["uri"] is None:
            reason = "unreadable" if message["value"] is UNREADABLE else reason
            yield pick(message, *RECORD_ID, "msg_value") | {"reason": reason}


def stream_new_uris(tables):
    uris = {message["uri"] for message in messages(tables)} - {
        request["uri"] for request in answered(tables)
    }
    return [{"uri": uri} for uri in uris - {None}]


def stream_flat_tracks(tables):
    catalog = {track["uri"]: flatten_track(track) for track in tables["track_catalog"]}
    return [
        pick(row, *RECORD_ID) | catalog[row["uri"]]
        for row in messages(tables)
        if row["uri"] in catalog
    ]


def stream_window_counts(tables):
    windowed = [
        message | {"start": floor_time(message["msg_time"], 300)}
        for message in messages(tables)
    ]
    for (topic, window_start), group in group_rows(windowed, "topic", "start").items():
        yield {
            "topic": topic,
            "window_start": window_start,
            "n_messages": len(group),
            "n_bytes": sum(len(message["msg_value"] or b"") for message in group),
            "n_without_uri": sum(message["track_uri"] is None for message in group),
        }


def stream_trending_tracks(tables):
    counts_by_window = defaultdict(Counter)
    for message in messages(tables, once=True):
        for minutes in (0, 15, 30, 45) if message["uri"] else ():
            counts_by_window[
                floor_time(message["msg_time"], 900) - timedelta(minutes=minutes)
            ][message["uri"]] += 1
    for window_start, uri_counts in counts_by_window.items():
        for rank_no, uri in enumerate(
            sorted(sorted(uri_counts), key=uri_counts.get, reverse=True)[:5], 1
        ):
            yield {
                "window_start": window_start,
                "rank_no": rank_no,
                "uri": uri,
                "n_messages": uri_counts[uri],
            }


def stream_lookup_match(tables):
    requests = group_rows(answered(tables), "uri")
    for uri, group in group_rows(
        (message for message in messages(tables) if message["uri"]), "uri"
    ).items():
        first_seen = min(message["msg_time"] for message in group)
        call_times = (request["called_at"] for request in requests[uri])
        answered_at = min(
            (
                time
                for time in call_times
                if first_seen <= time <= first_seen + timedelta(days=1)
            ),
            default=None,
        )
        wait_ms = answered_at and (answered_at - first_seen) // timedelta(
            milliseconds=1
        )
        yield {
            "uri": uri,
            "first_msg_time": first_seen,
            "answered_at": answered_at,
            "wait_ms": wait_ms,
        }

"""DDL schemas for the datasets shared between jobs."""

from collections.abc import Iterable

TRACK_TYPES = {
    "uri": "string",
    "name": "string",
    "popularity": "int",
    "duration_ms": "int",
    "album": "struct<uri: string, artists: array<struct<uri: string>>>",
    "artists": "array<struct<name: string, uri: string>>",
    "available_markets": "array<string>",
}
TRACK_FIELDS = tuple(TRACK_TYPES)
TRACK_DETAIL_FIELDS = TRACK_FIELDS[1:]


def track_schema(fields: Iterable[str] = TRACK_FIELDS) -> str:
    """Return the track DDL schema, optionally limited to the given fields."""
    return ", ".join(f"{field} {TRACK_TYPES[field]}" for field in fields)


def call_schema(track_fields: Iterable[str] = TRACK_FIELDS) -> str:
    """Return the DDL schema of a logged lookup service call, with the given track fields in its response."""
    return (
        "call_id bigint, run_id bigint, bucket string, client_no int, called_at timestamp, requested array<string>, "
        f"http_status int, retry_after int, tracks array<struct<{track_schema(track_fields)}>>"
    )


TRACK = track_schema()
CALL = call_schema()
FLAT_TRACK = (
    "track_name string, track_uri string, popularity int, duration_ms int, album_uri string, "
    "album_artist_uris string, artist_names string, artist_uris string, available_markets string"
)
MESSAGE = "track_uri string, other_field string"
RECORD_IDENTITY = "topic string, partition_no int, msg_offset bigint"
TOPIC_RECORD = f"{RECORD_IDENTITY}, msg_time timestamp, time_type int, msg_key binary, msg_value binary"
BUCKET = "bucket string, list_order bigint, topic string"
ARCHIVE_FILE = "bucket string, file_name string, written_at timestamp, content binary"
RAW_OBJECT = "file_name string, written_at timestamp, content binary"
URI_LINE = "bucket string, file_name string, line_no bigint, written_at timestamp, line_text string"
TRACK_LINE = "file_name string, line_no bigint, written_at timestamp, line_text string"

# Deduplication key: redelivered records are identical, so rows that match on these columns are duplicates.
RECORD_ID = ("topic", "partition_no", "msg_offset")

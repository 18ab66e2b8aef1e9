"""Decode and encode topic message payloads."""

import io
import pickle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.pickles import (
    describe_error,
    load_plain,
    read_objects,
    get_string_field,
)
from trackmill.functions.text import strip
from trackmill.functions.uris import is_track_uri

DECODED_FIELDS = ("status", "track_uri", "other_field", "decode_error")


def _decode_payload(
    payload: bytes | None,
) -> tuple[str, str | None, str | None, str | None]:
    if not payload:
        return "unreadable", None, None, "the value is null or empty"
    try:
        value = load_plain(payload)
    except Exception as error:
        return "unreadable", None, None, describe_error(error)
    if type(value) is not dict:
        return "not_dict", None, None, None
    return (
        "ok",
        get_string_field(value, "track_uri"),
        get_string_field(value, "other_field"),
        None,
    )


def _decode_batch(payloads: pa.Array) -> pa.Array:
    """Decode a batch, deserializing each distinct payload only once because popular tracks repeat often."""
    dictionary_array = payloads.dictionary_encode(null_encoding="encode")
    decoded = [
        _decode_payload(payload)
        for payload in dictionary_array.dictionary.to_numpy(zero_copy_only=False)
    ]
    return pa.array(
        decoded, pa.struct([(field, pa.string()) for field in DECODED_FIELDS])
    ).take(dictionary_array.indices)


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode ``msg_value`` into ``status``, ``track_uri``, ``other_field`` and ``decode_error`` columns.

    ``status`` is ok, not_dict or unreadable. A malformed payload yields an error message; it never fails the job or
    executes code.
    """
    decode_udf = F.arrow_udf(
        _decode_batch, ", ".join(f"{field} string" for field in DECODED_FIELDS)
    )
    # The inline generator stops the optimizer from evaluating the UDF once for a filter and again for a projection.
    return records.select("*", F.inline(F.array(decode_udf("msg_value"))))


def with_valid_uri(records: DataFrame) -> DataFrame:
    """Decode the records and add ``uri``: the trimmed ``track_uri`` if it is a valid track URI, otherwise null."""
    trimmed_df = decode_messages(records).withColumn("uri", strip("track_uri"))
    return trimmed_df.withColumn("uri", F.when(is_track_uri("uri"), F.col("uri")))


def encode_message(**fields: Column | str) -> Column:
    """Encode non-null strings as a pickled dict. The byte layout is fixed, so no Python UDF is needed."""
    items = [
        _pickle_string(text)
        for key, value in fields.items()
        for text in (F.lit(key), value)
    ]
    header = pickle.PROTO + bytes([2]) + pickle.EMPTY_DICT + pickle.MARK
    return F.concat(F.lit(header), *items, F.lit(pickle.SETITEMS + pickle.STOP))


def _pickle_string(text: Column | str) -> Column:
    """Encode a string as the BINUNICODE opcode, a 4-byte little-endian length and the UTF-8 bytes."""
    utf8 = F.make_valid_utf8(text).cast("binary")
    length = F.octet_length(utf8).cast("bigint")
    little_endian_length = sum(
        F.shiftleft(F.shiftright(length, shift) % 256, 24 - shift)
        for shift in (0, 8, 16, 24)
    )
    return F.concat(
        F.lit(pickle.BINUNICODE),
        F.unhex(F.lpad(F.hex(little_endian_length), 8, "0")),
        utf8,
    )


def _are_single_objects(contents: pa.Array) -> pa.Array:
    def is_single_pickle(content: bytes) -> bool:
        first = next(read_objects(io.BytesIO(content), 0, len(content)), None)
        return first is not None and first.payload == content

    return pa.array(
        [
            is_single_pickle(content)
            for content in contents.to_numpy(zero_copy_only=False)
        ],
        pa.bool_(),
    )


def is_single_object(content: Column | str) -> Column:
    """Check whether the content is exactly one readable pickled object with no trailing bytes."""
    return F.arrow_udf(_are_single_objects, "boolean")(content)

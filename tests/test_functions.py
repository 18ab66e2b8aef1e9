"""Edge-case tests for the column functions. The malformed strings are synthetic."""

import pickle
from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql import functions as F
from tests.support import frame, collect_rows, session_settings
from trackmill.functions.payloads import encode_message
from trackmill.functions.text import split_lines, strip, strip_right
from trackmill.functions.times import utc_day
from trackmill.functions.uris import REQUIRE_ID_SETTING, SCHEME_SETTING, is_track_uri


def apply_column_function(spark, func, values, value_type="string"):
    df = frame(spark, [(value,) for value in values], f"value {value_type}")
    return [
        row["result"] for row in collect_rows(df.select(func("value").alias("result")))
    ]


def test_strip_functions_match_python(spark):
    affixes = [
        "",
        " ",
        "\t",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u200b",
        "\ufeff",
        "\x00",
        "é",
        "~",
    ]
    texts = ["".join(parts) for parts in product(affixes, ["", "a b"], affixes)]
    assert apply_column_function(spark, strip, [*texts, None]) == [
        *(text.strip() for text in texts),
        None,
    ]
    assert apply_column_function(spark, strip_right, texts) == [
        text.rstrip() for text in texts
    ]


def test_split_lines_matches_python(spark):
    texts = [
        "".join(parts)
        for parts in product(["", "a", "\r", "\n", "\x0c", "\x1f", "\u2028"], repeat=3)
    ]
    assert apply_column_function(spark, split_lines, texts) == [
        text.splitlines() for text in texts
    ]


def test_session_config_controls_uri_scheme_and_empty_id_validation(spark):
    uris = [
        "music:track:a",
        "music:track:",
        "music:track:é:",
        "Music:track:a",
        "töne:track:a",
        "töne:track::",
        None,
    ]
    assert apply_column_function(spark, is_track_uri, uris) == [
        True,
        True,
        False,
        False,
        False,
        False,
        None,
    ]
    with session_settings(spark, {REQUIRE_ID_SETTING: "true"}):
        assert apply_column_function(spark, is_track_uri, uris[:2]) == [True, False]
    with session_settings(spark, {SCHEME_SETTING: uris[4].partition(":")[0]}):
        assert apply_column_function(spark, is_track_uri, uris) == [
            False,
            False,
            False,
            False,
            True,
            False,
            None,
        ]


def test_utc_day_returns_utc_date_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 2, 3, 23, 59, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 2, 3),
    ]


def test_encoded_messages_can_be_unpickled(spark):
    texts = [
        "",
        "é\U0001f3b5",
        *("x" * length for length in (127, 128, 255, 256, 65_536, 70_001)),
    ]
    payloads = apply_column_function(
        spark, lambda col: encode_message(track_uri=col, other_field=F.lit("f")), texts
    )
    assert list(map(pickle.loads, payloads)) == [
        {"track_uri": text, "other_field": "f"} for text in texts
    ]

"""Tests for the withdrawn-track patch against a reference implementation. The truncated JSON lines are synthetic."""

import json

from tests.brute_force import group_rows
from tests.support import assert_same_rows, at, frame, collect_rows
from trackmill import schemas
from trackmill.plans.tracks.withdrawn import withdrawn_track_patch, write_patch


def record_uris(line):
    try:
        value = json.loads(line)
    except ValueError:
        return []
    records = value if isinstance(value, list) else [value]
    return (
        [str(record.get("uri")) for record in records]
        if all(isinstance(record, dict) for record in records)
        else []
    )


def reference_file_stats(tables):
    responses = [
        call["tracks"] or []
        for call in tables["lookup_responses"]
        if call["http_status"] == 200
    ]
    withdrawn_uris = {track["uri"] for tracks in responses for track in tracks if track}
    withdrawn_uris -= {track["uri"] for track in tables["track_catalog"]}
    lines = [
        line | {"stage": "uris", "uris": [line["line_text"].strip()]}
        for line in tables["uri_lines"]
    ]
    track_location = {"stage": "tracks", "bucket": "output"}
    lines += [
        line | track_location | {"uris": record_uris(line["line_text"])}
        for line in tables["track_lines"]
    ]
    for (stage, bucket, file_name), file_lines in group_rows(
        lines, "stage", "bucket", "file_name"
    ).items():
        n_removed = sum(
            uri in withdrawn_uris for line in file_lines for uri in line["uris"]
        )
        n_remaining = sum(
            not (line["uris"] and withdrawn_uris.issuperset(line["uris"]))
            for line in file_lines
        )
        action = "keep" if not n_removed else "replace" if n_remaining else "delete"
        file_key = {"stage": stage, "bucket": bucket, "file_name": file_name}
        yield file_key | {
            "n_removed": n_removed,
            "n_lines_left": n_remaining,
            "action": action,
        }


def test_patch_manifest_matches_reference(tables):
    assert_same_rows(tables.run(withdrawn_track_patch), reference_file_stats(tables))


def test_patch_preserves_other_content_and_is_idempotent(spark, tmp_path):
    retained_json = (
        r'{"uri": "b", "name": "}\"{", "length": 1.50, "album": {"uri": "gone"}}'
    )
    uri_files = {
        "mixed": ["a", "　gone ", "", "GONE"],
        "spent": ["gone", "gone"],
        "clean": ["a"],
    }
    json_lines = [
        '{"uri": "gone"}',
        f'[{{"uri":"gone"}}, {retained_json}, {{"uri":"gone"}}]',
        '{"uri": "gone"',
        "[]",
    ]
    uri_rows = [
        ("north", name, n, at(0), text)
        for name, texts in uri_files.items()
        for n, text in enumerate(texts, 1)
    ]
    track_rows = [("t.json", n, at(0), text) for n, text in enumerate(json_lines, 1)]
    withdrawn_df = frame(spark, [("gone",)], "uri string")
    input_dfs = frame(spark, uri_rows, schemas.URI_LINE), frame(
        spark, track_rows, schemas.TRACK_LINE
    )

    manifest = collect_rows(
        write_patch(*input_dfs, withdrawn_df, str(tmp_path / "first"))
    )
    assert {
        file["file_name"]: (file["n_removed"], file["n_lines_left"], file["action"])
        for file in manifest
    } == {
        "mixed": (1, 3, "replace"),
        "spent": (2, 0, "delete"),
        "clean": (0, 1, "keep"),
        "t.json": (3, 3, "replace"),
    }
    lines_df = spark.read.parquet(str(tmp_path / "first/patch/lines"))
    texts = [
        line.line_text for line in lines_df.orderBy("file_name", "line_no").collect()
    ]
    assert texts == ["a", "", "GONE", f"[{retained_json}]", '{"uri": "gone"', "[]"]

    patched_dfs = lines_df.filter("stage = 'uris'"), lines_df.filter("stage = 'tracks'")
    second_manifest = collect_rows(
        write_patch(*patched_dfs, withdrawn_df, str(tmp_path / "second"))
    )
    assert [file["action"] for file in second_manifest] == ["keep", "keep"]

"""Tests for the CLI commands against real files, both stage by stage and end to end."""

import json
import pickle
from pathlib import Path

import pytest

from tests.odd_tables import TRACKS
from tests.support import assert_same_rows, write_files
from trackmill import cli
from trackmill.registry import all_queries
from trackmill.sinks.flat_csv import read_flat_csv

MESSAGES = [
    pickle.dumps(value)
    for value in [
        *({"track_uri": uri} for uri in [*TRACKS[:3], TRACKS[0], "junk"]),
        None,
    ]
]


@pytest.fixture
def run(spark, handmade, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command and parses its JSON output. ``@`` expands to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    write_files(tmp_path, {"north/archives/0.bin": b"".join(MESSAGES)})
    write_files(tmp_path, {"south/track_uris/part-0.txt": f"{TRACKS[0]} \nx"})
    write_files(
        tmp_path,
        {f"store/raw/{i}.pkl": content for i, content in enumerate([*MESSAGES, b""])},
    )

    def run_command(command):
        cli.main(
            command.replace("@tables", str(handmade.folder))
            .replace("@", f"{tmp_path}/")
            .split()
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_individual_stages_match_end_to_end_ingest(spark, run, tmp_path):
    catalog_arg = "--catalog @tables/track_catalog.parquet"
    assert run(
        "publish-archives --bucket north=@north --topic-table @topics --topic ids --output @published"
    ) == [{"n_sent": 6, "n_oversize": 0, "n_unreadable": 0}]
    assert run(
        "stream-uris --topic-table @topics --topic ids --output @uris --once --single-file"
    ) == [{"n_messages": 6, "n_without_uri": 1}]
    assert run(
        f"lookup --bucket gone=@gone --bucket north=@uris/topic=ids {catalog_arg} --output @tracks"
    ) == [
        {
            "gone": {"status": "unreachable", "n_rejected": 0, "n_tracks": 0},
            "north": {"status": "read", "n_rejected": 1, "n_tracks": 3},
        }
    ]
    assert run("export-csv --input @tracks --output @csv") == [
        {"n_records": 3, "n_malformed": 0}
    ]
    assert run("dedup-csv --input @csv --output @distinct") == [{"n_rows": 3}]
    assert run("upsert-tracks --input @tracks --output @table") == [{"n_tracks": 3}]
    assert run(f"sync-tracks {catalog_arg} --output @table") == [
        {"unchanged": 3, "inserted": len(TRACKS) - 3}
    ]

    (report,) = run(
        f"ingest --bucket north=@north --bucket gone=@gone {catalog_arg} --output @run"
    )
    assert (
        report["stream"]["n_without_uri"],
        report["lookup"]["north"]["n_rejected"],
    ) == (1, 1)
    assert_same_rows(
        read_flat_csv(spark, str(tmp_path / "run/csv")),
        read_flat_csv(spark, str(tmp_path / "csv")),
    )


def test_corrupt_archive_is_converted_salvaged_and_ingested_incrementally(
    run, tmp_path
):
    write_files(
        tmp_path, {"east/archives/0.bin": MESSAGES[0] + b"made-up damage" + MESSAGES[1]}
    )
    assert run("convert-archives --bucket east=@east --output @json") == [
        {"n_documents": 1, "n_problems": 0}
    ]
    assert run("salvage-archives --bucket east=@east --output @saved") == [
        {"intact": 1, "damaged": 1, "recovered": 1}
    ]
    common_args = "--bucket-topic east=ids --topic-table @topics --catalog @tables/track_catalog.parquet --output @run"
    for root in ("@east", "@saved"):
        assert run(f"ingest-new --bucket east={root} {common_args}")[0]["n_tracks"] == {
            "east": 1
        }


def test_raw_files_can_be_packed_inspected_and_published(run):
    assert run("pack-files --root @store --output @packed") == [
        {"n_files": 7, "n_packed": 6}
    ]
    assert (
        run("inspect-archives --bucket packed=@packed --output @inspected")[0][
            "n_objects"
        ]
        == 6
    )
    assert run("publish-files --root @store --topic-table @topics") == [{"n_files": 7}]
    assert run("stream-validation --topic-table @topics --output @checked --once") == [
        {"n_valid": 4, "n_dead_letters": 3}
    ]


def test_backfill_and_dead_letter_recovery_are_idempotent(run, tmp_path):
    backfill = "backfill --bucket north=@north --topic-table @topics --topic ids"
    assert run(backfill) == [{"n_sent": 5}]
    write_files(
        tmp_path,
        {"north/archives/1.bin": pickle.dumps({"track_uri": f"{TRACKS[5]}:0:30"})},
    )
    assert run(backfill) == [{"n_sent": 1}]
    run("stream-validation --topic-table @topics --output @checked --once")
    recover = "recover --input @checked --catalog @tables/track_catalog.parquet --topic-table @topics --output @noted"
    assert run(recover) + run(recover) == [{"extra_parts": 1}, {}]


def test_lookup_lines_prints_results_on_request_and_counts_empty_files(run, tmp_path):
    write_files(tmp_path, {"south/track_uris/part-empty.txt": ""})
    *results, report = run(
        "lookup-lines --bucket south=@south --catalog @tables/track_catalog.parquet --print"
    )
    assert sorted((result["line_no"], result["found"]) for result in results) == [
        (1, True),
        (2, False),
    ]
    assert report == {"n_files": 2}


def test_stream_chunks_picks_up_new_bucket_files(spark, run, tmp_path):
    run("stream-chunks --bucket south=@south --output @chunks --once")
    write_files(
        tmp_path,
        {
            "south/track_uris/part-1.txt": "\n".join(TRACKS[:52]),
            "south/track_uris/x.txt": TRACKS[99],
        },
    )
    run("stream-chunks --bucket south=@south --output @chunks --once")
    run("read chunks --input @chunks --result @result")
    chunks = spark.read.parquet(str(tmp_path / "result")).drop("uris")
    assert sorted(chunks.collect()) == [("south", 0, True, 50), ("south", 1, False, 2)]


@pytest.mark.parametrize(
    "buckets", ["--bucket north", "--bucket a=@north --bucket a=@south"]
)
def test_bucket_option_requires_root_and_unique_name(run, buckets):
    with pytest.raises(SystemExit):
        run(f"inspect-archives {buckets} --output @inspected")


def test_query_command_writes_output_and_result(spark, run, tmp_path):
    run("query track_history --data-dir @tables --output @history --result @result")
    assert_same_rows(
        *(
            spark.read.parquet(str(tmp_path / name))
            for name in ("history/track_history", "result")
        )
    )
    with pytest.raises(SystemExit, match="stores nothing"):
        run("query uri_rejects --data-dir @tables --output @nothing")


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []

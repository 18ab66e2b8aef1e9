"""CLI commands that run named queries or read output tables, then show the rows or write them to Parquet."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trackmill.cli.options import Arguments, CommandGroup, option
from trackmill.plans.lookup.remote import read_call_log
from trackmill.plans.tracks.table import TrackTable
from trackmill.registry import all_queries, writes_output
from trackmill.streaming import landing, lookups, monitors, tracks

commands = CommandGroup()

_RESULT = option(
    "--result", help="new Parquet table for the rows (default: show the first of them)"
)
_OUTPUT_TABLE_READERS = {
    "calls": read_call_log,
    "tracks": lambda spark, output: TrackTable(spark, output).read(),
    "landing": landing.read_landed,
    "valid-uris": landing.read_valid_uris,
    "dead-letters": landing.read_dead_letters,
    "new-uris": lookups.read_new_uris,
    "chunks": lookups.read_chunks,
    "matches": lookups.read_matches,
    "counts": monitors.read_window_counts,
    "trending": monitors.read_trending,
    "sessions": monitors.read_sessions,
    "flat-tracks": tracks.read_flat_tracks,
    "current-tracks": tracks.read_current_tracks,
}


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.result:
        df.write.parquet(args.result)
    else:
        df.show(truncate=60)


def _add_query_name_option(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:<27}{query_fn.__doc__}" for name, query_fn in queries.items()
    )


@commands.command(
    _add_query_name_option,
    option("--data-dir", required=True, help="folder of the tables"),
    option(
        "--output",
        help="folder for what the job stores; name it again to go on from an earlier run",
    ),
    _RESULT,
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the tables in a data directory."""
    query_fn = all_queries()[args.name]
    if args.output and not writes_output(query_fn):
        raise SystemExit(f"{args.name} stores nothing; use --result to keep its rows")
    _write_or_show(
        (
            query_fn(spark, args.data_dir, args.output)
            if args.output
            else query_fn(spark, args.data_dir)
        ),
        args,
    )


@commands.command(
    option("table", choices=_OUTPUT_TABLE_READERS),
    option(
        "--input",
        required=True,
        help="output folder of the command that keeps the table",
    ),
    _RESULT,
)
def read(spark: SparkSession, args: Arguments) -> None:
    """Read the current rows of a table maintained by another command."""
    _write_or_show(_OUTPUT_TABLE_READERS[args.table](spark, args.input), args)

"""Command-line interface for running ingestion stages on files and topics, and named queries on stored tables."""

import argparse
import json
import logging
from collections.abc import Sequence

from trackmill.cli import batch, queries, streams
from trackmill.functions.uris import DEFAULT_SCHEME, REQUIRE_ID_SETTING, SCHEME_SETTING
from trackmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="trackmill",
        description="Music-track ingest and catalog analytics on Spark.",
    )
    parser.add_argument(
        "--uri-scheme", help=f"first part of a track URI (default: {DEFAULT_SCHEME})"
    )
    parser.add_argument(
        "--require-id",
        action="store_const",
        const="true",
        help="reject track URIs with an empty id",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (batch, streams, queries):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and print any returned metrics as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackmill").setLevel(logging.INFO)
    settings = {SCHEME_SETTING: args.uri_scheme, REQUIRE_ID_SETTING: args.require_id}
    metrics = args.run(
        build_session(
            settings={key: value for key, value in settings.items() if value}
        ),
        args,
    )
    if metrics is not None:
        print(json.dumps(metrics))

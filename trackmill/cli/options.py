"""Command registration and shared CLI options."""

import argparse
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas
from trackmill.sources.topics import (
    DEFAULT_PARTITIONS,
    KafkaTopics,
    TableTopics,
    Topics,
)
from trackmill.workspace import Metrics

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Metrics | None]
Option = Callable[[argparse.ArgumentParser], object]


class CommandGroup:
    """A registry of subcommands. Each handler's name and docstring become the command's name and help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Command, tuple[Option, ...]]] = []

    def command(self, *options: Option) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, options in self._declared:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(name: str, **kwargs: Any) -> Option:
    """Return a callback that adds an option to a parser, forwarding ``kwargs`` to ``add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def folder_option(default: str) -> Option:
    """Return the ``--folder`` option, which sets the input directory relative to each root."""
    return option(
        "--folder",
        default=default,
        type=lambda path: path.strip("/"),
        help="default: %(default)s",
    )


def topic_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    """Add the topic backend options used by :func:`get_topics`."""
    backend_group = parser.add_mutually_exclusive_group(required=required)
    backend_group.add_argument(
        "--topic-table", metavar="PATH", help="keep the topics in this Parquet table"
    )
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="use the topics of this Kafka cluster"
    )
    parser.add_argument(
        "--kafka-option", action=_Pairs, default={}, metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help=f"partitions to publish to (default: all on Kafka, else {DEFAULT_PARTITIONS})",
    )


class _Pairs(argparse.Action):
    """Collects repeated ``NAME=VALUE`` arguments into a dict, preserving their order."""

    def __call__(
        self, parser: argparse.ArgumentParser, args: Arguments, text: Any, *_: Any
    ) -> None:
        pairs = getattr(args, self.dest) or {}
        name, _, value = text.partition("=")
        if not (name and value):
            raise argparse.ArgumentError(self, f"expected {self.metavar}, not {text!r}")
        if name in pairs:
            raise argparse.ArgumentError(self, f"{name} is named twice")
        setattr(args, self.dest, pairs | {name: value})


BUCKETS = option(
    "--bucket",
    dest="roots",
    action=_Pairs,
    required=True,
    metavar="NAME=ROOT",
    help="repeat in order",
)
BUCKET_TOPICS = option(
    "--bucket-topic",
    dest="topic_of",
    action=_Pairs,
    required=True,
    metavar="BUCKET=TOPIC",
)
CALLS = option(
    "--calls",
    required=True,
    help="Parquet table of lookup calls, such as OUTPUT/calls of a fetch",
)
CATALOG = option("--catalog", required=True, help="Parquet table of tracks")
INPUT = option("--input", required=True, help="folder to read")
OUTPUT = option("--output", required=True, help="folder to write to")
ROOT = option("--root", required=True, help="bucket or store that holds the folder")


def get_topics(spark: SparkSession, args: Arguments) -> Topics:
    """Return the Kafka or Parquet topic backend selected by the CLI options."""
    if args.kafka:
        return KafkaTopics(spark, args.kafka, args.partitions, args.kafka_option)
    return TableTopics(spark, args.topic_table, args.partitions or DEFAULT_PARTITIONS)


def load_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the track catalog from the Parquet path given by ``--catalog``."""
    return spark.read.schema(schemas.TRACK).parquet(args.catalog)

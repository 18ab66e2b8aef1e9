"""Streaming commands. Each runs until stopped and resumes from its checkpoint when restarted with the same output."""

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas
from trackmill.cli.options import (
    BUCKETS,
    CALLS,
    CATALOG,
    OUTPUT,
    Arguments,
    CommandGroup,
    load_catalog,
    folder_option,
    option,
    topic_options,
    get_topics,
)
from trackmill.functions.uris import URI_FOLDER
from trackmill.sinks.commit import sum_append_metrics
from trackmill.sources.files import stream_uri_lines
from trackmill.sources.tables import stream_parquet
from trackmill.streaming import landing, lookups, monitors, tracks, uri_files
from trackmill.streaming.runner import DEFAULT_INTERVAL
from trackmill.workspace import Metrics

commands = CommandGroup()

_RUN_OPTIONS = (
    OUTPUT,
    option(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches (default: %(default)s)",
    ),
    option(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="work off what is there and end",
    ),
)
_TOPIC_OPTIONS = (
    topic_options,
    option(
        "--topic", action="append", default=[], help="repeatable (default: all topics)"
    ),
)


def _read_topic_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return get_topics(spark, args).read_stream(args.topic)


@commands.command(
    *_TOPIC_OPTIONS,
    *_RUN_OPTIONS,
    option("--single-file", action="store_true", help="one file per topic and batch")
)
def stream_uris(spark: SparkSession, args: Arguments) -> Metrics:
    """Append each message's track URI to text files."""
    uri_files.start_uri_files(
        _read_topic_stream(spark, args), args.output, args.interval, args.single_file
    ).awaitTermination()
    return sum_append_metrics(spark, args.output)


@commands.command(*_TOPIC_OPTIONS, *_RUN_OPTIONS)
def stream_landing(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated, replayable copy of the topics."""
    landing.start_landing(
        _read_topic_stream(spark, args), args.output, args.interval
    ).awaitTermination()


@commands.command(*_TOPIC_OPTIONS, *_RUN_OPTIONS)
def stream_validation(spark: SparkSession, args: Arguments) -> Metrics:
    """Emit valid URIs and route all other messages to the dead-letter output."""
    landing.start_validation(
        _read_topic_stream(spark, args), args.output, args.interval
    ).awaitTermination()
    return sum_append_metrics(spark, args.output)


@commands.command(*_TOPIC_OPTIONS, CALLS, *_RUN_OPTIONS)
def stream_new_uris(spark: SparkSession, args: Arguments) -> None:
    """Emit URIs that have no lookup response and have not been emitted before."""
    calls = spark.read.schema(schemas.CALL).parquet(
        args.calls, recursiveFileLookup=True
    )
    lookups.start_new_uris(
        _read_topic_stream(spark, args), calls, args.output, args.interval
    ).awaitTermination()


@commands.command(*_TOPIC_OPTIONS, CATALOG, *_RUN_OPTIONS)
def stream_flat_tracks(spark: SparkSession, args: Arguments) -> Metrics:
    """Append a flattened track row for each message whose track is in the catalog."""
    catalog = load_catalog(spark, args)
    tracks.start_flat_tracks(
        _read_topic_stream(spark, args), catalog, args.output, args.interval
    ).awaitTermination()
    return sum_append_metrics(spark, args.output)


@commands.command(BUCKETS, folder_option(URI_FOLDER), *_RUN_OPTIONS)
def stream_chunks(spark: SparkSession, args: Arguments) -> None:
    """Watch the buckets for URI files and emit a lookup request for every 50 new URIs."""
    lines = stream_uri_lines(spark, args.roots, args.folder)
    lookups.start_chunking(
        lines, args.output, args.interval, folder=args.folder
    ).awaitTermination()


@commands.command(*_TOPIC_OPTIONS, *_RUN_OPTIONS)
def stream_counts(spark: SparkSession, args: Arguments) -> None:
    """Count messages, bytes and invalid payloads per topic in 300-second windows."""
    monitors.start_window_counts(
        _read_topic_stream(spark, args), args.output, args.interval
    ).awaitTermination()


@commands.command(*_TOPIC_OPTIONS, *_RUN_OPTIONS)
def stream_trending(spark: SparkSession, args: Arguments) -> None:
    """Maintain the top five tracks by mention count in each one-hour sliding window."""
    monitors.start_trending(
        _read_topic_stream(spark, args), args.output, args.interval
    ).awaitTermination()


@commands.command(*_TOPIC_OPTIONS, *_RUN_OPTIONS)
def stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Sessionize messages to detect producer runs."""
    monitors.start_sessions(
        _read_topic_stream(spark, args), args.output, args.interval
    ).awaitTermination()


@commands.command(*_TOPIC_OPTIONS, CALLS, *_RUN_OPTIONS)
def stream_matches(spark: SparkSession, args: Arguments) -> None:
    """Track which URIs from the topics get a lookup response within a day."""
    calls = stream_parquet(spark, args.calls, schemas.CALL)
    lookups.start_matching(
        _read_topic_stream(spark, args), calls, args.output, args.interval
    ).awaitTermination()


@commands.command(CALLS, *_RUN_OPTIONS)
def stream_current_tracks(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of the latest lookup response for each track."""
    calls = stream_parquet(spark, args.calls, schemas.CALL)
    tracks.start_current_tracks(calls, args.output, args.interval).awaitTermination()

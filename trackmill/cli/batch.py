"""CLI commands for batch jobs that process files in buckets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackmill.cli.options import (
    BUCKET_TOPICS,
    BUCKETS,
    CATALOG,
    INPUT,
    OUTPUT,
    ROOT,
    Arguments,
    CommandGroup,
    load_catalog,
    folder_option,
    option,
    topic_options,
    get_topics,
)
from trackmill.functions.uris import URI_FOLDER
from trackmill.plans.ingest import archives, chain, publish
from trackmill.plans.ingest.incremental import IncrementalIngest
from trackmill.plans.lookup import export, remote, unchecked
from trackmill.plans.messages import recovery
from trackmill.plans.tracks import flat
from trackmill.plans.tracks.table import TrackTable
from trackmill.sources.archives import open_archives
from trackmill.sources.files import read_json_lines, read_uri_lines
from trackmill.sources.listing import (
    list_bucket_files,
    filter_accessible_roots,
    read_whole_files,
)
from trackmill.sources.service import HttpClient, RateLimitConfig
from trackmill.streaming.landing import read_dead_letters
from trackmill.workspace import Metrics

commands = CommandGroup()

_ARCHIVE_OPTIONS = (BUCKETS, folder_option("archives"))
_URI_FILE_OPTIONS = (BUCKETS, folder_option(URI_FOLDER))
_RAW_FILE_OPTIONS = (ROOT, folder_option(publish.RAW_FOLDER))


def _count_by_status(df: DataFrame, status_col: str) -> Metrics:
    """Return the row count for each value of a low-cardinality status column."""
    return dict(df.groupBy(status_col).count().collect())


@commands.command(
    *_ARCHIVE_OPTIONS,
    CATALOG,
    OUTPUT,
    partial(topic_options, required=False),
    option(
        "--topic-prefix",
        default=chain.TOPIC_PREFIX,
        help="bucket N uses the topic PREFIXN (default: %(default)s)",
    ),
)
def ingest(spark: SparkSession, args: Arguments) -> Metrics:
    """Run the full ingestion pipeline from archives to flattened CSV."""
    archive_files = open_archives(spark, args.roots, args.folder)
    topics = get_topics(spark, args) if args.kafka or args.topic_table else None
    return chain.run_ingest(
        archive_files,
        load_catalog(spark, args),
        list(args.roots),
        args.output,
        topics,
        args.topic_prefix,
    )


@commands.command(*_ARCHIVE_OPTIONS, BUCKET_TOPICS, topic_options, CATALOG, OUTPUT)
def ingest_new(spark: SparkSession, args: Arguments) -> Metrics:
    """Incrementally ingest archives and messages not processed by earlier runs with the same output."""
    if args.topic_of.keys() != args.roots.keys():
        raise SystemExit("give one --bucket-topic for each --bucket")
    job = IncrementalIngest(spark, get_topics(spark, args), args.topic_of, args.output)
    return job.run(
        open_archives(spark, args.roots, args.folder), load_catalog(spark, args)
    )


@commands.command(*_ARCHIVE_OPTIONS, OUTPUT)
def convert_archives(spark: SparkSession, args: Arguments) -> Metrics:
    """Write every archived object to a table as a JSON document."""
    documents_df = archives.convert_archives(
        open_archives(spark, args.roots, args.folder), args.output
    )
    return (
        documents_df.selectExpr(
            "count(document) AS n_documents", "count(problem) AS n_problems"
        )
        .first()
        .asDict()
    )


@commands.command(*_ARCHIVE_OPTIONS, OUTPUT)
def salvage_archives(spark: SparkSession, args: Arguments) -> Metrics:
    """Recover each corrupt archive's readable objects, including those after the corruption, into a new archive."""
    return _count_by_status(
        archives.salvage_archives(
            open_archives(spark, args.roots, args.folder), args.output
        ),
        "status",
    )


@commands.command(*_ARCHIVE_OPTIONS, OUTPUT)
def inspect_archives(spark: SparkSession, args: Arguments) -> Metrics:
    """Write the type and printed length of every archived object, and the object count per file."""
    _, files_df = archives.inspect_archives(
        open_archives(spark, args.roots, args.folder), args.output
    )
    return (
        files_df.selectExpr(
            "count(*) AS n_files", "coalesce(sum(n_objects), 0) AS n_objects"
        )
        .first()
        .asDict()
    )


@commands.command(*_RAW_FILE_OPTIONS, OUTPUT)
def pack_files(spark: SparkSession, args: Arguments) -> Metrics:
    """Compact files containing a single serialized object into daily archives."""
    layout_df = archives.pack_files(
        read_whole_files(spark, args.root, args.folder), args.output
    )
    return (
        layout_df.selectExpr("count(*) AS n_files", "count_if(packed) AS n_packed")
        .first()
        .asDict()
    )


@commands.command(
    *_ARCHIVE_OPTIONS, topic_options, option("--topic", required=True), OUTPUT
)
def publish_archives(spark: SparkSession, args: Arguments) -> Metrics:
    """Publish archived objects to a topic, excluding oversized objects."""
    archive_files = open_archives(spark, args.roots, args.folder)
    _, metrics = publish.publish_archives(
        archive_files, get_topics(spark, args), args.topic, args.output
    )
    return metrics


@commands.command(*_ARCHIVE_OPTIONS, topic_options, option("--topic", required=True))
def backfill(spark: SparkSession, args: Arguments) -> Metrics:
    """Publish only the archived objects that are missing from the topic."""
    topics = get_topics(spark, args)
    buckets_df = spark.createDataFrame(
        [(bucket, args.topic) for bucket in args.roots], "bucket string, topic string"
    )
    archive_files = open_archives(spark, args.roots, args.folder)
    return {
        "n_sent": recovery.backfill_topics(
            archive_files, buckets_df, topics.read([args.topic]), topics
        ).count()
    }


@commands.command(INPUT, CATALOG, topic_options, OUTPUT)
def recover(spark: SparkSession, args: Arguments) -> Metrics:
    """Republish repairable dead-letter records from stream-validation."""
    dead_letters_df = read_dead_letters(spark, args.input)
    catalog_df = load_catalog(spark, args)
    return _count_by_status(
        recovery.recover_dead_letters(
            dead_letters_df, catalog_df, get_topics(spark, args), args.output
        ),
        "flaw",
    )


@commands.command(
    *_RAW_FILE_OPTIONS, topic_options, option("--topic", default=publish.RAW_TOPIC)
)
def publish_files(spark: SparkSession, args: Arguments) -> Metrics:
    """Publish each file in a directory as a single message."""
    files_df = read_whole_files(spark, args.root, args.folder)
    return {
        "n_files": publish.publish_files(
            files_df, get_topics(spark, args), args.topic, args.folder
        )
    }


@commands.command(
    *_URI_FILE_OPTIONS,
    CATALOG,
    OUTPUT,
    option(
        "--once-overall",
        action="store_true",
        help="write a track only for the first bucket that names it",
    ),
    option(
        "--line-numbers",
        action="store_true",
        help="say on which line each reject stands, which takes a shuffle",
    ),
)
def lookup(spark: SparkSession, args: Arguments) -> Metrics:
    """Look up each bucket's URIs in a catalog table and write the tracks as JSON lines."""
    catalog_df = load_catalog(spark, args)
    lines_df = read_uri_lines(spark, args.roots, args.folder, args.line_numbers)
    buckets = list(args.roots)
    unreachable = args.roots.keys() - filter_accessible_roots(spark, args.roots)
    return export.export_tracks(
        lines_df,
        catalog_df,
        buckets,
        args.output,
        args.folder,
        args.once_overall,
        unreachable,
    )


@commands.command(
    *_URI_FILE_OPTIONS,
    CATALOG,
    option("--output", help="new Parquet table for the answers"),
    option("--print", action="store_true", help="print the answers, one per line"),
)
def lookup_lines(spark: SparkSession, args: Arguments) -> Metrics:
    """Look up every line of the URI files without validation."""
    lines_df = read_uri_lines(spark, args.roots, args.folder)
    files_df = list_bucket_files(spark, args.roots, args.folder)
    responses_df, n_files = unchecked.look_up_every_line(
        lines_df, load_catalog(spark, args), args.folder, files_df
    )
    if args.output:
        responses_df.write.parquet(args.output)
    if args.print:
        unchecked.print_responses(responses_df)
    return {"n_files": n_files}


@commands.command(
    *_URI_FILE_OPTIONS,
    OUTPUT,
    option("--tracks-url", required=True),
    option("--token-url", required=True),
    option(
        "--credentials-variable",
        action="append",
        required=True,
        help="holds id:secret; repeat for each client",
    ),
    option(
        "--tasks",
        type=int,
        default=RateLimitConfig.n_tasks,
        help="tasks that call at the same time (default: %(default)s)",
    ),
)
def fetch(spark: SparkSession, args: Arguments) -> Metrics:
    """Fetch each bucket's tracks from the remote service and write them as JSON lines."""
    lines_df = read_uri_lines(spark, args.roots, args.folder, numbered=False)
    clients = [
        HttpClient(args.tracks_url, args.token_url, env_var)
        for env_var in args.credentials_variable
    ]
    outcomes_df = remote.fetch_tracks(
        lines_df,
        list(args.roots),
        clients,
        RateLimitConfig(args.tasks),
        args.output,
        args.folder,
    )
    return _count_by_status(outcomes_df, "outcome")


@commands.command(
    INPUT, OUTPUT, option("--single-file", action="store_true", help="write one file")
)
def export_csv(spark: SparkSession, args: Arguments) -> Metrics:
    """Flatten track JSON lines and append them to a CSV directory."""
    return flat.export_flat_csv(
        read_json_lines(spark, args.input, numbered=False),
        args.output,
        args.single_file,
    )


@commands.command(INPUT, OUTPUT)
def dedup_csv(spark: SparkSession, args: Arguments) -> Metrics:
    """Deduplicate the rows in a CSV directory and write them to a new directory."""
    return {"n_rows": flat.dedup_flat_csv(spark, args.input, args.output).count()}


@commands.command(INPUT, OUTPUT)
def upsert_tracks(spark: SparkSession, args: Arguments) -> Metrics:
    """Upsert track JSON lines into a table, keeping the latest record per track."""
    return {
        "n_tracks": TrackTable(spark, args.output).upsert(
            read_json_lines(spark, args.input)
        )
    }


@commands.command(CATALOG, OUTPUT)
def sync_tracks(spark: SparkSession, args: Arguments) -> Metrics:
    """Sync a track table with a catalog and log the changes."""
    return _count_by_status(
        TrackTable(spark, args.output).sync(load_catalog(spark, args)), "change_type"
    )

"""End-to-end ingest pipeline: archives to topics, URI files, track JSON and flat CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.plans.ingest.publish import publish_archives
from trackmill.plans.lookup.buckets import bucket_no, is_listed_bucket
from trackmill.plans.lookup.export import export_tracks
from trackmill.plans.tracks.flat import export_flat_csv
from trackmill.registry import query
from trackmill.sinks.commit import sum_append_metrics, commit_once
from trackmill.sinks.flat_csv import read_flat_csv
from trackmill.sources.files import read_json_lines, read_uri_lines
from trackmill.sources.tables import read_bucket_names, read_table
from trackmill.sources.topics import TableTopics, Topics
from trackmill.streaming.uri_files import start_uri_files, get_topic_folder
from trackmill.workspace import Metrics, new_scratch_path

TOPIC_PREFIX = "bucket-"


def run_ingest(
    archives: DataFrame,
    catalog: DataFrame,
    buckets: Sequence[str],
    run_folder: str,
    topics: Topics | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> dict[str, Metrics]:
    """Ingest the listed buckets' archives into ``run_folder/csv`` and return output and reject counts per stage.

    Each stage reads the previous stage's output files. Rerunning with the same ``run_folder`` skips committed
    stages and completes the rest, so an interrupted run neither loses nor duplicates rows.

    Bucket number N uses the topic ``<topic_prefix>N`` in ``topics``, which defaults to a table in the run folder.
    """
    spark = archives.sparkSession
    uri_files_path = f"{run_folder}/uri_files"
    tracks_path = f"{run_folder}/tracks"
    topics = topics or TableTopics(spark, f"{run_folder}/topics")
    topic_by_bucket = {
        bucket: f"{topic_prefix}{number}" for number, bucket in enumerate(buckets, 1)
    }

    listed_archives = archives.filter(is_listed_bucket(buckets))
    _, publish_metrics = publish_archives(
        listed_archives,
        topics,
        F.concat(F.lit(topic_prefix), bucket_no(buckets)),
        run_folder,
    )

    start_uri_files(
        topics.read_stream(list(topic_by_bucket.values())),
        uri_files_path,
        interval=None,
    ).awaitTermination()
    stream_metrics = sum_append_metrics(spark, uri_files_path)

    bucket_roots = {
        bucket: get_topic_folder(uri_files_path, topic)
        for bucket, topic in topic_by_bucket.items()
    }
    lines = read_uri_lines(spark, bucket_roots, numbered=False)
    lookup_metrics = commit_once(
        spark, tracks_path, lambda path: export_tracks(lines, catalog, buckets, path)
    )

    flatten_metrics = export_flat_csv(
        read_json_lines(spark, tracks_path, numbered=False),
        f"{run_folder}/csv",
        load_name="ingest",
    )
    return {
        "publish": publish_metrics,
        "stream": stream_metrics,
        "lookup": lookup_metrics,
        "flatten": flatten_metrics,
    }


@query
def archives_to_flat_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full ingest pipeline on the listed buckets' archives and return the CSV rows."""
    output = output or new_scratch_path(spark, "ingest")
    run_ingest(
        read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "track_catalog"),
        read_bucket_names(spark, data_dir),
        output,
    )
    return read_flat_csv(spark, f"{output}/csv")

"""Reports on a lookup run over the URI files: per-bucket counts and unresolved URIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.uris import is_uri_file, track_prefix
from trackmill.plans.lookup.buckets import (
    bucket_list,
    bucket_no,
    is_listed_bucket,
    output_name,
)
from trackmill.plans.lookup.calls import IS_ANSWERED
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sources.service import CHUNK_SIZE
from trackmill.sources.tables import read_bucket_names, read_calls, read_table


def summarize_buckets(
    lines: DataFrame, catalog: DataFrame, buckets: Sequence[str]
) -> DataFrame:
    """Count files, lines, rejected lines, distinct URIs, requests and matched tracks for each listed bucket."""
    listed_lines = lines.filter(is_listed_bucket(buckets))
    file_stats = (
        listed_lines.groupBy("bucket", "file_name")
        .agg(is_uri_file().alias("selected"), F.expr("count(*) AS n_lines"))
        .groupBy("bucket")
        .agg(
            F.expr("count_if(selected) AS n_files"),
            F.expr("sum(if(selected, n_lines, 0)) AS n_lines"),
        )
    )
    uri_stats = (
        get_valid_lines(listed_lines)
        .groupBy("bucket", "uri")
        .agg(F.expr("count(*) AS n_lines"))
        .join(catalog.selectExpr("uri", "true AS found"), "uri", "left")
        .groupBy("bucket")
        .agg(
            F.expr("sum(n_lines) AS n_valid"),
            F.expr("count(*) AS n_uris"),
            F.expr("count(found) AS n_found"),
        )
    )
    bucket_names = lines.sparkSession.range(1, numPartitions=1).select(
        F.explode(bucket_list(buckets)).alias("bucket")
    )
    return (
        bucket_names.withColumns(
            {"bucket_no": bucket_no(buckets), "output_name": output_name(buckets)}
        )
        .join(file_stats, "bucket", "left")
        .join(uri_stats, "bucket", "left")
        .withColumn("status", F.expr("if(n_files IS NULL, 'missing', 'read')"))
        .fillna(0)
        .selectExpr(
            "bucket",
            "bucket_no",
            "output_name",
            "status",
            "n_files",
            "n_lines",
            "n_lines - n_valid AS n_rejected",
            "n_uris",
            f"(n_uris + {CHUNK_SIZE - 1}) div {CHUNK_SIZE} AS n_chunks",
            "n_found",
        )
    )


@query
def bucket_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a lookup run by bucket."""
    lines = read_table(spark, data_dir, "uri_lines")
    catalog = read_table(spark, data_dir, "track_catalog")
    return summarize_buckets(lines, catalog, read_bucket_names(spark, data_dir))


def find_unresolved_uris(
    lines: DataFrame, catalog: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return valid URIs not in the catalog, with a ``cause``: empty_id, withdrawn (previously fetched) or unknown."""
    unresolved = (
        get_valid_lines(lines)
        .groupBy("uri")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT bucket) AS n_buckets"),
            F.expr("max(written_at) AS last_written_at"),
        )
        # Avoid an anti join: Spark would push it below the aggregate, where hot URIs would skew the join.
        .join(catalog.selectExpr("uri", "true AS found"), "uri", "left")
        .filter("found IS NULL")
    )
    fetched_uris = (
        calls.filter(IS_ANSWERED)
        .selectExpr("explode(tracks.uri) AS uri", "true AS once_known")
        .distinct()
    )
    cause = F.when(F.col("uri") == track_prefix(), "empty_id").when(
        F.col("once_known"), "withdrawn"
    )
    return unresolved.join(fetched_uris, "uri", "left").select(
        "uri",
        cause.otherwise("unknown").alias("cause"),
        "n_lines",
        "n_buckets",
        "last_written_at",
    )


@query
def unresolved_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid URIs that the lookup drops, distinguishing withdrawn tracks from unknown ones."""
    lines = read_table(spark, data_dir, "uri_lines")
    catalog = read_table(spark, data_dir, "track_catalog")
    return find_unresolved_uris(lines, catalog, read_calls(spark, data_dir))

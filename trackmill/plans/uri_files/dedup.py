"""Deduplicate URIs within and across buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.times import utc_day
from trackmill.operators.joins import join_skewed
from trackmill.operators.pairs import compare_sets
from trackmill.plans.uri_files.validation import get_bucket_uris, get_valid_lines
from trackmill.registry import query
from trackmill.sinks.commit import replace_output
from trackmill.sources.files import read_partitioned_text
from trackmill.sources.tables import read_table
from trackmill.workspace import new_scratch_path


def deduplicate_across_buckets(lines: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per valid URI in ``buckets``, assigned to the first bucket by ``list_order`` that contains it."""
    bucket_uri_stats = (
        join_skewed(
            get_valid_lines(lines), buckets.select("bucket", "list_order"), ["bucket"]
        )
        .groupBy("uri", "list_order", "bucket")
        .agg(
            F.expr("count(*) AS n_lines"), F.expr("min(written_at) AS first_written_at")
        )
    )
    return bucket_uri_stats.groupBy("uri").agg(
        F.expr("min(struct(list_order, bucket)).bucket AS owner_bucket"),
        F.expr("count(*) AS n_buckets"),
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("min(first_written_at) AS first_written_at"),
    )


@query
def uri_global_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each URI to a single bucket so that no track is fetched twice."""
    return deduplicate_across_buckets(
        read_table(spark, data_dir, "uri_lines"),
        read_table(spark, data_dir, "source_buckets"),
    )


def compare_buckets(lines: DataFrame) -> DataFrame:
    """For each pair of buckets, count the valid URIs they share and those exclusive to each."""
    memberships = (
        get_bucket_uris(lines)
        .groupBy("uri")
        .agg(F.expr("sort_array(collect_list(bucket)) AS sets"))
    )
    return compare_sets(memberships, "bucket")


@query
def bucket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the URI overlap between each pair of buckets to quantify redundant lookups."""
    return compare_buckets(read_table(spark, data_dir, "uri_lines"))


def compact_uri_files(lines: DataFrame, output: str) -> DataFrame:
    """Write each bucket's distinct URIs, partitioned by bucket and first-seen day, and return the written lines.

    Files are written to ``output/uris/bucket=<name>/utc_day=<day>``, replacing the output of any earlier run.
    """
    spark = lines.sparkSession
    first_seen = (
        get_valid_lines(lines)
        .groupBy("bucket", "uri")
        .agg(F.expr("min(written_at) AS written_at"))
    )
    daily_uris = first_seen.select(
        "bucket", "uri", utc_day("written_at").alias("utc_day")
    )
    writer = daily_uris.hint("rebalance", "bucket", "utc_day").write.partitionBy(
        "bucket", "utc_day"
    )
    replace_output(spark, output, "uris", writer.text)
    written_lines = read_partitioned_text(
        spark, f"{output}/uris", "bucket string, utc_day date", line_end="\n"
    )
    return written_lines.selectExpr(
        "coalesce(bucket, '') AS bucket", "value AS uri", "utc_day"
    )


@query
def uri_files_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the small URI files into validated, deduplicated daily files."""
    output = output or new_scratch_path(spark, "compact")
    return compact_uri_files(read_table(spark, data_dir, "uri_lines"), output)

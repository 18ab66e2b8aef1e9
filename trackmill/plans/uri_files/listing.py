"""List the files in each bucket and detect duplicate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.uris import is_uri_file
from trackmill.operators.copies import find_duplicates
from trackmill.operators.joins import join_skewed
from trackmill.registry import query
from trackmill.sources.tables import read_table


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's size, write time, whether it is selected for lookup, and its bucket's selected file count."""
    file_stats = lines.groupBy("bucket", "file_name").agg(
        is_uri_file().alias("selected"),
        F.expr("count(*) AS n_lines"),
        F.expr("sum(octet_length(line_text) + 1L) AS n_bytes"),
        F.expr("max(written_at) AS written_at"),
    )
    bucket_counts = file_stats.groupBy("bucket").agg(
        F.expr("count_if(selected) AS n_selected_in_bucket")
    )
    return join_skewed(file_stats, bucket_counts, ["bucket"])


@query
def uri_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all buckets and flag those selected for lookup."""
    return describe_files(read_table(spark, data_dir, "uri_lines"))


def find_replayed_files(lines: DataFrame) -> DataFrame:
    """Return URI files that duplicate an earlier file in the same bucket, ignoring line order, with the original.

    Files are fingerprinted by line count and the exact sums of two independent 64-bit line hashes. Sums are
    order-independent and allow map-side aggregation, so a file's lines never have to be shuffled to one task.
    """
    fingerprints = (
        lines.filter(is_uri_file())
        .groupBy("bucket", "file_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(CAST(xxhash64(1, line_text) AS decimal(28))) AS first_sum"),
            F.expr("sum(CAST(xxhash64(2, line_text) AS decimal(28))) AS second_sum"),
            F.expr("max(written_at) AS written_at"),
        )
    )
    duplicates = find_duplicates(
        fingerprints,
        ["bucket", "n_lines", "first_sum", "second_sum"],
        ["written_at", "file_name"],
    )
    return duplicates.selectExpr(
        "bucket", "file_name", "original.file_name AS original_file_name", "n_lines"
    )


@query
def replayed_uri_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate URI files written when a consumer replayed a batch."""
    return find_replayed_files(read_table(spark, data_dir, "uri_lines"))

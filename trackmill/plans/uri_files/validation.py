"""Validate lines as track URIs. This is the first step of every job on the URI files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.text import split_lines, strip
from trackmill.functions.uris import (
    URI_FOLDER,
    has_track_prefix,
    is_track_uri,
    is_uri_file,
    part_count,
)
from trackmill.registry import query
from trackmill.sinks.commit import replace_output
from trackmill.sources.tables import read_table
from trackmill.workspace import Metrics, write_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


def validate_lines(lines: DataFrame, folder: str = URI_FOLDER) -> DataFrame:
    """Filter to lines from URI files and add ``uri`` (the stripped line) and ``is_valid``."""
    # Use explode to stop the optimizer from re-evaluating strip in every predicate on the URI.
    stripped = lines.filter(is_uri_file(folder)).withColumn(
        "uri", F.explode(F.array(strip("line_text")))
    )
    return stripped.withColumn("is_valid", is_track_uri("uri"))


def get_valid_lines(lines: DataFrame, folder: str = URI_FOLDER) -> DataFrame:
    """Return the URI file lines that are valid track URIs, with a ``uri`` column."""
    return (
        validate_lines(lines, folder).filter("is_valid").drop("is_valid", "line_text")
    )


def get_bucket_uris(lines: DataFrame, folder: str = URI_FOLDER) -> DataFrame:
    """Return the distinct valid URIs in each bucket."""
    return get_valid_lines(lines, folder).select("bucket", "uri").distinct()


def deduplicate_valid_lines(lines: DataFrame, folder: str = URI_FOLDER) -> DataFrame:
    """Validate and deduplicate lookup input in a single scan, using the column names of :func:`validate_lines`.

    Returns one row per distinct valid URI in a bucket and one per rejected line; only rejected lines keep
    ``file_name`` and ``line_no``. A bucket's non-URI files collapse into one row with a null ``is_valid``, so the
    bucket still appears in the result.
    """
    uri = F.explode(F.array(F.when(is_uri_file(folder), strip("line_text"))))
    validated = lines.withColumn("uri", uri).withColumn("is_valid", is_track_uri("uri"))
    lineage_columns = [
        F.expr(f"if(NOT is_valid, {column}, NULL) AS {column}")
        for column in ("file_name", "line_no")
    ]
    return validated.groupBy("bucket", *lineage_columns, "uri", "is_valid").agg(
        F.expr("count(*) AS n_lines")
    )


def get_rejected_lines(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the invalid lines with their location and rejection reason: blank, wrong_prefix or extra_parts."""
    reason = (
        F.when(F.col("uri") == "", "blank")
        .when(has_track_prefix("uri"), "extra_parts")
        .otherwise("wrong_prefix")
    )
    return validated.filter("NOT is_valid").select(
        "bucket",
        "file_name",
        "line_no",
        F.expr("uri AS stripped"),
        reason.alias("reason"),
        *extra_columns,
    )


@query
def uri_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each URI file line that is not a valid track URI, with the rejection reason."""
    return get_rejected_lines(validate_lines(read_table(spark, data_dir, "uri_lines")))


def validate_text_files(files: DataFrame, output: str) -> DataFrame:
    """Split whole ``*.txt`` files into numbered lines and validate each as a track URI.

    Files that are not valid UTF-8 are skipped and listed in the table ``output/not_text``.
    """
    text_files = files.filter("file_name LIKE '%.txt'").selectExpr(
        "file_name", "string(content) AS text"
    )

    def write_skipped_files(path: str) -> Metrics:
        non_utf8_files = text_files.filter("NOT is_valid_utf8(text)").select(
            "file_name"
        )
        return write_with_metrics(
            non_utf8_files, lambda df: df.write.parquet(path), n_files="count(*)"
        )

    metrics = replace_output(
        files.sparkSession, output, "not_text", write_skipped_files
    )
    log.info("%d files are not UTF-8; see %s/not_text", metrics["n_files"], output)
    return (
        text_files.filter("is_valid_utf8(text)")
        .select(
            "file_name",
            F.posexplode(split_lines("text")).alias("position", "line_text"),
        )
        .select(
            "file_name",
            F.expr("position + 1L AS line_no"),
            "line_text",
            strip("line_text").alias("uri"),
        )
        .withColumns({"n_parts": part_count("uri"), "is_valid": is_track_uri("uri")})
    )


@query
def text_object_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the raw text files into lines and validate each as a track URI."""
    output = output or new_scratch_path(spark, "text-files")
    return validate_text_files(read_table(spark, data_dir, "raw_objects"), output)

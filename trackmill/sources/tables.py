"""Readers for the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas
from trackmill.sources.files import create_file_stream_reader

# The bucket list is job configuration (each entry gets a named output), so it is collected to the driver.
MAX_LISTED_BUCKETS = 100_000

SCHEMAS = {
    "source_buckets": schemas.BUCKET,
    "archive_files": schemas.ARCHIVE_FILE,
    "raw_objects": schemas.RAW_OBJECT,
    "topic_records": schemas.TOPIC_RECORD,
    "uri_lines": schemas.URI_LINE,
    "track_catalog": schemas.TRACK,
    "lookup_responses": schemas.CALL,
    "track_lines": schemas.TRACK_LINE,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_calls(spark: SparkSession, data_dir: str, *track_fields: str) -> DataFrame:
    """Read the lookup call log, keeping only ``uri`` and the given fields of the returned tracks.

    Spark cannot prune an array of structs once a query references whole elements, so the read schema prunes it.
    """
    schema = schemas.call_schema(["uri", *track_fields])
    return spark.read.schema(schema).parquet(
        get_table_path(data_dir, "lookup_responses")
    )


def read_track_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the lookup output: the ``*.json`` files at the root of its bucket."""
    return read_table(spark, data_dir, "track_lines").filter(
        "file_name LIKE '%.json' AND file_name NOT LIKE '%/%'"
    )


def read_bucket_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the lookup's source buckets, ordered by ``list_order``."""
    return list(read_bucket_topics(spark, data_dir))


def read_bucket_topics(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return a mapping from each listed bucket to its source topic, ordered by ``list_order``."""
    sorted_buckets = read_table(spark, data_dir, "source_buckets").orderBy(
        "list_order", "bucket"
    )
    rows = sorted_buckets.take(MAX_LISTED_BUCKETS + 1)
    if len(rows) > MAX_LISTED_BUCKETS:
        raise ValueError(f"more than {MAX_LISTED_BUCKETS} buckets are listed")
    return {row.bucket: row.topic for row in rows}


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or a growing directory of Parquet files from the beginning."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(posixpath.join(parent, f"{{{name}}}"))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table in the data directory from the beginning."""
    return stream_parquet(
        spark,
        get_table_path(data_dir, table_name),
        SCHEMAS[table_name],
        files_per_batch,
    )

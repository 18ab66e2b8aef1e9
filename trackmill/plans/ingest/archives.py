"""Jobs to inspect, convert and repair archives, and to pack raw files into new archives."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.payloads import is_single_object
from trackmill.functions.times import utc_day
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import (
    Ordering,
    slice_by_range,
    with_preceding_aggregates,
)
from trackmill.registry import query
from trackmill.sinks.archives import VOLUME_BYTES, with_volume_names, write_archives
from trackmill.sinks.commit import replace_output, replace_split_tables, replace_table
from trackmill.sources.archives import read_archive_objects
from trackmill.sources.tables import read_table
from trackmill.workspace import keeps_only_result, materialize, new_scratch_path

log = logging.getLogger(__name__)


def inspect_archives(archives: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``objects`` table (type and printed length) and the ``files`` table (object counts)."""
    object_metadata = read_archive_objects(
        archives, "object_type", "printed_length"
    ).selectExpr(
        "bucket",
        "file_name",
        "object_index + 1 AS object_no",
        "read_error IS NULL AS readable",
        "object_type",
        "printed_length",
    )
    objects = replace_table(object_metadata, output, "objects")
    files = objects.groupBy("bucket", "file_name").agg(
        F.count_if("readable").alias("n_objects"),
        F.bool_and("readable").alias("read_to_end"),
    )
    return objects, replace_table(files, output, "files")


@query
def archive_inspect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each archived object with its sequence number, Python type and printed length."""
    output = output or new_scratch_path(spark, "inspect")
    objects, _ = inspect_archives(read_table(spark, data_dir, "archive_files"), output)
    return objects


def convert_archives(archives: DataFrame, output: str) -> DataFrame:
    """Write and return the ``documents`` table, which holds each readable object as JSON with its value count.

    Objects that cannot be serialized to JSON keep their row and have ``problem`` set. The ``unreadable`` table records
    where and why reading a file failed.
    """
    converted = read_archive_objects(archives, "track_uri", "document").selectExpr(
        "bucket",
        "file_name",
        "object_index",
        "track_uri",
        "document.text AS document",
        "document.n_values",
        "coalesce(read_error, document.problem) AS problem",
        "read_error IS NULL AS readable",
    )
    documents, _ = replace_split_tables(
        converted, "readable", output, "documents", "unreadable"
    )
    return documents.drop("readable")


@query
def archives_to_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the full contents of the archived objects into a table of JSON documents."""
    output = output or new_scratch_path(spark, "documents")
    return convert_archives(read_table(spark, data_dir, "archive_files"), output).drop(
        "problem"
    )


@keeps_only_result
def salvage_archives(archives: DataFrame, output: str) -> DataFrame:
    """Copy the readable objects of each corrupt archive to ``output/archives/<bucket>/<file_name>``, preserving order.

    Returns rows covering every byte of those archives: ``intact`` objects before the first read error, ``recovered``
    objects after it, and ``damaged`` byte ranges. The source archives are not modified.
    """
    file_keys = ["bucket", "file_name"]
    segments = materialize(
        read_archive_objects(archives, "track_uri", "payload", past_damage=True)
    )
    corrupt_files = (
        segments.filter("read_error IS NOT NULL")
        .groupBy(*file_keys)
        .agg(F.min("object_index").alias("first_damage"))
    )
    sums = {
        "bytes_before": "n_bytes",
        "n_kept": "int(read_error IS NULL)",
        "bytes_kept": "octet_length(payload)",
    }
    ordering = Ordering.by_position(file_keys, "object_index")
    with_offsets = materialize(
        with_preceding_aggregates(
            join_skewed(segments, corrupt_files, file_keys), ordering, sums=sums
        )
    )

    readable = with_offsets.filter("read_error IS NULL").selectExpr(
        "concat(bucket, '/', file_name) AS archive_name",
        "n_kept AS object_index",
        "bytes_kept AS byte_offset",
        "payload AS content",
    )
    replace_output(
        archives.sparkSession,
        output,
        "archives",
        partial(write_archives, with_volume_names(readable)),
    )
    status = "if(object_index < first_damage, 'intact', if(read_error IS NULL, 'recovered', 'damaged'))"
    return with_offsets.selectExpr(
        *file_keys,
        "bytes_before AS byte_offset",
        "n_bytes",
        f"{status} AS status",
        "track_uri",
    )


@query
def archive_salvage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair corrupt archives, and list their objects and corrupt byte ranges."""
    return salvage_archives(
        read_table(spark, data_dir, "archive_files"),
        output or new_scratch_path(spark, "salvage"),
    )


def pack_files(
    files: DataFrame, output: str, volume_bytes: int = VOLUME_BYTES
) -> DataFrame:
    """Pack files containing exactly one readable object into one archive per UTC day, ordered by file name.

    Returns a manifest of all files with their archive positions. Each archive is the directory
    ``output/archives/<day>``, split into one volume per ``volume_bytes`` so that no single task writes an entire day.
    Readers treat the directory as one archive and assign the same object indexes as the manifest.
    """
    file_metadata = files.select(
        "file_name",
        is_single_object("content").alias("packed"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        utc_day("written_at").alias("utc_day"),
    )
    sliced, ordering = slice_by_range(
        materialize(file_metadata), ["utc_day"], ["file_name"]
    )
    with_offsets = with_preceding_aggregates(
        sliced,
        ordering,
        sums={"n_before": "int(packed)", "bytes_before": "int(packed) * n_bytes"},
    )
    manifest = with_offsets.selectExpr(
        *file_metadata.columns,
        "if(packed, n_before, NULL) AS object_index",
        "if(packed, bytes_before, NULL) AS byte_offset",
    )
    packed = manifest.filter("packed").withColumn(
        "archive_name", F.col("utc_day").cast("string")
    )
    members = with_volume_names(packed, volume_bytes).join(
        files.select("file_name", "content"), "file_name"
    )
    n_volumes = replace_output(
        files.sparkSession,
        output,
        "archives",
        lambda path: write_archives(members, path),
    )
    log.info("wrote %d archive files", n_volumes)
    return manifest


@query
def raw_objects_to_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pack single-object files into daily archives and return each file's archive position."""
    output = output or new_scratch_path(spark, "pack")
    return pack_files(read_table(spark, data_dir, "raw_objects"), output)

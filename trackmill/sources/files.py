"""Readers that load text files from buckets as numbered lines, matching the stored table schemas.

``file_name`` is the path relative to the root. As usual in Spark, names starting with ``_`` or ``.`` are hidden.
"""

import posixpath
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trackmill import schemas
from trackmill.functions.uris import URI_FOLDER
from trackmill.operators.ordered import Ordering, with_preceding_aggregates
from trackmill.sources.listing import filter_accessible_roots
from trackmill.storage import Storage
from trackmill.workspace import empty

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 128 << 30


def _relative_file_name(qualified_root: str) -> Column:
    path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return F.substr(path, F.lit(len(qualified_root.rstrip("/")) + 2)).alias("file_name")


def _sanitized_line_text() -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark would pass them through, causing decode errors in Python."""
    return F.make_valid_utf8("value").alias("line_text")


def read_lines(
    spark: SparkSession, root: str, folder: str, selected: Column, numbered: bool = True
) -> DataFrame:
    """Read the text files at ``root/folder`` whose ``file_name`` matches ``selected``, splitting on LF, CRLF or CR.

    Large files are read in parallel splits. Line numbering requires a shuffle, so jobs that do not need it can pass
    ``numbered=False`` to leave ``line_no`` null.
    """
    root = Storage(spark, root).qualified(root)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(posixpath.join(root, folder))
        .select(
            _relative_file_name(root),
            F.expr("_metadata.file_modification_time AS written_at"),
            F.expr("_metadata.file_block_start AS split_start"),
            _sanitized_line_text(),
        )
        .filter(selected)
    )
    if not numbered:
        return lines.selectExpr(
            "file_name", "bigint(NULL) AS line_no", "written_at", "line_text"
        )
    # The generated IDs only order lines within a split, where read order is deterministic across task attempts.
    ordering = Ordering(["file_name"], ["read_order"], F.col("split_start"))
    indexed_lines = with_preceding_aggregates(
        lines.withColumn("read_order", F.monotonically_increasing_id()),
        ordering,
        sums={"n_before": "1"},
    )
    return indexed_lines.selectExpr(
        "file_name", "n_before + 1 AS line_no", "written_at", "line_text"
    )


def read_uri_lines(
    spark: SparkSession,
    roots: Mapping[str, str],
    folder: str = URI_FOLDER,
    numbered: bool = True,
) -> DataFrame:
    """Read lines from ``<folder>/part*`` in each bucket. ``roots`` maps bucket names to root paths.

    Buckets whose folder is missing or inaccessible are logged and skipped. Any later read error fails the job, so
    results are never based on a partially read bucket.
    """
    is_part_file = F.col("file_name").startswith(f"{folder}/part")
    bucket_dfs = (
        read_lines(spark, root, folder, is_part_file, numbered).withColumn(
            "bucket", F.lit(bucket)
        )
        for bucket, root in filter_accessible_roots(spark, roots, folder).items()
    )
    return reduce(DataFrame.unionByName, bucket_dfs, empty(spark, schemas.URI_LINE))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that discovers files recursively, regardless of their age.

    By default, Spark skips files more than a week older than the newest one, such as those restored from a backup.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )


def stream_uri_lines(
    spark: SparkSession, roots: Mapping[str, str], folder: str = URI_FOLDER
) -> DataFrame:
    """Stream ``bucket``, ``file_name`` and ``line_text`` from the files that arrive in each bucket's ``folder``.

    The folders must exist, and a restarted stream must list the same buckets in the same order.
    """

    def stream_bucket(bucket: str, root: str) -> DataFrame:
        root = Storage(spark, root).qualified(root)
        lines = create_file_stream_reader(spark).text(posixpath.join(root, folder))
        return lines.select(
            F.lit(bucket).alias("bucket"),
            _relative_file_name(root),
            _sanitized_line_text(),
        )

    return reduce(
        DataFrame.union, (stream_bucket(bucket, root) for bucket, root in roots.items())
    )


def read_json_lines(
    spark: SparkSession, folder: str, numbered: bool = True
) -> DataFrame:
    """Read lines from the ``*.json`` outputs in ``folder``. Each may be a single file or a folder of part files."""
    return read_lines(
        spark,
        folder,
        "",
        F.col("file_name").rlike(r"^[^/]*\.json(/[^/]+)?\z"),
        numbered,
    )


def read_partitioned_text(
    spark: SparkSession, folder: str, partitions: str, line_end: str | None = None
) -> DataFrame:
    """Read partitioned text output into a ``value`` column. ``partitions`` is the DDL for the partition columns."""
    schema = f"value string, {partitions}"
    # With no partition folders, Spark would look for the partition columns in the data files.
    if not Storage(spark, folder).names(folder):
        return empty(spark, schema)
    return spark.read.schema(schema).text(folder, lineSep=line_end)

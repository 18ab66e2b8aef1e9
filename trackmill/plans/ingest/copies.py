"""Detect raw files that were uploaded more than once."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators.copies import find_duplicates
from trackmill.registry import query
from trackmill.sources.tables import read_table
from trackmill.workspace import materialize


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's content, with the earliest as ``original_file_name``.

    Files are compared by SHA-256 digest, so their contents are read once and never shuffled.
    """
    digests = files.selectExpr(
        "file_name",
        "written_at",
        "bigint(octet_length(content)) AS n_bytes",
        "unhex(sha2(content, 256)) AS digest",
    )
    duplicates = find_duplicates(
        materialize(digests.filter("n_bytes > 0")),
        ["digest"],
        ["written_at", "file_name"],
    )
    return duplicates.selectExpr(
        "file_name", "original.file_name AS original_file_name", "n_bytes"
    )


@query
def raw_object_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that duplicate an earlier file and would be published again."""
    return find_duplicate_files(read_table(spark, data_dir, "raw_objects"))

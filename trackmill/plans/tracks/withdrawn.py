"""Build a patch that removes tracks withdrawn by the service from the stored URI and JSON files.

The patch lists the files to replace or delete, along with the new contents of the files to replace. The source files
are never modified; applying the patch is left to someone with permission to delete data from the store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.json_text import parse_json_lines, without_records
from trackmill.functions.text import strip
from trackmill.operators.joins import (
    join_with_size_hint,
    join_skewed,
    measure_size_bytes,
)
from trackmill.plans.lookup.calls import IS_ANSWERED
from trackmill.registry import query
from trackmill.sinks.commit import replace_output
from trackmill.sources.tables import read_calls, read_table
from trackmill.workspace import new_scratch_path, temporary_copy

TRACK_BUCKET = "output"

_FILE_KEY = ["stage", "bucket", "file_name"]
_LINE_KEY = [*_FILE_KEY, "line_no"]


def find_withdrawn_uris(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct track ``uri`` that the service previously returned but is no longer in the catalog."""
    fetched_uris = (
        calls.filter(IS_ANSWERED)
        .selectExpr("explode(tracks.uri) AS uri")
        .dropna()
        .distinct()
    )
    return fetched_uris.join(catalog, "uri", "anti")


def write_patch(
    uri_lines: DataFrame, track_lines: DataFrame, withdrawn: DataFrame, output: str
) -> DataFrame:
    """Write the tables ``lines`` and ``files`` to ``output/patch`` in one commit, and return ``files``.

    ``files`` has one row per file, with ``n_removed`` (lines or records), ``n_lines_left`` and the required
    ``action``: keep, replace or delete. ``lines`` has the remaining lines of the files to replace, with their original
    line numbers. A URI line is dropped if its stripped text is a withdrawn URI; a JSON line is dropped once all its
    records are removed. Blank and malformed lines are left unchanged.
    """
    spark = uri_lines.sparkSession
    uris = uri_lines.withColumn("stage", F.lit("uris")).select(*_LINE_KEY, "line_text")
    tracks = track_lines.withColumns(
        {"stage": F.lit("tracks"), "bucket": F.lit(TRACK_BUCKET)}
    ).select(*uris.columns)

    def write_tables(path: str) -> None:
        with (
            temporary_copy(spark, withdrawn) as withdrawn_uris,
            temporary_copy(
                spark, _find_removals(uris, tracks, withdrawn_uris)
            ) as removals,
        ):
            remaining = _get_remaining_lines(uris.union(tracks), removals)
            remaining.write.parquet(f"{path}/lines")
            written_lines = spark.read.schema(remaining.schema).parquet(f"{path}/lines")
            _plan_file_actions(
                uris.union(tracks), removals, written_lines
            ).write.parquet(f"{path}/files")

    replace_output(spark, output, "patch", write_tables)
    return spark.read.parquet(f"{output}/patch/files")


@query
def withdrawn_track_patch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a patch that removes withdrawn tracks and return the action required for each file."""
    withdrawn = find_withdrawn_uris(
        read_calls(spark, data_dir), read_table(spark, data_dir, "track_catalog")
    )
    uri_lines, track_lines = (
        read_table(spark, data_dir, name) for name in ("uri_lines", "track_lines")
    )
    return write_patch(
        uri_lines,
        track_lines,
        withdrawn,
        output or new_scratch_path(spark, "withdrawn"),
    )


def _find_removals(
    uris: DataFrame, tracks: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Return the lines that reference a withdrawn track, with the ``item_nos`` of the matching records."""
    line_uris = uris.select(
        *_LINE_KEY, F.lit(0).alias("item_no"), strip("line_text").alias("uri")
    )
    record_uris = parse_json_lines(tracks, "struct<uri: string>").select(
        *_LINE_KEY, "item_no", "record.uri"
    )
    matches = join_with_size_hint(
        line_uris.union(record_uris), withdrawn, ["uri"], measure_size_bytes(withdrawn)
    )
    return matches.groupBy(*_LINE_KEY).agg(F.collect_set("item_no").alias("item_nos"))


def _get_remaining_lines(lines: DataFrame, removals: DataFrame) -> DataFrame:
    affected = join_skewed(
        lines, removals.select(*_FILE_KEY).distinct(), _FILE_KEY, "semi"
    ).join(removals, _LINE_KEY, "left")
    has_removals = F.isnotnull("item_nos")
    remaining_json = without_records(
        F.when(has_removals & (F.col("stage") == "tracks"), F.col("line_text")),
        F.col("item_nos"),
    )
    # Use explode to block predicate pushdown; a plain filter would rewrite every line twice.
    patched_line = F.array(
        F.when(has_removals, remaining_json).otherwise(F.col("line_text"))
    )
    return affected.select(
        *_LINE_KEY, F.explode(patched_line).alias("line_text")
    ).filter("line_text IS NOT NULL")


def _plan_file_actions(
    lines: DataFrame, removals: DataFrame, remaining: DataFrame
) -> DataFrame:
    counts = (
        lines.selectExpr(*_FILE_KEY, "1 AS n_before", "0 AS n_removed", "0 AS n_after")
        .union(removals.selectExpr(*_FILE_KEY, "0", "size(item_nos)", "0"))
        .union(remaining.selectExpr(*_FILE_KEY, "0", "0", "1"))
        .groupBy(*_FILE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_before", "n_removed", "n_after"))
        )
    )
    return counts.selectExpr(
        *_FILE_KEY,
        "n_removed",
        "if(n_removed = 0, n_before, n_after) AS n_lines_left",
        "CASE WHEN n_removed = 0 THEN 'keep' WHEN n_after = 0 THEN 'delete' ELSE 'replace' END AS action",
    )

"""Flatten tracks to nine columns and export them as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import FLAT_COLUMNS, LIST_SEPARATOR, flat_columns
from trackmill.operators.joins import join_skewed
from trackmill.plans.tracks.records import parse_tracks
from trackmill.registry import query
from trackmill.sinks.commit import append_once, list_appended_files, replace_output
from trackmill.sinks.flat_csv import read_flat_csv, write_flat_csv
from trackmill.sources.tables import read_table, read_track_file_lines
from trackmill.workspace import (
    Metrics,
    materialize,
    write_with_metrics,
    generate_unique_name,
    new_scratch_path,
)

log = logging.getLogger(__name__)


def export_flat_csv(
    lines: DataFrame,
    output: str,
    single_file: bool = False,
    load_name: str | None = None,
) -> Metrics:
    """Flatten track JSON lines and append them to a CSV directory; return ``n_records`` and ``n_malformed``.

    A malformed line counts as a record and produces an empty row. With ``single_file``, one task writes all rows
    while parsing stays parallel. The append is idempotent per ``load_name``.
    """
    flattened = parse_tracks(lines).select(*flat_columns(), "malformed")
    if single_file:
        flattened = flattened.repartition(1)

    def write_csv(path: str) -> Metrics:
        return write_with_metrics(
            flattened,
            lambda df: write_flat_csv(df.drop("malformed"), path),
            n_records="count(*)",
            n_malformed="count_if(malformed)",
        )

    metrics = append_once(
        lines.sparkSession, output, load_name or generate_unique_name(), write_csv
    )
    log.info("appended to %s: %s", output, metrics)
    return metrics


@query
def track_json_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the track JSON lines to CSV, then read back and return the rows written by this run."""
    output = output or new_scratch_path(spark, "csv")
    load_name = generate_unique_name()
    export_flat_csv(read_track_file_lines(spark, data_dir), output, load_name=load_name)
    return read_flat_csv(spark, list_appended_files(spark, output, load_name))


def dedup_flat_csv(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Deduplicate a CSV directory into ``output/csv``, dropping rows without a track URI.

    Returns the distinct rows with ``n_copies`` (occurrences in the input) and ``n_variants`` (distinct rows per track).
    """
    rows = read_flat_csv(spark, input_dir).filter("track_uri IS NOT NULL")
    variants = materialize(
        rows.groupBy(*FLAT_COLUMNS).agg(F.expr("count(*) AS n_copies"))
    )
    replace_output(
        spark,
        output,
        "csv",
        lambda path: write_flat_csv(variants.drop("n_copies"), path),
    )
    variant_counts = variants.groupBy("track_uri").agg(F.expr("count(*) AS n_variants"))
    return join_skewed(variants, variant_counts, ["track_uri"]).select(
        *variants.columns, "n_variants"
    )


@query
def track_flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog, keeping artists and markets as arrays so that names and URIs stay aligned."""
    flattened = read_table(spark, data_dir, "track_catalog").select(
        *flat_columns(keep_lists=True)
    )
    return flattened.selectExpr("track_uri", "* EXCEPT (track_uri)")


def audit_flattening(tracks: DataFrame) -> DataFrame:
    """Return tracks for which flattening is lossy because an artist name or URI is null or contains the separator."""

    def split_count_sql(field: str) -> str:
        concat_sql = f"nullif(concat_ws('{LIST_SEPARATOR}', artists.{field}), '')"
        return f"coalesce(array_size(split({concat_sql}, '{LIST_SEPARATOR}')), 0) AS n_{field}_pieces"

    artist_values_sql = "concat(artists.name, artists.uri)"
    return (
        tracks.selectExpr(
            "uri AS track_uri",
            f"exists({artist_values_sql}, text -> text IS NULL) AS has_gap",
            f"exists({artist_values_sql}, text -> contains(text, '{LIST_SEPARATOR}') IS TRUE) AS has_separator",
            "size(artists) AS n_entries",
            split_count_sql("name"),
            split_count_sql("uri"),
        )
        .filter("has_gap OR has_separator")
        .selectExpr("*", "n_name_pieces = n_uri_pieces AS in_step")
    )


@query
def flatten_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose artists do not survive a round trip through the flat CSV."""
    return audit_flattening(read_table(spark, data_dir, "track_catalog"))

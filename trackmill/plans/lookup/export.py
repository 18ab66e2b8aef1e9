"""Join URI files with the track catalog and export the matching tracks as JSON lines."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill import schemas
from trackmill.functions.uris import URI_FOLDER
from trackmill.plans.lookup.buckets import (
    bucket_list,
    bucket_no,
    is_listed_bucket,
    output_name,
    output_names,
)
from trackmill.plans.lookup.calls import IS_ANSWERED
from trackmill.plans.uri_files.validation import (
    deduplicate_valid_lines,
    get_rejected_lines,
    get_valid_lines,
)
from trackmill.registry import query
from trackmill.sinks.commit import (
    ROUTE_COL,
    append_once,
    replace_output,
    replace_routes,
)
from trackmill.sinks.run_log import RunLog
from trackmill.sources.tables import read_bucket_names, read_table
from trackmill.storage import Storage
from trackmill.workspace import (
    Metrics,
    write_with_metrics,
    new_scratch_path,
    temporary_copy,
)

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = (
    f"bucket string, uri string, tried_before boolean, track struct<{schemas.TRACK}>"
)


def export_tracks(
    lines: DataFrame,
    catalog: DataFrame,
    buckets: Sequence[str],
    output: str,
    folder: str = URI_FOLDER,
    once_overall: bool = False,
    unreachable: Collection[str] = (),
) -> dict[str, Metrics]:
    """Look up each listed bucket's distinct valid URIs and write the matching tracks as JSON lines.

    Bucket number N is written to ``output/tracks_bucket_N.json`` and invalid lines to the table ``output/rejects``;
    both overwrite earlier output. A bucket with no lines is reported as missing and its earlier output is truncated,
    unless it is in ``unreachable``. With ``once_overall``, tracks are deduplicated across buckets and written only
    for the first bucket that references them. Returns each bucket's ``status``, ``n_rejected`` and ``n_tracks``.
    """
    spark = lines.sparkSession
    names = output_names(buckets)
    stale_outputs = set(Storage(spark, output).names(output)) - {
        names[bucket] for bucket in unreachable
    }
    with temporary_copy(
        spark,
        deduplicate_valid_lines(lines.filter(is_listed_bucket(buckets)), folder),
        "is_valid",
    ) as deduplicated:
        n_rejected = dict(
            deduplicated.groupBy("bucket")
            .agg(F.expr("sum(if(NOT is_valid, n_lines, 0))"))
            .collect()
        )
        replace_output(
            spark,
            output,
            "rejects",
            get_rejected_lines(deduplicated, "n_lines").write.parquet,
        )
        valid_uris = deduplicated.filter("is_valid").select("uri", "bucket")
        if once_overall:
            valid_uris = valid_uris.groupBy("uri").agg(
                F.min_by("bucket", bucket_no(buckets)).alias("bucket")
            )
        tracks = valid_uris.join(catalog, "uri")
        routes = [
            name
            for bucket, name in names.items()
            if bucket in n_rejected or name in stale_outputs
        ]
        n_tracks = replace_routes(
            spark, output, routes, lambda path: write_json_lines(tracks, buckets, path)
        )
    report = {}
    for bucket, name in names.items():
        status = (
            "read"
            if bucket in n_rejected
            else "unreachable" if bucket in unreachable else "missing"
        )
        report[bucket] = {
            "status": status,
            "n_rejected": n_rejected.get(bucket, 0),
            "n_tracks": n_tracks[name],
        }
        log.info("bucket %s: %s", bucket, report[bucket])
    return report


def write_json_lines(tracks: DataFrame, buckets: Sequence[str], path: str) -> Metrics:
    """Write each track, including null fields, to the output for its ``bucket``; return the row count per output."""
    routed = tracks.select(*schemas.TRACK_FIELDS, output_name(buckets).alias(ROUTE_COL))
    names = output_names(buckets).values()

    def write(df: DataFrame) -> None:
        df.write.partitionBy(ROUTE_COL).json(path, ignoreNullFields=False)

    # The sketch is exact when its capacity covers every output, and costs one update per row for any number of outputs.
    capacity = len(names) + 8
    counts = write_with_metrics(
        routed, write, tallies=f"approx_top_k({ROUTE_COL}, {capacity}, {capacity})"
    )["tallies"]
    return dict.fromkeys(names, 0) | dict(counts)


def read_exported_tracks(
    spark: SparkSession, buckets: Sequence[str], output: str
) -> DataFrame:
    """Read the tracks from the buckets' JSON-lines outputs, adding ``bucket`` and ``output_name``."""
    existing_outputs = set(Storage(spark, output).names(output))
    paths = [
        f"{output}/{name}"
        for name in output_names(buckets).values()
        if name in existing_outputs
    ]
    tracks = spark.read.schema(schemas.TRACK).json(paths)
    with_output_name = tracks.selectExpr(
        "element_at(split(_metadata.file_path, '/'), -2) AS output_name", "*"
    )
    bucket_number = F.regexp_extract("output_name", r"\d+", 0).cast("int")
    return with_output_name.select(
        F.element_at(bucket_list(buckets), bucket_number).alias("bucket"), "*"
    )


@query
def uri_files_to_track_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each listed bucket's tracks as JSON lines and return the rows read back from the output."""
    output = output or new_scratch_path(spark, "tracks")
    buckets = read_bucket_names(spark, data_dir)
    lines = read_table(spark, data_dir, "uri_lines")
    catalog = read_table(spark, data_dir, "track_catalog")
    export_tracks(lines, catalog, buckets, output)
    return read_exported_tracks(spark, buckets, output)


def find_pending_uris(
    lines: DataFrame, calls: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return valid ``(bucket, uri)`` pairs with no successful call and not in ``processed``, with ``tried_before``."""
    valid_uris = get_valid_lines(lines).selectExpr(
        "bucket", "uri", "true AS wanted", "false AS done"
    )
    requested_uris = calls.selectExpr(
        "bucket", "explode(requested)", "false", IS_ANSWERED
    )
    return (
        valid_uris.union(requested_uris)
        .union(processed.selectExpr("bucket", "uri", "false", "true"))
        .groupBy("bucket", "uri")
        .agg(
            F.expr("any(wanted) AND NOT any(done) AS is_pending"),
            F.expr("any(NOT wanted) AS tried_before"),
        )
        .filter("is_pending")
        .drop("is_pending")
    )


def resume_lookup(
    lines: DataFrame,
    calls: DataFrame,
    catalog: DataFrame,
    buckets: Sequence[str],
    output: str,
) -> DataFrame:
    """Look up only pending URIs, append their tracks to the buckets' outputs, and return this run's URIs.

    Each run records its URIs and tracks in a write-ahead log at ``output/progress``, then appends from that log. If it
    is interrupted in between, the next run replays the append, so no track is lost or duplicated.
    """
    spark = lines.sparkSession
    progress_log = RunLog(spark, f"{output}/progress", _PROGRESS_SCHEMA)

    def append_tracks(run_id: str) -> None:
        tracks = (
            progress_log.read(run_id)
            .filter("track IS NOT NULL")
            .select("bucket", "track.*")
        )
        append_once(
            spark,
            output,
            f"resume-{run_id}",
            lambda path: write_json_lines(tracks, buckets, path),
        )

    if last_run_id := progress_log.last_run():
        append_tracks(last_run_id)
    pending_uris = find_pending_uris(
        lines.filter(is_listed_bucket(buckets)),
        calls.filter(is_listed_bucket(buckets)),
        progress_log.read_all(),
    )
    tracks = catalog.select("uri", F.struct(*schemas.TRACK_FIELDS).alias("track"))
    run_id = progress_log.add(pending_uris.join(tracks, "uri", "left"))
    append_tracks(run_id)
    return progress_log.read(run_id).selectExpr(
        "bucket",
        "uri",
        "tried_before",
        "track IS NOT NULL AS found",
        "track.name",
        "track.popularity",
    )


@query
def lookup_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted lookup and list the URIs that were still pending."""
    output = output or new_scratch_path(spark, "tracks")
    return resume_lookup(
        read_table(spark, data_dir, "uri_lines"),
        read_table(spark, data_dir, "lookup_responses"),
        read_table(spark, data_dir, "track_catalog"),
        read_bucket_names(spark, data_dir),
        output,
    )

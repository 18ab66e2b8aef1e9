"""Low-cost approximate queries over the URI files, using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.times import utc_day
from trackmill.operators.bloom import (
    read_bloom_filter,
    with_might_contain,
    write_bloom_filter,
)
from trackmill.plans.lookup.calls import get_answered_requests
from trackmill.plans.uri_files.validation import get_valid_lines
from trackmill.registry import query
from trackmill.sinks.commit import replace_output, replace_table
from trackmill.sources.tables import read_table
from trackmill.workspace import new_scratch_path

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def sketch_daily_uris(lines: DataFrame) -> DataFrame:
    """Compute the valid line count and a HyperLogLog ``sketch`` of the URIs per bucket and UTC day."""
    return (
        get_valid_lines(lines)
        .groupBy("bucket", utc_day("written_at").alias("utc_day"))
        .agg(
            F.expr("count(*) AS n_lines"),
            F.hll_sketch_agg("uri", _LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_uris(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches from one or more runs into cardinality estimates per bucket and day; ``*`` marks a total."""
    return (
        sketches.cube("bucket", "utc_day")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_uris"),
        )
        .selectExpr(
            "coalesce(bucket, '*') AS bucket",
            "coalesce(string(utc_day), '*') AS utc_day",
            "n_lines",
            "approx_uris",
        )
    )


@query
def approx_distinct_uris(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per bucket and day and estimate distinct URI counts for sizing lookup runs."""
    output = output or new_scratch_path(spark, "sketches")
    sketches = sketch_daily_uris(read_table(spark, data_dir, "uri_lines"))
    return estimate_distinct_uris(replace_table(sketches, output, "daily_uris"))


def find_hot_uris(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every URI on at least ``min_share`` of its bucket's valid lines, and none below half that.

    A frequent-items sketch with ``m`` counters has a maximum error of ``3.5 / m`` of the line count. The sketch is
    sized to keep that error below ``min_share / 4``, and URIs estimated at ``0.75 * min_share`` or more are reported.
    """
    n_candidates = int(2 / min_share) + 1
    n_counters = int(16 / min_share)
    return (
        get_valid_lines(lines)
        .groupBy("bucket")
        .agg(
            F.expr("count(*) AS n_bucket_lines"),
            F.expr(f"approx_top_k(uri, {n_candidates}, {n_counters}) AS top"),
        )
        .selectExpr("bucket", "inline(top) AS (uri, approx_lines)", "n_bucket_lines")
        .filter(f"approx_lines >= {0.75 * min_share}D * n_bucket_lines")
    )


@query
def approx_hot_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent URIs in each bucket without computing exact counts."""
    return find_hot_uris(read_table(spark, data_dir, "uri_lines"))


def write_answered_filter(calls: DataFrame, output: str) -> DataFrame:
    """Write a Bloom filter of the URIs that received a lookup response to ``output/answered`` and return it."""
    spark = calls.sparkSession
    replace_output(
        spark,
        output,
        "answered",
        lambda path: write_bloom_filter(get_answered_requests(calls), "uri", path),
    )
    return read_bloom_filter(spark, f"{output}/answered")


def flag_maybe_answered_uris(lines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each distinct valid URI with ``maybe_answered``; false means the URI is definitely new."""
    return with_might_contain(
        get_valid_lines(lines).select("uri").distinct(),
        "uri",
        bloom_filter,
        "maybe_answered",
    )


@query
def approx_fetched_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the URI files against a Bloom filter of previously fetched URIs."""
    output = output or new_scratch_path(spark, "filter")
    bloom_filter = write_answered_filter(
        read_table(spark, data_dir, "lookup_responses"), output
    )
    return flag_maybe_answered_uris(
        read_table(spark, data_dir, "uri_lines"), bloom_filter
    )

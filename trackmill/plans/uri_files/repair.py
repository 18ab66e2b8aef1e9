"""Recover track URIs from malformed lines in the URI files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.uris import track_prefix
from trackmill.operators.joins import join_skewed
from trackmill.plans.uri_files.validation import get_bucket_uris, validate_lines
from trackmill.registry import query
from trackmill.sources.tables import read_table

_ID_CHARACTER = "[0-9A-Za-z]"
_ID_PATTERN = f"{_ID_CHARACTER}+"
# Unicode separators, tabs, and format characters such as the zero-width space and the byte order mark.
_INVISIBLE_CHARACTER = r"[\p{Z}\p{Cf}\t]"


def suggest_uri_repairs(column: str) -> Column:
    """Return each distinct candidate ``uri`` for the first ``flaw`` matching a string column, or null if none match."""
    prefix = re.escape(track_prefix())
    prefixed_id_pattern = f"{prefix}((?:(?!{prefix}){_ID_CHARACTER})++)"
    # Maps each flaw to (detection pattern matched at the start of the text, ID extraction pattern).
    repair_rules = {
        "invisible_characters": (rf"{prefix}{_ID_PATTERN}\z", rf":({_ID_PATTERN})\z"),
        "prefix_case": (rf"(?i:{prefix}){_ID_PATTERN}\z", rf":({_ID_PATTERN})\z"),
        "missing_line_end": (f"(?s){prefix}.*{prefix}", prefixed_id_pattern),
        "extra_parts": (f"{prefix}{_ID_PATTERN}:", prefixed_id_pattern),
        "link": (
            rf"https?://[^?#]*/track/{_ID_PATTERN}([?#]|\z)",
            rf"\A[^?#]*/track/({_ID_PATTERN})(?:[?#]|\z)",
        ),
        "bare_id": (rf"{_ID_PATTERN}\z", f"({_ID_PATTERN})"),
    }
    cleaned_text = F.regexp_replace(column, _INVISIBLE_CHARACTER, "")

    def apply_rule(flaw: str, detect_pattern: str, extract_pattern: str) -> Column:
        def build_candidate(track_id: Column) -> Column:
            return F.struct(
                F.lit(flaw).alias("flaw"),
                F.concat(F.lit(track_prefix()), track_id).alias("uri"),
            )

        track_ids = F.array_distinct(
            F.regexp_extract_all(cleaned_text, F.lit(extract_pattern))
        )
        return F.when(
            cleaned_text.rlike(rf"\A{detect_pattern}"),
            F.transform(track_ids, build_candidate),
        )

    return F.coalesce(
        *(apply_rule(flaw, *patterns) for flaw, patterns in repair_rules.items())
    )


def repair_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each bucket's distinct malformed lines and their ``flaw``, one row per recovered ``uri`` in the catalog.

    ``is_new`` is true if no valid line in the bucket references the track, meaning the lookup missed it. Other URI
    types, such as albums, are never treated as tracks.
    """
    repaired = (
        validate_lines(lines)
        .filter(~F.col("uri").rlike(rf"\A{re.escape(track_prefix())}{_ID_PATTERN}\z"))
        .groupBy("bucket", F.expr("uri AS stripped"))
        .agg(F.expr("count(*) AS n_lines"))
        .select(
            "bucket", "stripped", F.inline(suggest_uri_repairs("stripped")), "n_lines"
        )
    )
    return (
        join_skewed(repaired, catalog.select("uri"), ["uri"])
        .join(
            get_bucket_uris(lines).withColumn("is_named", F.lit(True)),
            ["bucket", "uri"],
            "left",
        )
        .selectExpr(*repaired.columns, "is_named IS NULL AS is_new")
    )


@query
def uri_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover track URIs from URLs, bare IDs and other malformed lines in the URI files."""
    return repair_lines(
        read_table(spark, data_dir, "uri_lines"),
        read_table(spark, data_dir, "track_catalog"),
    )

"""Parse track JSON lines into typed records."""

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas
from trackmill.functions.json_text import parse_json_lines
from trackmill.registry import query
from trackmill.sinks.commit import replace_split_tables
from trackmill.sources.tables import read_track_file_lines
from trackmill.workspace import new_scratch_path

ORIGIN_COLUMNS = ("file_name", "line_no", "item_no")


def parse_tracks(lines: DataFrame) -> DataFrame:
    """Return one row per record or malformed line: the input columns, ``item_no``, ``malformed`` and track fields."""
    parsed = parse_json_lines(lines, f"struct<{schemas.TRACK}>")
    return parsed.select(*lines.columns, "item_no", "malformed", "record.*")


def extract_track_records(lines: DataFrame) -> DataFrame:
    """Return the parsed records with their lineage columns and ``written_at``, skipping malformed lines."""
    return (
        parse_tracks(lines)
        .filter("NOT malformed")
        .select(*ORIGIN_COLUMNS, "written_at", *schemas.TRACK_FIELDS)
    )


def load_tracks(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables ``records`` and ``quarantine`` (malformed lines with their raw text), in one pass."""
    parsed = parse_tracks(lines).selectExpr(
        *ORIGIN_COLUMNS,
        "malformed",
        *schemas.TRACK_FIELDS,
        "if(malformed, line_text, NULL) AS line_text",
    )
    return replace_split_tables(
        parsed, "NOT malformed", output, "records", "quarantine"
    )


@query
def track_json_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the track JSON lines into a typed table and return its records together with the quarantined lines."""
    output = output or new_scratch_path(spark, "load")
    records, quarantine = load_tracks(read_track_file_lines(spark, data_dir), output)
    return records.union(quarantine).drop("line_text")

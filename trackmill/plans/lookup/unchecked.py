"""Raw URI lookup that exposes the rows validation and deduplication would remove."""

import logging
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.text import strip_right
from trackmill.functions.uris import URI_FOLDER, is_direct_child
from trackmill.operators.joins import join_skewed
from trackmill.registry import query
from trackmill.sources.tables import read_table

log = logging.getLogger(__name__)


def look_up_every_line(
    lines: DataFrame,
    catalog: DataFrame,
    folder: str = URI_FOLDER,
    files: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return one lookup result per line of ``<folder>/part*``, including unmatched lines, and the file count.

    Files are counted from the ``files`` listing if given, which includes empty files, and otherwise from ``lines``.
    """
    is_part_file = is_direct_child(folder, "part")
    n_files = (
        (lines if files is None else files)
        .filter(is_part_file)
        .select("bucket", "file_name")
        .distinct()
        .count()
    )
    log.info("reading %d files", n_files)
    requests = lines.filter(is_part_file).select(
        "bucket", "file_name", "line_no", strip_right("line_text").alias("uri")
    )
    tracks = catalog.selectExpr(
        "uri",
        "true AS found",
        "name",
        "popularity",
        "duration_ms",
        "album.uri AS album_uri",
    )
    responses = join_skewed(requests, tracks, ["uri"], "left").selectExpr(
        *requests.columns,
        "found IS TRUE AS found",
        "name",
        "popularity",
        "duration_ms",
        "album_uri"
    )
    return responses, n_files


def print_responses(responses: DataFrame, file: TextIO | None = None) -> None:
    """Print responses as JSON Lines, fetching one partition at a time. Intended for inspecting a few files."""
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for (line,) in responses.select(as_json).toLocalIterator():
        print(line, file=file)


@query
def uri_lookup_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every line of the URI files, keeping duplicates and unmatched lines."""
    lines = read_table(spark, data_dir, "uri_lines")
    catalog = read_table(spark, data_dir, "track_catalog")
    responses, _ = look_up_every_line(lines, catalog)
    return responses

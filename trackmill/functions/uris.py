"""Track URI validation and path filters for URI files."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCHEME_SETTING = "spark.trackmill.uriScheme"
REQUIRE_ID_SETTING = "spark.trackmill.requireTrackId"
DEFAULT_SCHEME = "music"
URI_FOLDER = "track_uris"


def track_prefix() -> str:
    """Return the track URI prefix, ``<scheme>:track:``, using the scheme from the session config."""
    return f"{SparkSession.active().conf.get(SCHEME_SETTING, DEFAULT_SCHEME)}:track:"


def has_track_prefix(uri: Column | str) -> Column:
    """Check whether the string starts with the track URI prefix (case-sensitive)."""
    return F.startswith(uri, F.lit(track_prefix()))


def is_track_uri(uri: str) -> Column:
    """Check whether a string column is the track prefix followed by an ID that contains no colon.

    The ID may be empty unless ``spark.trackmill.requireTrackId`` is enabled.
    """
    # Slice as binary to avoid the character scan that a string substring requires.
    track_id = F.substr(
        F.col(uri).cast("binary"), F.lit(len(track_prefix().encode()) + 1)
    )
    is_well_formed = has_track_prefix(uri) & ~F.contains(track_id, F.lit(b":"))
    if SparkSession.active().conf.get(REQUIRE_ID_SETTING, "false").lower() == "true":
        return is_well_formed & (F.octet_length(track_id) > 0)
    return is_well_formed


def part_count(uri: Column | str) -> Column:
    """Count the colon-separated parts, including empty ones."""
    return F.size(F.split(uri, ":"))


def is_uri_file(folder: str = URI_FOLDER) -> Column:
    """Check whether ``file_name`` is a lookup input file: ``<folder>/part*.txt``, where ``*`` may span subfolders."""
    file_name = F.col("file_name")
    return file_name.startswith(f"{folder}/part") & file_name.endswith(".txt")


def is_direct_child(folder: str, name_prefix: str = "") -> Column:
    """Check whether ``file_name`` is directly under ``folder`` and its base name starts with ``name_prefix``."""
    in_folder = F.col("file_name").startswith(f"{folder}/{name_prefix}")
    return in_folder & (F.locate("/", "file_name", len(folder) + 2) == 0)

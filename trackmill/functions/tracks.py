"""Column expressions for the nested track schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

# Flattened column names, in output order, mapped to their nested source fields.
FLAT_SCALARS = {
    "track_name": "name",
    "track_uri": "uri",
    "popularity": "popularity",
    "duration_ms": "duration_ms",
    "album_uri": "album.uri",
}
FLAT_LISTS = {
    "album_artist_uris": "album.artists.uri",
    "artist_names": "artists.name",
    "artist_uris": "artists.uri",
    "available_markets": "available_markets",
}
FLAT_COLUMNS = (*FLAT_SCALARS, *FLAT_LISTS)

HAS_POPULARITY = "popularity BETWEEN 0 AND 100"
HAS_DURATION = "duration_ms >= 1"
# Train/test split: tracks whose URI ends in a digit form the test set; the rest are used for training.
IS_HELD_OUT = "(right(uri, 1) BETWEEN '0' AND '9')"


def flat_columns(keep_lists: bool = False) -> list[Column]:
    """Return the nine column expressions that flatten a track.

    Each array becomes its non-null elements joined by ``", "``, or an empty string if there are none. With
    ``keep_lists``, arrays are left as is, including null elements.
    """
    scalar_exprs = [f"{field} AS {name}" for name, field in FLAT_SCALARS.items()]
    array_exprs = [
        (
            f"{field} AS {name}"
            if keep_lists
            else f"concat_ws('{LIST_SEPARATOR}', {field}) AS {name}"
        )
        for name, field in FLAT_LISTS.items()
    ]
    return [F.expr(sql) for sql in scalar_exprs + array_exprs]


def distinct_entries(array_column: str) -> Column:
    """Deduplicate a string array and drop nulls, preserving first-occurrence order. A null array becomes empty."""
    return F.expr(
        f"coalesce(array_except({array_column}, array(string(NULL))), array())"
    )


def artist_uris() -> Column:
    """Return a track's distinct artist URIs in credit order, lead artist first."""
    return distinct_entries("artists.uri")


def album_artist_uris() -> Column:
    """Return the distinct artist URIs of a track's album."""
    return distinct_entries("album.artists.uri")


def markets() -> Column:
    """Return the distinct markets in which a track is available."""
    return distinct_entries("available_markets")


def popularity_sort_key() -> Column:
    """Return a sort key that orders tracks by popularity descending, nulls last, with ties broken by URI ascending."""
    return F.expr(
        "struct(popularity IS NULL AS unrated, -bigint(popularity) AS unpopularity, uri)"
    )

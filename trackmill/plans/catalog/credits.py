"""Artist credits and artist-market pairs derived from the track catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.tracks import artist_uris, markets


def explode_track_credits(tracks: DataFrame) -> DataFrame:
    """Return one row per track and distinct artist, adding ``artist_uri`` and a 1-based ``credit_no``."""
    track_credits = tracks.select(
        "*", F.posexplode(artist_uris()).alias("credit_no", "artist_uri")
    )
    return track_credits.withColumn("credit_no", F.expr("credit_no + 1"))


def get_artist_markets(tracks: DataFrame) -> DataFrame:
    """Return the distinct (``artist_uri``, ``market``) pairs where the artist has a track in the market.

    A track has dozens of markets. To reduce shuffle size, codes that differ only in a trailing uppercase letter are
    packed into bits 1 to 26 of a bitmask. Any other code is kept whole as the ``stem`` and uses bit 0.
    """
    return (
        tracks.select(artist_uris().alias("artist_uris"), markets().alias("markets"))
        .selectExpr("artist_uris", "explode(markets) AS market")
        .selectExpr("*", "ascii(right(market, 1)) - 64 AS letter")
        .selectExpr("*", "if(letter BETWEEN 1 AND 26, letter, 0) AS bit")
        .selectExpr(
            "artist_uris",
            "if(bit = 0, market, left(market, length(market) - 1)) AS stem",
            "bit",
        )
        .selectExpr("explode(artist_uris) AS artist_uri", "stem", "bit")
        .groupBy("artist_uri", "stem")
        .agg(F.expr("bit_or(shiftleft(1, bit)) AS bits"))
        .selectExpr("*", "explode(sequence(0, 26)) AS bit")
        .filter("getbit(bits, bit) = 1")
        .selectExpr("artist_uri", "if(bit = 0, stem, stem || chr(64 + bit)) AS market")
    )

"""CSV I/O for flattened tracks, with RFC 4180 quoting, a header per file, and lossless text round trips."""

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters from values that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_flat_csv(df: DataFrame, folder: str) -> None:
    """Write flattened tracks as CSV to a new folder."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_flat_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read flattened tracks from CSV files or folders. Quoted line breaks are preserved; empty strings become null."""
    return (
        spark.read.schema(schemas.FLAT_TRACK)
        .options(**_CSV_OPTIONS, multiLine="true")
        .csv(paths)
    )

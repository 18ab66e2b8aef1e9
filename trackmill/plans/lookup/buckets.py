"""Helpers for a lookup's bucket list. A bucket's position in the list determines its output name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_NAME_TEMPLATE = "tracks_bucket_%d.json"


def bucket_list(buckets: Sequence[str]) -> Column:
    """Return the bucket names as an array literal."""
    return F.lit(list(buckets)).cast("array<string>")


def is_listed_bucket(buckets: Sequence[str]) -> Column:
    """Return whether the ``bucket`` column is in ``buckets``."""
    return F.col("bucket").isin(list(buckets))


def bucket_no(buckets: Sequence[str]) -> Column:
    """Return the 1-based position of the ``bucket`` column in ``buckets``."""
    return F.array_position(bucket_list(buckets), F.col("bucket")).cast("int")


def output_name(buckets: Sequence[str]) -> Column:
    """Return the JSON-lines output name for the ``bucket`` column."""
    return F.element_at(
        bucket_list(list(output_names(buckets).values())), bucket_no(buckets)
    )


def output_names(buckets: Sequence[str]) -> dict[str, str]:
    """Map each bucket to its JSON-lines output name."""
    if len(set(buckets)) != len(buckets):
        raise ValueError(f"a bucket is listed twice: {list(buckets)}")
    return {
        bucket: OUTPUT_NAME_TEMPLATE % number
        for number, bucket in enumerate(buckets, 1)
    }

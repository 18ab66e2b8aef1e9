"""Top-k ranking and latest-record deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, keys: Sequence[str], score: Column | str, tiebreaker: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by score with a 1-based ``rank_no``, ordering ties by ascending tiebreaker.

    Spark limits each group to ``k`` rows per partition before the shuffle, so the task that ranks a group receives at
    most ``k`` rows per upstream task, regardless of the group's size.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(score), tiebreaker)
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        f"rank_no <= {k}"
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    in_key_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key, plus named aggregates over the group.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle. An
    aggregate replaces any column of the same name. With ``in_key_order``, Spark sorts by the keys rather than their
    hash, so a downstream window over those keys needs no additional sort.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *aggregates)]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # This is a sort-based aggregation, and a leading hash compares faster than URIs with a common prefix.
    grouped = (
        df.groupBy(*keys) if in_key_order else df.groupBy(F.xxhash64(*keys), *keys)
    )
    return grouped.agg(latest_row, *agg_exprs).select(*keys, "_winner.*", *aggregates)

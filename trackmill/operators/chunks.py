"""Split groups into fixed-size chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.ordered import (
    Ordering,
    get_shuffle_partitions,
    with_preceding_aggregates,
)

_SLICES_PER_TASK = 4


def split_into_chunks(
    df: DataFrame, key: str, member_col: str, chunk_size: int
) -> DataFrame:
    """Split each key's distinct members into chunks: ``key``, ``chunk_no`` (0-based) and a sorted ``members`` array.

    Only a key's last chunk may be smaller than ``chunk_size``. Members are assigned to chunks arbitrarily.
    """
    ordering = Ordering.scattered(
        [key], member_col, _SLICES_PER_TASK * get_shuffle_partitions(df)
    )
    return (
        with_preceding_aggregates(
            df.select(key, member_col), ordering, sums={"position": "1"}
        )
        .groupBy(key, F.expr(f"position div {chunk_size} AS chunk_no"))
        .agg(F.sort_array(F.collect_list(member_col)).alias("members"))
    )

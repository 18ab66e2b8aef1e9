"""Exact duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.joins import join_skewed


def find_duplicates(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all but the first row of each group with equal, non-null ``key_cols``.

    The added ``original`` column holds the first row's ``order_cols``. It is computed with an aggregate, so a large
    group of duplicates is never collected in a single task.
    """
    sort_key = F.struct(*order_cols)
    groups = df.groupBy(*key_cols).agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n_copies")
    )
    originals = groups.filter("n_copies > 1").drop("n_copies")
    return join_skewed(df, originals, key_cols).filter(sort_key > F.col("original"))

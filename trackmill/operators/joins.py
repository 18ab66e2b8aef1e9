"""Join operators for skewed data, where a few keys may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.operators.ordered import get_shuffle_partitions
from trackmill.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20

_MAX_SALTED_KEYS = 32
_KEY_HASH = "_key_hash"
_HASH_ROW_BYTES = 16


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left`` to ``right`` on join keys with matching names and types.

    Adaptive query execution (AQE) broadcasts a side if its measured size allows, and otherwise splits skewed
    partitions across tasks. Splitting requires that both sides come directly from a shuffle and that no downstream
    operator relies on their partitioning, which does not hold next to an aggregation on the same keys. Adding the key
    hash to the join keys forces a dedicated shuffle, and lets the sort compare numbers instead of URIs with a common
    prefix.
    """
    return _join_by_hash(left, F.xxhash64(*keys), right, F.xxhash64(*keys), keys, how)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_skewed`, with salting for input known to be skewed. ``how`` must be ``inner`` or ``left``.

    A first pass, which does not shuffle the input rows, finds hot keys that would fill half an average partition.
    Their left rows are salted by the ``spread_by`` columns, and their right rows are replicated for each salt. The
    result does not depend on which keys are salted.
    """
    n_partitions = get_shuffle_partitions(left)
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(
        _find_heavy_hitters(left, key_hash, min_share=0.5 / n_partitions)
    )
    n_salts = F.when(is_hot, 4 * n_partitions).otherwise(1)
    row_salt = F.pmod(F.hash(*spread_by), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    right_hashes = F.explode(F.transform(all_salts, key_hash.bitwiseXOR))
    return _join_by_hash(
        left, key_hash.bitwiseXOR(row_salt), right, right_hashes, keys, how
    )


def join_with_size_hint(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_bytes: int
) -> DataFrame:
    """Inner join, broadcasting ``right`` to avoid a shuffle if it is small and using :func:`join_skewed` otherwise."""
    if right_bytes <= MAX_BROADCAST_BYTES:
        return left.join(F.broadcast(right), list(keys))
    return join_skewed(left, right, keys)


def split_groups(
    df: DataFrame, key: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(unmatched, matched)`` by whether their group satisfies the aggregate ``condition``.

    Null keys form a group too. Groups are matched by key hash, so a rare collision can put an entire non-matching
    group on the matched side. The rows are only shuffled if the list of hashes is too large to broadcast.
    """
    groups = df.groupBy(key).agg(condition.alias("_is_special")).filter("_is_special")
    hashes, metrics = materialize_with_metrics(
        groups.select(F.xxhash64(key).alias(_KEY_HASH)), n_groups="count(*)"
    )
    if not metrics["n_groups"]:
        return df, df.limit(0)
    if metrics["n_groups"] * _HASH_ROW_BYTES <= MAX_BROADCAST_BYTES:
        hashes = F.broadcast(hashes)
    join_condition = F.xxhash64(key) == F.col(_KEY_HASH)
    return df.join(hashes, join_condition, "anti"), df.join(
        hashes, join_condition, "semi"
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of a flat DataFrame of numeric, temporal, string and binary columns in one pass."""
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    return df.select(F.sum(sum(lengths, fixed_bytes))).first()[0] or 0


def _join_by_hash(
    left: DataFrame,
    left_hash: Column,
    right: DataFrame,
    right_hash: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    hashed_left = left.withColumn(_KEY_HASH, left_hash)
    hashed_right = right.withColumn(_KEY_HASH, right_hash)
    return hashed_left.join(hashed_right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def _find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> list[int]:
    """Find frequent values by merging per-partition top-k sketches. The null item holds the total row count."""
    sketches = (
        df.select(value.alias("value"), F.spark_partition_id().alias("task"))
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k(value, {_MAX_SALTED_KEYS}) AS leaders"),
            F.count("*").alias("count"),
        )
    )
    entries = sketches.selectExpr(
        "inline(array_append(leaders, struct(bigint(NULL) AS item, count)))"
    )
    counts = dict(
        entries.groupBy("item")
        .sum("count")
        .orderBy(F.desc("sum(count)"), "item")
        .take(_MAX_SALTED_KEYS + 1)
    )
    n_rows = counts.pop(None, 0)
    return [item for item, count in counts.items() if count >= min_share * n_rows]

"""A skew-tolerant as-of join that shuffles each row once, regardless of how many rows share a key or timestamp.

Events and facts are unioned into one timeline per key, and the latest fact is forward-filled. A regular join would pair
each event with every fact for its key. Hot keys are split into time slices, and each slice is seeded with a copy of the
last preceding fact.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.operators.ordered import get_shuffle_partitions
from trackmill.workspace import materialize_with_metrics

_SAMPLED_ROWS_PER_TASK = 100


def join_as_of(
    events: DataFrame, facts: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return each distinct event with ``known``, the latest fact for its ``key`` at or before its ``time_col``.

    ``known`` is a struct of the fact's timestamp and value columns, or null if no fact matches. Ties on timestamp go
    to the greatest struct. Null keys and timestamps never match.
    """
    value_cols = [column for column in facts.columns if column not in (key, time_col)]
    valid_facts = facts.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(time_col, *value_cols).alias("_fact")
    )
    timeline, metrics = materialize_with_metrics(
        events.unionByName(valid_facts, allowMissingColumns=True), n_rows="count(*)"
    )
    slice_id = _hot_key_time_slice(
        timeline, metrics["n_rows"], key, time_col, F.hash(*events.columns)
    )
    sliced = timeline.withColumn("_slice", slice_id)

    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_facts = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(key, "_slice")
        .agg(F.max("_fact").alias("_fact"))
        .withColumn("_fact", F.max("_fact").over(preceding_slices))
        .filter("_fact IS NOT NULL")
        .withColumn(time_col, F.col("_fact")[time_col])
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(
        time_col, F.isnull("_fact")
    )
    return (
        sliced.unionByName(seed_facts, allowMissingColumns=True)
        .repartition(key, "_slice")
        .distinct()
        .withColumn(
            "known",
            F.max("_fact").over(
                slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .filter("_fact IS NULL")
        .drop("_fact", "_slice")
    )


def _hot_key_time_slice(
    timeline: DataFrame, n_rows: int, key: str, time_col: str, event_hash: Column
) -> Column:
    """Return a time-ordered slice id for hot keys (those filling at least half a partition), or null for other keys.

    Slice boundaries are time quantiles, so a very frequent timestamp becomes a boundary itself. Events on a boundary
    need no relative order and are salted across dedicated slices. Hot keys and boundaries are estimated from a sample
    and do not affect the join result.
    """
    n_partitions = get_shuffle_partitions(timeline)
    key_hash = F.xxhash64(key)
    micros = F.unix_micros(time_col)
    fraction = min(_SAMPLED_ROWS_PER_TASK * n_partitions / max(n_rows, 1), 1.0)
    sampled_keys, sampled_micros = (
        timeline.sample(fraction, seed=0).select(key_hash, micros).toArrow().columns
    )
    keys, counts = np.unique(sampled_keys.to_numpy(), return_counts=True)
    hot_keys = keys[2 * n_partitions * counts >= len(sampled_keys)].tolist()
    sorted_micros = np.sort(sampled_micros.drop_null().to_numpy())
    boundaries = np.unique(
        sorted_micros[:: len(sorted_micros) // (2 * n_partitions) + 1]
    ).tolist() or [0]

    salt = F.when(
        F.isnull("_fact") & micros.isin(boundaries),
        1 + F.pmod(event_hash, n_partitions),
    ).otherwise(0)
    slice_id = F.when(
        micros.isNotNull(),
        _count_below(micros, boundaries).cast("bigint") * (n_partitions + 1) + salt,
    )
    return F.when(
        key_hash.isin(hot_keys),
        slice_id.otherwise(-1 - F.pmod(event_hash, n_partitions)),
    )


def _count_below(value: Column, boundaries: list[int]) -> Column:
    """Count the sorted ``boundaries`` that are less than ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(boundary_array, n + step - 1) < value, n + step
        ).otherwise(n),
    )

"""Interleave sources into a single training order, using mixture weights that vary over training.

A source's schedule lists its weights at evenly spaced positions from the start of training (0) to the end (1), with
linear interpolation between them. The area under the schedule determines the source's share of the word budget. The
cumulative area gives the words consumed up to a position, so its inverse gives each document's position in training.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged
from trackmill.llm.texts import map_text_slices
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import (
    Ordering,
    get_shuffle_partitions,
    slice_by_range,
    with_preceding_aggregates,
)
from trackmill.workspace import keeps_only_result, materialize


def assign_round_robin_schedules(
    docs: DataFrame, patterns: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``patterns`` round-robin to the sorted sources (nulls last), returning ``source`` and ``weights``."""
    sources = docs.selectExpr("source IS NULL AS is_null", "source").distinct()
    numbered = with_preceding_aggregates(
        *slice_by_range(sources, [], ["is_null", "source"]), sums={"source_no": "1"}
    )
    pattern_array = F.array(
        *(F.lit([float(weight) for weight in pattern]) for pattern in patterns)
    )
    return numbered.select(
        "source", pattern_array[F.col("source_no") % len(patterns)].alias("weights")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    position_column: str | None = None,
) -> DataFrame:
    """Return the rows range-sorted by training position, each repeated as many times as :func:`plan_mix` samples it.

    If ``position_column`` is set, the position (0 to 1) is added under that name, replacing any existing column.
    """
    plan = plan_mix(docs, schedules, budget_share=budget_share, max_epochs=max_epochs)
    keyed_rows = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    sampled = join_skewed(
        keyed_rows,
        plan.select("row_key", F.explode("positions").alias("position")),
        ["row_key"],
    )
    row = (
        F.col("row").withField(position_column, F.col("position"))
        if position_column
        else F.col("row")
    )
    return (
        sampled.orderBy("position", "row_key").select(row.alias("row")).select("row.*")
    )


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Compute each document's training positions from ``schedules`` (one row of ``source``, ``weights`` per source).

    The budget, ``budget_share`` times the total word count, is allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. Whole documents are sampled in a
    deterministic pseudorandom order: full epochs first, then as many documents as fit, then the one that best fills
    the remainder.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``positions`` (where
    the document appears in training), ``row_key`` and ``n_rows``. Rows with the same id, source and text are
    deduplicated, with their count in ``n_rows``. Null is treated as a regular source. Documents with no words and
    sources with no schedule are never sampled. Negative and null weights are treated as 0.
    """
    doc_sizes = docs.select(
        _row_key().alias("row_key"),
        "doc_id",
        _source_key(),
        _count_words().alias("size"),
    )
    deduplicated = materialize(
        doc_sizes.groupBy(*doc_sizes.columns)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("words", F.expr("n_rows * size"))
    )
    source_sizes = deduplicated.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
            0, "weight"
        )
    )
    sources = _with_targets(sources, budget_share, max_epochs).withColumn(
        "n_epochs", F.expr("coalesce(int(try_divide(target, source_size)), 0)")
    )

    # Slices are ranges of the key's leading bytes, so the order does not depend on the number of slices.
    slice_id = F.expr(
        f"shiftright(bigint(conv(hex(substring(row_key, 1, 4)), 16, 10)) * {get_shuffle_partitions(docs)}, 32)"
    )
    ordering = Ordering(["source"], ["row_key"], slice_id)
    with_offsets = materialize(
        join_skewed(
            with_preceding_aggregates(deduplicated, ordering, sums={"before": "words"}),
            sources,
            ["source"],
        )
        .withColumn("rest", F.expr("target - n_epochs * source_size"))
        .withColumn("fits", F.expr("before + words <= rest"))
    )
    starts = F.expr("""
        CASE WHEN words = 0 THEN array() ELSE concat(
            transform(array_repeat(before, n_epochs), (start, epoch) -> epoch * source_size + start),
            array_compact(array(n_epochs * source_size + if(fits, before, filled)))
        ) END""")
    positions = F.transform(
        starts,
        lambda start: _position_at_share(
            (start + F.col("words") / 2) / F.col("target")
        ),
    )
    return with_offsets.join(_find_cutoff_docs(with_offsets), "row_key", "left").select(
        "doc_id",
        "source.source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
        "row_key",
        "n_rows",
    )


def _row_key() -> Column:
    """Return a 128-bit hash that identifies distinct rows and serves as a pseudorandom sort key."""
    identity = F.to_json(
        F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    )
    return F.unhex(F.md5(identity))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("source")


def _count_words() -> Column:
    def count(texts: pa.Array) -> pa.Array:
        data, offsets = Ragged.from_binary(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        follows_space = np.concatenate([[True], is_space])
        follows_space[offsets] = True
        return pa.array(
            np.diff(
                np.flatnonzero(follows_space[:-1] & ~is_space).searchsorted(offsets)
            )
        )

    return map_text_slices(lambda slices: map(count, slices), "bigint")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative trapezoidal integral with unit step width, and ``weight``, the mean weight."""
    weights_sql = "transform(if(size(weights) = 1, concat(weights, weights), weights), w -> greatest(double(w), 0))"
    areas_sql = """aggregate(
        slice(weights, 2, size(weights)), array(0D),
        (areas, w) -> array_append(areas, element_at(areas, -1) + (element_at(weights, size(areas)) + w) / 2))"""
    return (
        schedules.filter("size(weights) > 0")
        .select(_source_key(), F.expr(weights_sql).alias("weights"))
        .withColumn("areas", F.expr(areas_sql))
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(weights) - 1)"))
    )


def _position_at_share(share: Column) -> Column:
    """Return the training position at which a source has used ``share`` of its target (the schedule's inverse CDF)."""
    weights, areas = F.col("weights"), F.col("areas")
    n_steps = F.size(weights) - 1
    target_area = F.least(share, F.lit(1.0)) * F.element_at(areas, -1)
    step = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    # Solve intercept * x + slope * x^2 / 2 = remaining within the step. This form of the root also works for slope 0.
    remaining = target_area - areas[step]
    intercept = weights[step]
    slope = weights[step + 1] - weights[step]
    step_fraction = (
        2
        * remaining
        / (
            intercept
            + F.sqrt(
                F.greatest(intercept * intercept + 2 * slope * remaining, F.lit(0.0))
            )
        )
    )
    return (step + step_fraction) / n_steps


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: scale up the weights until the uncapped sources use the remaining budget."""
    max_words = max_epochs * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * F.col("weight") >= max_words
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(scale * F.col("weight"), max_words)
            )
        scale = next_scale


def _find_cutoff_docs(docs: DataFrame) -> DataFrame:
    """Find the document that brings each source's final epoch closest to the target, and its word offset ``filled``."""
    candidates = docs.filter("NOT fits AND words > 0")
    cutoff_offsets = candidates.groupBy("source").agg(F.min("before").alias("filled"))
    return (
        join_skewed(
            candidates.select("source", "row_key", "words", "rest"),
            cutoff_offsets,
            ["source"],
        )
        .filter("filled + words / 2 < rest")
        .groupBy("source", "filled")
        .agg(
            F.expr(
                "min_by(row_key, struct(abs(filled + words - rest), row_key)) AS row_key"
            )
        )
        .drop("source")
    )

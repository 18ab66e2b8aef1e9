"""Running aggregates, lag and run numbering over ordered groups of any size.

A standard window sorts an entire group in one task. These operators split each group into consecutive slices that are
processed in parallel. Only one or two summary rows per slice are combined to carry values across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackmill.workspace import materialize

POSITIONS_PER_SLICE = 1 << 15

_POSITION_COL = "_position"
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A specification that groups rows by non-null ``keys`` and sorts each group by ``slice_of``, then ``order``.

    ``slice_of`` must be a deterministic function of the row. If it is non-decreasing in ``order``, as in
    :meth:`by_position`, this is equivalent to sorting by ``order`` alone.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column | None

    @classmethod
    def unsliced(cls, keys: Sequence[str], order: Sequence[str]) -> "Ordering":
        """Order without slicing, for :func:`with_previous_row` on groups known to fit in one slice."""
        return cls(keys, order, None)

    @classmethod
    def by_position(cls, keys: Sequence[str], position: str) -> "Ordering":
        """Order by an integer column that is unique within each group, which bounds the slice size."""
        return cls(
            keys,
            [position],
            _as_non_nullable(F.expr(f"{position} div {POSITIONS_PER_SLICE}")),
        )

    @classmethod
    def scattered(
        cls, keys: Sequence[str], member_col: str, n_slices: int
    ) -> "Ordering":
        """Hash distinct members into slices of roughly equal size, giving an arbitrary but deterministic order."""
        return cls(
            keys,
            [member_col],
            _as_non_nullable(F.pmod(F.xxhash64(member_col), n_slices)),
        )

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COL]

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)


def _as_non_nullable(column: Column) -> Column:
    """Coalesce to 0. With a nullable slice key, Spark would filter only one join side, preventing input reuse."""
    return F.coalesce(column, F.lit(0))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Slice by range partitioning when the sort key cannot bound the slice size, e.g. names or repeated timestamps.

    Spark sorts the rows globally using sampled range boundaries, and each row gets an increasing position. ``order``
    must uniquely identify the rows. The result is materialized because resampling would assign different positions.
    """
    indexed = rows.orderBy(*keys, *order).withColumn(
        _POSITION_COL, F.monotonically_increasing_id()
    )
    return materialize(indexed), Ordering.by_position(keys, _POSITION_COL)


def with_preceding_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over all preceding rows in the group, given as mappings of output column to SQL expression.

    In a group's first row, sums are 0 and maxima are null, so ``sums={"n": "1"}`` gives a zero-based row number.
    ``totals`` are sums over the entire group and need no extra pass over the data.
    """
    aggregates = {
        name: (F.sum, F.expr(sql), _null_safe_add) for name, sql in (sums or {}).items()
    }
    aggregates |= {
        name: (F.max, F.expr(sql), F.greatest) for name, sql in (maxima or {}).items()
    }
    preceding_rows = ordering.within_slice().rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = ordering.across_slices().rowsBetween(
        Window.unboundedPreceding, -1
    )

    local_cols = {}
    slice_aggs = []
    carry_cols = {}
    output_cols = {}
    for name, (agg_fn, value, combine_fn) in aggregates.items():
        carry_name = f"_carried_{name}"
        local_cols[name] = agg_fn(value).over(preceding_rows)
        slice_aggs.append(agg_fn(value).alias(carry_name))
        carry_cols[carry_name] = agg_fn(carry_name).over(preceding_slices)
        output_cols[name] = combine_fn(name, carry_name)
    for name, sql in (totals or {}).items():
        carry_name = f"_carried_{name}"
        slice_aggs.append(F.sum(F.expr(sql)).alias(carry_name))
        carry_cols[carry_name] = F.sum(carry_name).over(
            Window.partitionBy(*ordering.keys)
        )
        output_cols[name] = F.col(carry_name)

    sliced = rows.withColumn(_SLICE_COL, ordering.slice_of)
    slice_summaries = (
        sliced.groupBy(*ordering.slice_keys).agg(*slice_aggs).withColumns(carry_cols)
    )
    # The window has already sorted the rows by slice, so a sort-merge join shuffles only the summaries.
    joined = sliced.withColumns(local_cols).join(
        slice_summaries.hint("merge"), ordering.slice_keys
    )
    return joined.withColumns(output_cols).drop(_SLICE_COL, *carry_cols)


def _null_safe_add(first: str, second: str) -> Column:
    return F.expr(f"coalesce({first}, 0) + coalesce({second}, 0)")


def with_previous_row(rows: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the previous row, or null for a group's first row."""
    previous = F.lag(F.struct(*columns))
    if ordering.slice_of is None:
        return rows.withColumn(
            "previous",
            previous.over(Window.partitionBy(*ordering.keys).orderBy(*ordering.order)),
        )
    within_slice = ordering.within_slice()
    lagged = rows.withColumn(_SLICE_COL, ordering.slice_of).withColumns(
        {
            "previous": previous.over(within_slice),
            "_has_next": F.lead(F.lit(True), 1, False).over(within_slice),
        }
    )
    is_interior = "previous IS NOT NULL AND _has_next"
    boundary_window = Window.partitionBy(*ordering.keys).orderBy(
        _SLICE_COL, *ordering.order
    )
    boundary_rows = lagged.filter(f"NOT ({is_interior})").withColumn(
        "previous", F.coalesce("previous", previous.over(boundary_window))
    )
    return (
        lagged.filter(is_interior)
        .unionByName(boundary_rows)
        .drop(_SLICE_COL, "_has_next")
    )


def with_run_number(rows: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``run_no``, which starts at 1 and increments when the columns differ from the previous row (null-safe)."""
    within_slice = ordering.within_slice()
    across_slices = ordering.across_slices()
    sort_key = F.struct(*ordering.order)
    local_runs = (
        rows.withColumns({_SLICE_COL: ordering.slice_of, "_value": F.struct(*columns)})
        .withColumn("_changed", F.col("_value") != F.lag("_value").over(within_slice))
        .withColumn("_changes", F.count_if("_changed").over(within_slice))
    )
    run_offsets = (
        local_runs.groupBy(*ordering.slice_keys)
        .agg(
            F.min_by("_value", sort_key).alias("first"),
            F.max_by("_value", sort_key).alias("last"),
            F.max("_changes").alias("changes"),
        )
        .withColumn(
            "continues", F.equal_null("first", F.lag("last").over(across_slices))
        )
        .withColumn(
            "last_run",
            F.sum(F.expr("changes + int(NOT continues)")).over(across_slices),
        )
        .selectExpr(*ordering.slice_keys, "last_run - changes AS _first_run")
    )
    joined = local_runs.join(run_offsets.hint("merge"), ordering.slice_keys)
    return joined.selectExpr(*rows.columns, "_first_run + _changes AS run_no")


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``chain_no``, a per-group session ID for ``[low, high]`` intervals separated by at most ``max_gap``.

    Each group is processed in a single task. Aggregate points into bins of width ``max_gap`` first, so that the number
    of intervals is bounded by the value range regardless of the number of points.
    """
    window = Window.partitionBy(*keys).orderBy("low", "high")
    preceding_max = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("_detached", F.col("low") - preceding_max > max_gap)
    return flagged.withColumn("chain_no", F.count_if("_detached").over(window)).drop(
        "_detached"
    )

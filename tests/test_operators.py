"""Check that the generic operators match their naive equivalents and distribute hot keys across tasks."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    frame,
    get_query_plan,
    session_settings,
    list_visible_files,
)
from trackmill.operators import joins, ordered, pairs
from trackmill.operators.bloom import (
    read_bloom_filter,
    with_might_contain,
    write_bloom_filter,
)
from trackmill.operators.ordered import (
    Ordering,
    slice_by_range,
    with_preceding_aggregates,
    with_previous_row,
    with_run_number,
)
from trackmill.operators.regression import LinearFit, fit_least_squares


def make_ordered_window():
    return Window.partitionBy("key").orderBy("position")


def make_sliced_ordering():
    return Ordering(["key"], ["position"], F.expr("position div 7"))


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), n, rng.choice([None, 1, 1, 1, 5]))
        for n in rng.sample(range(400), 150)
    ]
    return frame(spark, rows, "key string, position bigint, value int")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_preceding_aggregates_match_native_window(series):
    preceding_window = make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = {
        "total": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        "most": F.max("value").over(preceding_window),
    }
    actual_df = with_preceding_aggregates(
        series,
        make_sliced_ordering(),
        sums={"total": "value"},
        maxima={"most": "value"},
    )
    assert_same_rows(actual_df, series.withColumns(expected_cols))


def test_group_totals_match_unbounded_window(series):
    expected_df = series.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_preceding_aggregates(
            series, make_sliced_ordering(), totals={"total": "value"}
        ),
        expected_df,
    )


def test_previous_rows_match_native_window(series):
    expected_df = series.withColumn(
        "previous", F.lag(F.struct("position", "value")).over(make_ordered_window())
    )
    assert_same_rows(
        with_previous_row(series, make_sliced_ordering(), "position", "value"),
        expected_df,
    )


def test_run_numbers_match_native_window(series):
    run_starts_df = series.withColumn(
        "starts",
        ~F.struct("value").eqNullSafe(
            F.lag(F.struct("value")).over(make_ordered_window())
        ),
    )
    expected_df = run_starts_df.withColumn(
        "run_no", F.count_if("starts").over(make_ordered_window())
    ).drop("starts")
    assert_same_rows(
        with_run_number(series, make_sliced_ordering(), "value"), expected_df
    )


def test_row_numbering_distributes_hot_key(spark, lopsided):
    with session_settings(spark, LARGE_TABLE_CONF):
        numbered_df = with_preceding_aggregates(
            lopsided.dropna(), Ordering.scattered(["key"], "id", 64), sums={"n": "1"}
        )
        assert largest_partition_share(numbered_df.filter("n >= 0")) < 0.15


def test_range_slices_distribute_hot_key_with_tied_timestamps(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(ordered, "POSITIONS_PER_SLICE", 256)
    events_df = lopsided.dropna().selectExpr("*", "if(key = 0, 0, id % 7) AS time")
    with session_settings(spark, LARGE_TABLE_CONF):
        numbered_df = with_preceding_aggregates(
            *slice_by_range(events_df, ["key"], ["time", "id"]), sums={"n": "1"}
        )
        expected_df = events_df.selectExpr(
            "id", "row_number() OVER (PARTITION BY key ORDER BY time, id) - 1 AS n"
        )
        assert_same_rows(numbered_df.select("id", "n"), expected_df)
        assert largest_partition_share(numbered_df.filter("n >= 0")) < 0.15


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, lopsided, how):
    lookup_df = (
        spark.range(900)
        .selectExpr("id % 800 AS key", "id AS value")
        .filter("value != 800")
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        salted_df = joins.join_salted(lopsided, lookup_df, ["key"], ["id"], how)
        plain_df = lopsided.join(lookup_df, "key", how)
        assert_same_rows(salted_df, plain_df)
        assert (
            largest_partition_share(salted_df)
            < 0.15
            < 0.3
            < largest_partition_share(plain_df)
        )


def test_aqe_skew_join_applies_after_aggregation_on_join_key(spark, lopsided):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, LARGE_TABLE_CONF | skew_conf):
        counts_df = lopsided.groupBy("key").count()
        skew_join_df = joins.join_skewed(lopsided, counts_df, ["key"])
        plain_df = lopsided.join(counts_df, "key")
        assert Counter(skew_join_df.collect()) == Counter(plain_df.collect())
        assert "skew=true" in get_query_plan(
            skew_join_df
        ) and "skew=true" not in get_query_plan(plain_df)


def test_measured_size_uses_string_byte_length(spark):
    df = frame(spark, [(1, "é" * 500), (None, None)], "number int, text string")
    assert (
        joins.measure_size_bytes(df),
        joins.measure_size_bytes(df.filter("number > 1")),
    ) == (1048, 0)


def test_join_broadcasts_only_within_size_threshold(spark, lopsided):
    lookup_df = spark.range(5).withColumnRenamed("id", "key")
    with session_settings(spark, LARGE_TABLE_CONF):
        broadcast_df, shuffled_df = (
            joins.join_with_size_hint(
                lopsided, lookup_df, ["key"], joins.MAX_BROADCAST_BYTES + n
            )
            for n in (0, 1)
        )
        assert "Broadcast" in get_query_plan(
            broadcast_df
        ) and "Broadcast" not in get_query_plan(shuffled_df)
        assert_same_rows(broadcast_df, shuffled_df)


def test_tiled_pairs_match_cartesian_product(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 3)
    rows = [
        (list(range(left)), [7] + list(range(right)))
        for left, right in product([0, 1, 3, 4, 10], repeat=2)
    ]
    pairs_df = pairs.explode_pairs(
        frame(spark, rows, "a array<int>, b array<int>"), "a", "b"
    )
    assert Counter(map(tuple, pairs_df.collect())) == Counter(
        pair for arrays in rows for pair in product(*arrays)
    )


def test_stored_bloom_filter_uses_at_most_four_bytes_per_value(spark, tmp_path):
    uris_df = spark.range(60_000).selectExpr("id", "concat('music:track:', id) AS uri")
    for n_values in (0, 300, 30_000):
        filter_dir = tmp_path / str(n_values)
        write_bloom_filter(uris_df.filter(f"id < {n_values}"), "uri", str(filter_dir))
        assert (
            sum(file.stat().st_size for file in list_visible_files(filter_dir))
            <= 4 * n_values + 4096
        )
    matched_df = with_might_contain(
        uris_df, "uri", read_bloom_filter(spark, str(filter_dir)), "found"
    ).filter("found")
    assert matched_df.filter("id < 30000").count() == 30_000
    assert matched_df.count() < 30_100


def test_least_squares_handles_exact_fit_collinearity_and_constant_target(spark):
    df = spark.range(20).selectExpr(
        "int(id) AS x", "int(id * id) AS y", "2 * x + 1 AS twin", "3 + 2 * x - y AS z"
    )
    assert fit_least_squares(df, ["x", "y"], "z") == LinearFit(20, [3, 2, -1], 1)
    assert fit_least_squares(df, ["x", "twin"], "z") == LinearFit(20)
    assert fit_least_squares(df.withColumn("z", F.lit(4)), ["x"], "z").r_squared is None


@pytest.mark.parametrize("max_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_split_groups_keeps_groups_intact_with_or_without_broadcast(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = frame(
        spark, [(key,) for key in ["a", "a", "b", None, None, "c"]], "key string"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        unique_df, duplicates_df = joins.split_groups(df, "key", F.count("*") > 1)
        assert ("BroadcastExchange" in get_query_plan(unique_df)) == (max_bytes > 0)
        assert_same_rows(unique_df, [{"key": key} for key in "bc"])
        assert_same_rows(
            duplicates_df, [{"key": key} for key in ["a", "a", None, None]]
        )

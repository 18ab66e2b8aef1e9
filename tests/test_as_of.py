"""Tests that the as-of join matches a brute-force search and spreads skewed keys and timestamps across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    at,
    frame,
    session_settings,
)
from trackmill.operators.as_of import join_as_of

EVENT_SCHEMA = "key string, time timestamp, event_no int"
FACT_SCHEMA = "key string, time timestamp, value int"


def reference_as_of_join(events, facts):
    for key, time, event_no in set(events):
        candidates = [
            (ts, value)
            for k, ts, value in facts
            if key and time and ts and k == key and ts <= time
        ]
        known_at, value = max(candidates, default=(None, None))
        yield {"event_no": event_no, "known_at": known_at, "value": value}


@pytest.mark.parametrize(
    ("n_events", "n_facts"), [(600, 90), (600, 3), (50, 0), (0, 50), (0, 0)]
)
def test_joins_each_event_to_latest_fact_for_its_key(spark, n_events, n_facts):
    rng = Random(n_facts)

    def random_key_and_time():
        key = rng.choice(["hot", "hot", "warm", None, f"rare{rng.randrange(20)}"])
        return key, rng.choice(
            [at(20), at(20), None, *(at(rng.randrange(40)) for _ in range(4))]
        )

    events = [(*random_key_and_time(), event_no) for event_no in range(n_events)]
    facts = [(*random_key_and_time(), rng.randrange(100)) for _ in range(n_facts)]
    joined = join_as_of(
        frame(spark, events + events[::3], EVENT_SCHEMA),
        frame(spark, facts, FACT_SCHEMA),
        "key",
        "time",
    )
    actual = joined.selectExpr("event_no", "known.time AS known_at", "known.value")
    assert_same_rows(actual, reference_as_of_join(events, facts))


@pytest.mark.parametrize("seconds", ["id", "500", "bigint(NULL)"])
def test_hot_key_is_spread_across_partitions_even_with_identical_timestamps(
    spark, seconds
):
    events = spark.range(20_000).selectExpr(
        "'hot' AS key", f"timestamp_seconds({seconds}) AS time", "id"
    )
    facts = spark.range(0, 20_000, 100).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS time", "id AS value"
    )
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "24"}
    ):
        joined = join_as_of(events, facts, "key", "time")
        is_correct = F.expr(f"known.value <=> {seconds} div 100 * 100")
        partition_counts = [
            n
            for _, n in joined.groupBy(F.spark_partition_id())
            .agg(F.count_if(is_correct))
            .collect()
        ]
    assert sum(partition_counts) == 20_000 and max(partition_counts) <= 5_000

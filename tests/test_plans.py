"""Check physical plans for predicate pushdown, column pruning, repeated UDF or parser evaluation, and shuffles."""

import re
from unittest.mock import patch

import pytest

from tests.support import LARGE_TABLE_CONF, get_query_plan, session_settings
from trackmill.plans.messages.anomalies import aggregate_hourly_activity
from trackmill.plans.tracks.table import TrackTable, track_table_upsert
from trackmill.registry import all_queries


@pytest.fixture
def plan(spark, handmade):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield lambda name: get_query_plan(
            all_queries()[name](spark, str(handmade.folder))
        )


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_file_name_filter_is_pushed_down(plan):
    assert "StringStartsWith(file_name,track_uris/part)" in plan("uri_rejects")


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("topic_offset_gaps", "msg_value"),
        ("write_milestones", "popularity"),
        ("guest_appearances", "name"),
    ],
)
def test_scans_prune_unused_columns_and_nested_fields(plan, name, unused):
    schemas = re.findall("ReadSchema: (.*)", plan(name))
    assert schemas and not any(f"{unused}:" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "uri_rejects",
        "track_flatten_lists",
        "flatten_loss_audit",
        "lookup_response_unpack",
    ],
)
def test_map_only_jobs_do_not_shuffle(plan, name):
    assert "Exchange" not in operators(plan(name))


@pytest.mark.parametrize("name", ["stage_reconcile", "archive_topic_reconcile"])
def test_payloads_are_decoded_in_single_arrow_udf_pass(plan, name):
    assert [op for op in operators(plan(name)) if "EvalPython" in op] == [
        "ArrowEvalPython"
    ]


def test_hourly_activity_decodes_payloads_in_single_arrow_udf_pass(handmade):
    activity_df = aggregate_hourly_activity(
        handmade.frame("topic_records"), handmade.frame("lookup_responses")
    )
    assert [
        op for op in operators(get_query_plan(activity_df)) if "EvalPython" in op
    ] == ["ArrowEvalPython"]


def test_upsert_date_filters_are_pushed_down(spark, handmade):
    with patch.object(TrackTable, "upsert") as mock_upsert:
        track_table_upsert(spark, str(handmade.folder))
    earlier_days_plan, last_day_plan = (
        get_query_plan(call.args[0]) for call in mock_upsert.call_args_list
    )
    assert (
        "LessThan(written_at" in earlier_days_plan
        and "GreaterThanOrEqual(written_at" in last_day_plan
    )


@pytest.mark.parametrize(
    "name", ["track_field_profile", "json_key_drift", "unexported_tracks"]
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["market_top_tracks", "artist_demand", "popularity_movers"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "lookup_chunks",
        "write_milestones",
        "message_popularity_as_of",
        "rerelease_groups",
        "lookup_client_usage",
    ],
)
def test_ordered_jobs_avoid_single_partition_cross_join_and_broadcast(plan, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BroadcastExchange", plan(name)
    )

"""Tests that retrying tasks that fail after processing their input does not duplicate rows or affect metrics."""

from collections import Counter

import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.support import assert_same_rows, session_settings
from trackmill.plans.ingest.publish import publish_archives
from trackmill.plans.network.structure import find_components
from trackmill.plans.tracks.flat import export_flat_csv, track_json_to_csv
from trackmill.sinks.commit import sum_append_metrics
from trackmill.sinks.flat_csv import read_flat_csv
from trackmill.sources.tables import read_track_file_lines, stream_table
from trackmill.sources.topics import TableTopics
from trackmill.streaming.uri_files import read_uri_files, start_uri_files


@pytest.fixture
def dying(spark, tmp_path):
    """Yield a DataFrame wrapper that fails each task's first attempt after it has emitted all its rows."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("the executor is lost")

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_archive_publishing_tolerates_task_retries(spark, handmade, dying, tmp_path):
    topics = TableTopics(spark, str(tmp_path / "topics"))
    _, metrics = publish_archives(
        dying(handmade.frame("archive_files")), topics, "ids", str(tmp_path)
    )
    assert metrics == Counter(
        f"n_{row['status']}" for row in brute_force.archive_to_topic(handmade)
    )
    assert topics.read().count() == metrics["n_sent"]


def test_uri_consumer_tolerates_task_retries(spark, handmade, dying, tmp_path):
    output = str(tmp_path / "uris")
    start_uri_files(
        dying(stream_table(spark, str(handmade.folder), "topic_records")), output, None
    ).awaitTermination()
    assert_same_rows(
        read_uri_files(spark, output), brute_force.topic_to_uri_files(handmade)
    )
    assert sum_append_metrics(spark, output)["n_messages"] == len(
        handmade["topic_records"]
    )


def test_csv_export_tolerates_task_retries(spark, handmade, dying, tmp_path):
    output = str(tmp_path / "csv")
    expected = handmade.by_sql(track_json_to_csv)
    metrics = export_flat_csv(
        dying(read_track_file_lines(spark, str(handmade.folder))), output
    )
    assert_same_rows(read_flat_csv(spark, output), expected)
    assert metrics["n_records"] == len(expected)


def test_connected_components_tolerate_task_retries(handmade, dying):
    assert_same_rows(
        find_components(dying(handmade.frame("track_catalog"))),
        brute_force.artist_components(handmade),
    )

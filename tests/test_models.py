"""Tests that the models beat their baselines, do not leak held-out data, and detect injected anomalies."""

import math
import pickle
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, frame, collect_rows, write_tables
from trackmill.functions.tracks import HAS_POPULARITY, IS_HELD_OUT
from trackmill.plans.messages.anomalies import ingest_anomalies, score_hours
from trackmill.plans.models.footprints import cluster_footprints
from trackmill.plans.models.popularity import predict_popularity
from trackmill.schemas import TRACK


def test_predictions_beat_mean_baseline_and_ignore_test_labels(sample):
    tracks = sample.frame("track_catalog")
    predictions, report = predict_popularity(tracks)
    test_rows = collect_rows(predictions.filter("data_split = 'test'"))
    squared_errors = [(row["predicted"] - row["popularity"]) ** 2 for row in test_rows]
    assert report["model_rmse"] == pytest.approx(
        math.sqrt(sum(squared_errors) / len(squared_errors))
    )
    assert report["model_rmse"] <= 0.8 * report["mean_rmse"]

    inverted_labels = F.expr(
        f"if({IS_HELD_OUT} AND {HAS_POPULARITY}, 100 - popularity, popularity)"
    )
    new_predictions, _ = predict_popularity(
        tracks.withColumn("popularity", inverted_labels)
    )
    assert_same_rows(new_predictions.drop("popularity"), predictions.drop("popularity"))


def test_cluster_profiles_report_sizes_and_shares(spark, tmp_path):
    footprints = (
        [["AA", "AB"]] * 3
        + [["AA", "AB", "AC"]]
        + [["ZY", "ZZ", None, "ZZ"]] * 2
        + [[], None]
    )
    tracks = frame(
        spark,
        [
            {"uri": str(n), "available_markets": markets}
            for n, markets in enumerate(footprints)
        ],
        TRACK,
    )
    assert cluster_footprints(tracks, str(tmp_path), k=2).count() == 6
    profiles = spark.read.parquet(str(tmp_path / "clusters")).select(
        "market", "n_tracks", "share"
    )
    assert sorted(profiles.collect()) == [
        ("AA", 4, 1),
        ("AB", 4, 1),
        ("AC", 4, 0.25),
        ("ZY", 2, 1),
        ("ZZ", 2, 1),
    ]


def test_flags_volume_spike_outage_and_high_bad_payload_rate(spark):
    rng = Random(2)
    hourly_counts = {
        hour: (rng.randint(950, 1050), rng.randint(40, 60)) for hour in range(100)
    }
    hourly_counts |= {10: (3000, 150), 30: (1000, 400)}
    del hourly_counts[20]
    steady = [
        ("topic", "steady", hour, *counts) for hour, counts in hourly_counts.items()
    ]
    bursts = [
        ("bucket", "bursts", hour, 3, int(hour % 20 == 0)) for hour in range(0, 100, 10)
    ]
    activity = frame(
        spark,
        steady + bursts,
        "source_kind string, source string, hour_no long, n_rows long, n_bad long",
    )
    anomalies = (
        score_hours(activity)
        .filter("is_anomaly")
        .selectExpr("unix_seconds(hour_start) div 3600", "metric")
    )
    assert sorted(anomalies.collect()) == [
        (10, "volume"),
        (20, "silence"),
        (30, "bad_payload_rate"),
    ]


def test_flags_long_and_ongoing_outages_but_not_gaps_between_bursts(spark, tmp_path):
    rng = Random(1)
    payload = pickle.dumps({"track_uri": "music:track:a"})
    active_hours = {
        f"out for {n}": [hour for hour in range(100) if not 0 <= hour - 30 < n]
        for n in (5, 11, 50)
    }
    active_hours["dead"] = range(40)
    active_hours["bursts"] = [
        99 - hour for hour in accumulate(rng.choices([1, 1, 4, 7, 12], k=60), initial=0)
    ]
    records = [
        {
            "topic": topic,
            "partition_no": n,
            "msg_offset": hour,
            "msg_time": at(3600 * hour),
            "msg_value": payload,
        }
        for topic, hours in active_hours.items()
        for hour in hours
        for n in range(20)
    ]
    scored = write_tables(spark, tmp_path, {"topic_records": records}).run(
        ingest_anomalies
    )
    anomaly_counts = Counter(row["source"] for row in scored if row["is_anomaly"])
    assert anomaly_counts == {
        "out for 5": 5,
        "out for 11": 11,
        "out for 50": 50,
        "dead": 60,
    }


def test_guest_artist_identity_affects_prediction(spark):
    def make_track(uri, guest, popularity=None):
        return {
            "uri": uri,
            "popularity": popularity,
            "artists": [{"uri": artist} for artist in [*"abcdef", guest]],
        }

    base_popularity = {"star": 80, "nobody": 10}
    labeled = [
        make_track(f"{n}-{guest}", guest, base + n)
        for guest, base in base_popularity.items()
        for n in range(9)
    ]
    predictions, _ = predict_popularity(
        frame(
            spark, [*labeled, make_track("x", "star"), make_track("y", "nobody")], TRACK
        )
    )
    predicted_by_uri = {row.track_uri: row.predicted for row in predictions.collect()}
    assert predicted_by_uri["x"] > predicted_by_uri["y"] + 40


def test_outlier_footprint_can_seed_a_cluster(spark, tmp_path):
    common = [
        ["home", *(f"near-{bit}" for bit in range(9) if mask >> bit & 1)]
        for mask in range(400)
    ] * 2
    footprints = [*common, [f"far-{i}" for i in range(900)]]
    tracks = frame(
        spark,
        [
            {"uri": str(n), "available_markets": markets}
            for n, markets in enumerate(footprints)
        ],
        TRACK,
    )
    cluster_sizes = (
        cluster_footprints(tracks, str(tmp_path), k=2).groupBy("cluster_no").count()
    )
    assert sorted(n for _, n in cluster_sizes.collect()) == [1, 800]

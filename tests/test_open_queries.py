"""Check the error bounds and invariants of queries with approximate or partially specified results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force, laws
from tests.brute_force import RECORD_ID, get_artist_uris, group_rows, get_markets
from tests.laws import held_out
from tests.support import assert_same_rows, pick
from trackmill.plans.catalog.markets import approx_duration_quantiles
from trackmill.plans.ingest.publish import payload_encode
from trackmill.plans.lookup.remote import lookup_chunks
from trackmill.plans.messages.anomalies import ingest_anomalies
from trackmill.plans.models.footprints import market_footprint_clusters
from trackmill.plans.models.popularity import popularity_drivers, popularity_predict
from trackmill.plans.network.related import related_artists
from trackmill.plans.network.structure import artist_communities
from trackmill.plans.uri_files.sketches import (
    approx_distinct_uris,
    approx_fetched_filter,
    approx_hot_uris,
)
from trackmill.streaming.lookups import stream_lookup_chunks


def test_encoded_payloads_decode_to_uri_and_file_name(tables):
    topics = {row["bucket"]: row["topic"] for row in tables["source_buckets"]}
    expected = [
        pick(line, "bucket", "file_name", "line_no")
        | {"topic": topics[line["bucket"]], "track_uri": line["uri"]}
        | {"msg_value": {"track_uri": line["uri"], "other_field": line["file_name"]}}
        for line in brute_force.valid_lines(tables)
        if line["bucket"] in topics
    ]
    decoded = [
        row | {"msg_value": brute_force.read_object_at(row["msg_value"])[0]}
        for row in tables.run(payload_encode)
    ]
    assert_same_rows(decoded, expected)


def test_chunks_are_full_except_the_last(tables):
    laws.check_chunks(tables.run(lookup_chunks), tables)


def test_streamed_chunks_are_emitted_when_full(tables):
    chunks = tables.run(stream_lookup_chunks)
    laws.check_chunks(chunks, tables)
    assert all(chunk["emitted"] == (chunk["n_uris"] == 50) for chunk in chunks)


def test_approx_distinct_uri_count_is_within_five_percent(tables):
    uris = defaultdict(list)
    for line in brute_force.valid_lines(tables):
        for bucket in (line["bucket"], "*"):
            for day in (line["written_at"].date().isoformat(), "*"):
                uris[bucket, day].append(line["uri"])
    estimates = tables.run(approx_distinct_uris)
    assert sorted((row["bucket"], row["utc_day"]) for row in estimates) == sorted(uris)
    for row in estimates:
        group_uris = uris[row["bucket"], row["utc_day"]]
        assert row["n_lines"] == len(group_uris)
        assert row["approx_uris"] == pytest.approx(
            len(set(group_uris)), rel=0.05, abs=3
        )


def test_hot_uris_include_heavy_hitters_and_exclude_rare_uris(tables):
    reported = group_rows(tables.run(approx_hot_uris), "bucket")
    for bucket, lines in group_rows(brute_force.valid_lines(tables), "bucket").items():
        counts = Counter(line["uri"] for line in lines)
        assert {uri for uri, n in counts.items() if n >= 0.002 * len(lines)} <= {
            row["uri"] for row in reported[bucket]
        }
        for row in reported[bucket]:
            assert row["n_bucket_lines"] == len(lines)
            assert (
                abs(row["approx_lines"] - counts[row["uri"]])
                <= 0.001 * len(lines)
                <= counts[row["uri"]]
            )


def test_duration_quantile_rank_error_is_within_half_a_percent(tables):
    durations = defaultdict(list)
    for track in tables["track_catalog"]:
        for market in get_markets(track) if (track["duration_ms"] or 0) >= 1 else ():
            durations[market].append(track["duration_ms"])
    quantiles = group_rows(tables.run(approx_duration_quantiles), "market")
    assert quantiles.keys() == durations.keys()
    for market, rows in quantiles.items():
        values = sorted(durations[market])
        assert [
            pct for _, pct in sorted((row["duration_ms"], row["pct"]) for row in rows)
        ] == [10, 50, 90, 99]
        for row in rows:
            assert row["n_tracks"] == len(values) and row["duration_ms"] in values
            assert (
                bisect_left(values, row["duration_ms"])
                <= (row["pct"] + 0.5) / 100 * len(values) + 1
            )
            assert (
                bisect_right(values, row["duration_ms"])
                >= (row["pct"] - 0.5) / 100 * len(values) - 1
            )


def test_fetched_filter_has_no_false_negatives_and_few_false_positives(tables):
    answered = {request["uri"] for request in brute_force.answered(tables)}
    uris = {line["uri"] for line in brute_force.valid_lines(tables)}
    results = tables.run(approx_fetched_filter)
    flagged = {row["uri"] for row in results if row["maybe_answered"]}
    assert sorted(row["uri"] for row in results) == sorted(uris)
    assert uris & answered <= flagged
    assert len(flagged - answered) <= 0.01 * len(uris - answered) + 5


def test_influence_matches_reference_within_tolerance(tables):
    laws.check_influence(tables)


def check_modularity(tables):
    adjacency = brute_force.links(tables["track_catalog"])
    component_by_artist = {
        row["artist_uri"]: row["component_uri"]
        for row in brute_force.artist_components(tables)
    }
    assignments = tables.run(artist_communities)
    assert sorted(row["artist_uri"] for row in assignments) == sorted(adjacency)
    total_weight = sum(neighbors.total() for neighbors in adjacency.values())
    modularity = 0
    for community, rows in group_rows(assignments, "community_uri").items():
        members = {row["artist_uri"] for row in rows}
        assert community == min(members) and {row["n_artists"] for row in rows} == {
            len(members)
        }
        assert len({component_by_artist[artist] for artist in members}) == 1
        internal_weight = sum(
            weight
            for artist in members
            for other, weight in adjacency[artist].items()
            if other in members
        )
        modularity += (
            internal_weight / total_weight
            - (sum(adjacency[artist].total() for artist in members) / total_weight) ** 2
        )
    return modularity


def test_communities_stay_within_connected_components(tables):
    assert check_modularity(tables) >= 0


def test_sample_communities_have_high_modularity(sample):
    assert check_modularity(sample) >= 0.65


def test_popularity_regression_matches_numpy(tables):
    training_rows = [
        [
            1,
            track["duration_ms"] / 60_000,
            len(get_artist_uris(track)),
            len(get_markets(track)),
            track["popularity"],
        ]
        for track in tables["track_catalog"]
        if track["popularity"] in range(101) and (track["duration_ms"] or 0) >= 1
    ]
    coefficients, r_squared = [None] * 4, None
    if training_rows:
        features = np.array(training_rows)[:, :4]
        target = np.array(training_rows)[:, 4]
        coefficients, (residual,), *_ = np.linalg.lstsq(features, target)
        r_squared = 1 - residual / (target.var() * len(target))
    assert tables.run(popularity_drivers) == [
        pytest.approx(
            {
                "term": term,
                "coefficient": coefficient,
                "n_tracks": len(training_rows),
                "r_squared": r_squared,
            }
        )
        for term, coefficient in zip(
            ["intercept", "minutes", "n_artists", "n_markets"], coefficients
        )
    ]


def test_every_track_gets_a_split_and_a_prediction(tables):
    def build_expected_row(track):
        split = (
            "unlabeled"
            if track["popularity"] not in range(101)
            else "test" if held_out(track) else "train"
        )
        return {
            "track_uri": track["uri"],
            "popularity": track["popularity"],
            "data_split": split,
            "predicted": True,
        }

    actual = [
        row | {"predicted": 0 <= row["predicted"] <= 100}
        for row in tables.run(popularity_predict)
    ]
    assert_same_rows(actual, map(build_expected_row, tables["track_catalog"]))


def check_cluster_costs(tables):
    """Validate the clustering and return its within-cluster sum of squares and the single-cluster baseline."""
    footprints = {
        track["uri"]: get_markets(track)
        for track in tables["track_catalog"]
        if get_markets(track)
    }
    markets = sorted(set().union(*footprints.values()))

    def compute_squared_distances(rows):
        vectors = np.array(
            [
                [market in footprints[row["track_uri"]] for market in markets]
                for row in rows
            ],
            float,
        )
        return ((vectors - vectors.mean(0)) ** 2).sum(1) if rows else []

    assignments = tables.run(market_footprint_clusters)
    assert sorted(
        (row["track_uri"], row["n_markets"]) for row in assignments
    ) == sorted((uri, len(track_markets)) for uri, track_markets in footprints.items())
    assert len(
        {(footprints[row["track_uri"]], row["cluster_no"]) for row in assignments}
    ) == len(set(footprints.values()))
    for cluster_no, rows in group_rows(assignments, "cluster_no").items():
        assert cluster_no in range(8)
        assert [row["sq_distance"] for row in rows] == pytest.approx(
            compute_squared_distances(rows), abs=1e-8
        )
    return sum(row["sq_distance"] for row in assignments), sum(
        compute_squared_distances(assignments)
    )


def test_distances_are_measured_from_cluster_centroids(tables):
    cost, baseline_cost = check_cluster_costs(tables)
    assert cost <= baseline_cost


def test_sample_clusters_have_low_inertia(sample):
    cost, baseline_cost = check_cluster_costs(sample)
    assert cost <= 0.25 * baseline_cost


def test_recommendations_are_ranked_by_two_step_walk_probability(tables):
    laws.check_recommendations(tables.run(related_artists), tables)


def test_anomaly_scores_cover_every_message_and_call(tables):
    scores = tables.run(ingest_anomalies)
    volume = Counter()
    for row in scores:
        volume[row["source_kind"]] += row["n_rows"] if row["metric"] == "volume" else 0
    assert volume == Counter(
        topic=len(brute_force.messages(tables, once=True)),
        bucket=len(tables["lookup_responses"]),
    )
    assert len(
        group_rows(scores, "source_kind", "source", "metric", "hour_start")
    ) == len(scores)
    assert all(np.isfinite(row["score"]) for row in scores)

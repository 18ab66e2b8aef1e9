"""Shared invariant checks for results that are approximate or not uniquely determined."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_rows
from trackmill.plans.network.structure import artist_influence


def held_out(track):
    return track["uri"][-1] in "0123456789"


def check_chunks(chunks, tables, chunk_size=50):
    uri_counts = Counter(
        (chunk["bucket"], uri) for chunk in chunks for uri in chunk["uris"]
    )
    assert uri_counts == Counter(
        {(line["bucket"], line["uri"]) for line in brute_force.valid_lines(tables)}
    )
    for bucket_chunks in group_rows(chunks, "bucket").values():
        assert sorted(chunk["chunk_no"] for chunk in bucket_chunks) == list(
            range(len(bucket_chunks))
        )
        for chunk in bucket_chunks:
            assert 1 <= chunk["n_uris"] == len(chunk["uris"]) <= chunk_size
            assert (
                chunk["n_uris"] == chunk_size
                or chunk["chunk_no"] == len(bucket_chunks) - 1
            )


def check_influence(tables):
    adjacency = brute_force.links(tables["track_catalog"])
    weights = np.array(
        [
            [neighbors[artist] for artist in adjacency]
            for neighbors in adjacency.values()
        ]
    ).reshape((len(adjacency),) * 2)
    expected = np.linalg.solve(
        np.eye(len(adjacency)) - 0.85 * weights / weights.sum(0),
        np.full(len(adjacency), 0.15),
    )
    actual = tables.run(artist_influence)
    assert sorted((row["artist_uri"], row["n_links"]) for row in actual) == sorted(
        (artist, len(neighbors)) for artist, neighbors in adjacency.items()
    )
    assert {row["artist_uri"]: row["score"] for row in actual} == pytest.approx(
        dict(zip(adjacency, expected)), rel=1e-3
    )


def check_recommendations(rows, tables):
    """Assert that each artist's recommendations are the top non-neighbors by maximum two-hop walk probability."""
    train_tracks = [track for track in tables["track_catalog"] if not held_out(track)]
    adjacency = brute_force.links(train_tracks)
    weighted_degree = {
        artist: neighbors.total() for artist, neighbors in adjacency.items()
    }

    recommendations = group_rows(rows, "artist_uri")
    assert recommendations.keys() <= adjacency.keys()
    for artist, neighbors in adjacency.items():
        probs = defaultdict(float)
        for via in neighbors:
            for target in adjacency[via].keys() - adjacency[artist].keys() - {artist}:
                probs[target] = max(
                    probs[target],
                    neighbors[via]
                    / weighted_degree[artist]
                    * (adjacency[via][target] / weighted_degree[via]),
                )
        ranked = sorted(recommendations[artist], key=lambda row: row["rank_no"])
        assert [row["rank_no"] for row in ranked] == list(
            range(1, len({row["related_uri"] for row in ranked}) + 1)
        )
        assert [row["score"] for row in ranked] == sorted(probs.values(), reverse=True)[
            :10
        ]
        assert all(row["score"] == probs[row["related_uri"]] for row in ranked)


def compute_hit_metrics(rows, tables):
    tracks = tables["track_catalog"]
    train, test = (
        brute_force.links([track for track in tracks if held_out(track) == is_test])
        for is_test in (False, True)
    )
    new_neighbors = {
        artist: (test.get(artist, {}).keys() & train.keys()) - neighbors.keys()
        for artist, neighbors in train.items()
    }
    n_test_artists = sum(map(bool, new_neighbors.values()))
    artists_with_hit = {
        row["artist_uri"]
        for row in rows
        if row["related_uri"] in new_neighbors[row["artist_uri"]]
    }
    return {
        "n_test_artists": n_test_artists,
        "hit_share": len(artists_with_hit) / n_test_artists,
    }

"""Tests for the graph jobs on difficult topologies: large cliques, a hub and a long path, spread across partitions."""

from itertools import pairwise
from random import Random

import pytest

from tests import brute_force, laws
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    count_shuffled_rows,
    frame,
    collect_rows,
    session_settings,
    write_tables,
)
from trackmill import schemas
from trackmill.functions.tracks import IS_HELD_OUT
from trackmill.operators import joins
from trackmill.operators.graph.cliques import count_neighbours, explode_memberships
from trackmill.operators.graph.communities import modularity_communities
from trackmill.plans.network import ties
from trackmill.plans.network.related import recommend_and_evaluate, recommend_partners
from trackmill.plans.network.structure import (
    artist_components,
    artist_hops,
    detect_artist_communities,
)

MULTI_PARTITION_CONF = LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "2"}
CLIQUE_SCHEMA = "members array<string>, weight long"


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    rng = Random(3)
    cliques = [
        *(
            range(start, start + size)
            for start, size in [(0, 40), (0, 40), (25, 33), (70, 32)]
        ),
        *(rng.sample(range(150), rng.choice([2, 2, 3])) for _ in range(150)),
        *([149, partner] for partner in rng.choices(range(140), k=150)),
        *pairwise(range(149, 157)),
        range(200, 240),
    ]
    tracks = [
        {
            "uri": f"music:track:{i}{'abc5'[i % 4]}",
            "artists": [{"uri": f"artist-{n}"} for n in clique],
        }
        for i, clique in enumerate(cliques)
    ]
    tracks.append(
        {
            "uri": "music:track:choir7",
            "artists": [{"uri": f"artist-{n}"} for n in range(195, 235)],
        }
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("crowded"), {"track_catalog": tracks}
    )


@pytest.mark.parametrize("query", [artist_components, artist_hops])
def test_graph_traversals_do_not_depend_on_edge_partitioning(
    spark, crowded, monkeypatch, query
):
    monkeypatch.setattr("trackmill.operators.graph.distances._PASSES_BEFORE_PRUNING", 2)
    monkeypatch.setattr("trackmill.operators.graph.components.EDGES_PER_BLOCK", 3)
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(
            crowded.run(query), getattr(brute_force, query.__name__)(crowded)
        )


def test_influence_is_correct_for_large_cliques_without_broadcast(crowded, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    laws.check_influence(crowded)


def test_communities_do_not_depend_on_partitioning(spark, crowded):
    tracks = crowded.frame("track_catalog")
    communities = collect_rows(detect_artist_communities(tracks))
    assert {
        row["n_artists"]
        for row in communities
        if row["artist_uri"] in ("artist-200", "artist-239")
    } == {45}
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(detect_artist_communities(tracks.repartition(3)), communities)


def test_communities_sharing_a_hub_stay_separate_despite_varying_clique_membership(
    spark,
):
    groups = [
        [f"{name}-{i:02d}" for i in range(64)] for name in ("north", "south", "west")
    ]
    cliques = [
        ["conductor", *group[n_absent:]] for group in groups for n_absent in range(5)
    ]
    tracks = frame(
        spark,
        [{"artists": [{"uri": uri} for uri in clique]} for clique in cliques],
        schemas.TRACK,
    )
    community_by_artist = {
        row.artist_uri: row.community_uri
        for row in detect_artist_communities(tracks).collect()
    }
    assert [len({community_by_artist[uri] for uri in group}) for group in groups] == [
        1,
        1,
        1,
    ]
    assert len({community_by_artist[group[0]] for group in groups}) == 3


def test_recommendations_exclude_large_clique_neighbours_and_report_exact_hit_metrics(
    crowded,
):
    recommendations, report = recommend_and_evaluate(crowded.frame("track_catalog"))
    laws.check_recommendations(collect_rows(recommendations), crowded)
    assert report == pytest.approx(
        laws.compute_hit_metrics(collect_rows(recommendations), crowded)
    )


def test_recommendations_do_not_depend_on_held_out_tracks_or_partitioning(
    spark, crowded
):
    tracks = crowded.frame("track_catalog")
    with session_settings(spark, MULTI_PARTITION_CONF):
        train_only_recommendations, _ = recommend_and_evaluate(
            tracks.filter(f"NOT {IS_HELD_OUT}").repartition(3)
        )
    assert_same_rows(recommend_and_evaluate(tracks)[0], train_only_recommendations)


def test_hit_rate_on_sample_is_at_least_one_third(sample):
    recommendations, report = recommend_and_evaluate(sample.frame("track_catalog"))
    assert report == pytest.approx(
        laws.compute_hit_metrics(collect_rows(recommendations), sample)
    )
    assert report["hit_share"] >= 1 / 3


def test_leaf_artist_gets_recommendations_from_adjacent_clique_of_any_size(spark):
    sizes = range(11, 60)
    cliques = [([f"{size}-{i}" for i in range(size)], 1) for size in sizes]
    cliques += [([f"guest of {size}", f"{size}-7"], 1) for size in sizes]
    counts = (
        recommend_partners(explode_memberships(frame(spark, cliques, CLIQUE_SCHEMA)))
        .groupBy("artist_uri")
        .count()
    )
    assert {n for artist, n in counts.collect() if artist.startswith("guest")} == {10}
    assert counts.count() == sum(sizes)


def test_recommendation_shuffle_volume_scales_with_edges_not_walks(spark):
    artists = [f"player-{i}" for i in range(60)]
    cliques = [
        (artists, 1),
        *(([artist, f"guest of {artist}"], 1) for artist in artists),
    ]
    n_edges = sum(len(members) * (len(members) - 1) for members, _ in cliques)
    unmaterialized = recommend_partners.__wrapped__(
        explode_memberships(frame(spark, cliques, CLIQUE_SCHEMA))
    )
    assert n_edges <= count_shuffled_rows(unmaterialized) <= 5 * n_edges
    assert unmaterialized.count() == 2 * len(artists) * 10


def test_recommendations_do_not_depend_on_adjacency_list_page_size(
    crowded, monkeypatch
):
    members = explode_memberships(
        ties.build_artist_cliques(
            crowded.frame("track_catalog").filter(f"NOT {IS_HELD_OUT}")
        )
    )
    unpaged = recommend_partners(members)
    monkeypatch.setattr("trackmill.plans.network.related.TIES_PER_PAGE", 4)
    monkeypatch.setattr("trackmill.plans.network.related.POSITIONS_PER_SLICE", 8)
    paged = collect_rows(recommend_partners(members))
    laws.check_recommendations(paged, crowded)
    assert_same_rows(paged, unpaged)


def test_nearly_identical_large_cliques_scale_with_member_count(spark):
    size = 50_000
    nodes = [str(i) for i in range(size + 1)]
    members = explode_memberships(
        frame(
            spark,
            [(nodes[:-1], 1), (nodes[1:], 1), (["1", "2", "x"], 2)],
            CLIQUE_SCHEMA,
        )
    )
    degree_counts = count_neighbours(members).groupBy("degree").count()
    assert dict(degree_counts.collect()) == {
        size: size - 3,
        size + 1: 2,
        size - 1: 2,
        2: 1,
    }
    recommendation_counts = dict(
        recommend_partners(members).groupBy("artist_uri").count().collect()
    )
    assert recommendation_counts == dict.fromkeys(nodes[3:], 1) | {
        "0": 2,
        nodes[-1]: 2,
        "x": 10,
    }
    assert modularity_communities(members).count() == size + 2

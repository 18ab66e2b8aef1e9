"""Link prediction for recommending new artist collaborations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import IS_HELD_OUT
from trackmill.operators.graph.cliques import (
    count_neighbours,
    find_equivalent_nodes,
    filter_adjacent_pairs,
    explode_memberships,
    build_collapsed_edges,
    collapse_memberships,
)
from trackmill.operators.graph.edges import with_endpoint_values
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordered import (
    POSITIONS_PER_SLICE,
    Ordering,
    get_shuffle_partitions,
    with_preceding_aggregates,
)
from trackmill.operators.ranking import top_k
from trackmill.plans.network.ties import build_artist_cliques
from trackmill.registry import query
from trackmill.sources.tables import read_table
from trackmill.workspace import (
    Metrics,
    run_concurrently,
    keeps_only_result,
    materialize,
)

log = logging.getLogger(__name__)

TIES_PER_PAGE = 256
WALKS_PER_TASK = 1_000_000


def _rank_transitions(memberships: DataFrame, k: int) -> DataFrame:
    """Return edges between node equivalence classes with transition probability (``chance``) and rank (``place``).

    ``depth`` is how many entries of the neighbor's adjacency list, sorted by weight, must be read. An artist of degree
    ``d`` can exclude at most ``d`` entries, so its top ``k`` are among the first ``d + k``. ``is_hub`` marks artists
    whose own adjacency list exceeds one page.
    """
    edges = materialize(build_collapsed_edges(memberships))
    node_stats = (
        memberships.groupBy("node")
        .agg(F.expr("sum(weight * (size - 1)) AS strength"))
        .join(
            edges.groupBy(F.expr("src AS node")).agg(F.expr("count(*) AS n_ties")),
            "node",
        )
        .selectExpr("node", "struct(strength, n_ties) AS artist")
    )
    transitions = with_endpoint_values(edges, node_stats, "artist").selectExpr(
        "src",
        "dst",
        "weight / src_artist.strength AS chance",
        f"least(src_artist.n_ties + {k}, dst_artist.n_ties) AS depth",
        f"src_artist.n_ties > {TIES_PER_PAGE} AS is_hub",
    )
    ordering = Ordering(
        ["src"],
        ["dst"],
        F.expr(f"struct(-chance, if(is_hub, dst div {POSITIONS_PER_SLICE}, 0))"),
    )
    return materialize(
        with_preceding_aggregates(
            materialize(transitions), ordering, sums={"place": "1"}
        )
    )


def _build_neighbor_pages(transitions: DataFrame) -> DataFrame:
    """Return the paginated adjacency lists of each ``src`` node's neighbors, truncated to ``depth``.

    Each page holds ``dst`` and ``chance`` arrays. ``first_chance`` is the probability of the hop to the neighbor.
    The node's own pages are also included, with a null ``first_chance``.
    """
    pages = materialize(
        transitions.groupBy(
            "src", "is_hub", F.expr(f"place div {TIES_PER_PAGE} AS page")
        )
        .agg(F.expr("sort_array(collect_list(struct(place, dst, chance))) AS ties"))
        .selectExpr("src", "is_hub", "page", "ties.dst AS dst", "ties.chance AS chance")
    )
    page_expr = f"explode(sequence(0, (depth - 1) div {TIES_PER_PAGE})) AS page"
    first_hop = transitions.selectExpr(
        "src", "is_hub", "dst AS via", "chance AS first_chance", "depth", page_expr
    )
    second_hop = pages.selectExpr("src AS via", "page", "dst", "chance")
    slice_exprs = (
        f"slice({name}, 1, int(depth - page * {TIES_PER_PAGE})) AS {name}"
        for name in ("dst", "chance")
    )
    return (
        # Spark's size estimates ignore generators, so it might broadcast a side that is far larger than its files.
        join_skewed(first_hop, second_hop.hint("merge"), ["via", "page"])
        .selectExpr("src", "is_hub", "first_chance", *slice_exprs)
        .union(pages.selectExpr("src", "is_hub", "NULL", "dst", "chance"))
    )


def _score_non_adjacent_pairs(pages: DataFrame) -> DataFrame:
    return (
        pages.selectExpr("src", "first_chance", "inline(arrays_zip(dst, chance))")
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(
            F.expr("max(first_chance * chance) AS score"),
            F.expr("any(first_chance IS NULL) AS is_tied"),
        )
        .filter("NOT is_tied")
    )


def _find_best_two_hop_walks(transitions: DataFrame) -> DataFrame:
    """Return non-adjacent ``src`` and ``dst`` pairs with the ``score`` of their most probable two-hop walk.

    Walks far outnumber edges, so pages are repartitioned by artist before being exploded into one row per walk.
    A hub may have too many walks for one task, so its walks are shuffled by both endpoints instead.
    """
    pages = _build_neighbor_pages(transitions)
    n_walks = transitions.select(F.sum("depth")).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(transitions), n_walks // WALKS_PER_TASK + 1
    )
    non_hub_pages = pages.filter("NOT is_hub").repartition(n_partitions, "src")
    return _score_non_adjacent_pairs(non_hub_pages).union(
        _score_non_adjacent_pairs(pages.filter("is_hub"))
    )


@keeps_only_result
def recommend_partners(members: DataFrame, k: int = 10) -> DataFrame:
    """Return each artist's top ``k`` two-hop neighbors, excluding existing collaborators.

    A candidate's ``score`` is the probability of the most likely two-hop walk to it, with transition probabilities
    proportional to edge weight; URI hashes break ties. Scoring is exact and identical for cliques of any size.
    Artists with the same clique memberships are collapsed into one node, and a hub's neighbors are never cross joined.
    """
    node_classes = find_equivalent_nodes(members)
    walks = _find_best_two_hop_walks(
        _rank_transitions(collapse_memberships(members, node_classes), k)
    )
    top_classes = top_k(walks, ["src"], "score", "dst", k).selectExpr(
        "src AS twin", "dst", "score"
    )
    candidates = node_classes.selectExpr(
        "twin AS dst", "node AS related_uri", "xxhash64(node) AS lot"
    )
    top_per_class = top_k(candidates, ["dst"], "lot", "related_uri", k).drop("rank_no")
    top_artists = top_k(
        join_skewed(top_classes, top_per_class, ["dst"]), ["twin"], "score", "lot", k
    )
    return join_skewed(node_classes, top_artists, ["twin"]).selectExpr(
        "node AS artist_uri", "rank_no", "related_uri", "score"
    )


@keeps_only_result
def _select_test_artists(members: DataFrame) -> DataFrame:
    """Return training artists that gain an edge to another training artist when held-out cliques are included."""
    train_degrees = count_neighbours(members.filter("NOT held_out"))
    known_members = join_skewed(members, train_degrees.select("node"), ["node"])
    resized = materialize(
        known_members.withColumn("size", F.expr("count(*) OVER (PARTITION BY clique)"))
    )
    combined_degrees = count_neighbours(resized).withColumnRenamed(
        "degree", "later_degree"
    )
    return (
        train_degrees.join(combined_degrees, "node")
        .filter("later_degree > degree")
        .select("node")
    )


def _compute_hit_rate(
    recommendations: DataFrame, held_out: DataFrame, test_artists: DataFrame
) -> Metrics:
    hits = filter_adjacent_pairs(
        recommendations.selectExpr("artist_uri AS src", "related_uri AS dst"), held_out
    )
    artist_hits = test_artists.join(
        hits.selectExpr("src AS node", "1 AS hit").distinct(), "node", "left"
    )
    return (
        artist_hits.selectExpr(
            "count(*) AS n_test_artists", "avg(coalesce(hit, 0)) AS hit_share"
        )
        .first()
        .asDict()
    )


def recommend_and_evaluate(tracks: DataFrame, k: int = 10) -> tuple[DataFrame, Metrics]:
    """Generate recommendations from the training tracks and evaluate them on the held-out tracks.

    The metrics give the number of training artists that gain an edge to another training artist in the held-out set,
    and the fraction of them for whom at least one new collaborator was recommended (hit rate).
    """
    members = explode_memberships(
        build_artist_cliques(
            tracks.withColumn("held_out", F.expr(IS_HELD_OUT)), "held_out"
        )
    )
    recommendations, test_artists = run_concurrently(
        tracks.sparkSession,
        lambda: recommend_partners(members.filter("NOT held_out"), k),
        lambda: _select_test_artists(members),
    )
    metrics = _compute_hit_rate(
        recommendations, members.filter("held_out"), test_artists
    )
    log.info("related artists on held-out tracks: %s", metrics)
    return recommendations, metrics


@query
def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten likely new collaborators for each artist."""
    recommendations, _ = recommend_and_evaluate(
        read_table(spark, data_dir, "track_catalog")
    )
    return recommendations

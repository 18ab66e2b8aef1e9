"""Louvain-style community detection by multilevel modularity optimization (Blondel et al., 2008).

The graph is stored as memberships: the number of members (``n``) that a community (``node``) has in a ``clique`` of a
given ``size`` and ``weight``. These give each community's exact strength and internal weight for cliques of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.graph.edges import resolve_labels, assign_group_representatives
from trackmill.operators.joins import join_skewed
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics


@keeps_only_result
def modularity_communities(members: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return each ``node`` with its community's ``first_node`` and ``n_nodes``.

    ``members`` holds the memberships of cliques with at least two members. At each level, all communities
    simultaneously choose the move with the highest modularity gain, and the graph is contracted accordingly. Iteration
    stops when a level's estimated gain is below ``min_gain``; a level that does not improve modularity is rolled back.
    The result is deterministic because random priorities are hashes and nothing depends on partitioning.
    """
    (total_weight,) = members.selectExpr(
        "coalesce(sum(weight * (size - 1)), 1)"
    ).first()
    memberships = members.selectExpr("node", "clique", "size", "weight", "1L AS n")
    singletons = members.selectExpr("node", "node AS label").distinct()
    levels, best_modularity = [], -1.0
    while True:
        moves, metrics = materialize_with_metrics(
            _select_best_moves(
                _find_candidate_moves(memberships, len(levels)), total_weight
            ),
            modularity="coalesce(sum(modularity), 0)",
            gain="coalesce(sum(gain), 0)",
        )
        if metrics["modularity"] <= best_modularity:
            levels.pop()
            break
        if metrics["gain"] < min_gain:
            break
        best_modularity = metrics["modularity"]
        levels.append(moves)
        memberships = materialize(
            join_skewed(memberships, moves, ["node"])
            .selectExpr("label AS node", "clique", "size", "weight", "n")
            .groupBy("node", "clique", "size", "weight")
            .agg(F.expr("sum(n) AS n"))
        )
    return assign_group_representatives(
        materialize(resolve_labels(levels or [singletons]).select("node", "label"))
    )


def _find_candidate_moves(memberships: DataFrame, level: int) -> DataFrame:
    """Return the merge targets ``dst`` of each community ``src``, with the total ``weight`` of its edges to them.

    All other communities in a clique form a single target, so every edge is counted without being enumerated. A target
    is identified by the clique's community with the lowest random priority (``lot``), which is sampled with
    probability proportional to strength. Cliques that share a strong community, or are nearly identical, therefore
    aggregate into one target. Summed over a community's rows, ``inner_weight`` gives its internal edge weight.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64(node, {level}), 12) + 1) / {2**52}D"
    communities = (
        memberships.groupBy("node")
        .agg(F.expr("sum(weight * n * (size - 1)) AS strength"))
        .withColumn("lot", F.expr(f"-ln({uniform_sql}) / strength"))
    )
    return (
        join_skewed(memberships, communities, ["node"])
        .selectExpr(
            "*",
            "min(struct(lot, node)) OVER (PARTITION BY clique) AS host",
            "sum(strength) OVER (PARTITION BY clique) AS joint_strength",
        )
        .groupBy(F.expr("node AS src"), F.expr("host.node AS dst"))
        .agg(
            F.expr("max(strength) AS strength"),
            F.expr("max(joint_strength - strength) AS company_strength"),
            F.expr("sum(weight * n * (size - n)) AS weight"),
            F.expr("sum(weight * n * (n - 1)) AS inner_weight"),
        )
    )


def _select_best_moves(candidate_moves: DataFrame, total_weight: int) -> DataFrame:
    """Return each community's next ``label``, estimated ``gain`` and contribution to the current ``modularity``.

    Moves always go to a lower random priority, so two communities never just swap labels.
    """
    gain_sql = (
        f"2 * (weight - strength / {total_weight} * company_strength) / {total_weight}"
    )
    should_move = "best.gain > 0 AND best.dst != src"
    return (
        candidate_moves.groupBy("src")
        .agg(
            F.expr(f"max(struct({gain_sql} AS gain, dst)) AS best"),
            F.expr(
                f"sum(inner_weight) / {total_weight} - pow(max(strength) / {total_weight}, 2) AS modularity"
            ),
        )
        .selectExpr(
            "src AS node",
            f"if({should_move}, best.dst, src) AS label",
            f"if({should_move}, best.gain, 0) AS gain",
            "modularity",
        )
    )

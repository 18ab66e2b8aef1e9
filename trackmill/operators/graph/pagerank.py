"""Weighted PageRank on a graph of cliques, with a guaranteed error bound."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.joins import join_with_size_hint, join_skewed
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics

_MAX_STEPS_PER_JOB = 8
_STATE_BYTES_PER_NODE = 48


@keeps_only_result
def pagerank(
    members: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from the memberships of cliques with at least two members.

    The scores solve ``x = (1 - damping) + damping * P x`` and have a mean of 1. Each step sums the contributions per
    clique and gives each member that sum minus its own contribution, so the cost scales with memberships rather than
    edges. The graph is undirected, so Chebyshev acceleration applies and needs a third of the steps of power
    iteration. Iteration stops when the maximum residual is at most ``tolerance * (1 - damping)``, which bounds the
    relative error of every score by ``tolerance``.
    """
    strengths = members.groupBy("node").agg(
        F.expr("sum(weight * (size - 1)) AS strength")
    )
    nodes, node_stats = materialize_with_metrics(
        strengths.withColumn("node_no", F.monotonically_increasing_id()),
        state_bytes=f"count(*) * {_STATE_BYTES_PER_NODE}",
        mean_strength="coalesce(avg(strength), 1)",
    )
    memberships = materialize(
        join_skewed(members, nodes, ["node"]).select(
            "node_no", "strength", "clique", "weight"
        )
    )
    state = nodes.selectExpr(
        "node_no",
        f"{1 - damping}D + {damping / node_stats['mean_strength']}D * strength AS score",
        "0D AS previous",
        "1D AS momentum",
    )

    target_residual = tolerance * (1 - damping)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    n_steps = _MAX_STEPS_PER_JOB
    while True:
        for _ in range(n_steps):
            state = _step(
                join_with_size_hint(
                    memberships.repartition("clique"),
                    state,
                    ["node_no"],
                    node_stats["state_bytes"],
                ),
                damping,
            )
        state, metrics = materialize_with_metrics(
            state, residual="coalesce(max(abs(received - previous)), 0)"
        )
        if metrics["residual"] <= target_residual:
            return state.join(nodes, "node_no").selectExpr("node", "received AS score")
        n_steps = min(
            _MAX_STEPS_PER_JOB,
            math.ceil(
                math.log(target_residual / metrics["residual"], convergence_rate)
            ),
        )


def _step(member_states: DataFrame, damping: float) -> DataFrame:
    """Compute the next state. Momentum is a column rather than a literal so all steps reuse the same generated code."""
    return (
        member_states.withColumn(
            "pool", F.expr("sum(score / strength) OVER (PARTITION BY clique)")
        )
        .groupBy("node_no")
        .agg(
            F.expr(
                f"{1 - damping}D + {damping}D * sum(weight * (pool - score / strength)) AS received"
            ),
            F.expr("max(score) AS own"),
            F.expr("max(previous) AS older"),
            F.expr("max(momentum) AS push"),
        )
        .selectExpr(
            "node_no",
            "older + push * (received - older) AS score",
            "own AS previous",
            f"1 / (1 - {damping**2 / 4}D * if(push = 1, 2, push)) AS momentum",
            "received",
        )
    )

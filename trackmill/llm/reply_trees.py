"""Flatten reply trees into linear conversations.

A message has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Each leaf defines one
root-to-leaf path. Scores are summed along all paths by pointer jumping (self-joins that double the ancestor distance on
each iteration), so the number of joins a conversation takes part in is logarithmic in its own depth. Only the top paths
are expanded to one row per turn, and message text is attached last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trackmill.llm.texts import sanitized_text
from trackmill.operators.joins import join_skewed, split_groups
from trackmill.operators.ordered import slice_by_range
from trackmill.operators.ranking import top_k
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics

# Conversations with more rows are distributed across tasks. This affects only the query plan, not the results.
MAX_GATHERED_MESSAGES = 4096

# Number of low bits in a monotonically increasing id that hold the row number within the partition.
_ROW_BITS = 33


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages whose parent is the previous row.

    Null turns sort last. Rows with the same turn are all kept and sorted by role and text, treating nulls as empty.
    Unique, consecutive turn numbers are used directly as ids, so only the remaining conversations need sorting.
    """
    df = turns.select(
        "conv_id", "turn", _normalized_role(), sanitized_text().alias("text")
    )
    if not isinstance(df.schema["turn"].dataType, IntegralType):
        return _build_chains_by_sorting(df)
    is_consecutive = F.expr(
        "count(DISTINCT turn) = count(*) AND try_subtract(max(turn), min(turn)) <=> count(*) - 1"
    )
    consecutive, irregular = split_groups(
        df, "conv_id", ~is_consecutive | (F.min("turn") < 0)
    )
    chains = consecutive.selectExpr(
        "conv_id",
        "bigint(turn) AS message_id",
        "role",
        "text",
        "nullif(turn, 0) - 1L AS parent_id",
        "0 AS score",
    )
    return chains.unionByName(_build_chains_by_sorting(irregular))


def select_top_branches(
    messages: DataFrame,
    n_branches: int = 1,
    finish: Callable[[DataFrame], DataFrame] = lambda turns: turns,
) -> DataFrame:
    """Select the turns of each conversation's top ``n_branches`` root-to-leaf paths.

    Returns ``conv_id``, ``branch_no`` (1-based), ``branch_score``, ``n_turns``, ``turn`` (0-based), ``role`` and
    ``text``. Paths are ranked by mean message score, then by length; ties go to the smaller leaf id.

    A message with a null or missing parent is a root. Null scores are treated as 0, null roles and texts as empty, and
    a null ``conv_id`` as a regular conversation. Duplicate ids are resolved by keeping the row with the greatest
    (score, parent, role, text). Messages in a cycle and their descendants have no root and are excluded.

    ``finish`` is applied to the turns of complete conversations. It can group by ``conv_id`` and additional columns
    without reshuffling the text, except for very large conversations.
    """
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    nodes = messages.select(
        "conv_id",
        "message_id",
        F.when(
            parent_id.isNotNull(), F.struct("conv_id", parent_id.alias("message_id"))
        ).alias("above"),
        F.expr("coalesce(nanvl(double(score), 0D), 0D) AS score"),
        _normalized_role(),
        sanitized_text().alias("text"),
    )
    links = nodes.groupBy("conv_id", "message_id").agg(
        F.expr("max(struct(score, above)) AS link")
    )
    paths = _select_top_paths(
        links.selectExpr("struct(conv_id, message_id) AS node", "link.*"), n_branches
    )

    contents = nodes.selectExpr(
        "conv_id",
        "message_id",
        "struct(score, above.message_id, role, text) AS content",
    )
    positions = paths.selectExpr(
        "node.*", "struct(branch_no, branch_score, n_turns, turn) AS place"
    )
    small, large = split_groups(
        contents.unionByName(positions, allowMissingColumns=True),
        "conv_id",
        F.count_if(F.isnull("place")) > MAX_GATHERED_MESSAGES,
    )
    return finish(_attach_message_content(small.repartition("conv_id"))).unionByName(
        finish(_attach_message_content(large))
    )


def _normalized_role() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
        "role"
    )


def _build_chains_by_sorting(df: DataFrame) -> DataFrame:
    df = df.withColumn("is_last", F.isnull("turn"))
    sorted_df, ordering = slice_by_range(
        df, ["conv_id"], ["is_last", "turn", "role", "text"]
    )
    messages = sorted_df.select(
        "conv_id", F.col(ordering.order[0]).alias("message_id"), "role", "text"
    )

    # Ids are consecutive within each sorted partition, so only one row per partition needs to be broadcast. A
    # conversation's first message points to a row in another conversation, which makes that message a root.
    partition_bounds = messages.groupBy(F.shiftright("message_id", _ROW_BITS)).agg(
        F.min("message_id").alias("message_id"), F.max("message_id").alias("last_id")
    )
    boundary_links = partition_bounds.selectExpr(
        "message_id", "lag(last_id) OVER (ORDER BY message_id) AS parent_id"
    )
    return messages.join(F.broadcast(boundary_links), "message_id", "left").selectExpr(
        *messages.columns,
        "coalesce(parent_id, message_id - 1) AS parent_id",
        "0 AS score",
    )


def _attach_message_content(df: DataFrame) -> DataFrame:
    """Attach message ``content`` to each ``place``. Unlike a join, this preserves partitioning by conversation."""
    messages = df.groupBy("conv_id", "message_id").agg(
        F.max("content").alias("content"), F.collect_list("place").alias("places")
    )
    turns = messages.withColumn("place", F.explode("places"))
    return turns.select("conv_id", "place.*", "content.role", "content.text")


@keeps_only_result
def _select_top_paths(links: DataFrame, n_branches: int) -> DataFrame:
    """Return each ``node`` on the top-ranked paths, with its branch and ``turn``."""
    links = materialize(links)
    totals, jump_tables = _compute_path_totals(links)
    leaves = totals.join(
        links.selectExpr("above AS node").distinct(), "node", "anti"
    ).selectExpr("node.conv_id", "node", "total / n_turns AS branch_score", "n_turns")
    ranked = top_k(
        leaves, ["conv_id"], F.struct("branch_score", "n_turns"), "node", n_branches
    )
    top_leaves = materialize(
        ranked.selectExpr(
            "rank_no AS branch_no",
            "branch_score",
            "n_turns",
            "node",
            "n_turns - 1 AS turn",
        )
    )

    # Each distance from the leaf has a unique binary representation, so every turn is visited exactly once. A path
    # enters the loop at the largest jump that fits its length.
    paths = top_leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        distance = 1 << level
        node_and_ancestor = f"array(struct(node, turn), struct(above AS node, turn - {distance} AS turn))"
        paths = (
            paths.union(
                top_leaves.filter(F.col("n_turns").between(distance + 1, 2 * distance))
            )
            .join(jump_table, "node", "left")
            .selectExpr(
                "branch_no", "branch_score", "n_turns", f"inline({node_and_ancestor})"
            )
            .filter("turn >= 0")
        )
    return paths.union(top_leaves.filter("n_turns = 1"))


def _compute_path_totals(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's ``total`` score and ``n_turns`` from its root, and a list of jump tables.

    Jump table k maps each ``node`` to its ancestor 2^k levels up (``above``).
    """
    columns = ["node", "above", "total", "n_turns"]
    active = nodes.selectExpr("node", "above", "score AS total", "1L AS n_turns")
    jump_tables = []
    resolved = resolved_targets = active.filter("above IS NULL")
    while True:
        active = active.filter("above IS NOT NULL").select(*columns)
        jump_tables.append(active.select("node", "above"))
        ancestors = active.union(resolved_targets).selectExpr(
            "node AS above", "struct(above, total, n_turns) AS ahead"
        )
        active, metrics = materialize_with_metrics(
            join_skewed(active, ancestors, ["above"], "left").selectExpr(
                "node",
                "ahead.above",
                "total + coalesce(ahead.total, 0) AS total",
                "n_turns + coalesce(ahead.n_turns, 0) AS n_turns",
                "if(ahead IS NOT NULL AND ahead.above IS NULL, struct(above AS node, ahead), NULL) AS landing",
            ),
            n_arrived="count_if(above IS NULL)",
            n_climbing="count(above)",
        )
        newly_resolved = active.filter("above IS NULL").select(*columns)
        resolved = resolved.union(newly_resolved)
        # If no node reached a root in this iteration, all remaining nodes are in a cycle or descend from one.
        if not metrics["n_climbing"] or not metrics["n_arrived"]:
            return resolved, jump_tables
        # Prune resolved nodes that no jump targeted: they have no descendant this deep, so no longer jump needs them.
        matched_targets = active.filter("landing IS NOT NULL").select(
            "landing.node", "landing.ahead.*"
        )
        resolved_targets = newly_resolved.union(matched_targets.distinct())

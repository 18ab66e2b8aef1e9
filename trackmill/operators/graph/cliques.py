"""Graphs represented as cliques: each row has distinct ``members`` and a ``weight`` added to every edge between them.

A clique of n members implies n(n - 1) directed edges. These functions answer queries about those edges from just the n
membership rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.graph.edges import with_endpoint_values
from trackmill.operators.joins import join_skewed
from trackmill.operators.pairs import explode_pairs
from trackmill.workspace import keeps_only_result, materialize


def explode_memberships(cliques: DataFrame) -> DataFrame:
    """Return one row per clique member with ``node``, a ``clique`` id, and the clique's ``size`` and other columns.

    The result is materialized because the generated clique ids are nondeterministic.
    """
    with_ids = cliques.selectExpr(
        "monotonically_increasing_id() AS clique", "size(members) AS size", "*"
    )
    return materialize(
        with_ids.selectExpr("explode(members) AS node", "* EXCEPT (members)")
    )


def find_equivalent_nodes(members: DataFrame) -> DataFrame:
    """Return each ``node`` with the id (``twin``) and size (``n_twins``) of its equivalence class.

    Nodes are equivalent if they belong to exactly the same cliques, compared by 128-bit digest. They have the same
    edges, so the smallest node (``is_least``) can represent the class. Class ids increase with the hash of that node
    and are much cheaper to shuffle than node names. They are materialized because they are nondeterministic.
    """
    digests = (
        F.bit_xor(F.xxhash64("clique", F.lit(half))).alias(half)
        for half in ("left", "right")
    )
    nodes = materialize(
        members.groupBy("node").agg(F.struct(*digests).alias("cliques"))
    )
    classes = nodes.groupBy("cliques").agg(
        F.min("node").alias("least"), F.count("*").alias("n_twins")
    )
    with_ids = classes.orderBy(F.xxhash64("least"), "least").withColumn(
        "twin", F.monotonically_increasing_id()
    )
    node_classes = join_skewed(nodes, materialize(with_ids), ["cliques"])
    return materialize(
        node_classes.selectExpr("node", "twin", "n_twins", "node = least AS is_least")
    )


def collapse_memberships(members: DataFrame, node_classes: DataFrame) -> DataFrame:
    """Collapse memberships by equivalence class, with the class id as ``node`` and its size as ``n_twins``."""
    representatives = join_skewed(members, node_classes.filter("is_least"), ["node"])
    return materialize(
        representatives.selectExpr("twin AS node", "* EXCEPT (node, twin, is_least)")
    )


@keeps_only_result
def count_neighbours(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree``, the number of other nodes it shares a clique with.

    The degree is computed once per equivalence class. The class's largest clique (``home``) is counted from its size
    alone. Only the classes in its other cliques are enumerated, to find the neighbours outside the largest clique.
    """
    node_classes = find_equivalent_nodes(members)
    # Force a sort-merge join: numeric files are so compact that Spark might otherwise broadcast millions of rows.
    memberships = collapse_memberships(members, node_classes).hint("merge")
    largest_cliques = memberships.groupBy("node").agg(
        F.expr("max(struct(size, clique)) AS home")
    )
    neighbour_lists = (
        join_skewed(memberships, largest_cliques, ["node"])
        .groupBy("clique")
        .agg(
            F.expr(
                "collect_list(if(clique = home.clique, NULL, struct(node, home.clique))) AS visitor"
            ),
            F.expr("collect_list(struct(node AS met, n_twins)) AS others"),
        )
    )
    extra_neighbour_counts = (
        explode_pairs(neighbour_lists.drop("clique"), "visitor", "others")
        .select("visitor.*", "others.*")
        .distinct()
        .join(
            memberships.selectExpr("clique", "node AS met", "true AS at_home"),
            ["clique", "met"],
            "left",
        )
        .groupBy("node")
        .agg(F.expr("sum(if(at_home, 0, n_twins)) AS n_further"))
    )
    degrees = largest_cliques.join(extra_neighbour_counts, "node", "left").selectExpr(
        "node AS twin", "home.size - 1 + coalesce(n_further, 0) AS degree"
    )
    return join_skewed(node_classes, degrees, ["twin"]).select("node", "degree")


def filter_adjacent_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose endpoints share a clique, probing from the endpoint with fewer cliques."""
    clique_counts = members.groupBy("node").count()
    probes = (
        with_endpoint_values(pairs.select("src", "dst"), clique_counts, "count")
        .filter("src_count IS NOT NULL AND dst_count IS NOT NULL")
        .selectExpr("src", "dst", "if(src_count <= dst_count, src, dst) AS node")
        .withColumn("other", F.expr("if(node = src, dst, src)"))
    )
    other_members = members.selectExpr("clique", "node AS other")
    shared_cliques = join_skewed(
        join_skewed(probes, members, ["node"]), other_members, ["clique", "other"]
    )
    return shared_cliques.select("src", "dst").distinct()


def build_collapsed_edges(memberships: DataFrame) -> DataFrame:
    """Build edges ``(src, dst, weight)`` in both directions from the output of :func:`collapse_memberships`."""
    cliques = memberships.groupBy("clique", "weight").agg(
        F.collect_list("node").alias("src")
    )
    edges = explode_pairs(
        cliques.selectExpr("src", "src AS dst", "weight"), "src", "dst"
    ).filter("src != dst")
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))

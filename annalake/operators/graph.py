"""Graph algorithms for nodes connected by shared tokens.

The input is always ``memberships``: distinct (``node``, ``token``) rows. A token's members are never expanded
into all pairs, so the cost is linear in its row count even if a third of all nodes share it. Each iteration
is materialized to shared storage, which truncates the lineage and tolerates executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.operators.combine import null_safe_join, union_all, null_safe_anti_join
from annalake.session import materialize

# Number of iteration results to union before compacting them into a single table.
PASSES_PER_UNION = 32

# Number of hops after which the search prunes the memberships of already expanded nodes.
HOPS_PER_PRUNING = 3


def find_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships of tokens shared by multiple nodes, with each token's minimum node as ``hub``."""
    node_bounds = memberships.groupBy("token").agg(
        F.expr("min(node) AS hub"), F.expr("max(node) AS last")
    )
    return null_safe_join(
        memberships, node_bounds.filter("hub < last").drop("last"), ["token"]
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Each iteration hashes the nodes with a new salt, maps every node to the lowest-hashing node among itself
    and its neighbours, and contracts the graph accordingly. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain converges in a logarithmic number of iterations (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(
        find_shared_memberships(memberships)
        .filter("node != hub")
        .selectExpr("hub AS a", "node AS b")
    )
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        representative = F.expr(
            f"min_by(near, xxhash64(near, {len(mappings)})) AS component"
        )
        mappings.append(adjacency.groupBy("node").agg(representative))
        for endpoint in ("a", "b"):
            edges = null_safe_join(
                edges, mappings[-1].toDF(endpoint, f"{endpoint}_leader"), [endpoint]
            )
        edges = materialize(
            edges.filter("a_leader != b_leader")
            .selectExpr(
                "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
            )
            .distinct()
        )

    # Propagate labels backwards from the last iteration, so each join is only as large as that iteration's graph.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        relabelled = null_safe_join(
            mapping, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable non-origin ``node``.

    Runs a multi-source breadth-first search until the frontier is empty, breaking ties by the smallest origin.
    A node's neighbours are at the same or an adjacent level, so only the last two frontiers are needed to
    identify unvisited nodes. Memberships of already expanded nodes are pruned every few hops.
    """
    edges = materialize(find_shared_memberships(memberships).drop("hub"))
    frontier = materialize(origins.selectExpr("node", "0 AS hops", "node AS origin"))
    previous_frontier = frontier.limit(0)
    results = [frontier.limit(0)]
    expanded = []
    for hops in count(1):
        tokens = (
            frontier.join(edges, "node")
            .groupBy("token")
            .agg(F.expr("min(origin) AS origin"))
        )
        neighbours = null_safe_join(edges, tokens, ["token"]).selectExpr(
            "node", f"{hops} AS hops", "origin"
        )
        candidates_by_node = union_all(
            [neighbours, frontier, previous_frontier]
        ).groupBy("node")
        nearest = candidates_by_node.agg(
            F.expr("min(hops) AS hops"), F.expr("min(origin) AS origin")
        )
        previous_frontier = frontier
        frontier = materialize(nearest.filter(f"hops = {hops}"))
        if frontier.isEmpty():
            break
        results.append(frontier)
        expanded.append(previous_frontier)
        if len(expanded) == HOPS_PER_PRUNING:
            edges = materialize(
                null_safe_anti_join(edges, union_all(expanded), ["node"])
            )
            expanded = []
        if len(results) == PASSES_PER_UNION:
            results = [materialize(union_all(results))]
    return union_all(results)

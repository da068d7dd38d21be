"""Connected components over the edges produced by the near-duplicate operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges from ``a`` to ``b`` with a representative node of its ``component``.

    In each iteration, every node picks one of the nodes it points to as its parent, and the graph is contracted
    along those edges. Duplicate groups arrive as stars pointing to their centres and collapse in the first
    iteration. Later iterations rehash the nodes and direct each edge to the lower hash, which shrinks even a chain
    by a constant fraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"))
    parent_mappings = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr("stack(2, a, b, b, b) AS (node, near)")
        parent = F.expr(
            f"min_by(near, xxhash64(near, {len(parent_mappings)})) AS component"
        )
        parent_mappings.append(materialize(neighbours.groupBy("node").agg(parent)))
        contracted_edges = (
            edges.join(parent_mappings[-1].toDF("a", "x"), "a")
            .join(parent_mappings[-1].toDF("b", "y"), "b")
            .filter("x != y")
        )
        points_to_y = (
            f"xxhash64(y, {len(parent_mappings)}) < xxhash64(x, {len(parent_mappings)})"
        )
        edges = materialize(
            contracted_edges.selectExpr(
                f"if({points_to_y}, x, y) AS a", f"if({points_to_y}, y, x) AS b"
            ).distinct()
        )

    labels = (
        parent_mappings.pop() if parent_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(parent_mappings):
        labels = merged(mapping, labels)
    return materialize(labels) if parent_mappings else labels


def merged(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap the ``component`` column of ``df`` through ``labels``, leaving unmatched values unchanged."""
    joined = df.join(labels.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        *df.columns
    )

import random

from annalake.operators import graph
from tests.support.compare import assert_rows_equal

MEMBERSHIP_SCHEMA = "node bigint, token string"


def make_chain_memberships(nodes):
    return [(node, f"{a}-{b}") for a, b in zip(nodes, nodes[1:]) for node in (a, b)]


def test_connected_components_converge_quickly_on_long_chain_and_high_degree_token(
    spark, monkeypatch
):
    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    chain_nodes = list(range(500))
    clique_nodes = list(range(1000, 1300))
    memberships = (
        make_chain_memberships(chain_nodes)
        + [(node, "shared") for node in clique_nodes]
        + [(-1, "alone")]
    )

    nodes_by_component = {}
    for node, component in graph.connected_components(
        spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain_nodes,
        clique_nodes,
    ]
    assert len(materialize_calls) < 30


def test_nearest_origins_match_bfs_from_each_origin(spark, monkeypatch):
    monkeypatch.setattr(graph, "PASSES_PER_UNION", 3)
    rng = random.Random(3)
    memberships = sorted(
        {(rng.randrange(90), str(rng.randrange(70))) for _ in range(170)}
    )
    memberships += (
        make_chain_memberships([0, *range(100, 112)])
        + make_chain_memberships([1, 200, 201, 202, 2])
        + make_chain_memberships([300, 301, 302, 300])
    )
    origins = [0, 1, 2, 999]

    nearest_by_node = {}
    for origin in origins:
        frontier, visited, hops = {origin}, set(), 0
        while frontier:
            nearest_by_node |= {
                node: min(nearest_by_node.get(node, (hops, origin)), (hops, origin))
                for node in frontier
            }
            visited |= frontier
            tokens = {token for node, token in memberships if node in frontier}
            frontier, hops = {
                node for node, token in memberships if token in tokens
            } - visited, hops + 1

    result_df = graph.find_nearest_origins(
        spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA),
        spark.createDataFrame(zip(origins), "node bigint"),
    )
    assert_rows_equal(
        result_df,
        [
            (node, *nearest)
            for node, nearest in nearest_by_node.items()
            if node not in origins
        ],
    )


def test_bfs_prunes_visited_edges(spark, monkeypatch):
    edge_counts = []
    original_materialize = graph.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "token" in df.columns:
            edge_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = spark.createDataFrame(
        make_chain_memberships(list(range(8))), MEMBERSHIP_SCHEMA
    )
    result_df = graph.find_nearest_origins(
        edges_df, spark.createDataFrame([(0,)], "node bigint")
    )
    assert_rows_equal(result_df, [(node, node, 0) for node in range(1, 8)])
    assert edge_counts == [14, 9, 3]

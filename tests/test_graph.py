"""Graph analyses against brute-force computations in plain Python."""

import numpy as np
import pytest

from ledgerlens.operators.graph import connected_components, directed_triangles, neighbour_pairs
from ledgerlens.sources.tables import load_scams, load_transactions
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def tx(spark, scale):
    return load_transactions(spark, tables_dir(scale))


@pytest.fixture(scope="module")
def pairs(tx):
    rows = tx.select("from_address", "to_address").collect()
    return [(r[0], r[1]) for r in rows]


def _graph(pairs):
    nodes = sorted({a for p in pairs for a in p if a is not None})
    edges = sorted({(a, b) for a, b in pairs if a is not None and b is not None and a != b})
    return nodes, edges


def test_pagerank_paths_agree(spark, tx):
    from ledgerlens.operators.graph import graph_nodes, pagerank, transfer_edges
    nodes, edges = graph_nodes(tx), transfer_edges(tx)
    small = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    large = {r.node: r.rank for r in pagerank(nodes, edges, broadcast_max_nodes=0).collect()}
    assert small.keys() == large.keys()
    assert all(abs(small[k] - large[k]) <= 1e-6 * small[k] for k in small)


def test_id_mapping_paths_agree(tx):
    from ledgerlens.operators.graph import edges_to_ids, graph_nodes, index_nodes, transfer_edges
    index = index_nodes(graph_nodes(tx))
    edges = transfer_edges(tx)
    small = sorted(tuple(r) for r in edges_to_ids(edges, index).collect())
    large = sorted(tuple(r) for r in edges_to_ids(edges, index, broadcast_max_nodes=0).collect())
    assert small == large and len(small) == edges.count()


def test_component_paths_agree(tx):
    from ledgerlens.operators.graph import graph_nodes, transfer_edges
    nodes, edges = graph_nodes(tx), transfer_edges(tx)
    small = sorted(connected_components(nodes, edges).collect())
    large = sorted(connected_components(nodes, edges, broadcast_max_nodes=0).collect())
    assert small == large


@pytest.mark.parametrize("broadcast_max_nodes", [0, 1000])
def test_merged_components_are_the_components(spark, broadcast_max_nodes):
    from ledgerlens.operators.graph import merged_components
    links = [(5, 9), (9, 2), (2, 7), (7, 1), (20, 30), (30, 20), (40, 41), (43, 42), (41, 43)]
    nodes = spark.createDataFrame([(n,) for n in sorted({n for e in links for n in e} | {99})], "node long")
    found = merged_components(nodes, spark.createDataFrame(links, "src long, dst long"), broadcast_max_nodes)
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys((1, 2, 5, 7, 9), 1), 20: 20, 30: 20, **dict.fromkeys((40, 41, 42, 43), 40), 99: 99}


def test_pagerank_needs_few_steps_on_a_mixing_graph(spark):
    """Everyone pays 16 scattered others, so ranks settle long before the
    damping alone would make them."""
    from ledgerlens.operators.graph import pagerank
    edges = spark.range(16000).selectExpr("id % 1000 AS src", "pmod(xxhash64(id), 1000) AS dst").where("src <> dst").distinct()
    ranks = pagerank(spark.range(1000).toDF("node"), edges, max_iter=25).collect()
    assert len(ranks) == 1000 and abs(sum(r["rank"] for r in ranks) - 1) < 1e-9


def test_hashed_graph_names_every_address_once(tx, pairs):
    from ledgerlens.operators.graph import hashed_graph
    index, edges = hashed_graph(tx)
    names = {r.id: r.node for r in index.collect()}
    nodes, expected = _graph(pairs)
    assert sorted(names.values()) == nodes
    assert sorted((names[r.src], names[r.dst]) for r in edges.collect()) == expected


def test_components_of_a_long_chain(spark):
    # A path graph needs many label-propagation rounds but few star rounds.
    names = [f"n{i:04d}" for i in range(300)]
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(299)], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names + ["lonely"]], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {**{n: "n0000" for n in names}, "lonely": "lonely"}


def test_triangle_paths_agree(tx):
    from ledgerlens.operators.graph import transfer_edges
    edges = transfer_edges(tx)
    small = sorted(tuple(r) for r in directed_triangles(edges).collect())
    large = sorted(tuple(r) for r in directed_triangles(edges, broadcast_max_nodes=0).collect())
    assert small == large


@pytest.mark.parametrize("block", [1, 3, 100])
def test_neighbours_meet_once_in_blocks(spark, block):
    near = spark.createDataFrame([("hub", i) for i in range(10)] + [("leaf", 1), ("other", 4), ("other", 2)], "x string, y long")
    met = neighbour_pairs(near, block)
    got = sorted((r["x"], r["y"], r["z"]) for r in met.collect())
    assert got == sorted([("hub", i, j) for j in range(10) for i in range(j)] + [("other", 2, 4)])


def test_triangles_between_busy_nodes(spark):
    """Two hubs with 3,000 common neighbours: every one closes a cycle."""
    edges = spark.range(3000).selectExpr("stack(2, 1L, id + 10, id + 10, 2L) AS (src, dst)")
    edges = edges.unionByName(spark.createDataFrame([(2, 1), (5000, 5001)], "src long, dst long"))
    got = {tuple(r) for r in directed_triangles(edges, block=100).collect()}
    assert got == {(1, n + 10, 2) for n in range(3000)}


def test_triangles_on_hand_made_graph(spark):
    # a->b->c->a is a cycle; a->b, b->d, a->d is not; x<->y pays back and forth only.
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("b", "d"), ("a", "d"), ("x", "y"), ("y", "x")],
        "src string, dst string")
    got = {tuple(r) for r in directed_triangles(edges).collect()}
    assert got == {("a", "b", "c")}


def test_split_hot_join_equals_plain_join(spark):
    from ledgerlens.operators.joins import hot_keys, split_hot_join
    # One made-up sender holds most edges; the others are rare.
    edges = spark.createDataFrame([("hub", f"d{i}") for i in range(500)]
                                  + [(f"s{i}", f"d{i}") for i in range(50)], "src string, dst string")
    ranks = spark.createDataFrame([("hub", 1.0)] + [(f"s{i}", float(i)) for i in range(50)],
                                  "src string, x double")
    hot = hot_keys(edges, "src", 0.1)
    assert [r.src for r in hot.collect()] == ["hub"]
    got = sorted(tuple(r) for r in split_hot_join(edges, ranks, "src", hot).collect())
    assert got == sorted(tuple(r) for r in edges.join(ranks, "src").collect())


def test_partitioned_checkpoint_is_not_shuffled_again(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.graph import partitioned_checkpoint
    edges = spark.range(0, 5000).select((F.col("id") % 97).alias("src"), (F.col("id") % 101).alias("dst"))
    static = partitioned_checkpoint(edges, "src", 8)
    ranks = spark.range(0, 97).select(F.col("id").alias("src"), F.lit(1.0).alias("x"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = static.join(ranks.repartition(8, "src"), "src")
        text = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
            joined._jdf.queryExecution(), "simple")
        assert joined.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert text.count("Exchange") == 1

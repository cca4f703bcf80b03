"""Graph algorithms on the transfer graph, written as DataFrame joins and
aggregations.

Iterative algorithms cut their lineage with ``checkpoint()`` into the
session's checkpoint folder after every step, so a lost executor costs one
step, not the whole computation, and plans stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import hot_keys, left_lookup, split_hot_join, split_hot_semi_join
from ledgerlens.session import checkpoint_dir, reliable_checkpoint


# Up to this many nodes (counted first), per-node tables (the id index,
# ranks, minimum neighbours, degrees) are broadcast to every edge partition;
# beyond it the edges stay partitioned and hot nodes are taken apart.
BROADCAST_RANKS_MAX_NODES = 2_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    return reliable_checkpoint(df)


def partitioned_checkpoint(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned into ``partitions`` and sorted by
    ``key``, keeping that layout for later plans.

    A static side checkpointed this way joins a side repartitioned the same
    way without being shuffled or sorted again, which is what an iterative
    job wants for its largest, unchanging table.  Adaptive execution is
    switched off for this one action only, so the layout is the declared one
    and is recorded with the checkpoint.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(partitions, key).sortWithinPartitions(key).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def transfer_edges(tx: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` between different, non-NULL
    addresses."""
    return (tx.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
                     & (F.col("from_address") != F.col("to_address")))
            .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
            .distinct())


def graph_nodes(tx: DataFrame) -> DataFrame:
    """Distinct non-NULL addresses in either role, as ``node``."""
    pair = F.array(F.col("from_address"), F.col("to_address"))
    return (tx.select(F.explode(pair).alias("node")).where(F.col("node").isNotNull()).distinct())


def index_nodes(nodes: DataFrame) -> DataFrame:
    """Each ``node`` with a 64-bit ``id`` that increases with the node's text
    order, so the smallest id is the smallest address.

    Ids come from a range-partitioned sort, whose partitions are ordered,
    and ``monotonically_increasing_id``, which increases inside and across
    partitions; the mapping is checkpointed so it never changes when a
    partition is recomputed.  Joins and shuffles on 8-byte ids are far
    cheaper than on 42-character addresses.
    """
    ordered = nodes.select("node").orderBy("node")
    return _checkpoint(ordered.withColumn("id", F.monotonically_increasing_id()))


def hashed_graph(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The transfer graph on 64-bit hashes of the addresses: (``node`` with its
    ``id``, distinct edges ``src``, ``dst`` between different ids).

    Each transfer knows its ids by itself, so addresses are never joined to
    edges.  Ids have no order; should two addresses share one, all are hashed
    anew.
    """
    nodes = _checkpoint(graph_nodes(tx))
    for salt in count():
        index = nodes.withColumn("id", F.xxhash64(F.lit(salt), "node"))
        if index.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            break
    edges = (tx.where("from_address <> to_address")
             .select(F.xxhash64(F.lit(salt), "from_address").alias("src"), F.xxhash64(F.lit(salt), "to_address").alias("dst")))
    return index, _checkpoint(edges.distinct())


def edges_to_ids(edges: DataFrame, index: DataFrame,
                 broadcast_max_nodes: int = BROADCAST_RANKS_MAX_NODES, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the ``src`` and ``dst`` addresses of edges by their ids, keeping
    the columns ``keep``.

    Up to ``broadcast_max_nodes`` nodes (counted) the index is broadcast;
    beyond, hot senders and recipients (an exchange, a token contract) meet
    a broadcast of their own ids, so neither join piles a hub into one task.
    """
    by_src = index.select(F.col("node").alias("src"), F.col("id").alias("src_id"))
    by_dst = index.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
    if index.count() <= broadcast_max_nodes:
        return (edges.join(F.broadcast(by_src), "src").join(F.broadcast(by_dst), "dst")
                .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), *keep))
    with_src = split_hot_join(edges, by_src, "src", _checkpoint(hot_keys(edges, "src")))
    with_both = split_hot_join(with_src, by_dst, "dst", _checkpoint(hot_keys(edges, "dst")))
    return with_both.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), *keep)


def ids_to_nodes(df: DataFrame, index: DataFrame, columns) -> DataFrame:
    """Replace id columns of a (small or per-node) result by their addresses."""
    out = df
    for c in columns:
        lookup = index.select(F.col("id").alias(c), F.col("node").alias(f"_{c}"))
        out = out.join(lookup, c).drop(c).withColumnRenamed(f"_{c}", c)
    return out


# ------------------------------------------------------------------ PageRank

def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-7, max_iter: int = 1000,
             broadcast_max_nodes: int = BROADCAST_RANKS_MAX_NODES) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly.

    Nodes without out-edges pass nothing on, so only the others take part in
    the steps.  Their ranks are kept at a sum of 1: what a step does not pass
    on among them is spread evenly over them.  This leaves their proportions
    as they are in the whole graph, and the error falls with the second
    eigenvalue of the graph, not with the damping alone.  The loop stops when
    the largest relative change of a step is below ``tol``; one more step over
    all edges then gives every node its rank.  Raises if ``max_iter`` steps do
    not converge.

    Columns: ``node``, ``rank``; ranks sum to 1.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    payers = _checkpoint(edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    n_payers = payers.count()
    if n_payers == 0:
        return nodes.select("node", F.lit(1.0 / n).alias("rank"))
    to_payers = left_lookup(edges, payers.select(F.col("src").alias("dst"), F.lit(True).alias("inner")), "dst", broadcast_max_nodes)
    links = to_payers.select("src", "dst", F.coalesce("inner", F.lit(False)).alias("inner"))
    small = n <= broadcast_max_nodes
    if small:
        # Few nodes (counted above): every step broadcasts the ranks to the
        # edges, so neither side is shuffled.
        all_links = _checkpoint(links)
    else:
        # The edges never change: split them once into those of hot senders
        # (exchanges, pools; met through a broadcast of their few ranks) and
        # the rest, kept hash-partitioned by sender so that each step
        # shuffles only the ranks, never the edges.
        hot_b = F.broadcast(_checkpoint(payers.where(F.col("deg") >= edges.count() / 1000).select("src")))
        hot_links = _checkpoint(links.join(hot_b, "src", "left_semi"))
        cold_links = partitioned_checkpoint(links.join(hot_b, "src", "left_anti"), "src", parts)

    def passed_on(ranks: DataFrame, which: str) -> DataFrame:
        """What each ``node`` gets over its in-edges."""
        shares = ranks.select("src", (F.lit(damping) * F.col("x") / F.col("deg")).alias("share"))
        if small:
            sent = all_links.where(which).join(F.broadcast(shares), "src")
        else:
            sent = (hot_links.where(which).join(F.broadcast(shares.join(hot_b, "src", "left_semi")), "src")
                    .unionByName(cold_links.where(which).join(shares.repartition(parts, "src"), "src")))
        return sent.groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("incoming"))

    x = payers.withColumn("x", F.lit(1.0 / n_payers))
    for _ in range(max_iter):
        got = passed_on(x, "inner").withColumnRenamed("node", "src")
        step = _checkpoint(x.join(got, "src", "left").select("src", "deg", F.col("x").alias("last"), F.coalesce("incoming", F.lit(0.0)).alias("y")))
        spread = (1.0 - step.agg(F.sum("y")).first()[0]) / n_payers
        now = F.col("y") + F.lit(spread)
        change = step.agg(F.max(F.abs(now - F.col("last")) / now)).first()[0]
        x = step.select("src", "deg", now.alias("x"))
        if change < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    ranks = _checkpoint(nodes.join(passed_on(x, "true"), "node", "left")
                        .select("node", (F.lit(spread) + F.coalesce("incoming", F.lit(0.0))).alias("x")))
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))


# ------------------------------------------------------- connected components

def _undirected(pairs: DataFrame) -> DataFrame:
    """Both directions of each pair, without self-loops, de-duplicated."""
    both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _join_per_node(big: DataFrame, per_node: DataFrame, broadcast: bool) -> DataFrame:
    """Join edges to a table with one row per node ``u``: broadcast when the
    node count was checked to be small, else with hot nodes taken apart."""
    if broadcast:
        return big.join(F.broadcast(per_node), "u")
    return split_hot_join(big, per_node, "u", _checkpoint(hot_keys(big, "u")))


def _large_star(e: DataFrame, broadcast: bool = False) -> DataFrame:
    m = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    larger = e.where(F.col("v") > F.col("u"))
    joined = _join_per_node(larger, m, broadcast)
    return _undirected(joined.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame, broadcast: bool = False) -> DataFrame:
    smaller = e.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    joined = _join_per_node(smaller, m, broadcast)
    linked = joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _undirected(linked.unionByName(own))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a node to the smallest node of its
    component: each node has at most one smaller neighbour, and that
    neighbour has none."""
    down = e.where(F.col("u") > F.col("v"))
    per_node = down.groupBy("u").agg(F.count(F.lit(1)).alias("k"), F.min("v").alias("c"))
    if per_node.where(F.col("k") > 1).limit(1).count() > 0:
        return False
    centers = per_node.select(F.col("c").alias("node")).distinct()
    has_smaller = per_node.select(F.col("u").alias("node"))
    return centers.join(has_smaller, "node", "left_semi").limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000,
                         broadcast_max_nodes: int = BROADCAST_RANKS_MAX_NODES) -> DataFrame:
    """Each node with the smallest node (raw text order) of its connected
    component, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which need a
    logarithmic number of rounds, until the edges form stars around each
    component's minimum.  Up to ``broadcast_max_nodes`` nodes (counted
    first) the per-node tables of each step are broadcast; beyond, hot nodes
    are taken apart.  Columns: ``node``, ``component``.
    """
    small = nodes.count() <= broadcast_max_nodes
    e = _checkpoint(_undirected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _checkpoint(_large_star(e, small))
        e = _checkpoint(_small_star(e, small))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    label = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    joined = nodes.join(label, nodes["node"] == label["u"], "left")
    return joined.select("node", F.coalesce("component", "node").alias("component"))


def merged_components(nodes: DataFrame, edges: DataFrame,
                      broadcast_max_nodes: int = BROADCAST_RANKS_MAX_NODES) -> DataFrame:
    """:func:`connected_components` for graphs with many edges a node.

    First every node is merged into its smallest neighbour, if that is
    smaller.  Nodes that others were merged into are linked if any of these
    were, so components stay the same while most edges fall together, and only
    the few left go through the rounds.
    """
    both = F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")), F.struct(F.col("dst").alias("u"), F.col("src").alias("v")))
    near = _checkpoint(edges.select(F.inline(both)).groupBy("u")
                       .agg(F.least(F.col("u"), F.min("v")).alias("into"), F.count(F.lit(1)).alias("n")))
    hot = _checkpoint(near.where(F.col("n") >= edges.count() / 1000).select("u"))
    small = near.count() <= broadcast_max_nodes

    def merged(rows: DataFrame, end: str) -> DataFrame:
        at = rows.withColumnRenamed(end, "u")
        into = near.select("u", F.col("into").alias(end))
        return (at.join(F.broadcast(into), "u") if small else split_hot_join(at, into, "u", hot)).drop("u")

    links = _checkpoint(merged(merged(edges.select("src", "dst"), "src"), "dst").where("src <> dst").distinct())
    left = near.select(F.col("into").alias("node")).distinct()
    found = _checkpoint(connected_components(left, links, broadcast_max_nodes=broadcast_max_nodes).withColumnRenamed("node", "into"))
    labels = left_lookup(near.select("u", "into"), found, "into", broadcast_max_nodes)
    return (nodes.join(labels, F.col("node") == F.col("u"), "left")
            .select("node", F.coalesce("component", "node").alias("component")))


# ------------------------------------------------------------- reachability

def hops_from(seeds: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Breadth-first distances along directed edges from a seed set.

    ``seeds`` has a column ``node``; the result has ``node`` and ``hop``
    (0 for seeds, up to ``max_hops``), each node at its least distance.
    """
    visited = _checkpoint(seeds.select("node").distinct().withColumn("hop", F.lit(0)))
    frontier = visited.select("node")
    hot = _checkpoint(hot_keys(edges, "src"))
    for hop in range(1, max_hops + 1):
        reached = (split_hot_semi_join(edges, frontier.select(F.col("node").alias("src")), "src", hot)
                   .select(F.col("dst").alias("node")).distinct())
        new = _checkpoint(reached.join(visited, "node", "left_anti"))
        visited = _checkpoint(visited.unionByName(new.withColumn("hop", F.lit(hop))))
        frontier = new
    return visited


def reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``node`` of ``seeds`` and all that a chain of directed edges leads
    to from there, however long."""
    visited = frontier = _checkpoint(seeds.select("node").distinct())
    hot = _checkpoint(hot_keys(edges, "src"))
    while not frontier.isEmpty():
        reached = split_hot_semi_join(edges, frontier.select(F.col("node").alias("src")), "src", hot)
        frontier = _checkpoint(reached.select(F.col("dst").alias("node")).distinct().join(visited, "node", "left_anti"))
        visited = _checkpoint(visited.unionByName(frontier))
    return visited


# ------------------------------------------------------------------ 3-cycles

# Most neighbours of a node that meet each other in one group of a join.
NEIGHBOUR_BLOCK = 1000


def neighbour_pairs(forward: DataFrame, block: int = NEIGHBOUR_BLOCK) -> DataFrame:
    """Every two neighbours ``y < z`` of a node ``x``, with the columns of both
    edges as structs ``p`` and ``q``.

    The neighbours of a node, in order, are cut into blocks, and each two
    blocks meet under a key of their own.  So no task pairs more than
    ``block`` squared rows at once, however many neighbours a node has.
    """
    in_order = Window.partitionBy("x").orderBy("y")
    edge = F.struct(*[c for c in forward.columns if c != "x"])
    placed = (forward.select("x", edge.alias("e"), F.floor((F.row_number().over(in_order) - 1) / block).alias("at"),
                             F.floor((F.count(F.lit(1)).over(Window.partitionBy("x")) - 1) / block).alias("last")))
    first = placed.select("x", F.col("at").alias("b"), F.explode(F.sequence("at", "last")).alias("c"), F.col("e").alias("p"))
    second = placed.select("x", F.explode(F.sequence(F.lit(0).cast("long"), "at")).alias("b"), F.col("at").alias("c"), F.col("e").alias("q"))
    return first.join(second, ["x", "b", "c"]).where("p.y < q.y").select("x", F.col("p.y").alias("y"), F.col("q.y").alias("z"), "p", "q")


def directed_triangles(edges: DataFrame, broadcast_max_nodes: int = BROADCAST_RANKS_MAX_NODES,
                       block: int = NEIGHBOUR_BLOCK) -> DataFrame:
    """Directed 3-cycles ``a -> b -> c -> a`` over distinct addresses, each
    once, written from its smallest address.

    Triangles are listed on the undirected graph with edges oriented from
    lower to higher (degree, address): a node pairs only its higher-ranked
    neighbours, of which there are at most sqrt(2m), so a hub never emits
    the square of its degree (Schank and Wagner, "Finding, counting and
    listing all triangles in large graphs", 2005).  Each undirected edge
    knows the directions in which it was paid, so a triangle found is a cycle
    or not without another join.

    Two exchanges may share millions of customers, all of which ask for the
    same closing edge.  Edges between such busy nodes (at most 2,000, by their
    share of all edges) are therefore broadcast to the pairs.
    """
    pairs = _checkpoint(edges.where("src <> dst").groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
                        .agg(F.max(F.col("src") < F.col("dst")).alias("uv"), F.max(F.col("src") > F.col("dst")).alias("vu")))
    degree = _checkpoint(pairs.select(F.explode(F.array("u", "v")).alias("u")).groupBy("u").agg(F.count(F.lit(1)).alias("du")))
    with_du = left_lookup(pairs, degree, "u", broadcast_max_nodes)
    ranked = left_lookup(with_du, degree.toDF("v", "dv"), "v", broadcast_max_nodes)
    busy = pairs.count() / 1000
    ranked = _checkpoint(ranked.select("u", "v", "uv", "vu", "du", "dv", (F.least("du", "dv") >= busy).alias("busy")))

    up = F.struct("du", "u") < F.struct("dv", "v")
    forward = ranked.select(F.when(up, F.col("u")).otherwise(F.col("v")).alias("x"), F.when(up, F.col("v")).otherwise(F.col("u")).alias("y"),
                            F.when(up, F.col("uv")).otherwise(F.col("vu")).alias("out"), F.when(up, F.col("vu")).otherwise(F.col("uv")).alias("back"),
                            (F.greatest("du", "dv") >= busy).alias("to_busy"))
    # Two edges that both leave or both reach x never close a cycle: only pairs
    # that can go round are looked up.
    corners = (neighbour_pairs(forward, block)
               .select("x", "y", "z", (F.col("p.out") & F.col("q.back")).alias("xyz"), (F.col("q.out") & F.col("p.back")).alias("xzy"),
                       (F.col("p.to_busy") & F.col("q.to_busy")).alias("both_busy"))
               .where("xyz OR xzy"))
    closing = ranked.select(F.col("u").alias("y"), F.col("v").alias("z"), "uv", "vu", "busy")
    triangles = (corners.where("both_busy").join(F.broadcast(closing.where("busy")), ["y", "z"])
                 .unionByName(corners.where("not both_busy").join(closing.where("not busy"), ["y", "z"])))

    def cycle(a: str, b: str, c: str):
        """The cycle a -> b -> c -> a from its smallest node on."""
        turns = [F.struct(*[F.col(n).alias(f"address_{i}") for n, i in zip(t, "abc")]) for t in ((a, b, c), (b, c, a), (c, a, b))]
        return F.least(*turns)

    found = F.array_compact(F.array(F.when(F.col("xyz") & F.col("uv"), cycle("x", "y", "z")),
                                    F.when(F.col("xzy") & F.col("vu"), cycle("x", "z", "y"))))
    return triangles.select(F.inline(found))

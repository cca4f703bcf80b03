"""Near-duplicate vectors by search on a flat proximity graph.

Vectors are dealt to the shards of their nearest pivots, several each so that
shards overlap.  Every shard links its vectors to a few robustly pruned
neighbours; the lists of all shards are united and searched greedily from each
shard's medoid, widening within the similarity threshold.  What the search
joins is then verified and counted exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import blocks
from ledgerlens.llm.components import smallest_connected
from ledgerlens.operators.joins import hot_keys, split_hot_join
from ledgerlens.session import reliable_checkpoint

_LOG = logging.getLogger(__name__)

# Vectors dealt to a shard on average for each of its overlaps, and the most
# pivots; beyond that many vectors shards grow and are compared in blocks.
SHARD_ROWS = 1000
MOST_PIVOTS = 4096
BLOCK_ROWS = 4096


def unit_rows(column) -> np.ndarray:
    """Vectors of equal length (an Arrow list column) scaled to length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(units: np.ndarray, degree: int = 16, nearest: int = 24, distant: int = 8,
                      spread: float = 1.2) -> np.ndarray:
    """For each vector up to ``degree`` neighbours (row numbers, -1 for none).

    Candidates are its ``nearest`` vectors and ``distant`` others; going
    outwards, a candidate is passed over if one already taken is closer to it
    by the factor ``spread`` than the vector itself (robust pruning).
    """
    n = len(units)
    chance = np.random.default_rng(n)
    out = np.full((n, degree), -1)
    for a in range(0, n, 256):
        rows = np.arange(a, min(a + 256, n))
        near = units[rows] @ units.T
        near[np.arange(len(rows)), rows] = -2
        first = np.argpartition(-near, min(nearest, n - 1) - 1, axis=1)[:, :min(nearest, n - 1)] if n > 1 else rows[:, None][:, :0]
        picked = np.concatenate([first, chance.integers(0, n, (len(rows), distant))], axis=1)
        similar = np.take_along_axis(near, picked, axis=1)
        order = np.argsort(-similar, axis=1, kind="stable")
        picked, similar = np.take_along_axis(picked, order, axis=1), np.take_along_axis(similar, order, axis=1)
        between = units[picked] @ units[picked].transpose(0, 2, 1)
        open_, taken = picked != rows[:, None], np.zeros(len(rows), int)
        for j in range(picked.shape[1]):
            take = open_[:, j] & (taken < degree)
            out[rows[take], taken[take]] = picked[take, j]
            taken += take
            hidden = spread * (1 - between[:, j]) <= 1 - similar
            hidden[:, j] = True
            open_ &= ~(take[:, None] & hidden)
    return out


def _greedy_ends(units: np.ndarray, lists: np.ndarray, most_steps: int = 50) -> np.ndarray:
    """Where a greedy walk from the medoid towards each vector ends."""
    medoid = int(np.argmax(units @ units.mean(axis=0)))
    at = np.full(len(units), medoid)
    best = units @ units[medoid]
    moving = np.arange(len(units))
    for _ in range(most_steps):
        if not len(moving):
            break
        still = []
        for part in np.array_split(moving, -(-len(moving) // 1024)):
            around = lists[at[part]]
            similar = np.einsum("nrd,nd->nr", units[around], units[part])
            similar[around < 0] = -2
            j = similar.argmax(axis=1)
            value = similar[np.arange(len(part)), j]
            better = value > best[part]
            at[part[better]], best[part[better]] = around[better, j[better]], value[better]
            still.append(part[better])
        moving = np.concatenate(still)
    return at


def joined_by_search(units: np.ndarray, lists: np.ndarray, threshold: float) -> np.ndarray:
    """For each vector the first one it is joined to by links of at least
    ``threshold`` found on the graph.

    Each search begins where the greedy walk ended and at the vector's own node
    and widens over neighbours within the threshold; those joined already need
    no further look.
    """
    labels, own = np.arange(len(units)), np.arange(len(units))
    query = np.concatenate([own, own])
    place = np.concatenate([_greedy_ends(units, lists), own])
    pairs = np.unique(np.stack([query, place], axis=1), axis=0)
    direct = True
    while len(pairs):
        widened = []
        for part in np.array_split(pairs, -(-len(pairs) // 8192)):
            around = lists[part[:, 1]]
            found = np.stack([np.repeat(part[:, 0], around.shape[1]), around.ravel()], axis=1)
            if direct:
                found = np.concatenate([part, found])
            found = found[(found[:, 1] >= 0)]
            found = found[labels[found[:, 0]] != labels[found[:, 1]]]
            close = np.einsum("nd,nd->n", units[found[:, 0]], units[found[:, 1]]) >= threshold
            widened.append(found[close])
            labels = blocks.join_sets(labels, found[close, 0], found[close, 1])
        pairs, direct = np.unique(np.concatenate(widened), axis=0), False
    return labels


def _deal_to_shards(points: DataFrame, overlap: int) -> DataFrame:
    """Each point in the shards of its ``overlap`` nearest pivots; pivots are
    a bounded number of points chosen by a hash of their id."""
    n_pivots = min(max(points.count() // SHARD_ROWS, 1), MOST_PIVOTS)
    rows = points.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vector").toArrow()
    pivots = points.sparkSession.sparkContext.broadcast(unit_rows(rows.column(0)) if rows.num_rows else np.zeros((1, 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                similar = unit_rows(part.column(1)) @ pivots.value.T
                m = min(overlap, similar.shape[1])
                shards = np.argpartition(-similar, m - 1, axis=1)[:, :m]
                twice = part.take(pa.array(np.repeat(np.arange(part.num_rows), m)))
                yield pa.RecordBatch.from_arrays([pa.array(shards.ravel()), *twice.columns], ["shard", "id", "vector"])

    return points.select("id", "vector").mapInArrow(deal, "shard long, id long, vector array<double>")


def _links(points: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """Links (``a``, ``b``) that join all points the search finds connected."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.each_block(batches, "shard"):
            ids = block.column("id").to_numpy()
            lists = pruned_neighbours(unit_rows(block.column("vector")))
            near = [ids[row[row >= 0]] for row in lists]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near, pa.list_(pa.int64()))], ["id", "near"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.each_block(batches, "shard"):
            ids = block.column("id").to_numpy()
            order = np.argsort(ids)
            near = block.column("near").combine_chunks()
            sizes = np.diff(near.offsets.to_numpy())
            ends = near.flatten().to_numpy()
            place = order[np.minimum(np.searchsorted(ids, ends, sorter=order), len(ids) - 1)]
            lists = np.full((len(ids), max(int(sizes.max()), 1)), -1)
            column = np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            lists[np.repeat(np.arange(len(ids)), sizes), column] = np.where(ids[place] == ends, place, -1)
            labels = joined_by_search(unit_rows(block.column("vector")), lists, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[labels])], ["a", "b"])

    dealt = reliable_checkpoint(blocks.compare_in_blocks(_deal_to_shards(points, overlap), "shard", BLOCK_ROWS, "id"))
    lists = blocks.map_blocks(dealt, "shard", build, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = blocks.map_blocks(dealt.join(united, "id"), "shard", search, "a long, b long")
    return found.where("a <> b").distinct()


def _verified_counts(points: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n``: vectors linked to each joined point, compared exactly
    with all members of its component, block by block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.each_block(batches, "root"):
            ids, part = block.column("id").to_numpy(), block.column("part").to_numpy()
            units, copies = unit_rows(block.column("vector")), block.column("copies").to_numpy()
            crossing = block.column("part_a")[0] != block.column("part_b")[0]
            n = np.zeros(len(ids), np.int64)
            for a in range(0, len(ids), 512):
                linked = units[a:a + 512] @ units.T >= threshold
                if crossing:
                    linked &= part[a:a + 512, None] != part
                else:
                    linked[np.arange(len(linked)), np.arange(a, a + len(linked))] = False
                n[a:a + 512] = linked @ copies
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], ["id", "n"])

    members = points.join(roots.withColumnRenamed("node", "id"), "id")
    spread = blocks.compare_in_blocks(members, "root", BLOCK_ROWS // 2, "id")
    return blocks.map_blocks(spread, "root", count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def audited_recall(points: DataFrame, counts: DataFrame, threshold: float, linked: int = 100,
                   queries: int = 256, most_queries: int = 4096) -> float | None:
    """How many of a point's links ``counts`` (``id``, ``n``) has, as a mean over
    points that have any, by brute force; None if none was met.

    Points are drawn by a hash of their id, ever more of them until ``linked``
    have links, all were seen or ``most_queries`` are reached.
    """
    chosen = points.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(queries)
    rows = chosen.join(counts, "id", "left").select("id", "vector", F.coalesce("n", F.lit(0)).alias("n")).toArrow()
    if not rows.num_rows:
        return None
    sent = points.sparkSession.sparkContext.broadcast((rows.column("id").to_numpy(), unit_rows(rows.column("vector"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units = sent.value
        n = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                near = unit_rows(part.column(1)) @ units.T >= threshold
                near &= part.column(0).to_numpy()[:, None] != ids
                n += part.column(2).to_numpy() @ near
        met = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(n[met])], ["id", "n"])

    true = points.select("id", "vector", "copies").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    if len(true) < linked and queries < most_queries and rows.num_rows == queries:
        return audited_recall(points, counts, threshold, linked, 4 * queries, most_queries)
    found = dict(zip(rows.column("id").to_pylist(), rows.column("n").to_pylist()))
    return sum(found[i] / n for i, n in true) / len(true) if true else None


def near_duplicate_vectors(vectors: DataFrame, column: str = "embedding", threshold: float = 0.9,
                           overlap: int = 4, least_recall: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector:
    two vectors link when their cosine is at least ``threshold``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest ``vec_id`` reachable by links and ``kept`` marks the vector
    that stands for its component.  Equal vectors are searched once.  The
    search is audited against brute force on some vectors and repeated with
    twice the overlap until it finds ``least_recall`` of their links; the log
    tells what was measured, or that too few links exist to measure it.  No
    pair below the threshold is ever counted.

    Vectors that are null, all zero, or hold a null or non-finite component
    link with nothing.  Shorter vectors are filled with zeros.  Of repeated ids
    the greatest vector counts and one row is returned; rows without an id are
    left out; an empty table gives no rows; other columns are ignored.
    """
    x = F.col(column).cast("array<double>")
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
    named = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.when(sound, x)).alias("vector"))
    width = named.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    named = reliable_checkpoint(named.select("vec_id", filled.alias("vector")))
    points = reliable_checkpoint(named.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    while True:
        roots = smallest_connected(_links(points, threshold, overlap))
        counts = reliable_checkpoint(_verified_counts(points, roots, threshold))
        recall = audited_recall(points, counts, threshold)
        _LOG.info("Recall of links: %s", "not measurable, as no vector of the sample has any" if recall is None else f"{recall:.3f}")
        if overlap >= MOST_PIVOTS or recall is None or recall >= least_recall:
            break
        overlap *= 2
    results = (points.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    # A vector that a third of all rows share is not dealt to one task.
    sound = named.where("vector is not null")
    joined = split_hot_join(sound, results, "vector", hot_keys(sound, "vector"))
    return (joined.unionByName(named.where("vector is null"), allowMissingColumns=True)
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

"""Packing documents into fixed-length training sequences.

Documents keep their order.  Dynamic programming chooses where one sequence
ends and the next begins: at document or sentence ends where that costs little
padding, elsewhere only inside sentences that are long.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import Vocabulary, text_chunks

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


@dataclass(frozen=True)
class CutCosts:
    """What a cut costs, in tokens of padding one would accept to avoid it."""

    sentence: int = 4  # between sentences of one document
    word: int = 48  # inside a sentence
    sequence: int = 32  # for each sequence, so that short ones stay rare
    longest_run: int = 128  # tokens after which a sentence may be cut inside


def choose_cuts(positions: np.ndarray, costs: np.ndarray, capacity: int, per_sequence: int) -> list[int]:
    """The cheapest cuts among ``positions`` (ascending, first 0, last the end,
    no gap above ``capacity``) into sequences of at most ``capacity`` tokens.

    A sequence costs its padding up to ``capacity``, none if its length is a
    power of two, plus ``per_sequence`` and the cost of the cut that ends it.
    For padded sequences the best start is the minimum of (cost + position)
    over a sliding window, kept in a monotone queue; lengths that are powers of
    two are looked up on their own.  Time is linear in the positions.
    """
    ends, starts = [], []
    length = 1
    while length <= capacity:
        at = np.searchsorted(positions, positions - length)
        hit = np.flatnonzero(positions[at] == positions - length)
        ends.append(hit)
        starts.append(at[hit])
        length *= 2
    order = np.argsort(np.concatenate(ends), kind="stable")
    exact_end = np.concatenate(ends)[order].tolist() + [-1]
    exact_start = np.concatenate(starts)[order].tolist()
    place, extra = positions.tolist(), costs.tolist()
    total, came_from = [0] * len(place), [0] * len(place)
    queue, queue_sum, head, e = [0], [0], 0, 0
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[head]] < here - capacity:
            head += 1
        start, best = queue[head], queue_sum[head] + capacity - here
        while exact_end[e] == j:
            if total[exact_start[e]] < best:
                start, best = exact_start[e], total[exact_start[e]]
            e += 1
        total[j] = best = best + per_sequence + extra[j]
        came_from[j] = start
        while len(queue) > head and queue_sum[-1] >= best + here:
            queue.pop()
            queue_sum.pop()
        queue.append(j)
        queue_sum.append(best + here)
    cuts, j = [place[-1]], len(place) - 1
    while j:
        j = came_from[j]
        cuts.append(place[j])
    return cuts[::-1]


def _cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, capacity: int,
                costs: CutCosts) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a cut is allowed and what it costs there."""
    cost = np.full(len(ids) + 1, costs.word, np.int32)
    cost[1:][ends_sentence[ids]] = costs.sentence
    cost[0] = 0
    cost[doc_ends] = 0
    free = np.flatnonzero(cost < costs.word)
    step = min(costs.longest_run, capacity)
    gaps = np.diff(free)
    inside = [np.arange(free[g] + step, free[g + 1], step) for g in np.flatnonzero(gaps > step)]
    places = np.sort(np.concatenate([free, *inside]))
    return places, cost[places]


def pack_block(docs: list[tuple], ends_sentence: np.ndarray, capacity: int, first_sequence: int,
               costs: CutCosts) -> tuple[list[tuple], int]:
    """Pieces of ``docs`` (doc_id, ids as bytes) in sequences numbered from
    ``first_sequence``, and the next free number."""
    data = b"".join(d[1] for d in docs)
    doc_ends = np.cumsum([len(d[1]) // 4 for d in docs])
    places, cost = _cut_places(np.frombuffer(data, "<u4"), doc_ends, ends_sentence, capacity, costs)
    cuts = np.array(choose_cuts(places, cost, capacity, costs.sequence))
    edges = np.union1d(cuts, doc_ends)
    begins = np.concatenate([[0], edges[edges > 0][:-1]])
    doc = np.searchsorted(doc_ends, begins, side="right")
    sequence = np.searchsorted(cuts, begins, side="right") - 1
    doc_starts = np.concatenate([[0], doc_ends])
    rows = []
    for a, b, d, s in zip(begins.tolist(), edges[edges > 0].tolist(), doc.tolist(), sequence.tolist()):
        piece = data[4 * a:4 * b]
        rows.append((docs[d][0], a - int(doc_starts[d]), b - a, zlib.crc32(piece), len(docs[d][1]) // 4,
                     first_sequence + s, a - int(cuts[s]), piece))
    return rows, first_sequence + len(cuts) - 1


def _sentence_ends(vocabulary: Vocabulary) -> np.ndarray:
    """For each token id, whether its text ends a sentence or a line."""
    library = vocabulary.encoder().library
    last = (library.id_to_token(i) or "" for i in range(vocabulary.size))
    return np.array([t.replace("</w>", "")[-1:] in (".", "!", "?", "Ċ") and t != "" for t in last])


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 0,
                   costs: CutCosts = CutCosts(), block_tokens: int = 1 << 20,
                   keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most
    ``capacity`` tokens; one row per piece of a document.

    Each document is its tokens and ``end_id``; a null or empty text is the end
    id alone, and repeated rows are packed each on its own.  Documents keep the
    order in which their partition is read, and partitions are packed in blocks
    of about ``block_tokens``, so nothing is shuffled and memory is bounded by
    a block or the longest document.  Pieces fill ``sequence_id`` from
    ``offset`` 0 without gaps; ``ids`` (little-endian unsigned 32-bit) is null
    unless ``keep_ids``.  An empty table gives no rows; other columns are
    ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends_sentence = vocabulary.encoder(), _sentence_ends(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        block, size, sequence = [], 0, TaskContext.get().partitionId() << 36

        def flush():
            nonlocal block, size, sequence
            rows, sequence = pack_block(block, ends_sentence, capacity, sequence, costs)
            block, size = [], 0
            columns = [list(c) for c in zip(*rows)]
            if not keep_ids:
                columns[-1] = [None] * len(rows)
            kinds = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              [f.split()[0] for f in PIECES.split(", ")])

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, chunk in text_chunks(texts):
                for key, ids in zip(keys[first:], encoder.encode(chunk)):
                    block.append((key, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= block_tokens:
                        yield flush()
        if block:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)

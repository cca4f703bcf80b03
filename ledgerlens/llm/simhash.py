"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on whole blocks of bits, which
brings them into the same bucket; inside a bucket they are compared bit-sliced,
64 pairs to a machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import blocks
from ledgerlens.llm.components import smallest_connected
from ledgerlens.operators.joins import broadcast_if_bounded, hot_keys, split_hot_join
from ledgerlens.session import reliable_checkpoint, work_dir

_LOWER = bytes(range(256)).lower()
# Fingerprints compared with each other in one task; larger buckets are cut.
BLOCK_ROWS = 4096


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the
    XXH64 hashes (seed 42) of its shingles of ``words`` words.

    Words are separated by ASCII white space and compared without ASCII case; a
    text of fewer words is one shingle, one without words gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    joined, width = b" ".join(parts), min(words, len(parts))
    starts = list(accumulate((len(p) + 1 for p in parts), initial=0))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[width:])], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BitPlanes:
    """Fingerprints stored vertically: plane ``p`` holds bit ``p`` of all."""

    def __init__(self, prints: np.ndarray, longest: int):
        words = -(-len(prints) // 64)
        bits = np.zeros(((words + longest // 64 + 2) * 64, 64), np.uint8)
        bits[:len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                           bitorder="little")
        self.planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")

    def close(self, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
        """Indices ``i`` of ``wanted`` (boolean) where fingerprints ``i`` and
        ``i + shift`` differ in at most ``radius`` bits.

        Differences are added plane by plane in carry-save counters that start
        so that passing the radius overflows them; words whose 64 pairs have all
        overflowed are abandoned.
        """
        packed = np.zeros(-(-len(wanted) // 64) * 8, np.uint8)
        packed[:-(-len(wanted) // 8)] = np.packbits(wanted, bitorder="little")
        over = ~packed.view("<u8")
        at = np.flatnonzero(~over)
        over = over[at]
        skip, rest = divmod(shift, 64)
        width = (radius + 1).bit_length() if radius & (radius + 1) else radius.bit_length()
        first = (1 << width) - 1 - radius
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        counter = [np.full(len(at), full if first >> b & 1 else 0, np.uint64) for b in range(width)]
        for p, plane in enumerate(self.planes):
            other = plane[at + skip] >> np.uint64(rest)
            if rest:
                other |= plane[at + skip + 1] << np.uint64(64 - rest)
            carry = plane[at] ^ other
            for b in range(width):
                counter[b], carry = counter[b] ^ carry, counter[b] & carry
            over |= carry
            if p % 8 == 7:
                live = over != full
                if not live.all():
                    at, over, counter = at[live], over[live], [c[live] for c in counter]
                if not len(at):
                    break
        lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, lane = np.nonzero(lanes)
        return at[word] * 64 + lane


def joined_prints(prints: np.ndarray, starts: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one of its block (blocks
    begin at ``starts``, the last entry is the end) that it is linked to through
    differences of at most ``radius`` bits."""
    sizes = np.diff(starts)
    labels, ends = np.arange(len(prints)), np.repeat(starts[1:], sizes)
    place, longest = np.arange(len(prints)), int(sizes.max())
    planes = BitPlanes(prints, longest)
    for shift in range(1, longest):
        n = len(prints) - shift
        wanted = (place[shift:] < ends[:n]) & (labels[:n] != labels[shift:])
        if wanted.any():
            found = planes.close(shift, wanted, radius)
            if len(found):
                labels = blocks.join_sets(labels, found, found + shift)
        elif (labels == np.repeat(starts[:-1], sizes)).all():
            break
    return labels


def _bucket_keys(radius: int) -> list:
    """Keys of which two fingerprints within ``radius`` bits share at least one:
    of ``radius + 2`` bit blocks at least two are equal."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    parts = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return [F.xxhash64(F.lit(n), parts[i], parts[j]) for n, (i, j) in enumerate(combinations(range(len(parts)), 2))]


def _with_prints(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` with the fingerprint ``fp`` of their column ``text`` in its place."""
    others = [f for f in rows.schema.fields if f.name != "text"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(prints.view(np.int64))],
                                             [*(f.name for f in others), "fp"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "fp long"])
    return reliable_checkpoint(rows.mapInArrow(mark, schema))


def _linked_prints(prints: DataFrame, radius: int, block_rows: int) -> DataFrame:
    """Every distinct ``fp`` with the ``root`` of the group it is linked to."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.whole_blocks(batches, ["bucket", "part_a", "part_b"], least=block_rows):
            prints = table.column("fp").to_numpy()
            labels = joined_prints(prints.view(np.uint64), blocks.run_starts(table, ["bucket", "part_a", "part_b"]), radius)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], ["a", "b"])

    distinct = prints.select("fp").distinct()
    buckets = distinct.select("fp", F.explode(F.array(*_bucket_keys(radius))).alias("bucket"))
    in_blocks = blocks.compare_in_blocks(buckets, "bucket", block_rows, "fp")
    roots = smallest_connected(blocks.map_blocks(in_blocks, "bucket", link, "a long, b long"))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 3,
                          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every
    row of ``docs``: documents link when their fingerprints differ in at most
    ``radius`` bits, and ``component_id`` is the smallest ``doc_id`` reachable
    by links, the document's own included.

    Equal fingerprints are combined first, so exact copies cost one row.  A
    null text counts as empty, and texts without words have fingerprint zero
    and link like any other.  Null ids never become a ``component_id`` unless
    the whole group has no other.  Repeated rows are kept; an empty table gives
    no rows; other columns are ignored.
    """
    prints = _with_prints(docs.select(F.col("doc_id").cast("long"), "text"), words)
    rooted = _linked_prints(prints, radius, block_rows).join(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fp")
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = reliable_checkpoint(rooted.join(first, "root").select("fp", "component_id"))
    return (split_hot_join(prints, labels, "fp", hot_keys(prints, "fp"))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest ``doc_id`` (nulls last), among equal ids one with a text.  Only
    texts decide what is a duplicate, so different texts may share an id.  All
    columns return as they came; an empty table gives no rows.

    The rows are first written to the shared folder with numbers that stay
    theirs when a lost task is run again.  What is kept is decided on numbers
    and fingerprints alone; texts are read again only for the result.
    """
    path = work_dir(docs.sparkSession, "numbered_documents")
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(path)
    numbered = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    order = F.struct(F.col("doc.doc_id").isNull().alias("nobody"), F.col("doc.doc_id").cast("long").alias("doc_id"),
                     F.col("doc.text").isNull().alias("empty"), "row")
    prints = _with_prints(numbered.select(order.alias("order"), F.col("doc.text").alias("text")), words)
    least = prints.groupBy("fp").agg(F.min("order").alias("order"))
    roots = _linked_prints(prints, radius, BLOCK_ROWS)
    kept = roots.join(least, "fp").groupBy("root").agg(F.min("order").alias("order")).select("order.row")
    return numbered.join(broadcast_if_bounded(reliable_checkpoint(kept)), "row", "left_semi").select("doc.*")

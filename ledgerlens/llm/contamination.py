"""Benchmark passages in training documents.

Every shard of documents is written with an FM-index of its words.  All windows
of the benchmark's words are searched in each of them, and the words that their
occurrences cover merge into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.fm_index import FmIndex
from ledgerlens.session import reliable_checkpoint

SHARDS = ("part long, shard long, doc_ids array<long>, sizes array<long>, words binary, length long, "
          "planes array<binary>, ranks array<binary>, sampled binary, positions binary")
SPANS = "array<struct<start:long,end:long>>"
# Words of a shard, and bytes of benchmark text searched in one pass.
SHARD_WORDS = 1 << 20
PASS_BYTES = 2_000_000
# Letters and digits stay, in lower case; other ASCII characters part words.
_SPLIT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPLIT).split()


def write_index(docs: DataFrame, path: str, shard_words: int = SHARD_WORDS) -> None:
    """Write the words of ``docs`` (``doc_id``, ``text``) to ``path`` in shards
    of about ``shard_words`` words, cut between documents, each with its
    FM-index.  Every task indexes the rows it reads, so texts are not shuffled."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, texts, size, shard
            index = FmIndex.build(texts)
            row = [part, shard, ids, [len(t) for t in texts], b" ".join(index.words.to_pylist()), index.length,
                   [p.tobytes() for p in index.matrix.planes], [r.tobytes() for r in index.matrix.ranks],
                   index.sampled.tobytes(), index.positions.tobytes()]
            ids, texts, size, shard = [], [], 0, shard + 1
            longs, many = pa.list_(pa.int64()), pa.list_(pa.binary())
            kinds = [pa.int64(), pa.int64(), longs, longs, pa.binary(), pa.int64(), many, many, pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for key, text in zip(*batch.columns):
                ids.append(key.as_py())
                texts.append(words_of(text.as_py()))
                size += len(texts[-1]) + 1
                if size >= shard_words:
                    yield flush()
        if ids:
            yield flush()

    names = [field.split()[0] for field in SHARDS.split(", ")]
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, SHARDS).write.parquet(path)


def _packed_items(benchmark: DataFrame) -> DataFrame:
    """One row for each ``pass``: its distinct words, its items' words as
    numbers (from 1) one after the other, and the items' sizes and ids."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def pack(table: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        coded = [[numbers.setdefault(w, len(numbers) + 1) for w in words_of(t)] for t in table["text"].to_pylist()]
        joined = np.array([n for item in coded for n in item], "<u4").tobytes()
        return pa.table({"pass": table["pass"][:1], "sought": pa.array([b" ".join(numbers)]), "numbers": pa.array([joined]),
                         "item_sizes": pa.array([[len(c) for c in coded]], pa.list_(pa.int64())),
                         "item_ids": pa.array([table["item_id"].to_pylist()], pa.list_(pa.string()))})

    dealt = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(size // PASS_BYTES + 1)))
    return dealt.groupBy("pass").applyInArrow(pack, "pass long, sought binary, numbers binary, item_sizes array<long>, item_ids array<string>")


def windows_of(numbers: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of items of ``sizes`` words, right-aligned, their lengths and
    the items they belong to.  An item of fewer than ``width`` words is one window."""
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    item = np.repeat(np.arange(len(sizes)), counts)
    lengths = np.minimum(sizes, width)[item]
    first = (np.cumsum(sizes) - sizes)[item] + np.arange(len(item)) - (np.cumsum(counts) - counts)[item]
    places = first[:, None] + np.arange(width) - (width - lengths)[:, None]
    return np.where(places >= first[:, None], numbers[np.maximum(places, 0)], 0), lengths, item


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def _search(width: int):
    """Finds the items of a pass in the shards they were joined to."""
    def find(row: dict, windows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        (phrases, lengths, item), sizes, n_items = windows, np.array(row["sizes"]), len(row["item_ids"] or ())
        index = FmIndex(pa.array(row["words"].split(), pa.binary()), *(row[k] for k in ("length", "planes", "ranks", "sampled", "positions")))
        known = np.append(0, index.numbers(pa.array((row["sought"] or b"").split(), pa.binary())))
        starts = np.cumsum(sizes + 1) - sizes - 1
        hit, pairs = np.zeros(index.length, bool), np.zeros(0, np.int64)
        for window, place in index.search(known[phrases], lengths):
            for offset in range(width):
                hit[place[lengths[window] > offset] + offset] = True
            doc = np.searchsorted(starts, place, side="right") - 1
            pairs = np.union1d(pairs, doc * n_items + item[window])
        items: list[list[str]] = [[] for _ in sizes]
        for pair in pairs.tolist():
            items[pair // n_items].append(row["item_ids"][pair % n_items])
        spans = [_spans(hit[a:a + n]) if found else [] for a, n, found in zip(starts.tolist(), sizes.tolist(), items)]
        n = len(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array([row["part"]] * n, pa.int64()), pa.array([row["shard"]] * n, pa.int64()), pa.array(range(n), pa.int64()),
             pa.array(row["doc_ids"], pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array([sorted(set(i)) for i in items], pa.list_(pa.string()))],
            ["part", "shard", "row", "doc_id", "n_words", "spans", "items"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                # All rows of a pass bring the same items.
                windows = windows or windows_of(np.frombuffer(row["numbers"] or bytes(4), "<u4"),
                                                np.array(row["item_sizes"] or [], np.int64), width)
                yield find(row, windows)

    return search


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of several passes as the spans that they cover together."""
    joined = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((start, end))
    return joined


def search_index(spark: SparkSession, path: str, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` for every document of the
    index at ``path``.

    A window is ``width`` successive words of an item of ``benchmark``
    (``item_id``, ``text``), or all of them if it has fewer.  ``spans`` are the
    words of the document (numbers, end exclusive) that occurrences of windows
    cover, ``items`` the ids of the items they come from as text, each once and
    sorted; a null id counts as an empty one.  Items without words are never
    found.  The benchmark is searched in passes of bounded size, each broadcast
    to all shards.  Repeated documents are kept; an empty index gives no rows,
    an empty benchmark no spans.
    """
    items, found = reliable_checkpoint(_packed_items(benchmark)), None
    passes = [r[0] for r in items.select("pass").collect()] or [0]
    for number in passes:
        shards = spark.read.schema(SHARDS).parquet(path).withColumn("pass", F.explode(F.array(F.lit(number).cast("long"))))
        one = (shards.join(F.broadcast(items.where(F.col("pass") == number)), "pass", "left").drop("pass")
               .mapInArrow(_search(width), f"part long, shard long, row long, doc_id long, n_words long, spans {SPANS}, items array<string>"))
        found = one if found is None else found.unionByName(one)
    if len(passes) > 1:
        found = found.groupBy("part", "shard", "row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.udf(joined_spans, SPANS)(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select("doc_id", "n_words", "spans", "items")


def hit_digests(found: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the words to remove and the items they come
    from, counted and digested, from what :func:`search_index` returns."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))

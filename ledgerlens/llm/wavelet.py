"""Token ids stored as wavelet matrices.

A shard of token ids is kept as bit planes, most significant bit first; each
plane orders the tokens by the bits already seen, zeros before ones.  With
running counts of ones (rank) one compressed file answers which token stands at
a position, how often a token occurs and where, without unpacking the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import Vocabulary, text_chunks

SHARDS = ("part long, shard long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
          "planes array<binary>, ranks array<binary>")
_BLOCK = 512  # bits between stored counts of ones


class WaveletMatrix:
    """A sequence of token ids with access, rank and select."""

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]
        self.zeros = [length - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        """From ids below ``2 ** bits``."""
        planes, ranks = [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = (ids >> level & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(plane) // (_BLOCK // 8)) * (_BLOCK // 8), np.uint8)
            padded[:len(plane)] = plane
            counts = np.bitwise_count(padded.view("<u8")).reshape(-1, _BLOCK // 64).sum(1, dtype=np.uint32)
            planes.append(padded.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones before position ``end`` of a plane."""
        block, rest = divmod(end, _BLOCK)
        count = int(self.ranks[level][block])
        if rest:
            start = block * _BLOCK // 8
            piece = self.planes[level][start:start + -(-rest // 8)].tobytes()
            count += (int.from_bytes(piece, "little") & ((1 << rest) - 1)).bit_count()
        return count

    def access(self, position: int) -> int:
        """The token at ``position``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            one = int(self.planes[level][position >> 3]) >> (position & 7) & 1
            before = self._ones(level, position)
            position = zeros + before if one else position - before
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order keeps ``token``'s occurrences before ``end``."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before position ``end``."""
        start, stop = self._range(token, end)
        return stop - start

    def ranks_at(self, token: int, ends: np.ndarray) -> np.ndarray:
        """Occurrences of ``token`` before each of the positions ``ends``."""
        places = np.append(0, ends)
        for level, zeros in enumerate(self.zeros):
            words = np.append(self.planes[level].view("<u8"), np.uint64(0))
            before = np.cumsum(np.append(0, np.bitwise_count(words[:-1])), dtype=np.int64)
            below = (np.uint64(1) << (places % 64).astype(np.uint64)) - np.uint64(1)
            ones = before[places // 64] + np.bitwise_count(words[places // 64] & below)
            places = zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else places - ones
        return places[1:] - places[0]

    def _find(self, level: int, one: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) one or zero of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * _BLOCK - ranks
        block = int(np.searchsorted(before, nth, side="right")) - 1
        plane = self.planes[level][block * _BLOCK // 8:(block + 1) * _BLOCK // 8]
        places = np.flatnonzero(np.unpackbits(plane, bitorder="little") == one)
        return block * _BLOCK + int(places[nth - int(before[block])])

    def select(self, token: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``token``."""
        place = self._range(token, self.length)[0] + nth
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            place = self._find(level, one, place - self.zeros[level] if one else place)
        return place

    def tokens(self) -> np.ndarray:
        """All ids in order, as little-endian unsigned 32-bit integers."""
        dtype = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, dtype)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[:self.zeros[level]]
            above[np.flatnonzero(ones)] = ids[self.zeros[level]:] | dtype(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids.astype("<u4")


def write_token_index(docs: DataFrame, vocabulary: Vocabulary, path: str, end_id: int = 2,
                      shard_tokens: int = 1 << 20) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids to ``path``.

    Documents are written in ascending ``doc_id`` order (nulls first, repeated
    ids by text), each followed by ``end_id``; a null text is empty.  Every
    partition of that order becomes one Parquet file of shards with about
    ``shard_tokens`` tokens, cut between documents, each a wavelet matrix with
    its documents' ids and ends.  An empty table gives a folder without shards.
    """
    bits = max(vocabulary.size - 1, end_id, 1).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = vocabulary.encoder(), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        keys, parts, size, shard = [], [], 0, 0

        def flush():
            nonlocal keys, parts, size, shard
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"), bits)
            row = {"part": part, "shard": shard, "n_tokens": matrix.length, "doc_ids": keys,
                   "doc_ends": np.cumsum([len(p) // 4 for p in parts]),
                   "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks]}
            keys, parts, size, shard = [], [], 0, shard + 1
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())] * 2
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], list(row))

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, chunk in text_chunks(texts):
                for key, found in zip(ids[first:], encoder.encode(chunk)):
                    keys.append(key)
                    parts.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= shard_tokens:
                        yield flush()
        if keys:
            yield flush()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARDS).write.parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards written to ``path``."""
    return spark.read.schema(SHARDS).parquet(path)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row, WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an index with the ids read back from its shard:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its little-endian unsigned 32-bit ids)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            data, ends = matrix.tokens().tobytes(), np.array(row["doc_ends"])
            starts = np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            same = [np.full(len(ends), row[k]) for k in ("part", "shard")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (*same, row["doc_ids"], starts, ends - starts, crcs)],
                ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = read_shards(spark, path)
    docs = shards.mapInArrow(read, "part long, shard long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # Tokens before each shard: of earlier parts (one row a file), then of earlier shards.
    sizes = shards.select("part", "shard", "n_tokens")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before_part")))
    inside = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = sizes.join(parts, "part").select("part", "shard", (F.col("before_part") + inside).alias("before"))
    return docs.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int, most: int = 1000) -> DataFrame:
    """All documents that hold ``token``, at most ``most`` of a shard to a row:
    ``doc_ids``, their occurrences ``counts`` and the sum ``n`` of these, from
    rank at the documents' ends."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            counts = np.diff(matrix.ranks_at(token, np.array(row["doc_ends"])), prepend=0)
            holders = np.flatnonzero(counts)
            for i in range(0, len(holders), most):
                part = holders[i:i + most]
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]], "shard": [row["shard"]], "n": [int(counts[part].sum())],
                    "doc_ids": pa.array([[row["doc_ids"][d] for d in part]], pa.list_(pa.int64())),
                    "counts": pa.array([counts[part].tolist()], pa.list_(pa.int64()))})

    return read_shards(spark, path).mapInArrow(find, "part long, shard long, n long, doc_ids array<long>, counts array<long>")

"""Word sequences of a set of texts, found through an FM-index.

The words of many texts are kept as the Burrows-Wheeler transform of their
numbers in a wavelet matrix.  A phrase is searched from its last word to its
first, each step narrowing a range of sorted suffixes by two ranks; where the
remaining suffixes stand is read from sampled positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.pairs import sort_pairs
from ledgerlens.llm.wavelet import WaveletMatrix

# Every so many words a suffix keeps its position, and so does each text's first.
_SAMPLED = 8
# Occurrences located together.
_LOCATED = 1 << 20


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``ids`` in sorted order; 0 ends a text, and an
    earlier end sorts before a later one.

    Compared lengths double; suffixes whose rank is settled are left out.
    """
    n = len(ids)
    ends = np.cumsum(ids == 0)
    keys = np.where(ids == 0, ends, ids.astype(np.int64) + ends[-1])
    order, new = sort_pairs(np.zeros(n, np.int64), keys)
    starts = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = starts
    step = 1
    single = new & np.append(new[1:], True)
    open_ = order[~single]
    while len(open_):
        # No two suffixes agree beyond the end of a text, so open ones go on.
        order, new = sort_pairs(rank[open_], rank[open_ + step])
        order = open_[order]
        group = rank[order]
        first = np.append(True, group[1:] != group[:-1])
        place = np.arange(len(order))
        starts = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(first, place, 0))
        rank[order] = group + starts
        open_, step = order[~(new & np.append(new[1:], True))], 2 * step
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FmIndex:
    """Texts of words, searchable for phrases."""

    def __init__(self, words: pa.Array, length: int, planes: list[bytes], ranks: list[bytes],
                 sampled: bytes, positions: bytes):
        self.words, self.length = words, length
        self.matrix = WaveletMatrix(length, planes, ranks)
        self.sampled, self.positions = np.frombuffer(sampled, "<u8"), np.frombuffer(positions, "<u4")
        self._planes = [self._counted(p.view("<u8")) for p in self.matrix.planes]
        self._marks = self._counted(self.sampled)
        # The matrix orders words by reversed bits; this leads from there to sorted suffixes.
        tokens = np.arange(len(words) + 1)
        first = self._down(tokens, np.zeros(len(tokens), np.int64))
        counts = self._down(tokens, np.full(len(tokens), length)) - first
        self._first = np.cumsum(counts) - counts
        self._shift = self._first - first

    @classmethod
    def build(cls, texts: list[list[bytes]]) -> "FmIndex":
        """From the words of each text."""
        coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        ids = np.zeros(ends[-1] + 1, np.int64)
        inside = np.ones(len(ids), bool)
        inside[ends] = False
        ids[inside] = coded.indices.to_numpy() + 1
        order = suffix_order(ids)
        matrix = WaveletMatrix.build(ids[order - 1], max(len(coded.dictionary).bit_length(), 1))
        wanted = np.arange(len(ids)) % _SAMPLED == 0
        wanted[np.append(0, ends[:-1] + 1)] = True
        sampled = wanted[order]
        marks = np.zeros(-(-len(ids) // 64) * 8, np.uint8)
        packed = np.packbits(sampled, bitorder="little")
        marks[:len(packed)] = packed
        return cls(coded.dictionary, len(ids), [p.tobytes() for p in matrix.planes], [r.tobytes() for r in matrix.ranks],
                   marks.tobytes(), order[sampled].astype("<u4").tobytes())

    @staticmethod
    def _counted(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits with a spare word and the ones before each of these words."""
        return np.append(bits, np.uint64(0)), np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    @staticmethod
    def _ones(counted: tuple[np.ndarray, np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ones before each place, and the bit there."""
        bits, before = counted
        at, inside = places >> 6, (places & 63).astype(np.uint64)
        here = bits[at]
        return (before[at] + np.bitwise_count(here & ((np.uint64(1) << inside) - np.uint64(1))),
                (here >> inside & np.uint64(1)).astype(bool))

    def _down(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Places of ``tokens`` in the matrix's last order."""
        for level, (plane, zeros) in enumerate(zip(self._planes, self.matrix.zeros)):
            ones, _ = self._ones(plane, places)
            one = tokens >> (len(self._planes) - 1 - level) & 1
            places = np.where(one, zeros + ones, places - ones)
        return places

    def _before(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one word earlier."""
        tokens = np.zeros(len(rows), np.int64)
        for plane, zeros in zip(self._planes, self.matrix.zeros):
            ones, one = self._ones(plane, rows)
            tokens = tokens << 1 | one
            rows = np.where(one, zeros + ones, rows - ones)
        return rows + self._shift[tokens]

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that begin with each
        phrase.  A row of ``phrases`` holds word numbers (from 1; 0 is a word that
        the texts lack), of which the last ``lengths`` count."""
        start, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        live = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            live = live[lengths[live] > step]
            token = phrases[live, phrases.shape[1] - 1 - step]
            both = np.append(token, token)
            rows = self._down(both, np.append(start[live], end[live])) + self._shift[both]
            start[live], end[live] = rows[:len(live)], np.where(token > 0, rows[len(live):], rows[:len(live)])
            done = lengths[live] == step + 1
            # Finished phrases keep their range; of the others only those still found go on.
            live = live[~done & (end[live] > start[live])]
        return start, np.maximum(start, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the texts the suffixes of ``rows`` start, each text being
        followed by one place that ends it."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            before, marked = self._ones(self._marks, rows)
            found[open_[marked]] = self.positions[before[marked]] + np.int64(steps)
            open_, steps = open_[~marked], steps + 1
            rows = self._before(rows[~marked])
        return found

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word, 0 where the texts lack it."""
        return pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64) + 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of phrases and the places where they occur, all of them, a
        bounded number at a time."""
        start, end = self.ranges(phrases, lengths)
        total = np.cumsum(end - start)
        for first in range(0, int(total[-1]) if len(total) else 0, _LOCATED):
            wanted = np.arange(first, min(first + _LOCATED, int(total[-1])))
            phrase = np.searchsorted(total, wanted, side="right")
            yield phrase, self.locate(end[phrase] - (total[phrase] - wanted))

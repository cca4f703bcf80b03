"""Passages of documents that repeat themselves over and over.

A run of period ``q`` is a stretch whose words equal those ``q`` places on.
Long runs hold equal word sequences (k-grams) ``q`` places apart, so these are
the seeds: k-grams are indexed by doubling, neighbouring occurrences in one
document give a lag, and comparing words along that lag finds the run's exact
ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pairs import sort_pairs

RUNS = "array<struct<start:long,length:long,period:long>>"
# Words indexed together.
_WORDS = 500_000


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements from the first on are equal."""
    done, step, most = 0, 32, min(len(a), len(b))
    while done < most:
        apart = a[done:done + step][:most - done] != b[done:done + step][:most - done]
        if apart.any():
            return done + int(apart.argmax())
        done, step = done + step, 2 * step
    return most


def _seeds(words: np.ndarray, ends: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of equal k-grams of one document.

    ``ends`` is the end of each word's document.  A run of period ``q`` and at
    least ``max(shortest, 3 q)`` words agrees with itself at lag ``q`` over
    ``shortest - shortest // 3`` words or more, and over ``2 q``.  So k starts
    there for all lags up to k and doubles for lags from ``k / 2`` to ``k``: it
    always fits the run, and as it is no shorter than the period, its next
    occurrence lies exactly one period on.
    """
    first = shortest - shortest // 3
    names, at, k = words, np.arange(len(words)), 1
    while len(at):
        if k >= first:
            longer = 2 * k
        else:
            longer = min(2 * k, first)
        # A k-gram met once in its document cannot be part of a longer one met twice.
        at = at[at + longer <= ends[at]]
        at = at[(names[at] >= 0) & (names[at + longer - k] >= 0)]
        order, new = sort_pairs(names[at], names[at + longer - k])
        at, k = at[order], longer
        if not len(at):
            return
        follows = np.append(~new[1:] & (ends[at[1:]] == ends[at[:-1]]), False)
        if k >= first:
            lags = np.diff(at, append=0)
            found = follows & (lags <= k) & (lags > (k // 2 if k > first else 0))
            yield at[found], lags[found]
        again = follows | np.append(False, follows[:-1])
        names = np.full(len(words), -1)
        names[at[again]] = np.cumsum(new)[again]
        at = np.sort(at[again])


def find_runs(words: np.ndarray, sizes: np.ndarray, shortest: int = 24) -> list[list[tuple[int, int, int]]]:
    """For each document its runs (start, length, smallest period), by start and
    then period: the longest stretches of at least ``shortest`` words and three
    periods.  ``words`` are numbers for the words of all documents in turn,
    ``sizes`` the number of words of each."""
    stops = np.cumsum(sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    for places, lags in _seeds(words, np.repeat(stops, sizes), shortest):
        docs = np.searchsorted(stops, places, side="right")
        order = np.lexsort((places, lags, docs))
        places, lags, docs = places[order], lags[order], docs[order]
        # Of neighbouring seeds at one lag the first finds the whole stretch.
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != 1) | (np.diff(lags) != 0) | (np.diff(docs) != 0)
        covered: dict[tuple[int, int], int] = {}  # by document and lag, the end of the last stretch
        for place, lag, doc in zip(places[new].tolist(), lags[new].tolist(), docs[new].tolist()):
            first, stop = int(stops[doc] - sizes[doc]), int(stops[doc])
            reached = covered.get((doc, lag), first)
            if place < reached:
                continue
            start = place - _agreement(words[reached:place][::-1], words[reached + lag:place + lag][::-1])
            end = place + _agreement(words[place:stop - lag], words[place + lag:stop])
            covered[doc, lag] = end
            if end + lag - start >= max(shortest, 3 * lag):
                runs[doc].append((start - first, end + lag - start, lag))
    return [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of every run only the first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept).tolist())


def _in_parts(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of texts, a bounded number of words at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
        size += len(held[-1])
        if size >= _WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_periodic_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space.  ``runs`` are the longest
    stretches of at least ``shortest`` words (3 or more) and three periods, by
    start and then period, with their first word's number, their length and
    smallest period in words.  ``collapsed`` is the text with only the first
    period of every run, words joined by one space.  A null text counts as
    empty and has no runs; repeated rows are kept; an empty table gives no rows;
    other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            done = 0
            for texts in _in_parts(batch.column(1)):
                sizes = np.array([len(t) for t in texts])
                numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices
                found = find_runs(numbers.to_numpy().astype(np.int64), sizes, shortest)
                runs = [[dict(zip(("start", "length", "period"), r)) for r in of_doc] for of_doc in found]
                collapsed = [collapse(t, r).decode("utf-8", "surrogatepass") for t, r in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(sizes, pa.int64()), pa.array(runs, kind),
                     pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string"))


def run_digests(found: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the run that repeats most often (ties: the
    first, then the shortest period) and digests of all runs and of the
    collapsed text, from what :func:`find_periodic_runs` returns."""
    # Quotients of texts below 60 million words differ in double precision when they differ.
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

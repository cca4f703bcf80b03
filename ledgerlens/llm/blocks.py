"""Comparing the members of groups of any size in bounded tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_blocks(members: DataFrame, key: str, limit: int, by: str) -> DataFrame:
    """Spread the rows of each group ``key`` so that every two of its rows
    meet in at least one block of about ``2 * limit`` rows at most.

    A group of up to ``limit`` rows stays one block.  A larger one is cut into
    parts by a hash of ``by`` and each pair of parts becomes a block, so no row
    is left out and no task holds a whole hot group.  Adds the columns
    ``part_a`` and ``part_b``, which name a block together with the key, and
    ``part``, which of the two the row belongs to.
    """
    big = members.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / limit).alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64(by, F.lit(7)), F.col("_parts"))
    others = F.when(F.col("_parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    return (members.join(big, key, "left").withColumn("part", F.coalesce(part, F.lit(0)).cast("long"))
            .withColumn("_other", F.explode(others))
            .withColumn("part_a", F.least("part", "_other")).withColumn("part_b", F.greatest("part", "_other"))
            .drop("_parts", "_other"))


def whole_blocks(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 0) -> Iterator[pa.Table]:
    """Tables that hold whole runs of equal ``keys`` from sorted batches, of at
    least ``least`` rows where there are as many."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(table.num_rows, bool)
        for k in keys:
            values = table.column(k).to_numpy()
            last &= values == values[-1]
        end = int(np.argmax(last))
        if end:
            yield table.slice(0, end)
            held = table.slice(end).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of equal ``keys`` begins, and the number of rows."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def join_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``left[i]`` and ``right[i]``; a label is
    the smallest index of its set."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (deeper := labels[labels]).tobytes() != labels.tobytes():
            labels = deeper


def each_block(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each block of sorted batches."""
    names = [key, "part_a", "part_b"]
    for table in whole_blocks(batches, names):
        starts = run_starts(table, names)
        for a, b in zip(starts, starts[1:]):
            yield table.slice(a, b - a)


BlockFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_blocks(blocks: DataFrame, key: str, function: BlockFunction, schema: str) -> DataFrame:
    """Apply ``function`` to partitions that hold whole blocks in sorted order."""
    names = [key, "part_a", "part_b"]
    return blocks.repartition(*names).sortWithinPartitions(*names).mapInArrow(function, schema)

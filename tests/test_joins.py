"""Joins that take hot keys apart against plain joins."""

import pytest

from ledgerlens.operators.joins import left_lookup


@pytest.mark.parametrize("max_rows", [1_000_000, 0])
def test_lookups_keep_every_row(spark, max_rows):
    keys = ["hub"] * 500 + [None] * 300 + [f"k{i % 40}" for i in range(400)]
    big = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    small = spark.createDataFrame([("hub", 1), ("k1", 2), ("k2", None), ("unused", 4)], "key string, value long")
    known = dict(small.collect())
    found = left_lookup(big, small, "key", max_rows).select("id", "key", "value").collect()
    assert sorted(map(tuple, found)) == [(i, k, known.get(k)) for i, k in enumerate(keys)]

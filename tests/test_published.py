"""Incremental loads and the views that SQL readers see."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import ingest, published
from ledgerlens.sources.tables import load_transactions
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def tx(spark):
    return load_transactions(spark, tables_dir("odd"))


def counted(df):
    return df.groupBy(*df.columns).count().collect()


def test_loads_merge_into_the_months_they_touch(spark, tx, scratch_dir):
    store = f"{scratch_dir}/store"
    early = tx.where("block_timestamp is null or block_timestamp < 1500000000")
    first = published.merge_load(early, store)
    assert sum(r[1] for r in first) == early.count() and any(r[0] is None for r in first)
    before = published.current_months(spark, store)

    # A load that stops before its commit leaves rows that nobody sees.
    published.read_stored(spark, store).limit(5).write.partitionBy("month").parquet(f"{store}/versions/stopped")
    late = tx.where("block_timestamp >= 1498000000")
    second = published.merge_load(late, store)
    after = published.current_months(spark, store)
    touched = {r[0] for r in second}
    assert {m for m in before if before[m] != after[m]} == touched & set(before) != set(before)
    assert all(r[2] == 0 for r in published.merge_load(late, store))

    expected = ingest.dedupe_transactions(tx).drop("copies")
    published.publish_stored(spark, store, "stored_transfers")
    shown = spark.sql("SELECT * FROM stored_transfers")
    assert dict(shown.dtypes)["month"] == "string"
    assert sum(r[2] for r in first + second) == expected.count() == shown.count()
    assert shown.drop("month").exceptAll(expected).count() == 0
    wrong = F.col("month") != F.date_format(F.timestamp_seconds("block_timestamp"), "yyyy.MM")
    assert shown.where(wrong).count() == 0


def test_readers_see_each_ingested_row_once(spark, tx, scratch_dir):
    table, rejects = f"{scratch_dir}/table", f"{scratch_dir}/rejects"
    ingest.publish_ingested(spark, table, "ingested_transfers")
    assert spark.table("ingested_transfers").count() == 0
    # Stopped after writing, before the commit.
    stopped = ingest.valid_transactions(tx).withColumns({"load_id": F.lit("full"), "attempt": F.lit("stopped")})
    stopped.write.partitionBy("load_id", "attempt", "month").parquet(f"{table}/data")
    for _ in range(2):
        valid, _ = ingest.ingest_transactions(tx, table, rejects)
    ingest.publish_ingested(spark, table, "ingested_transfers")
    shown = spark.sql("SELECT * FROM ingested_transfers")
    assert shown.schema == valid.schema and dict(shown.dtypes)["month"] == "string"
    assert shown.count() == valid.count() and shown.exceptAll(ingest.valid_transactions(tx)).count() == 0

"""The streaming queries.

``start_*`` functions take a streaming DataFrame and folders for output and
checkpoint, and return the started query (``available_now=True`` processes
every file present and stops, as a scheduled job would; ``False`` keeps
running with a ten-second trigger); ``read_*`` functions read the result a
query has produced so far.  Starting a query again with the same folders
processes only the files that arrived since.  ``ledgerlens.jobs`` wraps each
pair as a ``streaming_*`` job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlens.functions import epoch_day, epoch_month
from ledgerlens.operators.joins import broadcast_if_bounded
from ledgerlens.plans.activity import LARGE_TRANSFER_WEI
from ledgerlens.plans.fraud import flagged_categories
from ledgerlens.sources.loads import latest_attempts, write_load
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS, WEI
from ledgerlens.sources.tables import path_exists
from ledgerlens.streaming import sessions as session_state
from ledgerlens.streaming.sinks import EPOCH, changelog_writer, read_latest, read_log


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or of all folders and files that
    a path pattern matches, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---------------------------------------------------------- running totals

MONTHLY_STATE = StructType([
    StructField("month", StringType()), StructField("num_transaction", LongType()),
    StructField("value_sum", WEI), StructField("value_count", LongType())])


def start_monthly_activity(tx: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Monthly transfer counts and value sums, updated per micro-batch.
    No watermark: late rows always count on their own month."""
    agg = (tx.groupBy(epoch_month("block_timestamp").alias("month"))
           .agg(F.count(F.lit(1)).alias("num_transaction"),
                F.sum("value").alias("value_sum"), F.count("value").alias("value_count")))
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
    return _start(writer, checkpoint, available_now)


def read_monthly_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, out_dir, MONTHLY_STATE, ["month"])
    return latest.select("month", "num_transaction",
                         F.try_divide(F.col("value_sum").cast("double"), F.col("value_count"))
                         .alias("avg_value_monthly"))


DAILY_STATE = StructType([
    StructField("day", StringType()), StructField("gas_sum", LongType()),
    StructField("gas_count", LongType()), StructField("total_gas_price", WEI),
    StructField("total_value", WEI)])


def start_daily_activity(tx: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Daily gas, gas price and value totals, updated per micro-batch; a row
    arriving days late still counts on its own day."""
    agg = (tx.groupBy(epoch_day("block_timestamp").alias("day"))
           .agg(F.sum("gas").alias("gas_sum"), F.count("gas").alias("gas_count"),
                F.sum("gas_price").alias("total_gas_price"), F.sum("value").alias("total_value")))
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
    return _start(writer, checkpoint, available_now)


def read_daily_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, out_dir, DAILY_STATE, ["day"])
    return latest.select("day",
                         F.try_divide(F.col("gas_sum").cast("double"), F.col("gas_count")).alias("total_avg_gas"),
                         "total_gas_price", "total_value")


HOURLY_STATE = StructType([
    StructField("hour_start", LongType()), StructField("miner", StringType()),
    StructField("blocks", LongType())])


def start_miner_blocks_per_hour(blocks: DataFrame, out_dir: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Blocks per (hour, miner), updated per micro-batch."""
    hour = (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600))).alias("hour_start")
    agg = blocks.groupBy(hour, "miner").agg(F.count(F.lit(1)).alias("blocks"))
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
    return _start(writer, checkpoint, available_now)


def read_miner_blocks_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, HOURLY_STATE, ["hour_start", "miner"])


# ------------------------------------------------------------------ alerts

def _append(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(writer, checkpoint, available_now)


def start_self_transfer_alerts(tx: DataFrame, out_dir: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Every arriving transfer whose sender pays itself."""
    return _append(tx.where(F.col("from_address") == F.col("to_address")), out_dir, checkpoint,
                   available_now)


def start_large_transfer_alerts(tx: DataFrame, out_dir: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Every arriving transfer of at least 1,000 ether, compared exactly."""
    big = tx.where(F.col("value") >= F.lit(LARGE_TRANSFER_WEI).cast("decimal(38,0)"))
    return _append(big, out_dir, checkpoint, available_now)


def start_scam_alerts(tx: DataFrame, scams: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """One alert per arriving transfer to a flagged address and per category
    of that address; the watch list is a fixed, size-checked broadcast."""
    flagged = broadcast_if_bounded(flagged_categories(scams))
    alerts = (tx.join(flagged, tx["to_address"] == flagged["address"], "inner")
              .select("block_number", "from_address", "to_address", "value", "block_timestamp",
                      "category"))
    return _append(alerts, out_dir, checkpoint, available_now)


def start_dedupe_transactions(tx: DataFrame, out_dir: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Each distinct transfer row once, at its first arrival; later copies,
    however late, emit nothing.  The state holds one key per distinct row
    (use the RocksDB state store at scale)."""
    return _append(tx.dropDuplicates(TRANSACTION_COLUMNS), out_dir, checkpoint, available_now)


def read_appended(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Rows committed so far by an appending query, through a file sink or as
    one load per batch; empty before its first batch."""
    if path_exists(spark, f"{out_dir}/commits"):
        return read_log(spark, out_dir, schema).drop(EPOCH)
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


SCAM_ALERT_SCHEMA = StructType([
    StructField("block_number", LongType()), StructField("from_address", StringType()),
    StructField("to_address", StringType()), StructField("value", WEI),
    StructField("block_timestamp", LongType()), StructField("category", StringType())])


# ---------------------------------------------------------------- sessions

SESSION_SCHEMA = StructType([
    StructField("from_address", StringType()), StructField("session_start", LongType()),
    StructField("session_end", LongType()), StructField("num_transfers", LongType())])
SESSION_CHANGE_SCHEMA = StructType([
    *SESSION_SCHEMA.fields, StructField("version", LongType()), StructField("removed", BooleanType())])


def _session_change_writer(out_dir: str):
    """A ``foreachBatch`` function adding to the log what a batch of arriving
    transfers changes.

    The log itself tells which sessions stand.  A batch can only touch those
    near its own times, and later versions of a session never end earlier, so
    files of other times are skipped.
    """
    gap = session_state.SESSION_GAP_SECONDS

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = session_state.sessions_of_arrivals(batch)
        if batch_id == 0:
            changes = arrived.withColumn("removed", F.lit(False))
        else:
            first, last = batch.agg(F.min("block_timestamp"), F.max("block_timestamp")).first()
            if first is None:
                return
            log = read_log(batch.sparkSession, out_dir, SESSION_CHANGE_SCHEMA).where(
                (F.col(EPOCH) < batch_id) & (F.col("session_end") >= first - gap) & (F.col("session_start") <= last + gap))
            changes = session_state.changed_sessions(sessions_from_changes(log), arrived)
        write_load(changes.withColumn("version", F.lit(batch_id + 1).cast("long")), out_dir, str(batch_id))
    return write


def start_session_changes(tx: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per sender, sessions of transfers separated by more than half an hour
    of silence, as a log of changes: a session is written when it appears or
    grows, and withdrawn when a late transfer joins it to an earlier one.

    Every batch is added to the log exactly once, also over restarts; read it
    with :func:`read_appended`.
    """
    timed = tx.where(F.col("block_timestamp").isNotNull() & F.col("from_address").isNotNull())
    arrived = timed.select("from_address", "block_timestamp")
    return _start(arrived.writeStream.foreachBatch(_session_change_writer(out_dir)), checkpoint, available_now)


def sessions_from_changes(changes: DataFrame) -> DataFrame:
    """The sessions that stand after a log of changes.

    Sessions only grow, so the newest version has the latest end and the highest
    count, and one that was withdrawn never returns.
    """
    return (changes.groupBy("from_address", "session_start")
            .agg(F.max("session_end").alias("session_end"), F.max("num_transfers").alias("num_transfers"),
                 F.bool_or("removed").alias("removed"))
            .where("not removed").drop("removed"))


def start_address_sessions(tx: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """The sessions of each sender, kept as the log of
    :func:`start_session_changes`, so late rows can merge or extend them."""
    return start_session_changes(tx, out_dir, checkpoint, available_now)


def read_address_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_appended(spark, out_dir, SESSION_CHANGE_SCHEMA)
    # One batch holds each session once.  Counted after the log is listed, as a running query may add to it.
    if latest_attempts(spark, out_dir).count() == 1:
        return changes.select(SESSION_SCHEMA.fieldNames())
    return sessions_from_changes(changes)


# Final results of the streams once every row has arrived, stated in SQL
# over views named after the tables (DuckDB dialect).

MONTHLY_ACTIVITY_FINAL_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
       count(*) AS num_transaction,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg_value_monthly
FROM eth_transactions GROUP BY 1
"""

DAILY_ACTIVITY_FINAL_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       CAST(sum(gas) AS DOUBLE) / count(gas) AS total_avg_gas,
       sum(gas_price) AS total_gas_price, sum(value) AS total_value
FROM eth_transactions GROUP BY 1
"""

SELF_TRANSFER_ALERTS_FINAL_SQL = """
SELECT * FROM eth_transactions WHERE from_address = to_address
"""

LARGE_TRANSFER_ALERTS_FINAL_SQL = """
SELECT * FROM eth_transactions WHERE value >= CAST('1000000000000000000000' AS DECIMAL(38,0))
"""

SCAM_ALERTS_FINAL_SQL = """
WITH flagged AS (
  SELECT DISTINCT lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')) AS address, category
  FROM scam_reports
  WHERE regexp_matches(lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')), '^0x[0-9a-f]{40}$'))
SELECT t.block_number, t.from_address, t.to_address, t.value, t.block_timestamp, f.category
FROM eth_transactions t JOIN flagged f ON t.to_address = f.address
"""

DEDUPE_TRANSACTIONS_FINAL_SQL = """
SELECT DISTINCT * FROM eth_transactions
"""

ADDRESS_SESSIONS_FINAL_SQL = """
WITH t AS (SELECT from_address, block_timestamp AS ts, count(*) AS n FROM eth_transactions
           WHERE block_timestamp IS NOT NULL AND from_address IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY from_address ORDER BY ts) <= 1800
                     THEN 0 ELSE 1 END AS new_session FROM t),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY from_address ORDER BY ts
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT from_address, min(ts) AS session_start, max(ts) AS session_end,
       sum(n)::BIGINT AS num_transfers
FROM s GROUP BY from_address, sid
"""

MINER_BLOCKS_PER_HOUR_FINAL_SQL = """
SELECT timestamp - timestamp % 3600 AS hour_start, miner, count(*) AS blocks
FROM eth_blocks GROUP BY 1, 2
"""

"""Streaming queries: final results against SQL, restarts that neither lose
nor double-count rows, and sessions against a brute-force split."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import load_transactions
from ledgerlens.streaming import jobs as sj
from ledgerlens.streaming.sessions import changed_sessions, merge_sessions, session_changes, sessions_of_arrivals, sessions_of_times
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for, tables_dir

FINAL = {
    "streaming_monthly_activity": (jobs.streaming_monthly_activity, sj.MONTHLY_ACTIVITY_FINAL_SQL),
    "streaming_daily_activity": (jobs.streaming_daily_activity, sj.DAILY_ACTIVITY_FINAL_SQL),
    "streaming_self_transfer_alerts": (jobs.streaming_self_transfer_alerts, sj.SELF_TRANSFER_ALERTS_FINAL_SQL),
    "streaming_large_transfer_alerts": (jobs.streaming_large_transfer_alerts, sj.LARGE_TRANSFER_ALERTS_FINAL_SQL),
    "streaming_scam_alerts": (jobs.streaming_scam_alerts, sj.SCAM_ALERTS_FINAL_SQL),
    "streaming_dedupe_transactions": (jobs.streaming_dedupe_transactions, sj.DEDUPE_TRANSACTIONS_FINAL_SQL),
    "streaming_address_sessions": (jobs.streaming_address_sessions, sj.ADDRESS_SESSIONS_FINAL_SQL),
    "streaming_miner_blocks_per_hour": (jobs.streaming_miner_blocks_per_hour, sj.MINER_BLOCKS_PER_HOUR_FINAL_SQL),
}


@pytest.mark.parametrize("name", sorted(FINAL))
def test_final_result_matches_sql(spark, duck, name):
    job, sql = FINAL[name]
    assert_same_rows(spark_rows(job(spark, tables_dir("sf0.01"))), duck_rows(duck, sql))


@pytest.mark.parametrize("name", sorted(FINAL))
def test_final_result_on_odd_rows(spark, name):
    job, sql = FINAL[name]
    con = duck_for(tables_dir("odd"))
    assert_same_rows(spark_rows(job(spark, tables_dir("odd"))), duck_rows(con, sql))


@pytest.fixture(scope="module")
def split_files(spark, tmp_path_factory):
    """The sf0.01 transfers cut into six files, in file order."""
    folder = os.path.join(str(tmp_path_factory.mktemp("arrivals")), "files")
    tx = load_transactions(spark, tables_dir("sf0.01"))
    tx.repartition(6).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return folder, files


def _stage(src_folder, files, dst):
    os.makedirs(dst, exist_ok=True)
    for f in files:
        os.link(os.path.join(src_folder, f), os.path.join(dst, f))


def test_restart_neither_loses_nor_double_counts(spark, duck, split_files, scratch_dir):
    folder, files = split_files
    inbox = os.path.join(scratch_dir, "inbox")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    alerts_out, alerts_cp = os.path.join(scratch_dir, "a_out"), os.path.join(scratch_dir, "a_cp")

    def run():
        stream = sj.read_stream(spark, inbox, schemas.TRANSACTIONS, max_files_per_trigger=1)
        sj.start_monthly_activity(stream, out, cp).awaitTermination()
        sj.start_dedupe_transactions(stream, alerts_out, alerts_cp).awaitTermination()

    _stage(folder, files[:3], inbox)
    run()
    _stage(folder, files[3:], inbox)
    run()
    run()
    assert_same_rows(spark_rows(sj.read_monthly_activity(spark, out)),
                     duck_rows(duck, sj.MONTHLY_ACTIVITY_FINAL_SQL))
    assert_same_rows(spark_rows(sj.read_appended(spark, alerts_out, schemas.TRANSACTIONS)),
                     duck_rows(duck, sj.DEDUPE_TRANSACTIONS_FINAL_SQL))


def test_sessions_in_any_arrival_order(spark, split_files, scratch_dir):
    folder, files = split_files
    inbox = os.path.join(scratch_dir, "inbox")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for group in (files[::-1][:2], files[::-1][2:]):
        _stage(folder, group, inbox)
        stream = sj.read_stream(spark, inbox, schemas.TRANSACTIONS, max_files_per_trigger=1)
        sj.start_address_sessions(stream, out, cp).awaitTermination()
    got = sorted(tuple(r) for r in sj.read_address_sessions(spark, out).collect())
    tx = spark.read.parquet(folder).where("block_timestamp IS NOT NULL").select(
        "from_address", "block_timestamp").toPandas()
    expected = []
    for sender, g in tx.groupby("from_address"):
        s, e, c = sessions_of_times(g["block_timestamp"].to_numpy())
        expected += [(sender, int(a), int(b), int(n)) for a, b, n in zip(s, e, c)]
    assert got == sorted(expected)


def test_session_merge_joins_late_times():
    a = sessions_of_times(np.array([0, 1000, 5000]))
    b = sessions_of_times(np.array([2800, 3000]))
    s, e, c = merge_sessions(a, b)
    # 1000 -> 2800 is exactly the gap, 3000 -> 5000 is more.
    assert list(zip(s, e, c)) == [(0, 3000, 4), (5000, 5000, 1)]


def test_session_changes_list_only_what_changed():
    before = sessions_of_times(np.array([0, 5000, 7000, 20000]))
    after = merge_sessions(before, sessions_of_times(np.array([6000, 30000])))
    changes = session_changes(before, after).set_index("session_start").to_dict("index")
    assert changes == {5000: {"session_end": 7000, "num_transfers": 3, "removed": False},
                       30000: {"session_end": 30000, "num_transfers": 1, "removed": False},
                       7000: {"session_end": 7000, "num_transfers": 1, "removed": True}}


def test_changes_of_many_senders_come_from_one_join(spark):
    columns = "from_address string, session_start long, session_end long, num_transfers long"
    before = spark.createDataFrame([("a", 0, 0, 1), ("a", 5000, 5000, 1), ("a", 7000, 7000, 1), ("b", 0, 10, 2)], columns)
    arrived = spark.createDataFrame([("a", 6000, 6000, 1), ("a", 0, 5, 2), ("c", 1, 1, 1)], columns)
    got = sorted(tuple(r) for r in changed_sessions(before, arrived).collect())
    assert got == [("a", 0, 5, 3, False), ("a", 5000, 7000, 3, False), ("a", 7000, 7000, 1, True), ("c", 1, 1, 1, False)]


def test_arrivals_become_sessions_in_one_shuffle_without_python(spark):
    # Made-up times, one of them far beyond any date.
    times = [("a", 1800), ("a", 0), ("a", 0), ("a", 3601), ("b", -5), ("b", 10 ** 16)]
    sessions = sessions_of_arrivals(spark.createDataFrame(times, "from_address string, block_timestamp long"))
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Python" not in plan and "InPandas" not in plan
    assert sorted(tuple(r) for r in sessions.collect()) == [
        ("a", 0, 1800, 3), ("a", 3601, 3601, 1), ("b", -5, -5, 1), ("b", 10 ** 16, 10 ** 16, 1)]


@pytest.fixture(scope="module")
def busy_senders(spark, tmp_path_factory):
    """Transfers of five senders at scattered times, made up so that later
    files often fill the gaps between earlier sessions."""
    folder = os.path.join(str(tmp_path_factory.mktemp("busy")), "files")
    tx = spark.range(4000).selectExpr(
        "id AS block_number", "concat('sender', id % 5) AS from_address", "'shop' AS to_address",
        "cast(1 AS decimal(38,0)) AS value", "1L AS gas", "cast(1 AS decimal(38,0)) AS gas_price",
        "pmod(xxhash64(id), 3000000) AS block_timestamp")
    tx.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRANSACTIONS.fields]).repartition(6).write.parquet(folder)
    return folder, sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_sessions_keep_no_state_per_sender(spark, busy_senders, scratch_dir):
    folder, _ = busy_senders
    stream = sj.read_stream(spark, folder, schemas.TRANSACTIONS, max_files_per_trigger=3)
    query = sj.start_address_sessions(stream, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp"))
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


def test_session_changes_lead_to_the_sessions_of_all_transfers(spark, busy_senders, scratch_dir):
    folder, files = busy_senders
    inbox = os.path.join(scratch_dir, "inbox")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for group in (files[:2], files[2:], []):
        _stage(folder, group, inbox)
        stream = sj.read_stream(spark, inbox, schemas.TRANSACTIONS, max_files_per_trigger=1)
        sj.start_session_changes(stream, out, cp).awaitTermination()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW eth_transactions AS FROM read_parquet('{folder}/*.parquet')")
    changes = sj.read_appended(spark, out, sj.SESSION_CHANGE_SCHEMA)
    assert_same_rows(spark_rows(sj.sessions_from_changes(changes)), duck_rows(con, sj.ADDRESS_SESSIONS_FINAL_SQL))
    log = changes.toPandas().sort_values(["from_address", "session_start", "version"])
    session = ["from_address", "session_start"]
    assert not log.duplicated([*session, "version"]).any()
    assert log["removed"].any()
    values = log[["session_end", "num_transfers", "removed"]]
    repeated = (values == values.shift()).all(axis=1) & (log[session] == log[session].shift()).all(axis=1)
    assert not repeated.any()


def test_other_streams_survive_restarts(spark, duck, split_files, scratch_dir):
    from ledgerlens.sources.tables import load_scams
    folder, files = split_files
    inbox = os.path.join(scratch_dir, "inbox")
    scams = load_scams(spark, tables_dir("sf0.01"))
    queries = {
        "daily": (sj.start_daily_activity, sj.read_daily_activity, sj.DAILY_ACTIVITY_FINAL_SQL),
        "self": (sj.start_self_transfer_alerts,
                 lambda s, out: sj.read_appended(s, out, schemas.TRANSACTIONS),
                 sj.SELF_TRANSFER_ALERTS_FINAL_SQL),
        "scam": (lambda df, out, cp: sj.start_scam_alerts(df, scams, out, cp),
                 lambda s, out: sj.read_appended(s, out, sj.SCAM_ALERT_SCHEMA),
                 sj.SCAM_ALERTS_FINAL_SQL),
    }

    def run():
        for name, (start, _, _) in queries.items():
            stream = sj.read_stream(spark, inbox, schemas.TRANSACTIONS, max_files_per_trigger=2)
            start(stream, os.path.join(scratch_dir, name, "out"),
                  os.path.join(scratch_dir, name, "cp")).awaitTermination()

    _stage(folder, files[:2], inbox)
    run()
    _stage(folder, files[2:], inbox)
    run()
    run()
    for name, (_, read, sql) in queries.items():
        got = spark_rows(read(spark, os.path.join(scratch_dir, name, "out")))
        assert_same_rows(got, duck_rows(duck, sql))

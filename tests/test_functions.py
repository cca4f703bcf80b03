"""Column functions: UTC buckets, creation-time parsing, digits, addresses."""

from decimal import Decimal

import pytest

from ledgerlens.functions import (
    creation_month,
    decimal_digits,
    epoch_day,
    epoch_hour,
    epoch_month,
    epoch_weekday,
    is_hex_address,
    normalize_address,
)
from ledgerlens.functions.address import pack_address, unpack_address
from ledgerlens.functions.time import date_bound_seconds, day_bound, instant
from ledgerlens.session import checkpoint_dir, work_dir


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_buckets_ignore_the_session_time_zone(spark, zone):
    df = spark.createDataFrame([(1457395199,), (1457395200,), (-1,), (None,)], "t bigint")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = df.select(epoch_month("t"), epoch_day("t"), epoch_weekday("t"), epoch_hour("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in got] == [
        ("2016.03", "2016-03-07", 1, 23), ("2016.03", "2016-03-08", 2, 0),
        ("1969.12", "1969-12-31", 3, 23), (None, None, None, None)]


def test_creation_month_is_null_for_text_that_does_not_parse(spark):
    df = spark.createDataFrame([("2016-03-07 23:59:59 UTC",), ("2016-13-07 00:00:00 UTC",),
                                ("yesterday",), (None,)], "s string")
    assert [r[0] for r in df.select(creation_month("s")).collect()] == ["2016.03", None, None, None]


def test_day_bounds_agree(spark):
    assert day_bound("2016-07-12") == 1468281600
    assert instant("2016-07-20 13:20:40") == 1469020840
    df = spark.createDataFrame([("2016-07-12",)], "d string")
    assert df.select(date_bound_seconds("d")).first()[0] == 1468281600


def test_decimal_digits(spark):
    vals = [Decimal(0), Decimal(7), Decimal(10) ** 18, Decimal(10) ** 24 - 1]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(38,0)")
    assert [r[0] for r in df.select(decimal_digits("v")).collect()] == [0, 1, 19, 24]


def test_address_checks(spark):
    good = "0x" + "aB" * 20
    df = spark.createDataFrame([(good,), ("  " + good.upper().replace("0X", "0x") + " ",),
                                ("0x123",), ("1BvBMSEYstWetqTFn5Au4m4GFg7xJaNVN2",)], "a string")
    got = df.select(is_hex_address("a"), normalize_address("a")).collect()
    assert [r[0] for r in got] == [True, False, False, False]
    assert got[1][1] == ("0x" + "ab" * 20)


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and "/ledgerlens/x/" in a


def test_session_helper_turns_on_what_the_plans_rely_on(spark):
    from ledgerlens.session import RECOMMENDED_CONF, build_session
    session = build_session()
    assert session is spark
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.session.timeZone"):
        assert session.conf.get(key) == RECOMMENDED_CONF[key]
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"


def test_packed_addresses_give_back_their_text(spark):
    texts = ["0x" + "0a" * 20, "0x" + "0A" * 20, "0x" + "0a" * 20 + "\n", "x" * 20, "", "né", None]
    packed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pack_address("t").alias("p"))
    rows = packed.select("t", unpack_address("p").alias("u"), "p").collect()
    assert [r.u for r in rows] == texts
    assert len(rows[0].p) == 20 and len({bytes(r.p) for r in rows[:-1]}) == len(texts) - 1

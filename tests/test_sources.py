"""Typed CSV scans of the exports."""

import os

import pytest

from ledgerlens import jobs
from ledgerlens.sources.tables import read_transactions_csv


def _write(folder, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(text)


EXPORT = (  # made-up export rows: a good one, a non-numeric gas field, a short row
    "block_number,from_address,to_address,value,gas,gas_price,block_timestamp\n"
    "1,0xa,0xb,10000000000000000001,21000,10,1457395199\n"
    "2,0xa,0xb,5,lots,10,1457395200\n"
    "3,0xa\n"
)


def test_permissive_scan_keeps_exact_wei_and_nulls_bad_fields(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tx")
    _write(folder, EXPORT)
    rows = sorted(read_transactions_csv(spark, folder).collect())
    assert int(rows[0].value) == 10000000000000000001
    assert rows[1].gas is None and int(rows[1].value) == 5
    assert rows[2].block_number == 3 and rows[2].to_address is None


def test_failfast_scan_raises_on_a_bad_field(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tx")
    _write(folder, EXPORT)
    with pytest.raises(Exception):
        read_transactions_csv(spark, folder, mode="FAILFAST").collect()


def test_an_existing_export_is_read_where_it_lies(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "eth_transactions.csv"), EXPORT)
    rows = jobs.read_transactions(spark, scratch_dir)
    assert all(scratch_dir in f for f in rows.inputFiles())
    assert sorted(r.block_number for r in rows.collect()) == [1, 2, 3]

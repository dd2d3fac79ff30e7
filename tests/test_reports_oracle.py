"""Each report job against its reference SQL, run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small table set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import (
    edit_log, general_ledger, receivables,
    search, tax,
)

from .conftest import data_root
from .oracle import diff, duck_connection

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, duck_connection(path)


def test_hsn_summary_matches_reference_sql(spark, tables):
    """Shares of tax are floating-point sums, so they are compared to four decimals."""
    path, con = tables
    heads = ("cgst", "sgst", "igst", "cess")
    rounded = ", ".join(f"round({h}, 4) AS {h}" for h in heads)
    report = diff(jobs.hsn_summary(spark, path).withColumns({h: F.round(h, 4) for h in heads}), con,
                  f"SELECT * REPLACE ({rounded}) FROM ({tax.HSN_SUMMARY_SQL})")
    assert report == "", report


def test_voucher_edit_log_matches_reference_sql(spark, tables):
    """Vouchers with different rows of the same version, file and arrival have no single right answer and are left out."""
    path, con = tables
    unclear = """SELECT guid FROM (SELECT DISTINCT * FROM voucher_changes)
                 GROUP BY company, guid, alter_id, received_at, source_file HAVING count(*) > 1"""
    skip = [row[0] for row in con.sql(unclear).fetchall()]
    report = diff(jobs.voucher_edit_log(spark, path).filter(~F.col("guid").isin(skip)), con,
                  f"SELECT * FROM ({edit_log.VOUCHER_EDIT_LOG_SQL}) WHERE guid NOT IN ({unclear})")
    assert report == "", report

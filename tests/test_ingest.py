"""Export-file parsers against the plain-Python parsers of ``brute_force``.

Both sides read the same landed files (sf0.01, the odd set and sf0.1 for the
report parsers) and must agree record by record.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerspark.sources import masters, returns, triage

from . import brute_force as B
from .conftest import data_root


def _landed(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, pq.read_table(os.path.join(path, "export_files.parquet")).to_pandas()


def _files(table, request):
    return [(r.file_id, r.company, r.fmt, r.body, r.encoding) for r in table.itertuples() if r.request == request]


def _same(expected, got):
    e, g = Counter(map(tuple, expected)), Counter(map(tuple, got))
    assert e == g, f"missing {list((e - g).elements())[:3]} extra {list((g - e).elements())[:3]}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    path, table = _landed(request.param)
    return spark.read.parquet(os.path.join(path, "export_files.parquet")), table


def test_triage_labels(landed):
    files, table = landed
    expected = [(r.file_id, *B.triage(r.body, r.encoding)[1:]) for r in table.itertuples()]
    got = [(r.file_id, r.status, r.reason) for r in triage.triage_report(files).collect()]
    _same(expected, got)


def test_ledgers(landed):
    files, table = landed
    got = masters.ingest_ledgers(files).select(*masters.LEDGER_COLUMNS).collect()
    _same(B.ledgers(_files(table, "LEDGER")), got)


@pytest.fixture(scope="module")
def reports_landed(spark):
    path, table = _landed("sf0.1")
    return spark.read.parquet(os.path.join(path, "export_files.parquet")), table


def test_gstr1(reports_landed):
    files, table = reports_landed
    _same(B.gstr1(_files(table, "GSTR1")), returns.ingest_gstr1(files).collect())


def test_gstr3b_first_nonzero_block(reports_landed):
    files, table = reports_landed
    _same(B.summary_return(_files(table, "GSTR3B"), True), returns.ingest_gstr3b(files).collect())


def test_gstr9_sums_every_heading(reports_landed):
    files, table = reports_landed
    _same(B.summary_return(_files(table, "GSTR9"), False), returns.ingest_gstr9(files).collect())


PARSERS = {"GROUP": masters.ingest_groups, "STOCKITEM": masters.ingest_stock_items,
           "VOUCHERTYPE": masters.ingest_voucher_types, "UNIT": masters.ingest_units,
           "STOCKGROUP": masters.ingest_stock_groups, "COSTCENTRE": masters.ingest_cost_centres,
           "GODOWN": masters.ingest_godowns}


@pytest.mark.parametrize("request_type", sorted(PARSERS))
def test_master_parsers(landed, request_type):
    files, table = landed
    df = PARSERS[request_type](files)
    columns = ["file_id", "record_no", "company", "guid", "alter_id", "name"] + [
        c for c, *_ in B.MASTER_FIELDS[request_type]]
    _same(B.masters(_files(table, request_type), request_type), df.select(*columns).collect())


def test_gstr2a(reports_landed):
    files, table = reports_landed
    _same(B.gstr2a(_files(table, "GSTR2A")), returns.ingest_gstr2a(files).collect())

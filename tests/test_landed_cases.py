"""Landed documents and books with awkward contents, all made up for these tests."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from ledgerspark import jobs
from ledgerspark.operators.erp_checks import latest_files
from ledgerspark.operators.tax import einvoice_summary
from ledgerspark.operators.views import adhoc_sql
from ledgerspark.session import fresh_path, shared_dir
from ledgerspark.sources.masters import ingest_ledgers
from ledgerspark.sources.returns import ingest_gstr1
from ledgerspark.sources.triage import triage_report

LANDED = ("file_id long, company string, request string, fmt string, encoding string, file_name string, body binary, "
          "landed_at timestamp_ntz")


def landed(spark, *bodies, request="LEDGER"):
    return spark.createDataFrame([(k, "Acme", request, "xml" if body.startswith("<") else "json", "utf-8", f"f{k}",
                                   bytearray(body.encode()), dt.datetime(2026, 1, 1 + k)) for k, body in enumerate(bodies)], LANDED)


def ledger(name):
    return f'<LEDGER NAME="{name}"><GUID>g-{name}</GUID><ALTERID>1</ALTERID><PARENT>Cash &amp; Bank</PARENT></LEDGER>'


def test_all_records_of_all_messages_and_envelopes_are_read(spark):
    files = landed(
        spark, f"<ENVELOPE><BODY><DATA><TALLYMESSAGE>{ledger('a')}{ledger('b')}</TALLYMESSAGE>"
               f"<TALLYMESSAGE>{ledger('c')}</TALLYMESSAGE></DATA></BODY></ENVELOPE>",
        f"<ENVELOPE><BODY><DATA><COLLECTION>{ledger('d')}\n<LEDGER NAME='x'/>{ledger('e')}</COLLECTION></DATA></BODY></ENVELOPE>",
        '{"tallymessage": [{"ledger": [{"name": "f", "guid": "g-f"}, {"name": "g", "guid": "g-g"}]}, {"ledger": {"name": "h"}}]}')
    found = sorted((r.file_id, r.record_no, r.name) for r in ingest_ledgers(files).collect())
    assert found == [(0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (1, 1, "d"), (1, 2, "x"), (1, 3, "e"), (2, 1, "f"), (2, 2, "g"), (2, 3, "h")]
    assert {r.parent_group for r in ingest_ledgers(files).filter("file_id = 0").collect()} == {"Cash & Bank"}


def test_ingest_jobs_store_rejected_records_and_unreadable_amounts(spark):
    root = fresh_path(spark, "landed-test")
    odd = ledger("b").replace("<ALTERID>1<", "<ALTERID>one<"), ledger("c").replace("<PARENT>", "<OPENINGBALANCE>1,0</OPENINGBALANCE><PARENT>")
    dated = "<VOUCHER><GUID>{}</GUID><DATE>{}</DATE></VOUCHER>"
    files = landed(spark, f"<ENVELOPE>{ledger('a')}{''.join(odd)}</ENVELOPE>").unionByName(landed(
        spark, f"<ENVELOPE>{dated.format('v', '20250401')}{dated.format('w', 'soon')}</ENVELOPE>", request="VOUCHER"))
    files.write.parquet(f"{root}/export_files.parquet")
    assert [r.name for r in jobs.ingest_ledgers(spark, root, f"{root}/errors").orderBy("name").collect()] == ["a", "c"]
    assert [r.guid for r in jobs.ingest_vouchers_xml(spark, root, f"{root}/errors").collect()] == ["v"]
    found = {(r.entity_type, r.record_no, r.record_guid) for r in spark.read.parquet(f"{root}/errors").collect()}
    assert found == {("ledger", 2, "g-b"), ("ledger", 3, "g-c"), ("voucher", 2, "w")}


def test_latest_report_counts_even_without_lines(spark):
    files = landed(spark, "<ENVELOPE><A/></ENVELOPE>", "<ENVELOPE></ENVELOPE>", request="TRIAL BALANCE")
    assert latest_files(files, "TRIAL BALANCE").first().file_id == 1


def test_company_without_sales_is_in_the_einvoice_summary(spark):
    rows = [("A", "Sales", True), ("A", "Payment", False), ("B", "Payment", False)]
    vouchers = spark.createDataFrame([(c, k, e, False, False, dt.date(2025, 5, 1)) for c, k, e in rows],
                                     "company string, voucher_type string, is_einvoice boolean, is_cancelled boolean, "
                                     "is_void boolean, date date")
    found = sorted(tuple(r) for r in einvoice_summary(vouchers, "2025-04-01", "2026-03-31").collect())
    assert found == [("A", 1, 1, 0), ("B", 0, 0, 0)]


def test_adhoc_query_may_end_in_a_comment(spark):
    assert adhoc_sql(spark, "SELECT 1 AS x -- note").first().x == 1


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_documents_have_one_root_and_no_failed_status(spark):
    bodies = {"<A><B/></A>": None, "<?xml version='1.0'?><!-- a --><A x='1'/>": None, "<A><A/></A>\n<!-- end -->": None,
              "<A></A><A></A>": "malformed", "<A></A><B/>": "malformed", "<A/><A/>": "malformed", "<A></A>text": "malformed",
              "<E><HEADER><STATUS>-1</STATUS></HEADER><LINEERROR>x</LINEERROR></E>": "status_error",
              "<E><HEADER><STATUS>0</STATUS></HEADER></E>": "status_zero"}
    found = {r.file_id: r.reason for r in triage_report(landed(spark, *bodies)).collect()}
    assert [found[k] for k in range(len(bodies))] == list(bodies.values())


def test_return_amounts_keep_their_digits_and_headings_their_order(spark):
    body = '{"data": {"Z": [{"taxablevalue": 12345678901234.5678}], "A": {"taxablevalue": "2"}}}'
    found = [(r.block_no, r.section, str(r.taxable_value)) for r in ingest_gstr1(landed(spark, body, request="GSTR1")).collect()]
    assert sorted(found) == [(1, "Z", "12345678901234.5678"), (2, "A", "2.0000")]

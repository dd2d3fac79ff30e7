"""Sinks read back equal, payloads escape, streams end equal to batch merges, plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
import json
import os

from ledgerspark import jobs
from ledgerspark.operators import payloads
from ledgerspark.plans import export
from .conftest import data_root

# Made-up text for the test: separators, quotes, a line break and Devanagari.
ODD_TEXT = ['plain', 'comma, inside', 'quote "inside"', 'line\nbreak', 'जय अंबे वस्त्र', '', None]


def test_csv_and_json_round_trip_odd_text(spark, scratch):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(ODD_TEXT)], "k string, v string")
    n = export.export_csv(df, f"{scratch}/csv", chunk_size=2)
    back = {r.k: r.v for r in export.read_csv_export(spark, f"{scratch}/csv", ["k", "v"]).collect()}
    assert n == len(ODD_TEXT) and back == {str(i): t for i, t in enumerate(ODD_TEXT)}
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert len(files) >= 4
    export.export_json(df, f"{scratch}/json")
    back = {r.k: r.v for r in export.read_json_export(spark, f"{scratch}/json", ["k", "v"]).collect()}
    assert back == {str(i): t for i, t in enumerate(ODD_TEXT)}


def test_payloads_escape_text(spark):
    drafts = spark.createDataFrame([(1, "Co", 'A & B "<x>"', None, None)],
                                   "draft_id long, company string, name string, parent_group string, "
                                   "opening_balance string")
    xml = payloads.ledger_payloads(drafts, "xml").collect()[0].payload
    assert xml == ('<LEDGER NAME="A &amp; B &quot;&lt;x&gt;&quot;" ACTION="Create"><NAME.LIST><NAME>'
                   'A &amp; B &quot;&lt;x&gt;&quot;</NAME></NAME.LIST><PARENT>Sundry Debtors</PARENT>'
                   '<OPENINGBALANCE>0</OPENINGBALANCE></LEDGER>')
    js = json.loads(payloads.ledger_payloads(drafts, "json").collect()[0].payload)
    assert js == {"ledger": {"name": 'A & B "<x>"', "action": "Create", "parent": "Sundry Debtors",
                             "openingbalance": "0"}}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_push_filters(spark):
    books = os.path.join(data_root(), "sf0.01")
    for job in (jobs.sales_by_party, jobs.gstr1_invoices, jobs.reconcile_itc, jobs.fuzzy_search,
                jobs.daily_digest, jobs.ingest_vouchers_xml, jobs.ingest_gstr1):
        plan = _plan(job(spark, books))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__
    plan = jobs.sales_by_party(spark, books)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date" in plan


def test_html_report_parts_make_one_table(spark, scratch):
    import glob
    import xml.etree.ElementTree as ET
    # Made-up rows for the test, one with characters that need escaping.
    df = spark.createDataFrame([("A & B", 1), ("<C>", 2)], "name string, n int")
    assert export.write_report(df, f"{scratch}/r", "html") == 2

    def read(part):
        return "".join(open(f).read() for f in sorted(glob.glob(f"{scratch}/r/{part}/part-*")))

    doc = ET.fromstring(read("_head") + read("rows") + read("_tail"))
    cells = sorted(tuple(td.text for td in tr) for tr in doc.iter("tr") if tr.find("td") is not None)
    assert cells == [("<C>", "2"), ("A & B", "1")]

"""E-invoice documents and import envelopes are well formed and add up."""

from __future__ import annotations

import datetime as dt
import json
import os
import xml.etree.ElementTree as ET
from decimal import Decimal

from ledgerspark.books import Books
from ledgerspark.operators import einvoice, payloads
from ledgerspark.plans import export

from .conftest import data_root


def test_einvoice_documents_add_up(spark):
    b = Books(spark, os.path.join(data_root(), "sf0.01"))
    docs = einvoice.build_einvoices(b.trn_voucher, b.mst_ledger, b.mst_stock_item).collect()
    valid = einvoice.validate_einvoices(b.trn_voucher, b.mst_ledger, b.mst_stock_item).filter("valid").count()
    assert len(docs) == valid > 0
    for d in docs:
        doc = json.loads(d.payload)
        assert doc["Version"] == "1.1" and doc["DocDtls"]["Typ"] in ("INV", "CRN", "DBN")
        dt.datetime.strptime(doc["DocDtls"]["Dt"], "%d/%m/%Y")
        v = doc["ValDtls"]
        total = sum(Decimal(v[k]) for k in ("AssVal", "CgstVal", "SgstVal", "IgstVal"))
        assert total == Decimal(v["TotInvVal"])
        assert [int(i["SlNo"]) for i in doc["ItemList"]] == list(range(1, len(doc["ItemList"]) + 1))
        assert doc["SellerDtls"]["Gstin"] and doc["BuyerDtls"]["Gstin"]


def test_voucher_payloads_keep_posting_order_and_omit_empty_fields(spark):
    drafts = spark.createDataFrame(
        [(1, "Co", "Sales", "20250401", [("Cash", "100"), ("Sales", "-100")], "", " ", "A & B")],
        "draft_id long, company string, voucher_type string, date string, "
        "ledger_entries array<struct<ledger_name: string, amount: string>>, narration string, "
        "voucher_number string, party_ledger string")
    xml = payloads.voucher_payloads(drafts, "xml").collect()[0].payload
    root = ET.fromstring(xml)
    assert root.get("VCHTYPE") == "Sales" and root.find("NARRATION") is None and root.find("VOUCHERNUMBER") is None
    assert root.findtext("PARTYLEDGERNAME") == "A & B"
    assert [e.findtext("LEDGERNAME") for e in root.findall("ALLLEDGERENTRIES.LIST")] == ["Cash", "Sales"]
    js = json.loads(payloads.voucher_payloads(drafts, "json").collect()[0].payload)["voucher"]
    assert "narration" not in js and "vouchernumber" not in js and js["partyledgername"] == "A & B"
    assert [e["ledgername"] for e in js["allledgerentrieslist"]] == ["Cash", "Sales"]


def test_import_envelopes_are_well_formed(spark, scratch):
    b = Books(spark, os.path.join(data_root(), "sf0.01"))
    envelopes, audit = export.prepare_import(b, "voucher", "xml", f"{scratch}/v", run_at=dt.datetime(2026, 3, 31))
    rows = envelopes.collect()
    assert rows
    drafts = 0
    for r in rows:
        root = ET.fromstring(r.value)
        assert root.findtext("HEADER/ID") == "Vouchers"
        assert root.findtext("BODY/DESC/STATICVARIABLES/SVCURRENTCOMPANY") == r.company
        drafts += len(root.findall("BODY/DATA/TALLYMESSAGE/VOUCHER"))
    assert drafts == audit.filter("operation = 'import'").count()
    env_json, _ = export.prepare_import(b, "ledger", "json", f"{scratch}/l", run_at=dt.datetime(2026, 3, 31))
    for r in env_json.collect():
        doc = json.loads(r.value)
        assert doc["static_variables"]["svcurrentcompany"] == r.company
        assert all("ledger" in m for m in doc["tallymessage"])

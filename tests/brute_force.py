"""Plain-Python versions of the export parsers, used to check the Spark jobs.

They follow the same field rules record by record with ``xml.etree`` and
``json``, with no Spark involved, and are only meant for small test inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from decimal import Decimal, DecimalException

Q = Decimal("0.0001")


def decode(body: bytes, encoding: str):
    try:
        if encoding.lower().startswith("utf-16"):
            if body[:2] not in (b"\xff\xfe", b"\xfe\xff") or len(body) % 2:
                return None
            text = body.decode("utf-16")
        else:
            text = body.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text.lstrip("﻿").strip()


def triage(body: bytes, encoding: str):
    t = decode(body, encoding)
    if t is None:
        return None, "error", "malformed"
    if t.startswith("<EXCEPTION>"):
        return t, "error", "exception"
    xo = js = None
    if t.startswith("<"):
        try:
            xo = ET.fromstring(t)
        except ET.ParseError:
            xo = None
    else:
        try:
            js = json.loads(t)
        except ValueError:
            js = None

    def js_status():
        if isinstance(js, dict) and js.get("status") is not None:
            try:
                return int(str(js["status"]).strip())
            except ValueError:
                return None
        return None

    if isinstance(js, dict) and (js_status() == -1 or "error" in js):
        return t, "error", "status_error"
    s = xo.find("HEADER/STATUS") if xo is not None else None
    xml_status = int(s.text) if s is not None and s.text and re.fullmatch(r"\s*[+-]?\d+\s*", s.text) else None
    if xml_status == -1:
        return t, "error", "status_error"
    if "<LINEERROR>" in t:
        return t, "error", "line_error"
    if xo is None and js is None:
        return t, "error", "malformed"
    if xml_status == 0:
        return t, "empty", "status_zero"
    if js_status() == 0:
        return t, "empty", "status_zero"
    return t, "ok", None


def amount(s):
    if s is None or not str(s).strip():
        return Decimal("0").quantize(Q)
    s = str(s).strip()
    sign = 1
    if s.endswith("Cr"):
        sign, s = -1, s[:-2].strip()
    elif s.endswith("Dr"):
        s = s[:-2].strip()
    try:
        v = Decimal(s)
        if not v.is_finite():
            return Decimal("0").quantize(Q)
        return (v * sign).quantize(Q)
    except DecimalException:
        return Decimal("0").quantize(Q)


def date(s):
    if s is None:
        return None
    s = str(s).strip()[:8]
    if not re.fullmatch(r"\d{8}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
    except ValueError:
        return None


def boolean(s):
    return s is not None and str(s).strip().lower() == "yes"


def is_int(s):
    return s is not None and re.fullmatch(r"\s*[+-]?\d+\s*", str(s)) is not None


def integer(s, default=0):
    if s is None or s == "":
        return default
    return int(str(s).strip()) if is_int(s) else None


def quantity(s):
    if s is None or not str(s).strip():
        return Decimal("0").quantize(Q)
    try:
        v = Decimal(str(s).strip().split()[0])
        return v.quantize(Q) if v.is_finite() else Decimal("0").quantize(Q)
    except DecimalException:
        return Decimal("0").quantize(Q)


def rate(s):
    if s is None or not str(s).strip():
        return Decimal("0").quantize(Q)
    try:
        v = Decimal(str(s).strip().split("/")[0].strip())
        return v.quantize(Q) if v.is_finite() else Decimal("0").quantize(Q)
    except DecimalException:
        return Decimal("0").quantize(Q)


def _x(el, tag):
    """Child text, else attribute; empty is None."""
    c = el.find(tag)
    if c is not None and c.text:
        return c.text
    a = el.get(tag)
    return a if a else None


def _j(obj, key):
    if not isinstance(obj, dict):
        return None
    v = obj.get(key)
    if v is None:
        return None
    v = v if isinstance(v, str) else json.dumps(v)
    return v if v != "" else None


def _jlist(obj, key):
    if not isinstance(obj, dict):
        return []
    v = obj.get(key)
    if v is None:
        return []
    return v if isinstance(v, list) else [v]


def records(text, fmt, entity):
    """Raw accessor functions for each record of one document."""
    if fmt == "xml":
        root = ET.fromstring(text)
        data = root.find("BODY/DATA")
        out = []
        for m in (data.findall("TALLYMESSAGE") if data is not None else []):
            for rec in m.findall(entity):
                out.append(rec)
        return [(lambda tag, r=r: _x(r, tag)) for r in out], out
    doc = json.loads(text)
    msgs = _jlist(doc.get("data", {}), "tallymessage") + _jlist(doc, "tallymessage")
    recs = [m.get(entity.lower()) for m in msgs if isinstance(m, dict) and m.get(entity.lower()) is not None]
    return [(lambda tag, r=r: _j(r, tag.lower())) for r in recs], recs


def ledgers(files):
    """Rows of the ledger ingestion for a list of (file_id, company, fmt, body, encoding)."""
    out = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        getters, _ = records(text, fmt, "LEDGER")
        for i, g in enumerate(getters, 1):
            if g("ALTERID") is not None and not is_int(g("ALTERID")):
                continue
            out.append((fid, i, company, g("GUID"), integer(g("ALTERID")), g("NAME"), g("PARENT"),
                        amount(g("OPENINGBALANCE")), amount(g("CLOSINGBALANCE")), boolean(g("ISREVENUE")),
                        boolean(g("AFFECTSGROSSPROFIT")), g("GSTIN"), g("LEDMAILINGNAME")))
    return out


def _xml_amount(el):
    if el is None:
        return Decimal("0").quantize(Q)
    plain = amount(el.text)
    inner = el.find("AMOUNT")
    if plain == 0 and inner is not None and inner.text:
        return amount(inner.text)
    return plain


def _json_amount(obj):
    v = obj.get("amount") if isinstance(obj, dict) else None
    if isinstance(v, dict):
        inner = v.get("amount")
        return amount(inner) if inner not in (None, "") else Decimal("0").quantize(Q)
    return amount(v if isinstance(v, str) or v is None else json.dumps(v))


def vouchers(files):
    """(accepted summary rows, rejected rows) of the voucher ingestion."""
    acc, rej = [], []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        getters, raws = records(text, fmt, "VOUCHER")
        for i, (g, r) in enumerate(zip(getters, raws), 1):
            if date(g("DATE")) is None:
                rej.append((fid, i, "bad_date"))
                continue
            if g("ALTERID") is not None and not is_int(g("ALTERID")):
                rej.append((fid, i, "bad_alter_id"))
                continue
            if g("DISTANCEINKM") is not None and not is_int(g("DISTANCEINKM")):
                rej.append((fid, i, "bad_distance"))
                continue
            if fmt == "xml":
                posts = r.findall("ALLLEDGERENTRIES.LIST") or r.findall("LEDGERENTRIES.LIST")
                stock = r.findall("ALLINVENTORYENTRIES.LIST") or r.findall("INVENTORYENTRIES.LIST")
                amounts = [(_x(p, "LEDGERNAME") or "", _xml_amount(p.find("AMOUNT"))) for p in posts]
                n_cost = sum(len(p.findall("COSTCENTRE.LIST"))
                             + sum(len(c.findall("COSTCENTRE.LIST")) for c in p.findall("CATEGORYALLOCATIONS.LIST"))
                             for p in posts)
                n_bill = sum(len(p.findall("BILLALLOCATIONS.LIST")) for p in posts)
            else:
                posts = _jlist(r, "allledgerentries.list") or _jlist(r, "ledgerentries.list")
                stock = _jlist(r, "allinventoryentries.list") or _jlist(r, "inventoryentries.list")
                amounts = [(_j(p, "ledgername") or "", _json_amount(p)) for p in posts]
                n_cost = sum(len(_jlist(p, "costcentre.list"))
                             + sum(len(_jlist(c, "costcentre.list")) for c in _jlist(p, "categoryallocations.list"))
                             for p in posts)
                n_bill = sum(len(_jlist(p, "billallocations.list")) for p in posts)
            total = sum((a for _, a in amounts if a > 0), Decimal("0")).quantize(Q)
            gst = abs(sum((a for n, a in amounts if "GST" in n.upper()), Decimal("0"))).quantize(Q)
            acc.append((fid, i, company, g("GUID") or "", integer(g("ALTERID")), g("VOUCHERTYPENAME") or "",
                        g("VOUCHERNUMBER") or "", date(g("DATE")), g("PARTYLEDGERNAME"), boolean(g("ISCANCELLED")),
                        boolean(g("ISVOID")), total, gst, len(posts), len(stock), n_cost, n_bill))
    return acc, rej


OUTWARD = (("taxable_value", ("TAXABLE",)), ("igst", ("IGST",)), ("cgst", ("CGST",)),
           ("sgst", ("SGST", "SCTAX")), ("cess", ("CESS",)))
INWARD = (("taxable_value", ("TAXABLE",)), ("cgst", ("CGST",)), ("sgst", ("SGST", "SCTAX")),
          ("igst", ("IGST",)), ("cess", ("CESS",)), ("itc_available", ("ITC",)))
JSON_KEYS = {"taxable_value": "taxablevalue", "igst": "integratedtax", "cgst": "centraltax",
             "sgst": "statetax", "cess": "cess"}
FIVE = ("taxable_value", "igst", "cgst", "sgst", "cess")


def _block(el, heads, texts=()):
    vals = {h: Decimal("0").quantize(Q) for h, _ in heads}
    txt = {t: None for t in texts}
    for sub in el.iter():
        if sub is el or not sub.text:
            continue
        tag = sub.tag.upper()
        for h, keys in heads:
            if any(k in tag for k in keys):
                vals[h] = amount(sub.text)
                break
        else:
            if tag in txt:
                txt[tag] = sub.text
    return vals, txt


def _walk(text):
    """(kind, element) in document order for headings and blocks."""
    root = ET.fromstring(text)
    out = []
    for el in root.iter():
        if el.tag == "DSPDISPNAME":
            name = (el.text or "").strip()
            out.append(("head", name if name and not name.startswith("-") else None))
        elif el.tag == "DSPACCINFO":
            out.append(("block", el))
    return out


def gstr1(files):
    rows = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        if fmt == "xml":
            section, bno = None, 0
            for kind, x in _walk(text):
                if kind == "head":
                    section = x or section
                    continue
                bno += 1
                if section is None:
                    continue
                vals, txt = _block(x, OUTWARD, ("VOUCHERNUMBER", "PARTYGSTIN"))
                if any(vals[k] != 0 for k in FIVE):
                    rows.append((fid, bno, company, section, (txt["VOUCHERNUMBER"] or "").strip(),
                                 (txt["PARTYGSTIN"] or "").strip(), *[vals[k] for k in FIVE]))
        else:
            data = json.loads(text).get("data", {})
            bno = 0
            for section, blocks in data.items():
                for b in (blocks if isinstance(blocks, list) else [blocks]):
                    bno += 1
                    vals = {k: amount(_j(b, JSON_KEYS[k])) for k in FIVE}
                    if any(vals[k] != 0 for k in FIVE):
                        rows.append((fid, bno, company, section, "", "", *[vals[k] for k in FIVE]))
    return rows


def summary_return(files, first_nonzero):
    rows = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        sections = []
        if fmt == "xml":
            for kind, x in _walk(text):
                if kind == "head":
                    if x:
                        sections.append([x, []])
                elif sections:
                    sections[-1][1].append(_block(x, OUTWARD)[0])
        else:
            for name, blocks in json.loads(text).get("data", {}).items():
                sections.append([name, [{k: amount(_j(b, JSON_KEYS[k])) for k in FIVE}
                                        for b in (blocks if isinstance(blocks, list) else [blocks])]])
        for i, (name, blocks) in enumerate(sections, 1):
            if first_nonzero:
                hit = next((b for b in blocks if any(b[k] != 0 for k in FIVE)), None)
                if hit:
                    rows.append((fid, i, company, name, *[hit[k] for k in FIVE]))
            else:
                rows.append((fid, i, company, name,
                             *[sum((b[k] for b in blocks), Decimal("0")).quantize(Q) for k in FIVE]))
    return rows


def statements(files, name_tag, amount_tag):
    rows = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        if fmt == "xml":
            root = ET.fromstring(text)
            names = [((n.findtext("DSPDISPNAME") or "").strip()) for n in root.findall(name_tag)]
            amts = [(amount(a.findtext("DSPCLDRAMT/DSPCLDRAMTA")), amount(a.findtext("DSPCLCRAMT/DSPCLCRAMTA")))
                    for a in root.findall(amount_tag)]
        else:
            data = json.loads(text).get("data", {})
            names = [(_j(n, "dspdispname") or "").strip() for n in _jlist(data, "dspaccname")]
            amts = [(amount((a.get("dspcldramt") or {}).get("dspcldramta")),
                     amount((a.get("dspclcramt") or {}).get("dspclcramta"))) for a in _jlist(data, "dspaccinfo")]
        for i, (n, (dr, cr)) in enumerate(zip(names, amts), 1):
            if n:
                rows.append((fid, company, i, n, dr, cr))
    return rows


def tax_rate(s):
    v = amount(s)
    return v.quantize(Decimal("0.01")) if v != 0 else None


def integer_or(s, default=0):
    return int(str(s).strip()) if is_int(s) else default


# Output columns of each master parser: (column, rule, tag, default).
MASTER_FIELDS = {
    "GROUP": [("parent", "text", "PARENT", None), ("primary_group", "text", "PRIMARYGROUP", None),
              ("is_revenue", "bool", "ISREVENUE", None), ("affects_gross_profit", "bool", "AFFECTSGROSSPROFIT", None),
              ("net_debit_credit", "text", "NETDEBITCREDIT", "Dr")],
    "STOCKITEM": [("parent_group", "text", "PARENT", None), ("unit", "text", "BASEUNITS", None),
                  ("gst_rate", "tax_rate", "GSTRATE", None), ("hsn_code", "text", "HSNCODE", None),
                  ("opening_quantity", "zero", None, None), ("opening_rate", "zero", None, None),
                  ("closing_quantity", "quantity", "CLOSINGBALANCE", None),
                  ("closing_value", "amount", "CLOSINGVALUE", None)],
    "VOUCHERTYPE": [("parent", "text", "PARENT", None)],
    "UNIT": [("unit_type", "text", "UNITTYPE", "Simple"), ("base_units", "text", "BASEUNITS", None),
             ("decimal_places", "int_or_zero", "DECIMALPLACES", None), ("symbol", "text", "SYMBOL", None)],
    "STOCKGROUP": [("parent", "text", "PARENT", None), ("should_quantities_add", "bool", "SHOULDQUANTITIESADD", None)],
    "COSTCENTRE": [("parent", "text", "PARENT", None), ("email", "text", "EMAIL", None),
                   ("cost_centre_type", "text", "COSTCENTRETYPE", "Primary")],
    "GODOWN": [("parent", "text", "PARENT", None)],
}


def masters(files, request):
    rules = {"text": lambda v: v, "bool": boolean, "tax_rate": tax_rate, "quantity": quantity, "amount": amount,
             "int_or_zero": integer_or, "zero": lambda v: Decimal("0").quantize(Q)}
    out = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        getters, _ = records(text, fmt, request)
        for i, g in enumerate(getters, 1):
            if g("ALTERID") is not None and not is_int(g("ALTERID")):
                continue
            row = [fid, i, company, g("GUID"), integer(g("ALTERID")), g("NAME")]
            for _, rule, tag, default in MASTER_FIELDS[request]:
                v = rules[rule](g(tag) if tag else None)
                row.append(default if v is None and default is not None else v)
            out.append(tuple(row))
    return out


def bills(files):
    out = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok" or fmt != "xml":
            continue
        data = ET.fromstring(text).find("BODY/DATA")
        for i, b in enumerate(data.findall("BILL") if data is not None else [], 1):
            d = date(b.findtext("DATE"))
            if d is None:
                continue
            out.append((fid, i, company, d, b.findtext("PARTYNAME") or "", (b.findtext("BILLNUMBER") or "").strip(),
                        amount(b.findtext("BILLAMOUNT")), amount(b.findtext("OUTSTANDINGAMOUNT")),
                        b.findtext("VOUCHERTYPENAME") or "Sales"))
    return out


def day_book(files):
    out = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok":
            continue
        getters, _ = records(text, fmt, "VOUCHER")
        for i, g in enumerate(getters, 1):
            fields = [g("DATE"), g("VOUCHERTYPENAME"), g("VOUCHERNUMBER"), g("NARRATION"), g("GUID")]
            if any(f is not None for f in fields):
                out.append((fid, i, company, date(g("DATE")), g("VOUCHERTYPENAME"), g("VOUCHERNUMBER"),
                            g("NARRATION"), g("GUID")))
    return out


def import_results(files):
    out = []
    for fid, company, fmt, body, enc in files:
        text, status, reason = triage(body, enc)
        if reason == "malformed" or text is None:
            out.append((fid, company, 0, 0, 0, 0, None, [], False))
            continue
        if fmt == "xml":
            root = ET.fromstring(text)
            counts = [integer_or(root.findtext(f".//{t}")) for t in ("CREATED", "ALTERED", "DELETED", "ERRORS")]
            st = root.findtext("HEADER/STATUS")
            st = int(st.strip()) if is_int(st) else None
            msgs = [e.text or "" for e in root.iter("LINEERROR")]
        else:
            doc = json.loads(text)
            info = doc.get("cmp_info") or {}
            counts = [integer_or(None if info.get(k) is None else str(info.get(k)))
                      for k in ("created", "altered", "deleted", "errors")]
            st = doc.get("status")
            st = int(str(st).strip()) if st is not None and is_int(str(st)) else None
            msgs = [str(doc["error"])] if "error" in doc else []
        ok = status != "error" and (st is None or st >= 0) and counts[3] == 0 and not msgs
        out.append((fid, company, *counts, st, msgs, ok))
    return out


def gstr2a(files):
    rows = []
    for fid, company, fmt, body, enc in files:
        text, status, _ = triage(body, enc)
        if status != "ok" or fmt != "xml":
            continue
        bno = 0
        for kind, x in _walk(text):
            if kind != "block":
                continue
            bno += 1
            vals, txt = _block(x, INWARD, ("PARTYGSTIN", "PARTYNAME", "VOUCHERNUMBER", "SUPPLYTYPE", "DATE"))
            if any(vals[k] != 0 for k in FIVE):
                rows.append((fid, bno, company, (txt["PARTYGSTIN"] or "").strip(), (txt["PARTYNAME"] or "").strip(),
                             (txt["VOUCHERNUMBER"] or "").strip(), date(txt["DATE"]), (txt["SUPPLYTYPE"] or "").strip(),
                             *[vals[k] for k in ("taxable_value", "igst", "cgst", "sgst", "cess", "itc_available")]))
    return rows

"""GST reports: tax summary, the GSTR-1 outward register, e-invoice and e-way checks.

Per-voucher tax figures are computed inside each voucher row with array
functions (``filter``/``aggregate`` over ``ledger_entries``), so no posting is
exploded or shuffled until the final per-company aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import zero, as_date, blank, in_period, live, money, nz, sum_money

HEADS = ("CGST", "SGST", "IGST")
OUTWARD_TYPES = ("Sales", "Credit Note")
INWARD_TYPES = ("Purchase", "Debit Note")
_ACC = "decimal(38,4)"


def array_sum(arr, fn) -> Column:
    """Sum of ``fn(element)`` over an array; nulls count as 0; 0 for an empty array."""
    return F.aggregate(
        F.transform(arr, lambda e: F.coalesce(fn(e), F.lit(0)).cast(_ACC)),
        F.lit(0).cast(_ACC), lambda acc, x: (acc + x).cast(_ACC))


def head_sum(head: str, entries="ledger_entries") -> Column:
    """Signed sum of the postings whose ledger name contains ``head`` (case-sensitive)."""
    return array_sum(F.col(entries), lambda e: F.when(e["ledger_name"].contains(head), e["amount"]))


def gst_summary(vouchers: DataFrame, start, end) -> DataFrame:
    """Per company: tax collected on outward and paid on inward vouchers per head.

    collected = minus the sum on Sales and Credit Note; paid = the sum on
    Purchase and Debit Note; all ledgers of a head add up.
    """
    v = vouchers.filter(live() & in_period("date", start, end)).select(
        "company", "voucher_type", *[head_sum(h).alias(h) for h in HEADS])
    out_ = F.col("voucher_type").isin(*OUTWARD_TYPES)
    in_ = F.col("voucher_type").isin(*INWARD_TYPES)
    aggs = []
    for h in HEADS:
        aggs.append(money(-F.coalesce(F.sum(F.when(out_, F.col(h))), F.lit(0))).alias(f"{h.lower()}_collected"))
    for h in HEADS:
        aggs.append(money(F.coalesce(F.sum(F.when(in_, F.col(h))), F.lit(0))).alias(f"{h.lower()}_paid"))
    sums = v.groupBy("company").agg(*aggs)
    companies = vouchers.select("company").distinct()
    out = companies.join(sums, "company", "left")
    cols = [f"{h.lower()}_collected" for h in HEADS] + [f"{h.lower()}_paid" for h in HEADS]
    out = out.select("company", *[F.coalesce(c, zero()).alias(c) for c in cols])
    net_itc = money(F.col("cgst_paid") + F.col("sgst_paid") + F.col("igst_paid"))
    collected = F.col("cgst_collected") + F.col("sgst_collected") + F.col("igst_collected")
    return out.select("*", net_itc.alias("net_itc"), money(collected - net_itc).alias("net_liability"))


GST_SUMMARY_SQL = """
WITH p AS (
  SELECT v.company, v.voucher_type, e.ledger_name AS n, e.amount AS a
  FROM (SELECT company, voucher_type, unnest(ledger_entries) AS e FROM trn_voucher
        WHERE NOT is_cancelled AND NOT is_void
          AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31') v),
s AS (SELECT company,
  -coalesce(sum(a) FILTER (WHERE n LIKE '%CGST%' AND voucher_type IN ('Sales','Credit Note')), 0) AS cc,
  -coalesce(sum(a) FILTER (WHERE n LIKE '%SGST%' AND voucher_type IN ('Sales','Credit Note')), 0) AS sc,
  -coalesce(sum(a) FILTER (WHERE n LIKE '%IGST%' AND voucher_type IN ('Sales','Credit Note')), 0) AS ic,
  coalesce(sum(a) FILTER (WHERE n LIKE '%CGST%' AND voucher_type IN ('Purchase','Debit Note')), 0) AS cp,
  coalesce(sum(a) FILTER (WHERE n LIKE '%SGST%' AND voucher_type IN ('Purchase','Debit Note')), 0) AS sp,
  coalesce(sum(a) FILTER (WHERE n LIKE '%IGST%' AND voucher_type IN ('Purchase','Debit Note')), 0) AS ip
  FROM p GROUP BY company),
c AS (SELECT DISTINCT company FROM trn_voucher)
SELECT c.company,
  CAST(coalesce(cc, 0) AS DECIMAL(18,4)) AS cgst_collected, CAST(coalesce(sc, 0) AS DECIMAL(18,4)) AS sgst_collected,
  CAST(coalesce(ic, 0) AS DECIMAL(18,4)) AS igst_collected, CAST(coalesce(cp, 0) AS DECIMAL(18,4)) AS cgst_paid,
  CAST(coalesce(sp, 0) AS DECIMAL(18,4)) AS sgst_paid, CAST(coalesce(ip, 0) AS DECIMAL(18,4)) AS igst_paid,
  CAST(coalesce(cp, 0) + coalesce(sp, 0) + coalesce(ip, 0) AS DECIMAL(18,4)) AS net_itc,
  CAST(coalesce(cc, 0) + coalesce(sc, 0) + coalesce(ic, 0)
       - (coalesce(cp, 0) + coalesce(sp, 0) + coalesce(ip, 0)) AS DECIMAL(18,4)) AS net_liability
FROM c LEFT JOIN s USING (company)
"""


def _gstr1_head(name: Column) -> Column:
    up = F.upper(name)
    return (F.when(up.contains("CGST"), "cgst").when(up.contains("SGST"), "sgst")
            .when(up.contains("IGST"), "igst").when(up.rlike(r"\bCESS\b"), "cess")
            .otherwise("taxable_value"))


def gstr1_invoices(vouchers: DataFrame, start=None, end=None, include_party_line: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Outward register: each live Sales or Credit Note with taxable value and tax per head.

    The party's own posting is skipped (``include_party_line=True`` counts it
    as taxable).  Each other posting adds its absolute amount to the first
    head named in its upper-cased ledger name (CGST, SGST, IGST, then CESS as
    a whole word), else to the taxable value.  Credit notes count positive.
    ``keep`` names further voucher columns to carry along.
    """
    v = vouchers.filter(live() & F.col("voucher_type").isin(*OUTWARD_TYPES)
                        & in_period("date", start, end) & (F.size("ledger_entries") > 0))
    if include_party_line:
        lines = F.col("ledger_entries")
    else:
        lines = F.filter("ledger_entries",
                         lambda e: ~F.coalesce(e["ledger_name"] == F.col("party_ledger"), F.lit(False)))
    parts = {k: money(array_sum(lines, lambda e, k=k: F.when(_gstr1_head(e["ledger_name"]) == k,
                                                             F.abs(e["amount"]))))
             for k in ("taxable_value", "cgst", "sgst", "igst", "cess")}
    invoice_value = money(parts["taxable_value"] + parts["cgst"] + parts["sgst"] + parts["igst"] + parts["cess"])
    return v.select("company", "guid", "voucher_type", "voucher_number", "date", "party_ledger",
                    "party_gstin", *[c.alias(k) for k, c in parts.items()],
                    invoice_value.alias("invoice_value"), *keep)


_GSTR1_LINES = """
WITH l AS (
  SELECT v.company, v.guid, v.voucher_type, v.voucher_number, v.date, v.party_ledger, v.party_gstin,
         e.ledger_name AS n, abs(e.amount) AS a,
         CASE WHEN upper(e.ledger_name) LIKE '%CGST%' THEN 'cgst'
              WHEN upper(e.ledger_name) LIKE '%SGST%' THEN 'sgst'
              WHEN upper(e.ledger_name) LIKE '%IGST%' THEN 'igst'
              WHEN regexp_matches(upper(e.ledger_name), '\\bCESS\\b') THEN 'cess'
              ELSE 'taxable_value' END AS head
  FROM (SELECT *, unnest(ledger_entries) AS e FROM trn_voucher
        WHERE NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Credit Note')
          {period}) v),
inv AS (
  SELECT company, guid, voucher_type, voucher_number, date, party_ledger, party_gstin,
    CAST(coalesce(sum(a) FILTER (WHERE head = 'taxable_value' AND NOT coalesce(n = party_ledger, false)), 0) AS DECIMAL(18,4)) AS taxable_value,
    CAST(coalesce(sum(a) FILTER (WHERE head = 'cgst' AND NOT coalesce(n = party_ledger, false)), 0) AS DECIMAL(18,4)) AS cgst,
    CAST(coalesce(sum(a) FILTER (WHERE head = 'sgst' AND NOT coalesce(n = party_ledger, false)), 0) AS DECIMAL(18,4)) AS sgst,
    CAST(coalesce(sum(a) FILTER (WHERE head = 'igst' AND NOT coalesce(n = party_ledger, false)), 0) AS DECIMAL(18,4)) AS igst,
    CAST(coalesce(sum(a) FILTER (WHERE head = 'cess' AND NOT coalesce(n = party_ledger, false)), 0) AS DECIMAL(18,4)) AS cess
  FROM l GROUP BY ALL)
"""
GSTR1_INVOICES_SQL = _GSTR1_LINES.format(
    period="AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'") + """
SELECT *, CAST(taxable_value + cgst + sgst + igst + cess AS DECIMAL(18,4)) AS invoice_value FROM inv
"""


def gstr1_sections(vouchers: DataFrame, start=None, end=None) -> DataFrame:
    """GSTR-1 invoices totalled as B2B (buyer GSTIN present) or B2CS."""
    inv = gstr1_invoices(vouchers, start, end)
    section = F.when(blank("party_gstin"), "B2CS").otherwise("B2B").alias("section")
    return inv.groupBy("company", section).agg(
        F.count(F.lit(1)).alias("invoices"),
        *[sum_money(c).alias(c) for c in ("taxable_value", "cgst", "sgst", "igst", "cess")])


GSTR1_SECTIONS_SQL = GSTR1_INVOICES_SQL.replace(
    "SELECT *, CAST(taxable_value", "SELECT company, section, count(*) AS invoices, "
    "CAST(sum(taxable_value) AS DECIMAL(18,4)) AS taxable_value, CAST(sum(cgst) AS DECIMAL(18,4)) AS cgst, "
    "CAST(sum(sgst) AS DECIMAL(18,4)) AS sgst, CAST(sum(igst) AS DECIMAL(18,4)) AS igst, "
    "CAST(sum(cess) AS DECIMAL(18,4)) AS cess FROM (SELECT *, CASE WHEN party_gstin IS NULL OR "
    "NOT regexp_matches(party_gstin, '\\S') THEN 'B2CS' ELSE 'B2B' END AS section, CAST(taxable_value"
).replace("AS invoice_value FROM inv", "AS invoice_value FROM inv) GROUP BY company, section")


def _outward(vouchers: DataFrame, start, end) -> DataFrame:
    return vouchers.filter(live() & F.col("voucher_type").isin(*OUTWARD_TYPES)
                           & in_period("date", start, end))


def einvoice_summary(vouchers: DataFrame, start, end) -> DataFrame:
    """Per company with any voucher: live Sales and Credit Notes, how many flagged as e-invoices, the rest."""
    outward = F.coalesce(live() & F.col("voucher_type").isin(*OUTWARD_TYPES) & in_period("date", start, end), F.lit(False))
    agg = vouchers.groupBy("company").agg(F.count_if(outward).alias("total"),
                                          F.count_if(outward & F.col("is_einvoice")).alias("einvoiced"))
    return agg.select("company", "total", "einvoiced", (F.col("total") - F.col("einvoiced")).alias("pending"))


EINVOICE_SUMMARY_SQL = """
WITH v AS (SELECT company, is_einvoice, NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Credit Note')
             AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31' AS outward
           FROM trn_voucher)
SELECT company, count(*) FILTER (WHERE outward) AS total, count(*) FILTER (WHERE outward AND is_einvoice) AS einvoiced,
       count(*) FILTER (WHERE outward AND NOT is_einvoice) AS pending
FROM v
GROUP BY company
"""


def missing_irn(vouchers: DataFrame, start, end) -> DataFrame:
    """Live Sales and Credit Notes with no IRN, whatever their e-invoice flag says."""
    return (_outward(vouchers, start, end).filter(blank("irn"))
            .select("company", "guid", "voucher_number", "voucher_type", "date", "party_ledger",
                    "total_amount", "is_einvoice"))


MISSING_IRN_SQL = """
SELECT company, guid, voucher_number, voucher_type, date, party_ledger, total_amount, is_einvoice
FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Credit Note')
  AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
  AND (irn IS NULL OR NOT regexp_matches(irn, '\\S'))
"""


def _eway(vouchers: DataFrame, start, end) -> DataFrame:
    return vouchers.filter(live() & in_period("date", start, end) & (F.col("eway_bill_number") != ""))


def eway_bill_summary(vouchers: DataFrame, start, end, as_of) -> DataFrame:
    """Per company: vouchers with an e-way bill, those still valid on ``as_of``, and expired."""
    asof = as_date(as_of)
    companies = vouchers.filter(in_period("date", start, end)).select("company").distinct()
    agg = _eway(vouchers, start, end).groupBy("company").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("eway_valid_till") >= asof).alias("active"),
        F.count_if(F.col("eway_valid_till") < asof).alias("expired"))
    zero = F.lit(0).cast("long")
    return (companies.join(agg, "company", "left")
            .select("company", *[F.coalesce(c, zero).alias(c) for c in ("total", "active", "expired")]))


EWAY_BILL_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT company FROM trn_voucher
           WHERE date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'),
e AS (SELECT company, count(*) AS total,
        count(*) FILTER (WHERE eway_valid_till >= DATE '2026-03-31') AS active,
        count(*) FILTER (WHERE eway_valid_till < DATE '2026-03-31') AS expired
      FROM trn_voucher
      WHERE NOT is_cancelled AND NOT is_void AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
        AND eway_bill_number <> ''
      GROUP BY company)
SELECT c.company, coalesce(total, 0) AS total, coalesce(active, 0) AS active,
       coalesce(expired, 0) AS expired
FROM c LEFT JOIN e USING (company)
"""


def eway_bills_expiring(vouchers: DataFrame, start, end, as_of) -> DataFrame:
    """E-way bills expiring on ``as_of`` or the next day."""
    asof = as_date(as_of)
    return (_eway(vouchers, start, end)
            .filter(F.col("eway_valid_till").between(asof, F.date_add(asof, 1)))
            .select("company", "guid", "voucher_number", "date", "party_ledger", "eway_bill_number",
                    "eway_valid_till", "vehicle_number"))


EWAY_BILLS_EXPIRING_SQL = """
SELECT company, guid, voucher_number, date, party_ledger, eway_bill_number, eway_valid_till, vehicle_number
FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
  AND eway_bill_number <> ''
  AND eway_valid_till BETWEEN DATE '2026-03-20' AND DATE '2026-03-21'
"""


def missing_gstin_alert(vouchers: DataFrame, start, end, threshold=50000) -> DataFrame:
    """Large live Sales whose stored buyer GSTIN is blank; no row cap."""
    return (vouchers.filter(live() & (F.col("voucher_type") == "Sales") & in_period("date", start, end)
                            & (F.col("total_amount") >= F.lit(threshold)) & blank("party_gstin"))
            .select("company", "guid", "voucher_number", "date", "party_ledger", "total_amount"))


MISSING_GSTIN_ALERT_SQL = """
SELECT company, guid, voucher_number, date, party_ledger, total_amount FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Sales'
  AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31' AND total_amount >= 50000
  AND (party_gstin IS NULL OR NOT regexp_matches(party_gstin, '\\S'))
"""


def month_start(as_of) -> Column:
    return F.trunc(as_date(as_of), "month")


def hsn_summary(vouchers: DataFrame, items: DataFrame, start=None, end=None) -> DataFrame:
    """Outward supplies by HSN code and unit: quantity, taxable value and tax per head.

    The stock lines of the outward register's vouchers are counted; each voucher's
    tax is shared among its lines in proportion to their amounts, and left out if
    all of them are 0.  Code and unit come from the stock item of the line's name:
    of several, the one with a code, then the newest.
    """
    heads = ("cgst", "sgst", "igst", "cess")
    picked = F.max_by(F.struct("hsn_code", "unit"), F.struct(F.coalesce(F.col("hsn_code") != "", F.lit(False)), "alter_id", "guid"))
    codes = (items.groupBy("company", F.col("name").alias("stock_item_name")).agg(picked.alias("item"))
             .select("company", "stock_item_name", "item.*"))
    invoices = gstr1_invoices(vouchers, start, end, keep=("inventory_entries",))
    total = array_sum(F.col("inventory_entries"), lambda e: F.abs(e["amount"])).cast("double")
    lines = (invoices.select("company", "guid", *heads, total.alias("total"), F.explode("inventory_entries").alias("e"))
             .select("company", "guid", *heads, "total", "e.stock_item_name", F.abs(nz("e.quantity")).alias("quantity"),
                     F.abs(nz("e.amount")).alias("amount")))
    share = F.when(F.col("total") > 0, F.col("amount").cast("double") / F.col("total")).otherwise(0.0)
    return (lines.withColumn("share", share).join(codes, ["company", "stock_item_name"], "left")
            .groupBy("company", F.coalesce("hsn_code", F.lit("")).alias("hsn_code"), F.coalesce("unit", F.lit("")).alias("unit"))
            .agg(F.countDistinct("guid").alias("vouchers"), sum_money("quantity").alias("quantity"),
                 sum_money("amount").alias("taxable_value"),
                 *[F.sum(F.col(head).cast("double") * F.col("share")).alias(head) for head in heads]))


HSN_SUMMARY_SQL = GSTR1_INVOICES_SQL.replace("SELECT *, CAST(taxable_value", ", reg AS (SELECT *, CAST(taxable_value") + """),
item AS (
  SELECT company, name, coalesce(hsn_code, '') AS hsn_code, coalesce(unit, '') AS unit FROM (
    SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY coalesce(hsn_code, '') <> '' DESC,
                                 alter_id DESC, guid DESC) rn FROM mst_stock_item) WHERE rn = 1),
line AS (
  SELECT r.company, r.guid, r.cgst, r.sgst, r.igst, r.cess, e.stock_item_name AS name, abs(coalesce(e.quantity, 0)) AS q,
         abs(coalesce(e.amount, 0)) AS a
  FROM reg r JOIN (SELECT company, guid, unnest(inventory_entries) AS e FROM trn_voucher) v USING (company, guid)),
whole AS (SELECT company, guid, CAST(sum(a) AS DOUBLE) AS total FROM line GROUP BY 1, 2)
SELECT company, coalesce(hsn_code, '') AS hsn_code, coalesce(unit, '') AS unit, count(DISTINCT guid) AS vouchers,
       CAST(sum(q) AS DECIMAL(18,4)) AS quantity, CAST(sum(a) AS DECIMAL(18,4)) AS taxable_value,
       coalesce(sum(CAST(cgst AS DOUBLE) * a / nullif(total, 0)), 0) AS cgst,
       coalesce(sum(CAST(sgst AS DOUBLE) * a / nullif(total, 0)), 0) AS sgst,
       coalesce(sum(CAST(igst AS DOUBLE) * a / nullif(total, 0)), 0) AS igst,
       coalesce(sum(CAST(cess AS DOUBLE) * a / nullif(total, 0)), 0) AS cess
FROM line JOIN whole USING (company, guid) LEFT JOIN item USING (company, name) GROUP BY 1, 2, 3
"""

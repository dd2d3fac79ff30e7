"""Input-tax-credit reconciliation: supplier-reported claims against purchases.

Each lookup side is deduplicated before it is joined, so a join never
multiplies rows: purchases are reduced to one per (company, GSTIN, number) and
one per (company, number); claims to one per (company, GSTIN, number).  A
claim first looks for its exact (GSTIN, number) purchase, then for a purchase
with the same non-empty number alone.  Both lookups are equi-joins on
near-unique keys, so they spread evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import zero, in_period, live, money, sum_if
from .tax import array_sum

STATUSES = ("matched", "mismatched", "missing_in_books", "missing_in_2a")


def itc_purchases(vouchers: DataFrame, start, end) -> DataFrame:
    """Live purchases in the period with their books tax (abs of CGST+SGST+IGST postings)."""
    tax = array_sum(F.col("ledger_entries"), lambda e: F.when(
        e["ledger_name"].contains("CGST") | e["ledger_name"].contains("SGST")
        | e["ledger_name"].contains("IGST"), e["amount"]))
    return (vouchers.filter(live() & (F.col("voucher_type") == "Purchase") & in_period("date", start, end))
            .select("company", "guid", "alter_id",
                    F.coalesce("party_gstin", F.lit("")).alias("gstin"),
                    F.coalesce("voucher_number", F.lit("")).alias("number"),
                    money("total_amount").alias("books_amount"),
                    money(F.abs(tax)).alias("books_tax")))


def _latest(df: DataFrame, keys, order) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
            .select(*keys, "r.*"))


def reconcile_itc(vouchers: DataFrame, claims: DataFrame, start, end, tolerance=1,
                  amount_basis: str = "gross") -> DataFrame:
    """Label each kept claim matched, mismatched or missing_in_books, and each
    unclaimed purchase missing_in_2a.

    ``amount_basis="gross"`` compares the purchase total with the claim's
    taxable value; ``"taxable"`` compares the purchase total less its tax.
    """
    p = itc_purchases(vouchers, start, end)
    by_key = _latest(p, ["company", "gstin", "number"], ["alter_id", "guid"])
    by_num = _latest(p.filter(F.col("number") != ""), ["company", "number"], ["alter_id", "guid"])
    c = (claims.select("company", "claim_seq", "itc_available",
                       F.coalesce("supplier_gstin", F.lit("")).alias("gstin"),
                       F.coalesce("invoice_number", F.lit("")).alias("number"),
                       money("taxable_value").alias("claim_amount"),
                       money(F.col("cgst") + F.col("sgst") + F.col("igst")).alias("claim_tax")))
    kept = _latest(c, ["company", "gstin", "number"], ["claim_seq"])

    def side(df, prefix):
        return df.select(*[F.col(x).alias(prefix + x) for x in df.columns])

    full = side(by_key, "f_")
    num = side(by_num, "n_")
    j = (kept.join(full, (F.col("company") == F.col("f_company")) & (F.col("gstin") == F.col("f_gstin"))
                   & (F.col("number") == F.col("f_number")), "left")
         .join(num, (F.col("company") == F.col("n_company")) & (F.col("number") == F.col("n_number"))
               & (F.col("number") != ""), "left"))
    hit_full = F.col("f_guid").isNotNull()
    hit = hit_full | F.col("n_guid").isNotNull()

    def pick(name):
        return F.when(hit_full, F.col("f_" + name)).otherwise(F.col("n_" + name))

    books_amount = pick("books_amount")
    books_tax = pick("books_tax")
    compare = books_amount if amount_basis == "gross" else money(books_amount - books_tax)
    tol = F.lit(tolerance)
    ok = (F.abs(compare - F.col("claim_amount")) <= tol) & (F.abs(books_tax - F.col("claim_tax")) <= tol)
    claim_rows = j.select(
        "company",
        F.when(~hit, "missing_in_books").when(ok, "matched").otherwise("mismatched").alias("status"),
        F.when(hit_full, "gstin_number").when(hit, "number_only").alias("tier"),
        "claim_seq", pick("guid").alias("purchase_guid"),
        F.col("number").alias("invoice_number"), F.col("gstin").alias("supplier_gstin"),
        books_amount.alias("books_amount"), "claim_amount", books_tax.alias("books_tax"), "claim_tax",
        "itc_available", pick("gstin").alias("p_gstin"), pick("number").alias("p_number"))
    hit_keys = (claim_rows.filter(F.col("purchase_guid").isNotNull())
                .select("company", F.col("p_gstin").alias("gstin"), F.col("p_number").alias("number"))
                .distinct())
    unclaimed = by_key.join(hit_keys, ["company", "gstin", "number"], "left_anti")
    null_money = F.lit(None).cast("decimal(18,4)")
    missing_2a = unclaimed.select(
        "company", F.lit("missing_in_2a").alias("status"), F.lit(None).cast("string").alias("tier"),
        F.lit(None).cast("long").alias("claim_seq"), F.col("guid").alias("purchase_guid"),
        F.col("number").alias("invoice_number"), F.col("gstin").alias("supplier_gstin"),
        "books_amount", null_money.alias("claim_amount"), "books_tax", null_money.alias("claim_tax"),
        null_money.alias("itc_available"))
    return claim_rows.drop("p_gstin", "p_number").unionByName(missing_2a)


RECONCILE_ITC_COLUMNS = ("company", "status", "tier", "claim_seq", "purchase_guid", "invoice_number",
                         "supplier_gstin", "books_amount", "claim_amount", "books_tax", "claim_tax")


def reconcile_itc_report(vouchers: DataFrame, claims: DataFrame, start, end, tolerance=1) -> DataFrame:
    """:func:`reconcile_itc` restricted to its published columns."""
    return reconcile_itc(vouchers, claims, start, end, tolerance).select(*RECONCILE_ITC_COLUMNS)


_RECONCILE_CTE = """
WITH p AS (
  SELECT company, guid, alter_id, coalesce(party_gstin, '') AS gstin, coalesce(voucher_number, '') AS number,
         CAST(total_amount AS DECIMAL(18,4)) AS books_amount,
         CAST(abs(coalesce(list_sum(list_transform(ledger_entries, lambda e: CASE WHEN e.ledger_name LIKE '%CGST%'
              OR e.ledger_name LIKE '%SGST%' OR e.ledger_name LIKE '%IGST%' THEN e.amount ELSE 0 END)), 0))
              AS DECIMAL(18,4)) AS books_tax
  FROM trn_voucher
  WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Purchase'
    AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'),
pk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company, gstin, number
                                 ORDER BY alter_id DESC, guid DESC) rn FROM p) WHERE rn = 1),
pn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company, number
                                 ORDER BY alter_id DESC, guid DESC) rn FROM p WHERE number <> '') WHERE rn = 1),
c AS (SELECT * FROM (
        SELECT company, claim_seq, itc_available, coalesce(supplier_gstin, '') AS gstin,
               coalesce(invoice_number, '') AS number, CAST(taxable_value AS DECIMAL(18,4)) AS claim_amount,
               CAST(cgst + sgst + igst AS DECIMAL(18,4)) AS claim_tax,
               row_number() OVER (PARTITION BY company, coalesce(supplier_gstin, ''), coalesce(invoice_number, '')
                                  ORDER BY claim_seq DESC) rn
        FROM supplier_claims) WHERE rn = 1),
j AS (
  SELECT c.*, pk.guid AS f_guid, pn.guid AS n_guid,
         coalesce(pk.guid, pn.guid) AS purchase_guid,
         CASE WHEN pk.guid IS NOT NULL THEN pk.books_amount ELSE pn.books_amount END AS books_amount,
         CASE WHEN pk.guid IS NOT NULL THEN pk.books_tax ELSE pn.books_tax END AS books_tax,
         CASE WHEN pk.guid IS NOT NULL THEN pk.gstin ELSE pn.gstin END AS p_gstin,
         CASE WHEN pk.guid IS NOT NULL THEN pk.number ELSE pn.number END AS p_number
  FROM c LEFT JOIN pk ON pk.company = c.company AND pk.gstin = c.gstin AND pk.number = c.number
         LEFT JOIN pn ON pn.company = c.company AND pn.number = c.number AND c.number <> ''),
rows AS (
  SELECT company,
         CASE WHEN purchase_guid IS NULL THEN 'missing_in_books'
              WHEN abs(books_amount - claim_amount) <= 1 AND abs(books_tax - claim_tax) <= 1 THEN 'matched'
              ELSE 'mismatched' END AS status,
         CASE WHEN f_guid IS NOT NULL THEN 'gstin_number' WHEN n_guid IS NOT NULL THEN 'number_only' END AS tier,
         claim_seq, purchase_guid, number AS invoice_number, gstin AS supplier_gstin,
         books_amount, claim_amount, books_tax, claim_tax, itc_available
  FROM j
  UNION ALL
  SELECT company, 'missing_in_2a', NULL, NULL, guid, number, gstin, books_amount, NULL, books_tax, NULL, NULL
  FROM pk WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.company = pk.company AND j.purchase_guid IS NOT NULL
                            AND j.p_gstin = pk.gstin AND j.p_number = pk.number))
"""
RECONCILE_ITC_SQL = _RECONCILE_CTE + """
SELECT company, status, tier, claim_seq, purchase_guid, invoice_number, supplier_gstin,
       books_amount, claim_amount, books_tax, claim_tax FROM rows
"""


def reconcile_itc_summary(vouchers: DataFrame, claims: DataFrame, start, end, tolerance=1) -> DataFrame:
    """Per company: the four status counts, raw claim count, ITC available and claimed."""
    rows = reconcile_itc(vouchers, claims, start, end, tolerance)
    st = F.col("status")
    agg = rows.groupBy("company").agg(
        *[F.count_if(st == s).alias(s) for s in STATUSES],
        sum_if(st != "missing_in_2a", "itc_available").alias("itc_available"),
        sum_if(st == "matched", "itc_available").alias("itc_claimed"))
    raw = claims.groupBy("company").agg(F.count(F.lit(1)).alias("claims"))
    return (agg.join(raw, "company", "left")
            .select("company", *STATUSES, F.coalesce("claims", F.lit(0).cast("long")).alias("claims"),
                    "itc_available", "itc_claimed"))


RECONCILE_ITC_SUMMARY_SQL = _RECONCILE_CTE + """
SELECT r.company,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'mismatched') AS mismatched,
       count(*) FILTER (WHERE status = 'missing_in_books') AS missing_in_books,
       count(*) FILTER (WHERE status = 'missing_in_2a') AS missing_in_2a,
       coalesce(any_value(n.claims), 0) AS claims,
       CAST(coalesce(sum(itc_available) FILTER (WHERE status <> 'missing_in_2a'), 0) AS DECIMAL(18,4)) AS itc_available,
       CAST(coalesce(sum(itc_available) FILTER (WHERE status = 'matched'), 0) AS DECIMAL(18,4)) AS itc_claimed
FROM rows r LEFT JOIN (SELECT company, count(*) AS claims FROM supplier_claims GROUP BY company) n
  ON n.company = r.company
GROUP BY r.company
"""


def itc_by_supplier(vouchers: DataFrame, claims: DataFrame, start, end, tolerance=1) -> DataFrame:
    """Reconciliation rolled up per supplier GSTIN with the tax at risk."""
    rows = reconcile_itc(vouchers, claims, start, end, tolerance)
    st = F.col("status")
    risk = (F.when(st == "mismatched", F.col("claim_tax"))
            .when(st == "missing_in_2a", F.col("books_tax")))
    return rows.groupBy("company", "supplier_gstin").agg(
        *[F.count_if(st == s).alias(s) for s in STATUSES],
        money(F.coalesce(F.sum(risk), zero())).alias("tax_at_risk"))


ITC_BY_SUPPLIER_SQL = _RECONCILE_CTE + """
SELECT company, supplier_gstin,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'mismatched') AS mismatched,
       count(*) FILTER (WHERE status = 'missing_in_books') AS missing_in_books,
       count(*) FILTER (WHERE status = 'missing_in_2a') AS missing_in_2a,
       CAST(coalesce(sum(CASE WHEN status = 'mismatched' THEN claim_tax
                              WHEN status = 'missing_in_2a' THEN books_tax END), 0) AS DECIMAL(18,4)) AS tax_at_risk
FROM rows GROUP BY company, supplier_gstin
"""

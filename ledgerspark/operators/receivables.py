"""Receivables, payables and the morning digest.

Every live sales (purchase) voucher is a bill; payments never reduce it, so
the outstanding amount equals the voucher total.  Days overdue run from the
voucher date to ``as_of`` and never go below 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import zero, as_date, live, money, sum_if, sum_money

AGING_LABELS = ("1-30", "31-60", "61-90", "90+")


def _bills(vouchers: DataFrame, voucher_type: str, as_of) -> DataFrame:
    asof = as_date(as_of)
    return (vouchers
            .filter(live() & (F.col("voucher_type") == voucher_type) & (F.col("date") <= asof))
            .select("company", "guid", F.col("party_ledger").alias("party"), "date",
                    "voucher_number", money("total_amount").alias("amount"),
                    F.greatest(F.datediff(asof, F.col("date")), F.lit(0)).cast("int")
                    .alias("overdue_days")))


def bills(vouchers: DataFrame, as_of, voucher_type: str = "Sales", overdue_only: bool = False,
          min_days: int = 0) -> DataFrame:
    """Open bills of one voucher type as of a date."""
    out = _bills(vouchers, voucher_type, as_of)
    if overdue_only:
        out = out.filter(F.col("overdue_days") > 0)
    out = out.filter(F.col("overdue_days") >= min_days)
    return out.select("company", "guid", "party", "date", "voucher_number", "amount",
                      zero().alias("paid"), F.col("amount").alias("outstanding"),
                      F.lit(voucher_type).alias("bill_type"), "overdue_days")


def receivables(vouchers: DataFrame, as_of, overdue_only: bool = False, min_days: int = 0) -> DataFrame:
    """Each live Sales voucher dated up to ``as_of`` as an unpaid bill."""
    return bills(vouchers, as_of, "Sales", overdue_only, min_days)


def payables(vouchers: DataFrame, as_of, overdue_only: bool = False, min_days: int = 0) -> DataFrame:
    """Each live Purchase voucher dated up to ``as_of`` as an unpaid bill."""
    return bills(vouchers, as_of, "Purchase", overdue_only, min_days)


_BILLS_SQL = """
SELECT company, guid, party_ledger AS party, date, voucher_number,
       CAST(total_amount AS DECIMAL(18,4)) AS amount, CAST(0 AS DECIMAL(18,4)) AS paid,
       CAST(total_amount AS DECIMAL(18,4)) AS outstanding, '{t}' AS bill_type,
       CAST(greatest(DATE '2026-03-31' - date, 0) AS INTEGER) AS overdue_days
FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND voucher_type = '{t}' AND date <= DATE '2026-03-31'
"""
RECEIVABLES_SQL = _BILLS_SQL.format(t="Sales")
PAYABLES_SQL = ("SELECT * FROM (" + _BILLS_SQL.format(t="Purchase") + ") WHERE overdue_days > 0")


def party_outstanding(vouchers: DataFrame, as_of) -> DataFrame:
    """Per party: receivable, payable and net position, all parties at once."""
    both = (_bills(vouchers, "Sales", as_of).withColumn("kind", F.lit("r"))
            .unionByName(_bills(vouchers, "Purchase", as_of).withColumn("kind", F.lit("p"))))
    party = F.coalesce(F.col("party"), F.lit("")).alias("party")
    agg = both.groupBy("company", party).agg(
        sum_if(F.col("kind") == "r", "amount").alias("receivable"),
        sum_if(F.col("kind") == "p", "amount").alias("payable"),
        F.count(F.lit(1)).alias("bills"))
    return agg.select("company", "party", "receivable", "payable",
                      money(F.col("receivable") - F.col("payable")).alias("net"), "bills")


PARTY_OUTSTANDING_SQL = """
SELECT company, coalesce(party_ledger, '') AS party,
       CAST(coalesce(sum(total_amount) FILTER (WHERE voucher_type = 'Sales'), 0) AS DECIMAL(18,4)) AS receivable,
       CAST(coalesce(sum(total_amount) FILTER (WHERE voucher_type = 'Purchase'), 0) AS DECIMAL(18,4)) AS payable,
       CAST(coalesce(sum(total_amount) FILTER (WHERE voucher_type = 'Sales'), 0)
            - coalesce(sum(total_amount) FILTER (WHERE voucher_type = 'Purchase'), 0) AS DECIMAL(18,4)) AS net,
       count(*) AS bills
FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Purchase')
  AND date <= DATE '2026-03-31'
GROUP BY 1, 2
"""


def overdue_receivables_report(vouchers: DataFrame, as_of, min_days: int = 30) -> DataFrame:
    """Receivables at least ``min_days`` old, each row carrying its company's total.

    The per-company total is an aggregate joined back on company; the
    aggregate has one row per company, so the join is a small-side broadcast.
    """
    rows = receivables(vouchers, as_of, min_days=min_days)
    totals = rows.groupBy("company").agg(sum_money("outstanding").alias("grand_total"))
    return (rows.join(totals, "company")
            .select("company", "guid", "party", "voucher_number", "date", "outstanding",
                    "overdue_days", "grand_total"))


OVERDUE_RECEIVABLES_REPORT_SQL = """
WITH r AS (""" + RECEIVABLES_SQL + """)
SELECT company, guid, party, voucher_number, date, outstanding, overdue_days,
       CAST(sum(outstanding) OVER (PARTITION BY company) AS DECIMAL(18,4)) AS grand_total
FROM r WHERE overdue_days >= 30
"""


def receivables_aging_buckets(vouchers: DataFrame, as_of, bounds=(30, 60, 90)) -> DataFrame:
    """Per party, outstanding receivables split into age buckets."""
    b1, b2, b3 = bounds
    rows = _bills(vouchers, "Sales", as_of)
    d = F.col("overdue_days")
    party = F.coalesce(F.col("party"), F.lit("")).alias("party")
    return rows.groupBy("company", party).agg(
        sum_if(d <= b1, "amount").alias("b_1_30"),
        sum_if((d > b1) & (d <= b2), "amount").alias("b_31_60"),
        sum_if((d > b2) & (d <= b3), "amount").alias("b_61_90"),
        sum_if(d > b3, "amount").alias("b_90_plus"),
        sum_money("amount").alias("total"))


RECEIVABLES_AGING_BUCKETS_SQL = """
WITH r AS (""" + RECEIVABLES_SQL + """)
SELECT company, coalesce(party, '') AS party,
  CAST(coalesce(sum(outstanding) FILTER (WHERE overdue_days <= 30), 0) AS DECIMAL(18,4)) AS b_1_30,
  CAST(coalesce(sum(outstanding) FILTER (WHERE overdue_days > 30 AND overdue_days <= 60), 0) AS DECIMAL(18,4)) AS b_31_60,
  CAST(coalesce(sum(outstanding) FILTER (WHERE overdue_days > 60 AND overdue_days <= 90), 0) AS DECIMAL(18,4)) AS b_61_90,
  CAST(coalesce(sum(outstanding) FILTER (WHERE overdue_days > 90), 0) AS DECIMAL(18,4)) AS b_90_plus,
  CAST(sum(outstanding) AS DECIMAL(18,4)) AS total
FROM r GROUP BY 1, 2
"""


def daily_digest(vouchers: DataFrame, ledgers: DataFrame, items: DataFrame, as_of,
                 top_n: int = 5, low_stock_threshold=0) -> DataFrame:
    """Per company: cumulative sales and purchases, cash and bank, most overdue, low stock.

    The top-N per company is a ``row_number`` filter, which Spark plans as a
    group limit applied before the shuffle, so a company holding most vouchers
    sends only N rows per task.
    """
    asof = as_date(as_of)
    v = vouchers.filter(live() & (F.col("date") <= asof))
    totals = v.groupBy("company").agg(
        sum_if(F.col("voucher_type") == "Sales", "total_amount").alias("sales_total"),
        sum_if(F.col("voucher_type") == "Purchase", "total_amount").alias("purchase_total"))
    balances = ledgers.groupBy("company").agg(
        sum_if(F.col("parent_group") == "Cash-in-Hand", "closing_balance").alias("cash_balance"),
        sum_if(F.col("parent_group") == "Bank Accounts", "closing_balance").alias("bank_balance"))
    w = Window.partitionBy("company").orderBy(F.col("date").asc(), F.col("guid").asc())
    top = (v.filter(F.col("voucher_type") == "Sales")
           .select("company", "guid", "date", F.row_number().over(w).alias("rn"))
           .filter(F.col("rn") <= top_n)
           .groupBy("company")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("rn", "guid"))),
                            lambda s: s["guid"]).alias("top_overdue")))
    low = (items.filter(F.col("closing_quantity") <= F.lit(low_stock_threshold))
           .groupBy("company").agg(F.array_sort(F.collect_set("name")).alias("low_stock")))
    companies = (vouchers.select("company").union(ledgers.select("company"))
                 .union(items.select("company")).distinct())
    empty = F.array().cast("array<string>")
    return (companies.join(totals, "company", "left").join(balances, "company", "left")
            .join(top, "company", "left").join(low, "company", "left")
            .select("company",
                    F.coalesce("sales_total", zero()).alias("sales_total"),
                    F.coalesce("purchase_total", zero()).alias("purchase_total"),
                    F.coalesce("cash_balance", zero()).alias("cash_balance"),
                    F.coalesce("bank_balance", zero()).alias("bank_balance"),
                    F.coalesce("top_overdue", empty).alias("top_overdue"),
                    F.coalesce("low_stock", empty).alias("low_stock")))


DAILY_DIGEST_SQL = """
WITH c AS (SELECT company FROM trn_voucher UNION SELECT company FROM mst_ledger
           UNION SELECT company FROM mst_stock_item),
v AS (SELECT * FROM trn_voucher WHERE NOT is_cancelled AND NOT is_void AND date <= DATE '2026-03-31'),
t AS (SELECT company,
        sum(total_amount) FILTER (WHERE voucher_type = 'Sales') AS s,
        sum(total_amount) FILTER (WHERE voucher_type = 'Purchase') AS p FROM v GROUP BY company),
b AS (SELECT company,
        sum(closing_balance) FILTER (WHERE parent_group = 'Cash-in-Hand') AS cash,
        sum(closing_balance) FILTER (WHERE parent_group = 'Bank Accounts') AS bank
      FROM mst_ledger GROUP BY company),
o AS (SELECT company, list(guid ORDER BY rn) AS top FROM (
        SELECT company, guid, row_number() OVER (PARTITION BY company ORDER BY date, guid) rn
        FROM v WHERE voucher_type = 'Sales') WHERE rn <= 5 GROUP BY company),
l AS (SELECT company, list_sort(list(DISTINCT name)) AS low FROM mst_stock_item
      WHERE closing_quantity <= 0 GROUP BY company)
SELECT c.company,
       CAST(coalesce(t.s, 0) AS DECIMAL(18,4)) AS sales_total,
       CAST(coalesce(t.p, 0) AS DECIMAL(18,4)) AS purchase_total,
       CAST(coalesce(b.cash, 0) AS DECIMAL(18,4)) AS cash_balance,
       CAST(coalesce(b.bank, 0) AS DECIMAL(18,4)) AS bank_balance,
       coalesce(o.top, []) AS top_overdue, coalesce(l.low, []) AS low_stock
FROM c LEFT JOIN t USING (company) LEFT JOIN b USING (company)
LEFT JOIN o USING (company) LEFT JOIN l USING (company)
"""


def bill_settlement(vouchers: DataFrame, settlements: DataFrame, as_of) -> DataFrame:
    """What is open on each bill after the receipts and payments that name it.

    A bill is a 'New Ref' allocation of a ledger; 'Agst Ref' allocations of the
    same ledger and bill name settle it, whichever table holds them and whether
    they come before or after it.  Paid bills are listed too.  Positive amounts
    are receivable, negative ones payable.  One aggregation finds both sides, so
    a bill with very many instalments collapses map-side.
    """
    columns = ("company", "date", "is_cancelled", "is_void", "bill_allocations")
    rows = vouchers.select(*columns).unionByName(settlements.select(*columns))
    lines = (rows.filter(live() & (F.col("date") <= as_date(as_of)))
             .select("company", "date", F.explode("bill_allocations").alias("a")).select("company", "date", "a.*")
             .filter("ledger_name is not null and bill_name is not null"))
    opens, pays = F.col("bill_type") == "New Ref", F.col("bill_type") == "Agst Ref"
    bills = (lines.filter(opens | pays).groupBy("company", "ledger_name", "bill_name")
             .agg(F.min(F.when(opens, F.col("date"))).alias("bill_date"), sum_if(opens, "amount").alias("billed"),
                  money(-sum_if(pays, "amount")).alias("settled"), F.count_if(pays).alias("settlements"))
             .filter("bill_date is not null"))
    return bills.select("company", "ledger_name", "bill_name", "bill_date", "billed", "settled",
                        money(F.col("billed") - F.col("settled")).alias("outstanding"), "settlements")


BILL_SETTLEMENT_SQL = """
WITH a AS (
  SELECT company, date, unnest(bill_allocations) AS b FROM trn_voucher
  WHERE NOT is_cancelled AND NOT is_void AND date <= DATE '2026-03-31'
  UNION ALL
  SELECT company, date, unnest(bill_allocations) AS b FROM trn_settlement
  WHERE NOT is_cancelled AND NOT is_void AND date <= DATE '2026-03-31'),
n AS (SELECT company, b.ledger_name AS ledger_name, b.bill_name AS bill_name, min(date) AS bill_date,
             sum(coalesce(b.amount, 0)) AS billed
      FROM a WHERE b.bill_type = 'New Ref' AND b.ledger_name IS NOT NULL AND b.bill_name IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT company, b.ledger_name AS ledger_name, b.bill_name AS bill_name, -sum(coalesce(b.amount, 0)) AS settled,
             count(*) AS settlements
      FROM a WHERE b.bill_type = 'Agst Ref' GROUP BY 1, 2, 3)
SELECT company, ledger_name, bill_name, bill_date, CAST(billed AS DECIMAL(18,4)) AS billed,
       CAST(coalesce(settled, 0) AS DECIMAL(18,4)) AS settled,
       CAST(billed - coalesce(settled, 0) AS DECIMAL(18,4)) AS outstanding, coalesce(settlements, 0) AS settlements
FROM n LEFT JOIN s USING (company, ledger_name, bill_name)
"""

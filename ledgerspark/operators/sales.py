"""Sales and purchase summaries, voucher listing and cost-centre totals.

All summaries are plain ``groupBy`` aggregates: Spark combines map-side, so a
party holding a large share of vouchers (the walk-in customer) costs one row
per map task in the shuffle, never a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import in_period, live, money, sum_if, sum_money

GROUPINGS = ("day", "week", "month")


def _typed(vouchers: DataFrame, voucher_type: str, start, end) -> DataFrame:
    return vouchers.filter(live() & (F.col("voucher_type") == voucher_type)
                           & in_period("date", start, end))


def sales_by_party(vouchers: DataFrame, start, end) -> DataFrame:
    """Live Sales total and voucher count per party ('' for no party)."""
    party = F.coalesce(F.col("party_ledger"), F.lit("")).alias("party")
    return (_typed(vouchers, "Sales", start, end).groupBy("company", party)
            .agg(sum_money("total_amount").alias("total"), F.count(F.lit(1)).alias("vouchers")))


SALES_BY_PARTY_SQL = """
SELECT company, coalesce(party_ledger, '') AS party,
       CAST(sum(total_amount) AS DECIMAL(18,4)) AS total, count(*) AS vouchers
FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Sales'
  AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
GROUP BY 1, 2
"""


def period_start(group_by: str):
    """The first day of the period a date falls in (weeks start on Monday)."""
    if group_by == "day":
        return F.col("date")
    if group_by == "week":
        return F.date_sub(F.col("date"), (F.dayofweek("date") + 5) % 7)
    if group_by == "month":
        return F.trunc("date", "month")
    raise ValueError(f"group_by must be one of {GROUPINGS}, not {group_by!r}")


def sales_summary(vouchers: DataFrame, start, end, group_by="month") -> DataFrame:
    """Live Sales total and count per day, week or month.

    ``group_by`` may be one name or a list; with several, the vouchers are
    scanned once and each row is fanned out to its periods before one
    aggregate.
    """
    kinds = [group_by] if isinstance(group_by, str) else list(group_by)
    periods = F.array(*[F.struct(F.lit(k).alias("group_by"), period_start(k).alias("period_start"))
                        for k in kinds])
    return (_typed(vouchers, "Sales", start, end)
            .select("company", "total_amount", F.explode(periods).alias("p"))
            .groupBy("company", "p.group_by", "p.period_start")
            .agg(sum_money("total_amount").alias("total"), F.count(F.lit(1)).alias("vouchers")))


SALES_SUMMARY_SQL = """
WITH s AS (SELECT * FROM trn_voucher
           WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Sales'
             AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31')
SELECT company, 'day' AS group_by, date AS period_start,
       CAST(sum(total_amount) AS DECIMAL(18,4)) AS total, count(*) AS vouchers FROM s GROUP BY 1, 2, 3
UNION ALL
SELECT company, 'week', CAST(date_trunc('week', date) AS DATE),
       CAST(sum(total_amount) AS DECIMAL(18,4)), count(*) FROM s GROUP BY 1, 2, 3
UNION ALL
SELECT company, 'month', CAST(date_trunc('month', date) AS DATE),
       CAST(sum(total_amount) AS DECIMAL(18,4)), count(*) FROM s GROUP BY 1, 2, 3
"""


def sales_by_item(vouchers: DataFrame, start, end) -> DataFrame:
    """Per stock item: absolute sales value and distinct live Sales vouchers."""
    lines = (_typed(vouchers, "Sales", start, end)
             .select("company", "guid", F.explode("inventory_entries").alias("e")))
    item = F.coalesce(F.col("e.stock_item_name"), F.lit("")).alias("item")
    return lines.groupBy("company", item).agg(
        sum_money(F.abs(F.col("e.amount"))).alias("total"),
        F.countDistinct("guid").alias("vouchers"))


SALES_BY_ITEM_SQL = """
SELECT company, coalesce(e.stock_item_name, '') AS item,
       CAST(coalesce(sum(abs(e.amount)), 0) AS DECIMAL(18,4)) AS total,
       count(DISTINCT guid) AS vouchers
FROM (SELECT company, guid, unnest(inventory_entries) AS e FROM trn_voucher
      WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Sales'
        AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31')
GROUP BY 1, 2
"""


def purchases_summary(vouchers: DataFrame, start, end, group_by="day") -> DataFrame:
    """Live Purchase total and count per day, month (key 'YYYY-MM-01') or party, or several of these."""
    kinds = [group_by] if isinstance(group_by, str) else list(group_by)
    keys = {
        "day": F.date_format("date", "yyyy-MM-dd"),
        "month": F.date_format(F.trunc("date", "month"), "yyyy-MM-dd"),
        "party": F.coalesce(F.col("party_ledger"), F.lit("")),
    }
    fan = F.array(*[F.struct(F.lit(k).alias("group_by"), keys[k].alias("key")) for k in kinds])
    return (_typed(vouchers, "Purchase", start, end)
            .select("company", "total_amount", F.explode(fan).alias("g"))
            .groupBy("company", "g.group_by", "g.key")
            .agg(sum_money("total_amount").alias("total"), F.count(F.lit(1)).alias("vouchers")))


PURCHASES_SUMMARY_SQL = """
WITH p AS (SELECT * FROM trn_voucher
           WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Purchase'
             AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31')
SELECT company, 'month' AS group_by, strftime(date_trunc('month', date), '%Y-%m-%d') AS key,
       CAST(sum(total_amount) AS DECIMAL(18,4)) AS total, count(*) AS vouchers FROM p GROUP BY 1, 2, 3
UNION ALL
SELECT company, 'party', coalesce(party_ledger, ''),
       CAST(sum(total_amount) AS DECIMAL(18,4)), count(*) FROM p GROUP BY 1, 2, 3
"""


def list_vouchers(vouchers: DataFrame, voucher_type=None, start=None, end=None, party=None,
                  limit: int = 100) -> DataFrame:
    """Newest live vouchers per company matching the optional filters.

    The per-company limit is a ranked filter that Spark runs as a partial
    group limit before the shuffle.
    """
    cond = live() & in_period("date", start, end)
    if voucher_type is not None:
        cond = cond & (F.col("voucher_type") == voucher_type)
    if party is not None:
        cond = cond & (F.col("party_ledger") == party)
    w = Window.partitionBy("company").orderBy(F.col("date").desc(), F.col("guid").asc())
    return (vouchers.filter(cond)
            .select("company", "guid", "date", "voucher_number", "voucher_type", "party_ledger",
                    "party_gstin", "total_amount", "narration", F.row_number().over(w).alias("rn"))
            .filter(F.col("rn") <= limit).drop("rn"))


LIST_VOUCHERS_SQL = """
SELECT company, guid, date, voucher_number, voucher_type, party_ledger, party_gstin,
       total_amount, narration
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY date DESC, guid) AS rn
      FROM trn_voucher
      WHERE NOT is_cancelled AND NOT is_void AND voucher_type = 'Sales'
        AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
        AND party_ledger = 'Counter Sales - Walk-in')
WHERE rn <= 100
"""


def cost_centre_summary(vouchers: DataFrame, centres: DataFrame, start, end, name=None) -> DataFrame:
    """Income (credits), expense (debits) and net of live allocations per cost centre.

    Allocations are aggregated per (company, centre) before the join to the
    centre master, so the join sees one row per centre.  Centres with no
    allocation show zeros; allocations to unknown centres are not shown.
    """
    alloc = (vouchers.filter(live() & in_period("date", start, end))
             .select("company", F.explode("cost_allocations").alias("a"))
             .select("company", F.col("a.cost_centre").alias("name"), F.col("a.amount").alias("amount")))
    sums = alloc.groupBy("company", "name").agg(
        money(-sum_if(F.col("amount") < 0, "amount")).alias("income"),
        sum_if(F.col("amount") > 0, "amount").alias("expense"),
        F.count(F.lit(1)).alias("allocations"))
    master = centres.select("company", "name").distinct()
    if name is not None:
        master = master.filter(F.col("name") == name)
    out = master.join(sums, ["company", "name"], "left")
    zero = F.lit(0).cast("decimal(18,4)")
    return out.select(
        "company", "name",
        F.coalesce("income", zero).alias("income"), F.coalesce("expense", zero).alias("expense"),
        money(F.coalesce("income", zero) - F.coalesce("expense", zero)).alias("net"),
        F.coalesce("allocations", F.lit(0).cast("long")).alias("allocations"))


COST_CENTRE_SUMMARY_SQL = """
WITH a AS (
  SELECT company, x.cost_centre AS name, x.amount AS amount
  FROM (SELECT company, unnest(cost_allocations) AS x FROM trn_voucher
        WHERE NOT is_cancelled AND NOT is_void
          AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31')),
s AS (SELECT company, name,
        -coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS income,
        coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS expense, count(*) AS n
      FROM a GROUP BY 1, 2),
m AS (SELECT DISTINCT company, name FROM mst_cost_center)
SELECT m.company, m.name,
       CAST(coalesce(s.income, 0) AS DECIMAL(18,4)) AS income,
       CAST(coalesce(s.expense, 0) AS DECIMAL(18,4)) AS expense,
       CAST(coalesce(s.income, 0) - coalesce(s.expense, 0) AS DECIMAL(18,4)) AS net,
       coalesce(s.n, 0) AS allocations
FROM m LEFT JOIN s USING (company, name)
"""

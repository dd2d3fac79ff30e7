"""Anomaly checks over the last days of vouchers: high value, round amounts, missing narration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_date, blank, live, money

OUTPUT = ("company", "guid", "date", "voucher_type", "voucher_number", "total_amount")


def recent(vouchers: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Live vouchers of any type dated in [as_of - days, as_of]."""
    asof = as_date(as_of)
    return vouchers.filter(live() & (F.col("date") >= F.date_sub(asof, days)) & (F.col("date") <= asof))


def anomaly_high_value(vouchers: DataFrame, as_of, days: int = 30, multiplier=2) -> DataFrame:
    """Vouchers above ``multiplier`` times their company's mean amount in the window.

    Compared exactly as ``amount * n > multiplier * sum``.  The per-company
    statistics are one row per company and broadcast to the vouchers.
    """
    win = recent(vouchers, as_of, days)
    stats = win.groupBy("company").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    j = win.join(stats, "company")
    hot = F.col("total_amount") * F.col("n") > F.lit(multiplier) * F.col("s")
    mean = money(F.col("s") / F.col("n"))
    return j.filter(hot).select(*OUTPUT, mean.alias("mean_amount"))


ANOMALY_HIGH_VALUE_SQL = """
WITH w AS (SELECT * FROM trn_voucher WHERE NOT is_cancelled AND NOT is_void
           AND date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31'),
s AS (SELECT company, count(*) AS n, sum(total_amount) AS s FROM w GROUP BY company)
SELECT w.company, guid, date, voucher_type, voucher_number, total_amount,
       CAST(round(s.s / s.n, 4) AS DECIMAL(18,4)) AS mean_amount
FROM w JOIN s USING (company) WHERE total_amount * s.n > 2 * s.s
"""


def anomaly_round_amount(vouchers: DataFrame, as_of, days: int = 30, unit=50000) -> DataFrame:
    """Positive amounts that are exact multiples of ``unit`` (decimal arithmetic)."""
    return (recent(vouchers, as_of, days)
            .filter((F.col("total_amount") > 0) & (F.col("total_amount") % F.lit(unit) == 0))
            .select(*OUTPUT))


ANOMALY_ROUND_AMOUNT_SQL = """
SELECT company, guid, date, voucher_type, voucher_number, total_amount FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void
  AND date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31'
  AND total_amount > 0 AND total_amount % 50000 = 0
"""


def anomaly_empty_narration(vouchers: DataFrame, as_of, days: int = 30, threshold=10000) -> DataFrame:
    """Amounts of at least ``threshold`` with a null or blank narration."""
    return (recent(vouchers, as_of, days)
            .filter((F.col("total_amount") >= F.lit(threshold)) & blank("narration"))
            .select(*OUTPUT))


ANOMALY_EMPTY_NARRATION_SQL = """
SELECT company, guid, date, voucher_type, voucher_number, total_amount FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void
  AND date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31'
  AND total_amount >= 10000 AND (narration IS NULL OR NOT regexp_matches(narration, '\\S'))
"""

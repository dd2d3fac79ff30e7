"""Every ledger's account: its postings in order, each with the balance it leaves.

A few accounts (cash, sales, tax) hold most postings, so no account may have to
fit into one task.  The postings are written in account order, cut into ranges
of even size wherever the cuts fall.  Each range starts with what the ones
before it add up to, and then runs its own balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    as_date, credit_part, debit_part, in_period, latest_by_name, live, money, nz, postings, sum_money,
)
from ..session import fresh_path

ACCOUNT = ("company", "ledger_name")
ORDER = ("date", "voucher_guid", "line_no")


def general_ledger(vouchers: DataFrame, ledgers: DataFrame, start, end) -> DataFrame:
    """One row per live posting of the period, with debit, credit and the account's balance after it.

    An account opens with its master's opening balance (0 without a master)
    plus its live postings before ``start``.  Postings without a ledger name
    form an account of their own.  Null amounts are 0.
    """
    spark = vouchers.sparkSession
    lines = (postings(vouchers.filter(live() & (F.col("date") <= as_date(end))), "date")
             .withColumn("amount", nz("amount")))
    path = fresh_path(spark, "account-postings")
    (lines.filter(in_period("date", start, end)).repartitionByRange(*ACCOUNT, *ORDER)
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)

    opening = (latest_by_name(ledgers).select("company", F.col("name").alias("ledger_name"), F.lit(-1).alias("part"),
                                              nz("opening_balance").alias("amount")))
    before = lines.filter(F.col("date") < as_date(start)).select(*ACCOUNT, F.lit(-1).alias("part"), "amount")
    sums = (opening.unionByName(before).unionByName(ranged.select(*ACCOUNT, "part", "amount"))
            .groupBy(*ACCOUNT, "part").agg(sum_money("amount").alias("amount")))
    earlier = Window.partitionBy(*ACCOUNT).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sums.select(*ACCOUNT, "part", F.sum("amount").over(earlier).alias("brought"))
               .filter("part >= 0").select(*ACCOUNT, "part", money(F.coalesce("brought", F.lit(0))).alias("amount")))

    # The amount brought forward is the first line of an account in a range; it has no date.
    so_far = Window.partitionBy(*ACCOUNT, "part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (ranged.unionByName(carried, allowMissingColumns=True)
               .withColumn("balance", F.sum("amount").over(so_far)).filter("date is not null"))
    return running.select(*ACCOUNT, *ORDER, debit_part("amount").alias("debit"), credit_part("amount").alias("credit"),
                          money("balance").alias("balance"))


GENERAL_LEDGER_SQL = """
WITH pick AS (
  SELECT company, name, opening_balance FROM (
    SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn FROM mst_ledger)
  WHERE rn = 1),
l AS (
  SELECT company, date, guid AS voucher_guid, CAST(i AS INTEGER) AS line_no, ledger_entries[i].ledger_name AS ledger_name,
         coalesce(ledger_entries[i].amount, 0) AS amount
  FROM (SELECT *, unnest(generate_series(1, len(ledger_entries))) AS i FROM trn_voucher
        WHERE NOT is_cancelled AND NOT is_void AND date <= DATE '2026-03-31')),
r AS (SELECT *, sum(amount) OVER (PARTITION BY company, ledger_name ORDER BY date, voucher_guid, line_no
                                  ROWS UNBOUNDED PRECEDING) AS total FROM l)
SELECT r.company, r.ledger_name, date, voucher_guid, line_no, CAST(greatest(amount, 0) AS DECIMAL(18,4)) AS debit,
       CAST(greatest(-amount, 0) AS DECIMAL(18,4)) AS credit,
       CAST(total + coalesce(opening_balance, 0) AS DECIMAL(18,4)) AS balance
FROM r LEFT JOIN pick ON pick.company = r.company AND pick.name = r.ledger_name
WHERE date >= DATE '2025-04-01'
"""

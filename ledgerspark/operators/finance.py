"""Ledger balances and financial statements.

Balances in the ledger master are snapshots sent by the ERP, not sums of
postings.  The "snapshot" operators report them as stored; the "postings"
basis rebuilds a trial balance from the opening balance plus live postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    zero, as_date, credit_part, debit_part, in_period, latest_by_name, live,
    money, postings, sum_if, sum_money,
)

INCOME_GROUPS = ("Direct Income", "Indirect Incomes", "Sales Accounts")
EXPENSE_GROUPS = ("Direct Expenses", "Indirect Expenses", "Purchase Accounts")


def trial_balance(ledgers: DataFrame, start=None, end=None, basis: str = "snapshot",
                  vouchers: DataFrame | None = None) -> DataFrame:
    """Trial balance: opening and closing split into debit and credit.

    On the default ``snapshot`` basis the balances are the ERP's snapshots,
    the dates do not change the result and period amounts are 0.  On the
    ``postings`` basis (``vouchers`` required) see :func:`trial_balance_postings`.
    """
    if basis == "postings":
        if vouchers is None:
            raise ValueError("the postings basis needs the vouchers")
        return trial_balance_postings(ledgers, vouchers, start, end)
    if basis != "snapshot":
        raise ValueError(f"basis must be 'snapshot' or 'postings', not {basis!r}")
    return ledgers.select(
        "company", "guid", F.col("name").alias("ledger_name"),
        F.col("parent_group").alias("group_name"),
        debit_part("opening_balance").alias("opening_debit"),
        credit_part("opening_balance").alias("opening_credit"),
        zero().alias("period_debit"), zero().alias("period_credit"),
        debit_part("closing_balance").alias("closing_debit"),
        credit_part("closing_balance").alias("closing_credit"),
    )


TRIAL_BALANCE_SQL = """
SELECT company, guid, name AS ledger_name, parent_group AS group_name,
       CAST(greatest(opening_balance, 0) AS DECIMAL(18,4)) AS opening_debit,
       CAST(greatest(-opening_balance, 0) AS DECIMAL(18,4)) AS opening_credit,
       CAST(0 AS DECIMAL(18,4)) AS period_debit, CAST(0 AS DECIMAL(18,4)) AS period_credit,
       CAST(greatest(closing_balance, 0) AS DECIMAL(18,4)) AS closing_debit,
       CAST(greatest(-closing_balance, 0) AS DECIMAL(18,4)) AS closing_credit
FROM mst_ledger
"""


def trial_balance_postings(ledgers: DataFrame, vouchers: DataFrame, start, end) -> DataFrame:
    """Trial balance rebuilt from postings.

    Live postings are summed per (company, ledger name) first, so the hot
    ledgers (sales, tax, cash) collapse map-side; only then is the small
    aggregate joined to the ledger master.
    """
    lines = postings(vouchers.filter(live() & (F.col("date") <= as_date(end))), "date")
    before = F.col("date") < as_date(start)
    within = in_period("date", start, end)
    sums = (lines.groupBy("company", "ledger_name").agg(
        sum_if(before, "amount").alias("before"),
        sum_if(within & (F.col("amount") > 0), "amount").alias("p_debit"),
        sum_if(within & (F.col("amount") < 0), "amount").alias("p_credit_neg"),
    ).withColumnRenamed("ledger_name", "name"))
    master = latest_by_name(ledgers).select("company", "name", F.col("guid").alias("pick"))
    sums = sums.join(master, ["company", "name"])
    out = (ledgers.join(sums, (ledgers.company == sums.company) & (ledgers.guid == sums.pick), "left")
           .select(ledgers.company, ledgers.guid, ledgers.name.alias("ledger_name"),
                   money(ledgers.opening_balance + F.coalesce(sums.before, zero())).alias("opening"),
                   F.coalesce(sums.p_debit, zero()).alias("period_debit"),
                   money(-F.coalesce(sums.p_credit_neg, zero())).alias("period_credit")))
    closing = money(F.col("opening") + F.col("period_debit") - F.col("period_credit"))
    return out.select(
        "company", "guid", "ledger_name",
        debit_part("opening").alias("opening_debit"), credit_part("opening").alias("opening_credit"),
        "period_debit", "period_credit",
        debit_part(closing).alias("closing_debit"), credit_part(closing).alias("closing_credit"),
    )


TRIAL_BALANCE_POSTINGS_SQL = """
WITH pick AS (
  SELECT company, name, guid FROM (
    SELECT company, name, guid, row_number() OVER (PARTITION BY company, name
           ORDER BY alter_id DESC, guid DESC) AS rn FROM mst_ledger) WHERE rn = 1),
lines AS (
  SELECT v.company, v.date, v.ledger_entries[i].ledger_name AS ledger_name,
         v.ledger_entries[i].amount AS amount
  FROM (SELECT *, unnest(generate_series(1, len(ledger_entries))) AS i FROM trn_voucher
        WHERE NOT is_cancelled AND NOT is_void AND date <= DATE '2026-03-31') v),
sums AS (
  SELECT p.guid,
         coalesce(sum(amount) FILTER (WHERE date < DATE '2025-04-01'), 0) AS before,
         coalesce(sum(amount) FILTER (WHERE date >= DATE '2025-04-01' AND amount > 0), 0) AS pd,
         coalesce(-sum(amount) FILTER (WHERE date >= DATE '2025-04-01' AND amount < 0), 0) AS pc
  FROM lines l JOIN pick p ON p.company = l.company AND p.name = l.ledger_name
  GROUP BY p.guid),
t AS (
  SELECT l.company, l.guid, l.name AS ledger_name,
         l.opening_balance + coalesce(s.before, 0) AS opening,
         coalesce(s.pd, 0) AS pd, coalesce(s.pc, 0) AS pc
  FROM mst_ledger l LEFT JOIN sums s ON s.guid = l.guid)
SELECT company, guid, ledger_name,
       CAST(greatest(opening, 0) AS DECIMAL(18,4)) AS opening_debit,
       CAST(greatest(-opening, 0) AS DECIMAL(18,4)) AS opening_credit,
       CAST(pd AS DECIMAL(18,4)) AS period_debit, CAST(pc AS DECIMAL(18,4)) AS period_credit,
       CAST(greatest(opening + pd - pc, 0) AS DECIMAL(18,4)) AS closing_debit,
       CAST(greatest(-(opening + pd - pc), 0) AS DECIMAL(18,4)) AS closing_credit
FROM t
"""


def balance_sheet(ledgers: DataFrame, end=None) -> DataFrame:
    """Every ledger with a closing balance as Assets (>= 0) or Liabilities (< 0).

    Revenue ledgers are included; ``signed_amount`` lets users total correctly.
    """
    return (ledgers.filter(F.col("closing_balance").isNotNull())
            .select("company", "guid", F.col("name").alias("ledger_name"),
                    F.col("parent_group").alias("group_name"),
                    F.when(F.col("closing_balance") < 0, "Liabilities")
                    .otherwise("Assets").alias("section"),
                    money(F.abs("closing_balance")).alias("amount"),
                    money("closing_balance").alias("signed_amount")))


BALANCE_SHEET_SQL = """
SELECT company, guid, name AS ledger_name, parent_group AS group_name,
       CASE WHEN closing_balance < 0 THEN 'Liabilities' ELSE 'Assets' END AS section,
       CAST(abs(closing_balance) AS DECIMAL(18,4)) AS amount,
       CAST(closing_balance AS DECIMAL(18,4)) AS signed_amount
FROM mst_ledger WHERE closing_balance IS NOT NULL
"""


def profit_loss(vouchers: DataFrame, ledgers: DataFrame, start, end) -> DataFrame:
    """Each live posting in the period to an income or expense ledger.

    Amounts are absolute per posting (returns do not net off); the signed
    amount is kept beside.  The ledger master is first reduced to the income
    and expense ledgers, which keeps the join's build side small.
    """
    master = (latest_by_name(ledgers)
              .filter(F.col("parent_group").isin(*INCOME_GROUPS, *EXPENSE_GROUPS))
              .select("company", F.col("name").alias("ledger_name"),
                      F.col("parent_group").alias("group_name")))
    lines = postings(vouchers.filter(live() & in_period("date", start, end)))
    return (lines.join(master, ["company", "ledger_name"])
            .select("company", "voucher_guid", "line_no", "ledger_name", "group_name",
                    F.when(F.col("group_name").isin(*INCOME_GROUPS), "Income")
                    .otherwise("Expense").alias("section"),
                    money(F.abs("amount")).alias("amount"),
                    money("amount").alias("signed_amount")))


PROFIT_LOSS_SQL = """
WITH pick AS (
  SELECT company, name, parent_group FROM (
    SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn
    FROM mst_ledger) WHERE rn = 1),
lines AS (
  SELECT v.company, v.guid AS voucher_guid, CAST(i AS INTEGER) AS line_no,
         v.ledger_entries[i].ledger_name AS ledger_name, v.ledger_entries[i].amount AS amount
  FROM (SELECT *, unnest(generate_series(1, len(ledger_entries))) AS i FROM trn_voucher
        WHERE NOT is_cancelled AND NOT is_void
          AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31') v)
SELECT l.company, l.voucher_guid, l.line_no, l.ledger_name, p.parent_group AS group_name,
       CASE WHEN p.parent_group IN ('Direct Income', 'Indirect Incomes', 'Sales Accounts')
            THEN 'Income' ELSE 'Expense' END AS section,
       CAST(abs(l.amount) AS DECIMAL(18,4)) AS amount, CAST(l.amount AS DECIMAL(18,4)) AS signed_amount
FROM lines l JOIN pick p ON p.company = l.company AND p.name = l.ledger_name
WHERE p.parent_group IN ('Direct Income', 'Indirect Incomes', 'Sales Accounts',
                         'Direct Expenses', 'Indirect Expenses', 'Purchase Accounts')
"""


def ledger_balance(ledgers: DataFrame, names) -> DataFrame:
    """Master row and signed closing balance for each named ledger, per company.

    Unknown names give no row.  Duplicate names resolve to the highest
    alter_id, then the greatest guid.
    """
    picked = latest_by_name(ledgers.filter(F.col("name").isin(list(names))))
    return picked.select("company", "name", "guid", "parent_group", "gstin",
                         money("closing_balance").alias("balance"))


LEDGER_BALANCE_SQL = """
SELECT company, name, guid, parent_group, gstin, CAST(closing_balance AS DECIMAL(18,4)) AS balance
FROM (SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn
      FROM mst_ledger
      WHERE name IN ('Cash', 'HDFC Bank Current A/c', 'Counter Sales - Walk-in',
                     'Sales - Local', 'No Such Ledger'))
WHERE rn = 1
"""


def cash_and_bank_balance(ledgers: DataFrame) -> DataFrame:
    """Per company: ledgers directly under Cash-in-Hand and under Bank Accounts."""
    return ledgers.groupBy("company").agg(
        sum_if(F.col("parent_group") == "Cash-in-Hand", "closing_balance").alias("cash"),
        sum_if(F.col("parent_group") == "Bank Accounts", "closing_balance").alias("bank"))


CASH_AND_BANK_BALANCE_SQL = """
SELECT company,
       CAST(coalesce(sum(closing_balance) FILTER (WHERE parent_group = 'Cash-in-Hand'), 0) AS DECIMAL(18,4)) AS cash,
       CAST(coalesce(sum(closing_balance) FILTER (WHERE parent_group = 'Bank Accounts'), 0) AS DECIMAL(18,4)) AS bank
FROM mst_ledger GROUP BY company
"""


def ledger_account(vouchers: DataFrame, name: str, start, end, debit_sign: int = 1) -> DataFrame:
    """Statement of one ledger: its postings on non-cancelled vouchers in the period.

    Positive amounts are debits.  ``debit_sign=-1`` flips the convention for
    users who want negative amounts shown as debits.
    """
    lines = postings(vouchers.filter(~F.col("is_cancelled") & in_period("date", start, end)),
                     "date", "voucher_type", "voucher_number", "narration")
    lines = lines.filter(F.col("ledger_name") == F.lit(name))
    signed = F.col("amount") * F.lit(debit_sign)
    return lines.select(
        "company", "voucher_guid", "line_no", "date", "voucher_type", "voucher_number", "narration",
        money(F.when(signed > 0, signed).otherwise(0)).alias("debit"),
        money(F.when(signed < 0, -signed).otherwise(0)).alias("credit"))


LEDGER_ACCOUNT_SQL = """
SELECT company, voucher_guid, line_no, date, voucher_type, voucher_number, narration,
       CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(18,4)) AS debit,
       CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(18,4)) AS credit
FROM (SELECT v.company, v.guid AS voucher_guid, CAST(i AS INTEGER) AS line_no, v.date, v.voucher_type,
             v.voucher_number, v.narration, v.ledger_entries[i].ledger_name AS ledger_name,
             v.ledger_entries[i].amount AS amount
      FROM (SELECT *, unnest(generate_series(1, len(ledger_entries))) AS i FROM trn_voucher
            WHERE NOT is_cancelled AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31') v)
WHERE ledger_name = 'Counter Sales - Walk-in'
"""


def consolidated_trial_balance(ledgers: DataFrame) -> DataFrame:
    """Closing balances of same-named ledgers summed across all companies."""
    return ledgers.groupBy("name").agg(
        F.countDistinct("company").alias("companies"),
        F.count(F.lit(1)).alias("ledgers"),
        sum_if(F.col("closing_balance") > 0, "closing_balance").alias("closing_debit"),
        money(-sum_if(F.col("closing_balance") < 0, "closing_balance")).alias("closing_credit"),
        sum_money("closing_balance").alias("net"))


CONSOLIDATED_TRIAL_BALANCE_SQL = """
SELECT name, count(DISTINCT company) AS companies, count(*) AS ledgers,
       CAST(coalesce(sum(closing_balance) FILTER (WHERE closing_balance > 0), 0) AS DECIMAL(18,4)) AS closing_debit,
       CAST(-coalesce(sum(closing_balance) FILTER (WHERE closing_balance < 0), 0) AS DECIMAL(18,4)) AS closing_credit,
       CAST(coalesce(sum(closing_balance), 0) AS DECIMAL(18,4)) AS net
FROM mst_ledger GROUP BY name
"""


def monthly_ledger_movement(vouchers: DataFrame) -> DataFrame:
    """Debit and credit movement per ledger and calendar month from live postings.

    A handful of ledgers hold most postings; the partial aggregate before the
    shuffle turns each hot key into one row per map task.
    """
    lines = postings(vouchers.filter(live()), "date")
    month = F.trunc("date", "month").alias("month")
    return (lines.groupBy("company", "ledger_name", month).agg(
        sum_if(F.col("amount") > 0, "amount").alias("debit"),
        money(-sum_if(F.col("amount") < 0, "amount")).alias("credit"),
        F.count(F.lit(1)).alias("postings"))
        .select("company", "ledger_name", "month", "debit", "credit",
                money(F.col("debit") - F.col("credit")).alias("net"), "postings"))


MONTHLY_LEDGER_MOVEMENT_SQL = """
SELECT company, ledger_name, month,
       CAST(debit AS DECIMAL(18,4)) AS debit, CAST(credit AS DECIMAL(18,4)) AS credit,
       CAST(debit - credit AS DECIMAL(18,4)) AS net, postings
FROM (SELECT v.company, v.ledger_entries[i].ledger_name AS ledger_name,
             CAST(date_trunc('month', v.date) AS DATE) AS month,
             coalesce(sum(v.ledger_entries[i].amount) FILTER (WHERE v.ledger_entries[i].amount > 0), 0) AS debit,
             -coalesce(sum(v.ledger_entries[i].amount) FILTER (WHERE v.ledger_entries[i].amount < 0), 0) AS credit,
             count(*) AS postings
      FROM (SELECT *, unnest(generate_series(1, len(ledger_entries))) AS i FROM trn_voucher
            WHERE NOT is_cancelled AND NOT is_void) v
      GROUP BY 1, 2, 3)
"""


def ledger_lookup(ledgers: DataFrame, names) -> DataFrame:
    """Master rows of the named ledgers, in every company.

    ``names`` is a list of exact names, or a DataFrame with a ``name`` column
    (and optionally ``company``) for lookups of many names at once; that case
    is a semi join, so the ledger master is never collected.
    """
    if isinstance(names, DataFrame):
        keys = ["company", "name"] if "company" in names.columns else ["name"]
        return ledgers.join(names.select(*keys).distinct(), keys, "left_semi")
    return ledgers.filter(F.col("name").isin(list(names)))


LEDGER_LOOKUP_SQL = """
SELECT * FROM mst_ledger
WHERE name IN ('Cash', 'HDFC Bank Current A/c', 'Counter Sales - Walk-in', 'Sales - Local', 'No Such Ledger')
"""


def cash_flow_by_month(vouchers: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Money into and out of the cash and bank ledgers, per company and month.

    Only ledgers directly under Cash-in-Hand or Bank Accounts count; a transfer
    between two of them is an outflow and an inflow.  Postings are summed per
    ledger and month before they meet the master, so busy ledgers collapse
    map-side.
    """
    lines = postings(vouchers.filter(live()), F.trunc("date", "month").alias("month"))
    sums = (lines.groupBy("company", F.col("ledger_name").alias("name"), "month")
            .agg(sum_if(F.col("amount") > 0, "amount").alias("inflow"),
                 sum_if(F.col("amount") < 0, "amount").alias("negative")))
    money_ledgers = (latest_by_name(ledgers).filter(F.col("parent_group").isin("Cash-in-Hand", "Bank Accounts"))
                     .select("company", "name"))
    flows = sums.join(money_ledgers, ["company", "name"], "left_semi").groupBy("company", "month").agg(
        sum_money("inflow").alias("inflow"), money(-F.sum("negative")).alias("outflow"))
    return flows.select("*", money(F.col("inflow") - F.col("outflow")).alias("net"))


CASH_FLOW_BY_MONTH_SQL = """
WITH pick AS (
  SELECT company, name FROM (
    SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn FROM mst_ledger)
  WHERE rn = 1 AND parent_group IN ('Cash-in-Hand', 'Bank Accounts')),
l AS (SELECT company, CAST(date_trunc('month', date) AS DATE) AS month, e.ledger_name AS name,
             coalesce(e.amount, 0) AS amount
      FROM (SELECT company, date, unnest(ledger_entries) AS e FROM trn_voucher WHERE NOT is_cancelled AND NOT is_void))
SELECT company, month, CAST(sum(greatest(amount, 0)) AS DECIMAL(18,4)) AS inflow,
       CAST(sum(greatest(-amount, 0)) AS DECIMAL(18,4)) AS outflow, CAST(sum(amount) AS DECIMAL(18,4)) AS net
FROM l JOIN pick USING (company, name) GROUP BY company, month
"""

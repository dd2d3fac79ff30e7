"""Named jobs: each takes ``(spark, books_dir)`` and returns a lazy DataFrame.

A job reads the tables it needs from ``books_dir`` (one Parquet dataset per
table, see :mod:`ledgerspark.books`) and runs one operator with the standard
parameters of the monthly close: the financial year 2025-04-01 to 2026-03-31
and an as-of date of 2026-03-31.  Callers who need other parameters call the
operator functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from pyspark.sql import functions as F

from .books import Books
from .books import scope_company as scope
from .operators import (
    anomalies, edit_log, einvoice, entries, erp_checks, finance, general_ledger as accounts, hierarchy, inventory, itc,
    name_repair, payloads, quality, receivables, sales, search, tax, validation, views,
)
from .plans import export, merge
from .plans.nightly import nightly_run as run_nightly
from .plans.store import Store
from .plans.sync import newest_errors, voucher_errors
from .plans.sync import sync_books as run_sync
from .plans.sync import sync_masters as run_master_sync
from .session import fresh_path
from .sources import masters, reports, returns, triage, vouchers

FY_START = "2025-04-01"
FY_END = "2026-03-31"
AS_OF = "2026-03-31"
CHECK_LEDGERS = ("Cash", "HDFC Bank Current A/c", "Counter Sales - Walk-in", "Sales - Local",
                 "No Such Ledger")
WALK_IN = "Counter Sales - Walk-in"


def _books(spark: SparkSession, books_dir: str) -> Books:
    return Books(spark, books_dir)


# Ledger and statements -------------------------------------------------------

def trial_balance(spark: SparkSession, books_dir: str) -> DataFrame:
    """Snapshot trial balance of every ledger, debit and credit split."""
    return finance.trial_balance(_books(spark, books_dir).mst_ledger, FY_START, FY_END)


def trial_balance_postings(spark: SparkSession, books_dir: str) -> DataFrame:
    """Trial balance rebuilt from opening balances and live postings of the year."""
    b = _books(spark, books_dir)
    return finance.trial_balance_postings(b.mst_ledger, b.trn_voucher, FY_START, FY_END)


def balance_sheet(spark: SparkSession, books_dir: str) -> DataFrame:
    """Ledgers with a closing balance as assets or liabilities."""
    return finance.balance_sheet(_books(spark, books_dir).mst_ledger, FY_END)


def profit_loss(spark: SparkSession, books_dir: str) -> DataFrame:
    """Live postings of the year to income and expense ledgers."""
    b = _books(spark, books_dir)
    return finance.profit_loss(b.trn_voucher, b.mst_ledger, FY_START, FY_END)


def ledger_balance(spark: SparkSession, books_dir: str) -> DataFrame:
    """Signed closing balance of the standard check ledgers, per company."""
    return finance.ledger_balance(_books(spark, books_dir).mst_ledger, CHECK_LEDGERS)


def ledger_lookup(spark: SparkSession, books_dir: str) -> DataFrame:
    """Master rows of the standard check ledgers, in every company."""
    return finance.ledger_lookup(_books(spark, books_dir).mst_ledger, CHECK_LEDGERS)


def cash_and_bank_balance(spark: SparkSession, books_dir: str) -> DataFrame:
    """Cash-in-hand and bank totals per company."""
    return finance.cash_and_bank_balance(_books(spark, books_dir).mst_ledger)


def ledger_account(spark: SparkSession, books_dir: str) -> DataFrame:
    """Statement of the walk-in customer's ledger for the year."""
    return finance.ledger_account(_books(spark, books_dir).trn_voucher, WALK_IN, FY_START, FY_END)


def consolidated_trial_balance(spark: SparkSession, books_dir: str) -> DataFrame:
    """Closing balances of same-named ledgers across companies."""
    return finance.consolidated_trial_balance(_books(spark, books_dir).mst_ledger)


def monthly_ledger_movement(spark: SparkSession, books_dir: str) -> DataFrame:
    """Debit and credit movement per ledger and month."""
    return finance.monthly_ledger_movement(_books(spark, books_dir).trn_voucher)


def cash_flow_by_month(spark: SparkSession, books_dir: str) -> DataFrame:
    """Monthly inflow and outflow of the cash and bank ledgers."""
    b = _books(spark, books_dir)
    return finance.cash_flow_by_month(b.trn_voucher, b.mst_ledger)


def general_ledger(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every ledger's account for the year, with the balance after each posting."""
    b = _books(spark, books_dir)
    return accounts.general_ledger(b.trn_voucher, b.mst_ledger, FY_START, FY_END)


def group_hierarchy(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every account group resolved to its top-level group."""
    return hierarchy.group_hierarchy(_books(spark, books_dir).mst_group)


def balance_by_primary_group(spark: SparkSession, books_dir: str) -> DataFrame:
    """Closing balances rolled up to top-level groups."""
    b = _books(spark, books_dir)
    return hierarchy.balance_by_primary_group(b.mst_ledger, b.mst_group)


# Receivables and digest ------------------------------------------------------

def receivables_report(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every live sale up to the as-of date as an unpaid bill."""
    return receivables.receivables(_books(spark, books_dir).trn_voucher, AS_OF)


def payables_report(spark: SparkSession, books_dir: str) -> DataFrame:
    """Overdue live purchases up to the as-of date."""
    return receivables.payables(_books(spark, books_dir).trn_voucher, AS_OF, overdue_only=True)


def bill_settlement(spark: SparkSession, books_dir: str) -> DataFrame:
    """What is open on each bill after the receipts and payments that name it."""
    b = _books(spark, books_dir)
    return receivables.bill_settlement(b.trn_voucher, b.trn_settlement, AS_OF)


def party_outstanding(spark: SparkSession, books_dir: str) -> DataFrame:
    """Receivable, payable and net position per party."""
    return receivables.party_outstanding(_books(spark, books_dir).trn_voucher, AS_OF)


def overdue_receivables_report(spark: SparkSession, books_dir: str) -> DataFrame:
    """Receivables at least 30 days old with company totals."""
    return receivables.overdue_receivables_report(_books(spark, books_dir).trn_voucher, AS_OF, 30)


def receivables_aging_buckets(spark: SparkSession, books_dir: str) -> DataFrame:
    """Receivables per party in 30/60/90-day buckets."""
    return receivables.receivables_aging_buckets(_books(spark, books_dir).trn_voucher, AS_OF)


def daily_digest(spark: SparkSession, books_dir: str) -> DataFrame:
    """The morning digest per company."""
    b = _books(spark, books_dir)
    return receivables.daily_digest(b.trn_voucher, b.mst_ledger, b.mst_stock_item, AS_OF)


# Sales and purchases ---------------------------------------------------------

def sales_by_party(spark: SparkSession, books_dir: str) -> DataFrame:
    """Live sales total and count per party for the year."""
    return sales.sales_by_party(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def sales_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """Live sales per day, week and month of the year."""
    return sales.sales_summary(_books(spark, books_dir).trn_voucher, FY_START, FY_END,
                               group_by=("day", "week", "month"))


def sales_by_item(spark: SparkSession, books_dir: str) -> DataFrame:
    """Sales value and voucher count per stock item for the year."""
    return sales.sales_by_item(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def purchases_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """Live purchases per month and per party for the year."""
    return sales.purchases_summary(_books(spark, books_dir).trn_voucher, FY_START, FY_END,
                                   group_by=("month", "party"))


def list_vouchers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Newest 100 walk-in sales per company."""
    return sales.list_vouchers(_books(spark, books_dir).trn_voucher, "Sales", FY_START, FY_END,
                               WALK_IN, limit=100)


def cost_centre_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """Income, expense and net per cost centre for the year."""
    b = _books(spark, books_dir)
    return sales.cost_centre_summary(b.trn_voucher, b.mst_cost_center, FY_START, FY_END)


# Inventory -------------------------------------------------------------------

def stock_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every stock item with quantity and value."""
    return inventory.stock_summary(_books(spark, books_dir).mst_stock_item)


def low_stock_items(spark: SparkSession, books_dir: str) -> DataFrame:
    """Items at or below zero stock."""
    return inventory.low_stock_items(_books(spark, books_dir).mst_stock_item, 0)


def stock_aging(spark: SparkSession, books_dir: str) -> DataFrame:
    """Items in stock with last movement and age bucket."""
    b = _books(spark, books_dir)
    return inventory.stock_aging(b.mst_stock_item, b.trn_voucher, AS_OF)


def stock_item_account(spark: SparkSession, books_dir: str) -> DataFrame:
    """Inward and outward movement per stock line for the year."""
    return inventory.stock_item_account(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


# Tax -------------------------------------------------------------------------

def gst_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """GST collected and paid per head for the year."""
    return tax.gst_summary(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def gstr1_invoices(spark: SparkSession, books_dir: str) -> DataFrame:
    """Outward supply register for the year."""
    return tax.gstr1_invoices(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def gstr1_sections(spark: SparkSession, books_dir: str) -> DataFrame:
    """GSTR-1 invoices totalled into B2B and B2CS."""
    return tax.gstr1_sections(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def hsn_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """Outward supplies of the year by HSN code and unit."""
    b = _books(spark, books_dir)
    return tax.hsn_summary(b.trn_voucher, b.mst_stock_item, FY_START, FY_END)


def einvoice_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """E-invoiced and pending sales and credit notes per company."""
    return tax.einvoice_summary(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def missing_irn(spark: SparkSession, books_dir: str) -> DataFrame:
    """Sales and credit notes without an IRN."""
    return tax.missing_irn(_books(spark, books_dir).trn_voucher, FY_START, FY_END)


def eway_bill_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """E-way bills per company: total, active, expired."""
    return tax.eway_bill_summary(_books(spark, books_dir).trn_voucher, FY_START, FY_END, AS_OF)


def eway_bills_expiring(spark: SparkSession, books_dir: str) -> DataFrame:
    """E-way bills expiring on 2026-03-20 or the day after."""
    return tax.eway_bills_expiring(_books(spark, books_dir).trn_voucher, FY_START, FY_END, "2026-03-20")


def missing_gstin_alert(spark: SparkSession, books_dir: str) -> DataFrame:
    """Large sales with a blank buyer GSTIN."""
    return tax.missing_gstin_alert(_books(spark, books_dir).trn_voucher, FY_START, FY_END, 50000)


def reconcile_itc(spark: SparkSession, books_dir: str) -> DataFrame:
    """Supplier claims reconciled with purchases of the year."""
    b = _books(spark, books_dir)
    return itc.reconcile_itc_report(b.trn_voucher, b.supplier_claims, FY_START, FY_END, 1)


def reconcile_itc_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """ITC reconciliation status counts and credit per company."""
    b = _books(spark, books_dir)
    return itc.reconcile_itc_summary(b.trn_voucher, b.supplier_claims, FY_START, FY_END, 1)


def itc_by_supplier(spark: SparkSession, books_dir: str) -> DataFrame:
    """ITC reconciliation per supplier GSTIN with tax at risk."""
    b = _books(spark, books_dir)
    return itc.itc_by_supplier(b.trn_voucher, b.supplier_claims, FY_START, FY_END, 1)


# Nested store: child tables ---------------------------------------------------

def explode_ledger_entries(spark: SparkSession, books_dir: str) -> DataFrame:
    """One row per posting of every voucher."""
    return entries.explode_ledger_entries(_books(spark, books_dir).trn_voucher)


def explode_inventory_entries(spark: SparkSession, books_dir: str) -> DataFrame:
    """One row per stock line of every voucher."""
    return entries.explode_inventory_entries(_books(spark, books_dir).trn_voucher)


def explode_cost_allocations(spark: SparkSession, books_dir: str) -> DataFrame:
    """One row per cost allocation of every voucher."""
    return entries.explode_cost_allocations(_books(spark, books_dir).trn_voucher)


def explode_bill_allocations(spark: SparkSession, books_dir: str) -> DataFrame:
    """One row per bill allocation of every voucher."""
    return entries.explode_bill_allocations(_books(spark, books_dir).trn_voucher)


def voucher_totals(spark: SparkSession, books_dir: str) -> DataFrame:
    """Voucher totals recomputed from postings, flagged when they differ."""
    return entries.voucher_totals(_books(spark, books_dir).trn_voucher)


# Data quality -------------------------------------------------------------------

def _store(b: Books) -> dict:
    return {name: getattr(b, name) for _, name in quality.ENTITY_TABLES}


def content_hashes(spark: SparkSession, books_dir: str) -> DataFrame:
    """Content hash of every stored ledger."""
    return quality.content_hashes(_books(spark, books_dir).mst_ledger)


def content_drift(spark: SparkSession, books_dir: str) -> DataFrame:
    """Ledgers whose content changed in the change feed."""
    b = _books(spark, books_dir)
    return quality.ledger_content_drift(b.mst_ledger, b.ledger_changes)


def orphan_entries(spark: SparkSession, books_dir: str) -> DataFrame:
    """Postings to ledger names with no master."""
    b = _books(spark, books_dir)
    return quality.orphan_entries(b.trn_voucher, b.mst_ledger)


def unbalanced_vouchers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Live vouchers whose postings do not net to zero."""
    return quality.unbalanced_vouchers(_books(spark, books_dir).trn_voucher)


def health_check(spark: SparkSession, books_dir: str) -> DataFrame:
    """Row counts, orphans and last sync time per company."""
    return quality.health_check(_store(_books(spark, books_dir)))


def sync_status(spark: SparkSession, books_dir: str) -> DataFrame:
    """Watermark, last sync and record count per company and entity."""
    return quality.sync_status(_store(_books(spark, books_dir)))


# Merges and change feeds ----------------------------------------------------------

def _new_store(spark: SparkSession, books_dir: str) -> Store:
    """A new store that starts from a folder of tables."""
    store = Store(spark, fresh_path(spark, "store"))
    store.adopt(books_dir)
    return store


def upsert_vouchers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Voucher changes merged into a new voucher table version."""
    return merge.run_upsert_vouchers(_new_store(spark, books_dir), _books(spark, books_dir).voucher_changes)


def upsert_masters(spark: SparkSession, books_dir: str) -> DataFrame:
    """Ledger changes merged into a new ledger master version."""
    return merge.run_upsert_masters(_new_store(spark, books_dir), _books(spark, books_dir).ledger_changes)


def incremental_changes(spark: SparkSession, books_dir: str) -> DataFrame:
    """Voucher changes above the watermark, in id batches of 5,000."""
    b = _books(spark, books_dir)
    return merge.incremental_changes(b.trn_voucher, b.voucher_changes, batch_size=5000)


def advance_watermark(spark: SparkSession, books_dir: str) -> DataFrame:
    """Voucher watermark before and after committing the feed."""
    b = _books(spark, books_dir)
    return merge.advance_watermark(b.trn_voucher, b.voucher_changes)


def voucher_edit_log(spark: SparkSession, books_dir: str) -> DataFrame:
    """Which columns each new version of a voucher changed, with old and new value."""
    b = _books(spark, books_dir)
    return edit_log.voucher_edit_log(b.trn_voucher, b.voucher_changes)


def classify_changes(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every landed voucher change labelled insert, update, unchanged or stale."""
    b = _books(spark, books_dir)
    return merge.classify_changes(b.trn_voucher, b.voucher_changes)


# Views, paging, SQL -------------------------------------------------------------

def v_sales_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """View of live sales and credit note headers."""
    return views.v_sales_summary(_books(spark, books_dir).trn_voucher)


def v_receivables(spark: SparkSession, books_dir: str) -> DataFrame:
    """View of open sales and credit notes aged from the due date."""
    return views.v_receivables(_books(spark, books_dir).trn_voucher, AS_OF)


def v_gst_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """View of tax postings summed by ledger and date."""
    return views.v_gst_summary(_books(spark, books_dir).trn_voucher)


def v_stock_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """View of stock items."""
    return views.v_stock_summary(_books(spark, books_dir).mst_stock_item)


def v_party_position(spark: SparkSession, books_dir: str) -> DataFrame:
    """View of debtor and creditor ledgers."""
    return views.v_party_position(_books(spark, books_dir).mst_ledger)


def view_page(spark: SparkSession, books_dir: str) -> DataFrame:
    """Second page of 1,000 rows of the sales view."""
    page = views.view_page(views.v_sales_summary(_books(spark, books_dir).trn_voucher), limit=1000, offset=1000)
    return page.select("page_pos", "company", "guid", "date", "voucher_type", "total_amount")


def view_next_page(spark: SparkSession, books_dir: str) -> DataFrame:
    """The 1,000 rows of the sales view, by date, that follow the first 1,000, found from the last key shown."""
    sales_view = views.v_sales_summary(_books(spark, books_dir).trn_voucher).select(
        "company", "guid", "date", "voucher_type", "total_amount")
    shown = views.page_end(views.next_page(sales_view, limit=1000))
    return views.next_page(sales_view, shown, limit=1000)


def party_net_bills(spark: SparkSession, books_dir: str) -> DataFrame:
    """What each party owes and is owed at the year's end, and the difference that could be set off."""
    views.register_views(_books(spark, books_dir), AS_OF)
    views.register_functions(spark)
    return spark.sql(PARTY_NET_BILLS_QUERY, args={"as_of": AS_OF})


PARTY_NET_BILLS_QUERY = """
SELECT company, party, CAST(coalesce(r.amount, 0) AS DECIMAL(18,4)) AS receivable,
       CAST(coalesce(p.amount, 0) AS DECIMAL(18,4)) AS payable,
       CAST(coalesce(r.amount, 0) - coalesce(p.amount, 0) AS DECIMAL(18,4)) AS net
FROM (SELECT company, party, sum(amount) AS amount FROM open_bills('Sales', CAST(:as_of AS DATE)) GROUP BY ALL) AS r
FULL JOIN (SELECT company, party, sum(amount) AS amount FROM open_bills('Purchase', CAST(:as_of AS DATE)) GROUP BY ALL) AS p
USING (company, party)
WHERE company IS NOT NULL AND party IS NOT NULL
"""

SCOPED_COMPANY = "Neelkanth Polymers LLP"


def scope_company(spark: SparkSession, books_dir: str) -> DataFrame:
    """Vouchers and ledgers of one company."""
    b = scope(_books(spark, books_dir), SCOPED_COMPANY)
    return (b.trn_voucher.select(F.lit("trn_voucher").alias("table_name"), "company", "guid", "alter_id")
            .unionByName(b.mst_ledger.select(F.lit("mst_ledger").alias("table_name"), "company", "guid",
                                             "alter_id")))


# A typical ad-hoc question: live voucher counts and totals per company and type.
ADHOC_QUERY = ADHOC_SQL = """
SELECT company, voucher_type, count(*) AS vouchers, sum(total_amount) AS total
FROM trn_voucher WHERE NOT is_cancelled AND NOT is_void
GROUP BY company, voucher_type ORDER BY company, voucher_type
"""


def adhoc_sql(spark: SparkSession, books_dir: str) -> DataFrame:
    """A read-only ad-hoc query over the registered tables and views."""
    views.register_views(_books(spark, books_dir), AS_OF)
    return views.adhoc_sql(spark, ADHOC_QUERY, limit=1000)


# Search and anomalies ------------------------------------------------------------

def search_text(spark: SparkSession, books_dir: str) -> DataFrame:
    """Substring search for 'steel' over ledgers, vouchers and parties."""
    b = _books(spark, books_dir)
    return search.search(b.mst_ledger, b.trn_voucher, "steel", limit=20)


def match_orphan_names(spark: SparkSession, books_dir: str) -> DataFrame:
    """Names in vouchers, drafts and supplier returns without a ledger, each with the most similar ledger name."""
    b = _books(spark, books_dir)
    return name_repair.match_orphan_names(name_repair.used_names(b.trn_voucher, b.draft_vouchers, b.supplier_claims), b.mst_ledger)


def fuzzy_search(spark: SparkSession, books_dir: str) -> DataFrame:
    """Trigram search for a party name over ledgers and parties."""
    b = _books(spark, books_dir)
    return search.fuzzy_search(b.mst_ledger, b.trn_voucher, "Shree Hardware Pune", limit=20, threshold=0.3)


def anomaly_high_value(spark: SparkSession, books_dir: str) -> DataFrame:
    """Vouchers of the last 30 days above twice the mean."""
    return anomalies.anomaly_high_value(_books(spark, books_dir).trn_voucher, AS_OF, 30, 2)


def anomaly_round_amount(spark: SparkSession, books_dir: str) -> DataFrame:
    """Vouchers of the last 30 days in exact multiples of 50,000."""
    return anomalies.anomaly_round_amount(_books(spark, books_dir).trn_voucher, AS_OF, 30, 50000)


def anomaly_empty_narration(spark: SparkSession, books_dir: str) -> DataFrame:
    """Large vouchers of the last 30 days without narration."""
    return anomalies.anomaly_empty_narration(_books(spark, books_dir).trn_voucher, AS_OF, 30, 10000)


# Validation and e-invoices --------------------------------------------------------

def validate_vouchers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Error codes and warnings for every draft voucher."""
    b = _books(spark, books_dir)
    return validation.validate_vouchers(b.draft_vouchers, b.mst_voucher_type, b.mst_ledger, b.trn_voucher)


def validate_ledgers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Error codes for every draft ledger."""
    b = _books(spark, books_dir)
    return validation.validate_ledgers(b.draft_ledgers, b.mst_ledger, b.mst_group)


def validate_einvoices(spark: SparkSession, books_dir: str) -> DataFrame:
    """E-invoice readiness of every sales and credit note."""
    b = _books(spark, books_dir)
    return einvoice.validate_einvoices(b.trn_voucher, b.mst_ledger, b.mst_stock_item)


def build_einvoices(spark: SparkSession, books_dir: str) -> DataFrame:
    """E-invoice JSON for every valid sales and credit note."""
    b = _books(spark, books_dir)
    return einvoice.build_einvoices(b.trn_voucher, b.mst_ledger, b.mst_stock_item)


# Landed export files -------------------------------------------------------------

def _files(spark: SparkSession, books_dir: str) -> DataFrame:
    return _books(spark, books_dir).export_files


def triage_responses(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every landed file labelled ok, empty or error."""
    return triage.triage_report(_files(spark, books_dir))


def ingest_ledgers(spark: SparkSession, books_dir: str, errors_path: str | None = None) -> DataFrame:
    """Typed ledgers from landed LEDGER exports; rejects and unreadable amounts go to the table at ``errors_path``."""
    path = fresh_path(spark, "ledger-records")
    masters.ledger_records(_files(spark, books_dir)).write.parquet(path)
    records = spark.read.parquet(path)
    masters.ledger_errors(records).write.mode("append").parquet(errors_path or fresh_path(spark, "sync-errors"))
    return masters.typed_ledgers(records).select(*masters.LEDGER_COLUMNS)


def ingest_groups(spark: SparkSession, books_dir: str) -> DataFrame:
    """Typed account groups from landed GROUP exports."""
    return masters.ingest_groups(_files(spark, books_dir))


def ingest_stock_items(spark: SparkSession, books_dir: str) -> DataFrame:
    """Typed stock items from landed STOCKITEM exports."""
    return masters.ingest_stock_items(_files(spark, books_dir))


def ingest_voucher_types(spark: SparkSession, books_dir: str) -> DataFrame:
    """Voucher types from landed VOUCHERTYPE exports."""
    return masters.ingest_voucher_types(_files(spark, books_dir))


def ingest_units(spark: SparkSession, books_dir: str) -> DataFrame:
    """Units of measure from landed UNIT exports."""
    return masters.ingest_units(_files(spark, books_dir))


def ingest_stock_groups(spark: SparkSession, books_dir: str) -> DataFrame:
    """Stock groups from landed STOCKGROUP exports."""
    return masters.ingest_stock_groups(_files(spark, books_dir))


def ingest_cost_centres(spark: SparkSession, books_dir: str) -> DataFrame:
    """Cost centres from landed COSTCENTRE exports."""
    return masters.ingest_cost_centres(_files(spark, books_dir))


def ingest_godowns(spark: SparkSession, books_dir: str) -> DataFrame:
    """Warehouses from landed GODOWN exports."""
    return masters.ingest_godowns(_files(spark, books_dir)).drop("landed_at")


def godown_summary(spark: SparkSession, books_dir: str) -> DataFrame:
    """Current warehouses from the newest landed records."""
    return masters.godown_summary(_files(spark, books_dir))


def _accepted_vouchers(spark: SparkSession, books_dir: str, fmt: str, errors_path: str | None) -> DataFrame:
    """Parse the files once, append the rejected records to the errors table and return the accepted ones."""
    records = fresh_path(spark, "voucher-records")
    vouchers.mark_vouchers(_files(spark, books_dir), fmt).write.parquet(records)
    accepted, rejected = vouchers.split_vouchers(spark.read.parquet(records))
    rejected.write.mode("append").parquet(errors_path or fresh_path(spark, "sync-errors"))
    return accepted


def ingest_vouchers_xml(spark: SparkSession, books_dir: str, errors_path: str | None = None) -> DataFrame:
    """Accepted vouchers of landed XML exports with child counts; rejected records go to the table at ``errors_path``."""
    return vouchers.voucher_record_summary(_accepted_vouchers(spark, books_dir, "xml", errors_path), cost=True)


def ingest_vouchers_json(spark: SparkSession, books_dir: str, errors_path: str | None = None) -> DataFrame:
    """Accepted vouchers of landed JSON exports with child counts; rejected records go to the table at ``errors_path``."""
    return vouchers.voucher_record_summary(_accepted_vouchers(spark, books_dir, "json", errors_path), cost=False)


def ingest_day_book(spark: SparkSession, books_dir: str) -> DataFrame:
    """Light voucher rows of landed day books."""
    return vouchers.ingest_day_book(_files(spark, books_dir))


def ingest_outstanding_bills(spark: SparkSession, books_dir: str) -> DataFrame:
    """Outstanding bills from landed BILLS reports."""
    return reports.ingest_outstanding_bills(_files(spark, books_dir))


def ingest_statement_report(spark: SparkSession, books_dir: str) -> DataFrame:
    """Balance sheet and profit and loss lines from landed reports."""
    return reports.ingest_statement_report(_files(spark, books_dir))


def ingest_trial_balance_report(spark: SparkSession, books_dir: str) -> DataFrame:
    """Trial balance lines from landed reports."""
    return reports.ingest_trial_balance_report(_files(spark, books_dir)).drop("landed_at")


def ingest_import_results(spark: SparkSession, books_dir: str) -> DataFrame:
    """Counts, messages and success of landed import responses."""
    return reports.ingest_import_results(_files(spark, books_dir))


def ingest_gstr1(spark: SparkSession, books_dir: str) -> DataFrame:
    """GSTR-1 invoice blocks under their sections."""
    return returns.ingest_gstr1(_files(spark, books_dir))


def ingest_gstr2a(spark: SparkSession, books_dir: str) -> DataFrame:
    """Supplier claims from landed GSTR-2A reports."""
    return returns.ingest_gstr2a(_files(spark, books_dir))


def ingest_gstr3b(spark: SparkSession, books_dir: str) -> DataFrame:
    """GSTR-3B headings with their first non-zero block."""
    return returns.ingest_gstr3b(_files(spark, books_dir))


def ingest_gstr9(spark: SparkSession, books_dir: str) -> DataFrame:
    """GSTR-9 headings with the sum of their blocks."""
    return returns.ingest_gstr9(_files(spark, books_dir))


# Incremental load ------------------------------------------------------------------

def sync_books(spark: SparkSession, books_dir: str) -> DataFrame:
    """Load the landed VOUCHER and LEDGER files into a store seeded with the stored books."""
    store = _new_store(spark, books_dir)
    files = _files(spark, books_dir).filter("request IN ('VOUCHER', 'LEDGER')")
    return run_sync(spark, files, store)


def nightly_run(spark: SparkSession, books_dir: str) -> DataFrame:
    """All landed files loaded into a new store, then each company's key figures from the merged books."""
    return run_nightly(spark, _files(spark, books_dir), _new_store(spark, books_dir), AS_OF, FY_START)


def sync_masters(spark: SparkSession, books_dir: str) -> DataFrame:
    """All eight kinds of masters after loading every landed master file into a new store."""
    return run_master_sync(spark, _files(spark, books_dir), _new_store(spark, books_dir))


def sync_errors(spark: SparkSession, books_dir: str) -> DataFrame:
    """Quarantine of voucher records that fail to parse, appended to an errors table; newest 100."""
    path = fresh_path(spark, "sync_errors")
    voucher_errors(_files(spark, books_dir)).write.mode("append").parquet(path)
    return newest_errors(spark.read.parquet(path), 100)


def trial_balance_vs_erp(spark: SparkSession, books_dir: str) -> DataFrame:
    """The ERP's latest trial balance against stored balances."""
    b = _books(spark, books_dir)
    return erp_checks.trial_balance_vs_erp(b.export_files, b.mst_ledger)


def gstr1_books_vs_erp(spark: SparkSession, books_dir: str) -> DataFrame:
    """The ERP's GSTR-1 invoices against the books."""
    b = _books(spark, books_dir)
    return erp_checks.gstr1_books_vs_erp(b.export_files, b.trn_voucher)


# Sinks, payloads and imports ----------------------------------------------------------

EXPORT_COLUMNS = ("guid", "date", "voucher_number", "party_ledger", "total_amount")
IMPORT_RUN_AT = "2026-03-31 09:00:00"


def export_csv(spark: SparkSession, books_dir: str) -> DataFrame:
    """Sales vouchers exported as CSV (5,000 rows per file) and read back as text."""
    path = fresh_path(spark, "export-csv")
    export.export_csv(export.export_table(_books(spark, books_dir), "vouchers"), path, EXPORT_COLUMNS,
                      F.col("voucher_type") == "Sales", None, 5000)
    return export.read_csv_export(spark, path, EXPORT_COLUMNS)


def export_json(spark: SparkSession, books_dir: str) -> DataFrame:
    """Sales vouchers exported as JSON Lines and read back."""
    path = fresh_path(spark, "export-json")
    export.export_json(export.export_table(_books(spark, books_dir), "vouchers"), path, EXPORT_COLUMNS,
                       F.col("voucher_type") == "Sales")
    return export.read_json_export(spark, path, EXPORT_COLUMNS)


def export_bundle(spark: SparkSession, books_dir: str) -> DataFrame:
    """Six tables exported as CSV with a manifest of row counts."""
    return export.export_bundle(_books(spark, books_dir), fresh_path(spark, "bundle"))


def generate_report(spark: SparkSession, books_dir: str) -> DataFrame:
    """Every report in every format for the as-of date; returns what was written."""
    written = export.generate_reports(_books(spark, books_dir), AS_OF, fresh_path(spark, "reports"))
    return spark.createDataFrame(written, "report string, format string, path string, rows long")


def ledger_payloads(spark: SparkSession, books_dir: str) -> DataFrame:
    """Create-ledger payloads (XML and JSON) for every draft ledger."""
    drafts = _books(spark, books_dir).draft_ledgers
    return payloads.ledger_payloads(drafts, "xml").unionByName(payloads.ledger_payloads(drafts, "json"))


def voucher_payloads(spark: SparkSession, books_dir: str) -> DataFrame:
    """Create-voucher payloads (XML and JSON) for every draft voucher."""
    drafts = _books(spark, books_dir).draft_vouchers
    return payloads.voucher_payloads(drafts, "xml").unionByName(payloads.voucher_payloads(drafts, "json"))


def _prepare(spark: SparkSession, books_dir: str):
    b = _books(spark, books_dir)
    run_at = dt.datetime.fromisoformat(IMPORT_RUN_AT)
    root = fresh_path(spark, "imports")
    env_v, audit_v = export.prepare_import(b, "voucher", "xml", f"{root}/vouchers", run_at=run_at)
    env_l, audit_l = export.prepare_import(b, "ledger", "xml", f"{root}/ledgers", run_at=run_at)
    audit_path = f"{root}/audit_log"
    export.append_audit(audit_v.unionByName(audit_l), audit_path)
    return env_v, env_l, spark.read.parquet(audit_path)


def prepare_import(spark: SparkSession, books_dir: str) -> DataFrame:
    """Import envelopes for the valid draft vouchers and ledgers, with their draft counts."""
    env_v, env_l, _ = _prepare(spark, books_dir)
    return (env_v.withColumn("kind", F.lit("voucher")).unionByName(env_l.withColumn("kind", F.lit("ledger")))
            .select("kind", "company", "batch", F.col("value").alias("envelope")))


def audit_log(spark: SparkSession, books_dir: str) -> DataFrame:
    """Audit events of an import run, listed for that whole day, newest first."""
    _, _, audit = _prepare(spark, books_dir)
    return export.audit_log(audit, IMPORT_RUN_AT[:10], IMPORT_RUN_AT[:10], None, None, limit=100)

"""Reporting views, paging and read-only ad-hoc SQL over the books.

Views are lazy DataFrames that can be registered as temporary views for BI
tools and ad-hoc SQL.  Paging sorts on a unique key so every page is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..books import STORE_TABLES, Books
from ..functions.columns import zero, as_date, live, money

MAX_ROWS = 5000
DEFAULT_ROWS = 1000


def v_sales_summary(vouchers: DataFrame) -> DataFrame:
    """Live Sales and Credit Note headers, not aggregated."""
    return (vouchers.filter(live() & F.col("voucher_type").isin("Sales", "Credit Note"))
            .select("company", "guid", "date", "voucher_type", "voucher_number", "party_ledger",
                    "party_gstin", "total_amount", "gst_amount"))


V_SALES_SUMMARY_SQL = """
SELECT company, guid, date, voucher_type, voucher_number, party_ledger, party_gstin, total_amount, gst_amount
FROM trn_voucher WHERE NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Credit Note')
"""


def v_receivables(vouchers: DataFrame, as_of) -> DataFrame:
    """Live Sales and Credit Notes with a positive total as open bills, aged from the due date."""
    asof = as_date(as_of)
    overdue = F.when(F.col("due_date").isNotNull() & (F.col("due_date") < asof),
                     F.datediff(asof, F.col("due_date"))).otherwise(0).cast("int")
    return (vouchers.filter(live() & F.col("voucher_type").isin("Sales", "Credit Note")
                            & (F.col("total_amount") > 0))
            .select("company", "guid", F.col("party_ledger").alias("party_name"),
                    F.col("date").alias("bill_date"), F.col("voucher_number").alias("bill_number"),
                    money("total_amount").alias("bill_amount"), zero().alias("paid_amount"),
                    money("total_amount").alias("outstanding_amount"), overdue.alias("overdue_days"),
                    "voucher_type"))


V_RECEIVABLES_SQL = """
SELECT company, guid, party_ledger AS party_name, date AS bill_date, voucher_number AS bill_number,
       total_amount AS bill_amount, CAST(0 AS DECIMAL(18,4)) AS paid_amount, total_amount AS outstanding_amount,
       CAST(CASE WHEN due_date IS NOT NULL AND due_date < DATE '2026-03-31'
                 THEN DATE '2026-03-31' - due_date ELSE 0 END AS INTEGER) AS overdue_days, voucher_type
FROM trn_voucher
WHERE NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Credit Note') AND total_amount > 0
"""


def v_gst_summary(vouchers: DataFrame) -> DataFrame:
    """Signed tax postings summed by ledger and date; cancelled and void included."""
    lines = vouchers.select("company", "date", F.explode("ledger_entries").alias("e"))
    name = F.col("e.ledger_name")
    tax = name.startswith("CGST") | name.startswith("SGST") | name.startswith("IGST")
    return (lines.filter(tax)
            .groupBy("company", name.alias("ledger_name"), "date")
            .agg(money(F.sum("e.amount")).alias("amount"), F.count(F.lit(1)).alias("postings")))


V_GST_SUMMARY_SQL = """
SELECT company, e.ledger_name AS ledger_name, date, CAST(sum(e.amount) AS DECIMAL(18,4)) AS amount,
       count(*) AS postings
FROM (SELECT company, date, unnest(ledger_entries) AS e FROM trn_voucher)
WHERE starts_with(e.ledger_name, 'CGST') OR starts_with(e.ledger_name, 'SGST') OR starts_with(e.ledger_name, 'IGST')
GROUP BY 1, 2, 3
"""


def v_stock_summary(items: DataFrame) -> DataFrame:
    """Stock items with group, unit, tax rate, HSN code, quantity and value."""
    return items.select("company", "guid", "name", "parent_group", "unit", "gst_rate", "hsn_code",
                        "closing_quantity", "closing_value")


V_STOCK_SUMMARY_SQL = """
SELECT company, guid, name, parent_group, unit, gst_rate, hsn_code, closing_quantity, closing_value
FROM mst_stock_item
"""


def v_party_position(ledgers: DataFrame) -> DataFrame:
    """Debtor and creditor ledgers labelled Receivable or Payable."""
    pos = (F.when(F.col("parent_group") == "Sundry Debtors", "Receivable")
           .when(F.col("parent_group") == "Sundry Creditors", "Payable"))
    return (ledgers.filter(F.col("parent_group").isin("Sundry Debtors", "Sundry Creditors"))
            .select("company", "guid", "name", "parent_group", "gstin", "closing_balance", pos.alias("position")))


V_PARTY_POSITION_SQL = """
SELECT company, guid, name, parent_group, gstin, closing_balance,
       CASE WHEN parent_group = 'Sundry Debtors' THEN 'Receivable' ELSE 'Payable' END AS position
FROM mst_ledger WHERE parent_group IN ('Sundry Debtors', 'Sundry Creditors')
"""


def book_views(books: Books, as_of) -> dict[str, DataFrame]:
    """The five reporting views by name."""
    return {
        "v_sales_summary": v_sales_summary(books.trn_voucher),
        "v_receivables": v_receivables(books.trn_voucher, as_of),
        "v_gst_summary": v_gst_summary(books.trn_voucher),
        "v_stock_summary": v_stock_summary(books.mst_stock_item),
        "v_party_position": v_party_position(books.mst_ledger),
    }


def register_views(books: Books, as_of) -> list[str]:
    """Register the stored tables and the reporting views as temporary views."""
    names = []
    for name in STORE_TABLES:
        getattr(books, name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in book_views(books, as_of).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def view_page(view: DataFrame, limit: int = DEFAULT_ROWS, offset: int = 0, order_by="guid") -> DataFrame:
    """One page of a view, sorted on a unique key, with a 1-based position in the page.

    Sort with offset and limit is a top-k: each task keeps at most
    ``offset + limit`` rows, so the final merge is bounded by the page size.
    """
    page = view.orderBy(order_by).offset(offset).limit(limit)
    w = Window.orderBy(order_by)
    return page.select(F.row_number().over(w).cast("int").alias("page_pos"), *view.columns)


VIEW_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY guid) - 1000 AS INTEGER) AS page_pos, company, guid, date, voucher_type, total_amount
FROM (""" + V_SALES_SUMMARY_SQL + """) ORDER BY guid LIMIT 1000 OFFSET 1000
"""


def next_page(view: DataFrame, after: tuple[list, int] | None = None, limit: int = DEFAULT_ROWS,
              order_by=("date", "company", "guid")) -> DataFrame:
    """The page of a view that follows ``after``, the ``page_end`` of the page before it.

    Unlike an offset, this reads nothing before the last key again: the bound
    on the first column reaches the Parquet scan, so late pages cost as much as
    early ones.  Nulls sort first.  Rows with equal keys may be split between
    pages; none is lost or repeated.
    """
    skip = 0
    if after:
        values, skip = after
        later = F.lit(True)
        for name, value in reversed(list(zip(order_by, values, strict=True))):
            column = F.col(name)
            more = column.isNotNull() if value is None else column > F.lit(value)
            later = F.coalesce(more, F.lit(False)) | (column.eqNullSafe(F.lit(value)) & later)
        if values[0] is not None:
            view = view.filter(F.col(order_by[0]) >= F.lit(values[0]))
        view = view.filter(later)
    # The hash puts rows with equal keys in the same order each time.
    return view.orderBy(*order_by, F.xxhash64(*view.columns)).offset(skip).limit(limit)


def page_end(page: DataFrame, after: tuple[list, int] | None = None, order_by=("date", "company", "guid")
             ) -> tuple[list, int] | None:
    """Where a page ends: its last key and how many rows with this key have been shown; ``after`` if it is empty."""
    last = (page.groupBy(*order_by).agg(F.count(F.lit(1)).alias("n_shown"))
            .orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).first())
    if last is None:
        return after
    *values, shown = last
    return values, shown + (after[1] if after and after[0] == values else 0)


VIEW_NEXT_PAGE_SQL = """
SELECT company, guid, date, voucher_type, total_amount
FROM (""" + V_SALES_SUMMARY_SQL + """) ORDER BY date NULLS FIRST, company NULLS FIRST, guid NULLS FIRST LIMIT 1000 OFFSET 1000
"""

#: Reports with parameters, as SQL table functions over the registered tables.
TABLE_FUNCTIONS = {
    "open_bills": """(bill_type STRING, as_of DATE)
RETURNS TABLE (company STRING, guid STRING, party STRING, date DATE, voucher_number STRING, amount DECIMAL(18,4), overdue_days INT)
RETURN SELECT company, guid, party_ledger, date, voucher_number, CAST(total_amount AS DECIMAL(18,4)),
              greatest(datediff(open_bills.as_of, date), 0)
       FROM trn_voucher
       WHERE NOT is_cancelled AND NOT is_void AND voucher_type = open_bills.bill_type AND date <= open_bills.as_of""",
    "ledger_movement": """(first_day DATE, last_day DATE)
RETURNS TABLE (company STRING, ledger STRING, amount DECIMAL(18,4), postings BIGINT)
RETURN SELECT company, e.ledger_name, CAST(sum(e.amount) AS DECIMAL(18,4)), count(*)
       FROM trn_voucher LATERAL VIEW explode(ledger_entries) AS e
       WHERE NOT is_cancelled AND NOT is_void AND date BETWEEN ledger_movement.first_day AND ledger_movement.last_day
       GROUP BY company, e.ledger_name""",
}


def register_functions(spark: SparkSession) -> list[str]:
    """Make the reports of ``TABLE_FUNCTIONS`` callable in SQL, after ``register_views``.

    ``SELECT * FROM open_bills('Sales', DATE '2026-03-31')`` can be filtered
    and joined like a table; the query and the report are optimized together.
    """
    for name, definition in TABLE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    return list(TABLE_FUNCTIONS)


PARTY_NET_BILLS_SQL = """
WITH b AS (SELECT company, party_ledger AS party, voucher_type, total_amount FROM trn_voucher
           WHERE NOT is_cancelled AND NOT is_void AND voucher_type IN ('Sales', 'Purchase')
             AND date <= DATE '2026-03-31' AND party_ledger IS NOT NULL AND company IS NOT NULL)
SELECT company, party,
       CAST(coalesce(sum(total_amount) FILTER (voucher_type = 'Sales'), 0) AS DECIMAL(18,4)) AS receivable,
       CAST(coalesce(sum(total_amount) FILTER (voucher_type = 'Purchase'), 0) AS DECIMAL(18,4)) AS payable,
       CAST(coalesce(sum(CASE voucher_type WHEN 'Sales' THEN total_amount ELSE -total_amount END), 0) AS DECIMAL(18,4)) AS net
FROM b GROUP BY 1, 2
"""


def adhoc_sql(spark: SparkSession, sql: str, args: dict | None = None, limit: int = DEFAULT_ROWS) -> DataFrame:
    """Run a read-only query over the registered tables and views, capped at 5,000 rows.

    The text is placed in a subquery, where Spark's parser accepts only a
    query: statements that write or change the catalog fail to parse.  This
    guards against mistakes; it is not a security boundary.
    """
    cap = max(1, min(int(limit), MAX_ROWS))
    text = sql.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM ({text}\n) AS adhoc LIMIT {cap}", args=args or None)


SCOPE_COMPANY_SQL = """
SELECT 'trn_voucher' AS table_name, company, guid, alter_id FROM trn_voucher
WHERE company = 'Neelkanth Polymers LLP'
UNION ALL
SELECT 'mst_ledger', company, guid, alter_id FROM mst_ledger WHERE company = 'Neelkanth Polymers LLP'
"""

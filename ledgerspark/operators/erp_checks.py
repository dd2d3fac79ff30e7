"""Books against the ERP's own reports: trial balance and GSTR-1 invoices.

The ERP side is parsed from landed report files; the books side is the
stored ledger master or the outward register computed from vouchers.  Both
sides are reduced to one row per key before the comparison join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import latest_by_name, money
from ..sources.reports import ingest_trial_balance_report
from ..sources.returns import AMOUNT_COLUMNS, ingest_gstr1
from ..sources.triage import is_ok, landed_files
from .tax import gstr1_invoices


def latest_files(files: DataFrame, request: str) -> DataFrame:
    """The latest landed ok file of each company (then the greatest file id), whether it has lines or not."""
    return (landed_files(files, request).filter(is_ok()).groupBy("company")
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")))


def trial_balance_vs_erp(files: DataFrame, ledgers: DataFrame) -> DataFrame:
    """ERP trial balance lines (latest report per company) against stored closing balances."""
    lines = ingest_trial_balance_report(files).join(latest_files(files, "TRIAL BALANCE"), ["company", "file_id"], "left_semi")
    erp = (lines.groupBy("company", "ledger_name")
           .agg(money(F.sum(F.col("closing_debit") - F.col("closing_credit"))).alias("erp_balance")))
    books = latest_by_name(ledgers).select("company", F.col("name").alias("ledger_name"),
                                           money("closing_balance").alias("books_balance"), "guid")
    j = erp.join(books, ["company", "ledger_name"], "left")
    status = (F.when(F.col("guid").isNull(), "missing_in_books")
              .when(F.col("erp_balance") == F.col("books_balance"), "match").otherwise("differs"))
    return j.select("company", "ledger_name", "erp_balance", "books_balance",
                    money(F.col("erp_balance") - F.col("books_balance")).alias("difference"), status.alias("status"))


def gstr1_books_vs_erp(files: DataFrame, vouchers: DataFrame, tolerance=1) -> DataFrame:
    """ERP GSTR-1 invoice blocks against the outward register from the books.

    For a repeated invoice number the block from the latest landed file
    (then greatest file id, then last block) wins; several vouchers with one
    number resolve to the highest alter_id, then the greatest guid.
    """
    landed = files.select("file_id", "landed_at")
    blocks = (ingest_gstr1(files).join(landed, "file_id")
              .withColumn("invoice_number", F.regexp_replace("invoice_number", r"^\s+|\s+$", ""))
              .filter(F.col("invoice_number") != ""))
    erp = (blocks.groupBy("company", "invoice_number")
           .agg(F.max_by(F.struct(*AMOUNT_COLUMNS), F.struct("landed_at", "file_id", "block_no")).alias("e"))
           .select("company", "invoice_number", *[F.col("e." + c).alias("erp_" + c) for c in AMOUNT_COLUMNS]))
    inv = gstr1_invoices(vouchers, keep=("alter_id",))
    books = (inv.groupBy("company", F.col("voucher_number").alias("invoice_number"))
             .agg(F.max_by(F.struct("guid", *AMOUNT_COLUMNS), F.struct("alter_id", "guid")).alias("b"))
             .select("company", "invoice_number", F.col("b.guid").alias("guid"),
                     *[F.col("b." + c).alias("books_" + c) for c in AMOUNT_COLUMNS]))
    j = erp.join(books, ["company", "invoice_number"], "left")
    close = None
    for c in AMOUNT_COLUMNS:
        ok = F.abs(F.col("erp_" + c) - F.col("books_" + c)) <= F.lit(tolerance)
        close = ok if close is None else (close & ok)
    status = F.when(F.col("guid").isNull(), "missing_in_books").when(close, "matched").otherwise("mismatched")
    return j.select("company", "invoice_number", "guid", F.col("erp_taxable_value").alias("erp_taxable"),
                    F.col("books_taxable_value").alias("books_taxable"), status.alias("status"))

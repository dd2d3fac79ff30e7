"""The nightly run: load all landed files, then report key figures from the merged books."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.inventory import low_stock_items
from ..operators.quality import orphan_entries
from ..operators.receivables import daily_digest
from ..operators.tax import gst_summary
from .store import Store
from .sync import sync_books

MONEY = ("sales_total", "purchase_total", "cash_balance", "bank_balance", "net_liability")
COUNTS = ("low_stock", "orphan_postings")


def nightly_run(spark: SparkSession, files: DataFrame, store: Store, as_of: str, tax_from: str) -> DataFrame:
    """Load ledgers, stock items and vouchers as one version and give each company's key figures from it.

    The figures cover sales and purchases up to ``as_of``, tax from ``tax_from`` to
    ``as_of``, and the present balances and stock; 0 where nothing applies.  They are
    written beside the version and read back.  The same files again change nothing.
    """
    sync_books(spark, files, store, ("ledger", "stock_item", "voucher"))
    books = store.books()
    vouchers, ledgers, items = books.trn_voucher, books.mst_ledger, books.mst_stock_item
    companies = reduce(DataFrame.union, [df.select("company") for df in (vouchers, ledgers, items)]).distinct()
    parts = [
        daily_digest(vouchers, ledgers, items, as_of).select("company", *MONEY[:4]),
        gst_summary(vouchers, tax_from, as_of).select("company", "net_liability"),
        low_stock_items(items).groupBy("company").agg(F.count(F.lit(1)).alias("low_stock")),
        orphan_entries(vouchers, ledgers).groupBy("company").agg(F.sum("postings").alias("orphan_postings"))]
    figures = reduce(lambda all_, part: all_.join(part, "company", "left"), parts, companies).select(
        "company", *[F.coalesce(c, F.lit(0)).cast("decimal(18,4)").alias(c) for c in MONEY],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])
    path = f"{store.version_path(store.current()[0])}/key_figures_{as_of}.parquet"
    figures.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

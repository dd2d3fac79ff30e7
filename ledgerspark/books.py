"""The stored books: table names, loading, and the company filter.

Every table carries a non-null ``company``.  Masters join to postings and
vouchers by name within a company, with no constraint, so orphans and
duplicate names are expected and handled by each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_TABLES = (
    "mst_group", "mst_voucher_type", "mst_cost_center", "mst_ledger",
    "mst_stock_item", "trn_voucher",
)
FEED_TABLES = ("voucher_changes", "ledger_changes")
SETTLEMENT_TABLES = ("trn_settlement",)
INPUT_TABLES = (
    "supplier_claims", "draft_vouchers", "draft_ledgers", "export_files",
)
ALL_TABLES = STORE_TABLES + FEED_TABLES + SETTLEMENT_TABLES + INPUT_TABLES


def table_path(books_dir: str, name: str) -> str:
    return f"{books_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, books_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections push into Parquet."""
    return spark.read.parquet(table_path(books_dir, name))


class Books:
    """A folder of tables, read lazily by attribute: ``books.trn_voucher``."""

    def __init__(self, spark: SparkSession, books_dir: str, tables: dict | None = None):
        self.spark = spark
        self.books_dir = books_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES and name not in self._tables:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.books_dir, name)
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Books":
        merged = dict(self._tables)
        merged.update(tables)
        return Books(self.spark, self.books_dir, merged)


def scope_company(books: Books, company: str) -> Books:
    """Books restricted to one company; every later report sees only its rows.

    The predicate is a plain equality on ``company``, so it reaches the
    Parquet scan (and prunes partitions when the store is laid out by company).
    """
    scoped = {name: getattr(books, name).filter(F.col("company") == F.lit(company))
              for name in ALL_TABLES}
    return Books(books.spark, books.books_dir, scoped)

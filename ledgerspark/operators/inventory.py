"""Inventory reports over the stock item master and voucher stock lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_date, in_period, money

DEFAULT_AGE_BUCKETS = (30, 60, 90, 180)


def stock_summary(items: DataFrame) -> DataFrame:
    """Every stock item with unit, closing quantity and closing value."""
    return items.select("company", "guid", "name", "unit", "closing_quantity", "closing_value")


STOCK_SUMMARY_SQL = """
SELECT company, guid, name, unit, closing_quantity, closing_value FROM mst_stock_item
"""


def low_stock_items(items: DataFrame, threshold=0) -> DataFrame:
    """Items at or below ``threshold`` (zero and negative stock included)."""
    return (items.filter(F.col("closing_quantity") <= F.lit(threshold))
            .select("company", "guid", "name", "unit", "closing_quantity", "closing_value"))


LOW_STOCK_ITEMS_SQL = """
SELECT company, guid, name, unit, closing_quantity, closing_value FROM mst_stock_item
WHERE closing_quantity <= 0
"""


def stock_lines(vouchers: DataFrame, *header: str) -> DataFrame:
    """One row per inventory line with a 1-based ``line_no``."""
    keep = ["company", F.col("guid").alias("voucher_guid")] + list(header)
    return (vouchers.select(*keep, F.posexplode("inventory_entries").alias("pos", "e"))
            .select("*", (F.col("pos") + 1).cast("int").alias("line_no"))
            .drop("pos"))


def stock_aging(items: DataFrame, vouchers: DataFrame, as_of, buckets=DEFAULT_AGE_BUCKETS) -> DataFrame:
    """Items in stock with last movement date, days since it, and an age label.

    Last movement is the latest date of a non-cancelled voucher (void kept)
    with a line for that item, movements after ``as_of`` included; it is a
    ``max`` per (company, item), combined map-side before the join.
    """
    last = (stock_lines(vouchers.filter(~F.col("is_cancelled")), "date")
            .groupBy("company", F.col("e.stock_item_name").alias("name"))
            .agg(F.max("date").alias("last_movement")))
    days = F.datediff(as_date(as_of), F.col("last_movement"))
    b1, b2, b3, b4 = buckets
    label = (F.when(F.col("last_movement").isNull(), "No Movement")
             .when(days <= b1, f"1-{b1}")
             .when(days <= b2, f"{b1 + 1}-{b2}")
             .when(days <= b3, f"{b2 + 1}-{b3}")
             .when(days <= b4, f"{b3 + 1}-{b4}")
             .otherwise(f"{b4}+"))
    return (items.filter(F.col("closing_quantity") > 0)
            .join(last, ["company", "name"], "left")
            .select("company", "guid", "name", "closing_quantity", "last_movement",
                    F.coalesce(days, F.lit(0)).cast("int").alias("days"), label.alias("bucket")))


STOCK_AGING_SQL = """
WITH last AS (
  SELECT company, e.stock_item_name AS name, max(date) AS last_movement
  FROM (SELECT company, date, unnest(inventory_entries) AS e FROM trn_voucher WHERE NOT is_cancelled)
  GROUP BY 1, 2),
j AS (SELECT i.company, i.guid, i.name, i.closing_quantity, l.last_movement,
             DATE '2026-03-31' - l.last_movement AS d
      FROM mst_stock_item i LEFT JOIN last l ON l.company = i.company AND l.name = i.name
      WHERE i.closing_quantity > 0)
SELECT company, guid, name, closing_quantity, last_movement, CAST(coalesce(d, 0) AS INTEGER) AS days,
       CASE WHEN last_movement IS NULL THEN 'No Movement' WHEN d <= 30 THEN '1-30'
            WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90' WHEN d <= 180 THEN '91-180'
            ELSE '180+' END AS bucket
FROM j
"""


def stock_item_account(vouchers: DataFrame, start, end, item=None) -> DataFrame:
    """Movement register: inward and outward quantity and value per stock line.

    Direction follows the sign of the amount (negative is outward).  ``item``
    restricts to one stock item; by default all items are listed.
    """
    lines = stock_lines(vouchers.filter(~F.col("is_cancelled") & in_period("date", start, end)),
                        "date", "voucher_type", "voucher_number")
    if item is not None:
        lines = lines.filter(F.col("e.stock_item_name") == item)
    outward = F.coalesce(F.col("e.amount") < 0, F.lit(False))
    qty = money(F.abs(F.col("e.quantity")))
    zero = F.lit(0).cast("decimal(18,4)")
    return lines.select(
        "company", "voucher_guid", "line_no", F.col("e.stock_item_name").alias("item"), "date",
        "voucher_type", "voucher_number",
        F.when(~outward, qty).otherwise(zero).alias("inward_qty"),
        F.when(outward, qty).otherwise(zero).alias("outward_qty"),
        money(F.abs(F.col("e.amount"))).alias("value"))


STOCK_ITEM_ACCOUNT_SQL = """
SELECT v.company, v.guid AS voucher_guid, CAST(i AS INTEGER) AS line_no,
       v.inventory_entries[i].stock_item_name AS item, v.date, v.voucher_type, v.voucher_number,
       CAST(CASE WHEN v.inventory_entries[i].amount < 0 THEN 0
                 ELSE abs(v.inventory_entries[i].quantity) END AS DECIMAL(18,4)) AS inward_qty,
       CAST(CASE WHEN v.inventory_entries[i].amount < 0 THEN abs(v.inventory_entries[i].quantity)
                 ELSE 0 END AS DECIMAL(18,4)) AS outward_qty,
       CAST(abs(v.inventory_entries[i].amount) AS DECIMAL(18,4)) AS value
FROM (SELECT *, unnest(generate_series(1, len(inventory_entries))) AS i FROM trn_voucher
      WHERE NOT is_cancelled AND date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31') v
"""

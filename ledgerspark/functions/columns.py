"""Column expressions shared by the reports.

All money stays ``decimal(18,4)``; sums widen to ``decimal(28,4)`` inside Spark
and are cast back at the output with :func:`money`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def zero():
    """Money zero."""
    return F.lit(0).cast(MONEY)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Cast to the books' money type."""
    return col(c).cast(MONEY)


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def live() -> Column:
    """A voucher that is neither cancelled nor void."""
    return ~F.col("is_cancelled") & ~F.col("is_void")


def in_period(c, start, end) -> Column:
    """Both ends included; a ``None`` end leaves that side open."""
    c = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= as_date(start))
    if end is not None:
        cond = cond & (c <= as_date(end))
    return cond


def blank(c) -> Column:
    """Null, empty, or only whitespace."""
    c = col(c)
    return c.isNull() | ~c.rlike(r"\S")


def nz(c) -> Column:
    """Null money becomes 0."""
    return F.coalesce(money(c), zero())


def debit_part(c) -> Column:
    return F.greatest(money(c), zero())


def credit_part(c) -> Column:
    return F.greatest(money(-col(c)), zero())


def sum_money(c) -> Column:
    """Sum that is 0 (not null) over no rows, cast back to money."""
    return money(F.coalesce(F.sum(col(c)), F.lit(0)))


def sum_if(cond: Column, c) -> Column:
    return money(F.coalesce(F.sum(F.when(cond, col(c))), F.lit(0)))


def postings(vouchers: DataFrame, *header: str) -> DataFrame:
    """One row per element of ``ledger_entries`` with a 1-based ``line_no``.

    ``header`` names voucher columns to carry along.  Vouchers with an empty
    list give no rows.  The explode runs inside the scan's stage: no shuffle.
    """
    keep = ["company", F.col("guid").alias("voucher_guid")] + list(header)
    return (vouchers
            .select(*keep, F.posexplode("ledger_entries").alias("pos", "e"))
            .select("*", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.col("e.ledger_name").alias("ledger_name"),
                    F.col("e.amount").alias("amount"))
            .drop("pos", "e"))


def latest_by_name(masters: DataFrame, name_col: str = "name") -> DataFrame:
    """One master row per (company, name): highest alter_id, then greatest guid.

    Written as an aggregate (``max_by``) rather than a window, so duplicates
    collapse map-side before the shuffle.
    """
    cols = [c for c in masters.columns if c not in ("company", name_col)]
    picked = F.max_by(F.struct(*cols), F.struct("alter_id", "guid"))
    return (masters.groupBy("company", name_col)
            .agg(picked.alias("m"))
            .select("company", name_col, "m.*"))

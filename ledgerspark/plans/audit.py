"""Audit events of writes: imports, cancellations and deletions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_events(rows: DataFrame, entity: str, operation: str, at: dt.datetime | None = None,
                 details: Column | None = None, user: str = "system") -> DataFrame:
    """One event for each (company, guid) of ``rows``, in the columns of the audit log; ``at`` is now unless given."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return rows.select(F.lit(at).cast("timestamp_ntz").alias("event_at"), F.lit(user).alias("user"),
                       F.lit(entity).alias("entity_type"), F.lit(operation).alias("operation"), "company",
                       F.col("guid").alias("record_id"),
                       (F.lit(None).cast("string") if details is None else details).alias("details"))


def cancellation_events(keys: DataFrame, fmt: str = "xml", at: dt.datetime | None = None) -> DataFrame:
    """The events of cancelling vouchers in the ERP with ``cancel_payloads`` of the same keys and format."""
    return write_events(keys, "voucher", "cancel", at, F.to_json(F.struct(F.lit(fmt).alias("format"))))

"""The audit trail of vouchers: what each new version changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns that identify a version and say nothing about the voucher itself.
VERSION_COLUMNS = ("company", "guid", "alter_id", "synced_at")


def voucher_edit_log(vouchers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per column in which a voucher's version differs from the one before it.

    Versions are the stored row and the rows of the change feed, one for each
    alter_id: a change beats the stored row, then the latest arrival wins, then the
    greatest source file; a hash of the row settles what is left.  Old and new values are given as text; child lists are compared as a whole and
    have no text.  Only vouchers that the feed names can have several versions, so
    no others are shuffled.
    """
    fields = [c for c in vouchers.columns if c not in VERSION_COLUMNS]
    keys = changes.select("company", "guid").distinct()
    no_feed = [F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(None).cast("string").alias("source_file")]
    stored = vouchers.join(keys, ["company", "guid"], "left_semi").select(*VERSION_COLUMNS[:3], *fields, F.lit(0).alias("fed"), *no_feed)
    fed = changes.select(*VERSION_COLUMNS[:3], *fields, F.lit(1).alias("fed"), "received_at", "source_file")
    versions = (stored.unionByName(fed).groupBy("company", "guid", "alter_id")
                .agg(F.max_by(F.struct(*fields), F.struct("fed", "received_at", "source_file", F.xxhash64(*fields))).alias("new")))
    order = Window.partitionBy("company", "guid").orderBy("alter_id")
    steps = versions.select("company", "guid", F.lag("alter_id").over(order).alias("old_alter_id"),
                            F.col("alter_id").alias("new_alter_id"), F.lag("new").over(order).alias("old"), "new")

    def value(side: str, name: str):
        nested = isinstance(vouchers.schema[name].dataType, T.ArrayType)
        return (F.lit(None) if nested else F.col(f"{side}.{name}")).cast("string")

    edits = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")),
               F.struct(F.lit(name).alias("field"), value("old", name).alias("old_value"), value("new", name).alias("new_value")))
        for name in fields]))
    return (steps.filter("old_alter_id is not null")
            .select("company", "guid", "old_alter_id", "new_alter_id", F.explode(edits).alias("edit"))
            .select("company", "guid", "old_alter_id", "new_alter_id", "edit.*"))


_TEXT_FIELDS = (
    "voucher_number", "voucher_type", "date", "effective_date", "reference", "narration", "entered_by", "party_ledger",
    "party_gstin", "place_of_supply", "due_date", "is_cancelled", "is_optional", "is_postdated", "is_void", "is_einvoice",
    "total_amount", "gst_amount", "currency", "forex_amount", "exchange_rate", "base_currency_amount", "irn", "ack_number",
    "ack_date", "qr_code", "eway_bill_number", "eway_bill_date", "eway_valid_till", "transporter_name", "vehicle_number",
    "distance_km")
_LIST_FIELDS = ("ledger_entries", "inventory_entries", "cost_allocations", "bill_allocations")
VOUCHER_EDIT_LOG_SQL = """
WITH u AS (
  SELECT *, 0 AS fed, NULL AS received_at, NULL AS source_file FROM trn_voucher
  UNION ALL BY NAME SELECT *, 1 AS fed FROM voucher_changes),
v AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY company, guid, alter_id
      ORDER BY fed DESC, received_at DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY company, guid ORDER BY alter_id) AS no FROM v),
p AS (SELECT a AS old, b AS new FROM n a JOIN n b ON a.company = b.company AND a.guid = b.guid AND a.no + 1 = b.no)
""" + " UNION ALL ".join(
    f"""SELECT new.company AS company, new.guid AS guid, old.alter_id AS old_alter_id, new.alter_id AS new_alter_id,
  '{name}' AS field, {"CAST(old." + name + " AS VARCHAR)" if name in _TEXT_FIELDS else "NULL"} AS old_value,
  {"CAST(new." + name + " AS VARCHAR)" if name in _TEXT_FIELDS else "NULL"} AS new_value
FROM p WHERE old.{name} IS DISTINCT FROM new.{name}""" for name in _TEXT_FIELDS + _LIST_FIELDS)

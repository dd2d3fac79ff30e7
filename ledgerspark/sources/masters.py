"""Master exports (ledgers, groups, stock items and lookups) to typed rows.

Each job takes the landed export files, keeps those of its request type whose
triage status is ok, extracts records as raw text (XML or JSON alike) and
types them with the ERP field rules.  A record whose ``ALTERID`` is present
but not an integer cannot be versioned and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fields as fx
from .records import entity_records
from .triage import landed_files

KEEP = ("file_id", "company", "landed_at")


def _records(files: DataFrame, request: str, entity: str, tags) -> DataFrame:
    recs = entity_records(landed_files(files, request), entity, ["GUID", "NAME", "ALTERID", *tags], KEEP)
    return recs.filter(_versioned())


def _versioned():
    return F.col("ALTERID").isNull() | fx.is_integer(F.col("ALTERID"))


def _head(c=F.col):
    return [c("file_id"), c("record_no"), c("company"), c("GUID").alias("guid"),
            fx.integer(c("ALTERID")).alias("alter_id"), c("NAME").alias("name")]


def _warnings(*pairs):
    """Array of warning texts for amounts that were unreadable and taken as 0."""
    return F.filter(F.array(*[F.when(fx.amount_unreadable(F.col(tag)), F.lit(f"unreadable amount in {tag}"))
                              for tag in pairs]), lambda x: x.isNotNull())


def ledger_records(files: DataFrame) -> DataFrame:
    """All LEDGER records as raw text, those that cannot be loaded included."""
    return entity_records(landed_files(files, "LEDGER"), "LEDGER", [
        "GUID", "NAME", "ALTERID", "PARENT", "OPENINGBALANCE", "CLOSINGBALANCE", "ISREVENUE", "AFFECTSGROSSPROFIT",
        "GSTIN", "LEDMAILINGNAME"], KEEP)


def ledger_errors(records: DataFrame) -> DataFrame:
    """Rows for the errors table: ``ledger_records`` that were rejected, and amounts of the others that were read as 0."""
    reasons = F.when(_versioned(), _warnings("OPENINGBALANCE", "CLOSINGBALANCE")).otherwise(F.array(F.lit("bad_alter_id")))
    return records.select(F.lit("ledger").alias("entity_type"), "file_id", "record_no", F.col("GUID").alias("record_guid"),
                          F.explode(reasons).alias("reason"), F.col("landed_at").alias("created_at"))


def ingest_ledgers(files: DataFrame) -> DataFrame:
    """LEDGER records with signed balances; ``parse_warnings`` lists amounts read as 0."""
    return typed_ledgers(ledger_records(files))


def typed_ledgers(records: DataFrame) -> DataFrame:
    """The ``ledger_records`` that can be loaded, typed; see ``ingest_ledgers``."""
    c = F.col
    return records.filter(_versioned()).select(*_head(), c("PARENT").alias("parent_group"),
                    fx.amount(c("OPENINGBALANCE")).alias("opening_balance"),
                    fx.amount(c("CLOSINGBALANCE")).alias("closing_balance"),
                    fx.boolean(c("ISREVENUE")).alias("is_revenue"),
                    fx.boolean(c("AFFECTSGROSSPROFIT")).alias("affects_gross_profit"),
                    c("GSTIN").alias("gstin"), c("LEDMAILINGNAME").alias("party_name"),
                    _warnings("OPENINGBALANCE", "CLOSINGBALANCE").alias("parse_warnings"), "landed_at")


LEDGER_COLUMNS = ("file_id", "record_no", "company", "guid", "alter_id", "name", "parent_group",
                  "opening_balance", "closing_balance", "is_revenue", "affects_gross_profit", "gstin",
                  "party_name")


def ingest_groups(files: DataFrame) -> DataFrame:
    """GROUP records; net debit/credit defaults to Dr."""
    r = _records(files, "GROUP", "GROUP", ["PARENT", "PRIMARYGROUP", "ISREVENUE", "AFFECTSGROSSPROFIT",
                                           "NETDEBITCREDIT"])
    c = F.col
    return r.select(*_head(), c("PARENT").alias("parent"), c("PRIMARYGROUP").alias("primary_group"),
                    fx.boolean(c("ISREVENUE")).alias("is_revenue"),
                    fx.boolean(c("AFFECTSGROSSPROFIT")).alias("affects_gross_profit"),
                    F.coalesce(c("NETDEBITCREDIT"), F.lit("Dr")).alias("net_debit_credit"))


def ingest_stock_items(files: DataFrame) -> DataFrame:
    """STOCKITEM records: closing quantity from the first token, tax rate 0 as null."""
    r = _records(files, "STOCKITEM", "STOCKITEM", ["PARENT", "BASEUNITS", "GSTRATE", "HSNCODE",
                                                   "CLOSINGBALANCE", "CLOSINGVALUE"])
    c = F.col
    zero = F.lit(0).cast(fx.MONEY)
    return r.select(*_head(), c("PARENT").alias("parent_group"), c("BASEUNITS").alias("unit"),
                    fx.tax_rate(c("GSTRATE")).alias("gst_rate"), c("HSNCODE").alias("hsn_code"),
                    zero.alias("opening_quantity"), zero.alias("opening_rate"),
                    fx.quantity(c("CLOSINGBALANCE")).alias("closing_quantity"),
                    fx.amount(c("CLOSINGVALUE")).alias("closing_value"))


def ingest_voucher_types(files: DataFrame) -> DataFrame:
    r = _records(files, "VOUCHERTYPE", "VOUCHERTYPE", ["PARENT"])
    return r.select(*_head(), F.col("PARENT").alias("parent"))


def ingest_units(files: DataFrame) -> DataFrame:
    """UNIT records; type defaults to Simple and decimal places to 0."""
    r = _records(files, "UNIT", "UNIT", ["UNITTYPE", "BASEUNITS", "DECIMALPLACES", "SYMBOL"])
    c = F.col
    return r.select(*_head(), F.coalesce(c("UNITTYPE"), F.lit("Simple")).alias("unit_type"),
                    c("BASEUNITS").alias("base_units"),
                    fx.integer_or_default(c("DECIMALPLACES"), 0, "int").alias("decimal_places"),
                    c("SYMBOL").alias("symbol"))


def ingest_stock_groups(files: DataFrame) -> DataFrame:
    r = _records(files, "STOCKGROUP", "STOCKGROUP", ["PARENT", "SHOULDQUANTITIESADD"])
    c = F.col
    return r.select(*_head(), c("PARENT").alias("parent"),
                    fx.boolean(c("SHOULDQUANTITIESADD")).alias("should_quantities_add"))


def ingest_cost_centres(files: DataFrame) -> DataFrame:
    """COSTCENTRE records; the type defaults to Primary."""
    r = _records(files, "COSTCENTRE", "COSTCENTRE", ["PARENT", "EMAIL", "COSTCENTRETYPE"])
    c = F.col
    return r.select(*_head(), c("PARENT").alias("parent"), c("EMAIL").alias("email"),
                    F.coalesce(c("COSTCENTRETYPE"), F.lit("Primary")).alias("cost_centre_type"))


def ingest_godowns(files: DataFrame) -> DataFrame:
    r = _records(files, "GODOWN", "GODOWN", ["PARENT"])
    return r.select(*_head(), F.col("PARENT").alias("parent"), "landed_at")


def godown_summary(files: DataFrame) -> DataFrame:
    """Current warehouses: per (company, guid) the record with the highest alter_id.

    Ties go to the later landing, then the greater file id.
    """
    g = ingest_godowns(files)
    best = F.max_by(F.struct("name", "parent"), F.struct("alter_id", "landed_at", "file_id", "record_no"))
    return (g.groupBy("company", "guid").agg(best.alias("b"))
            .select("company", "guid", "b.name", "b.parent"))

"""Outbound ERP payloads: create-ledger, create-voucher and cancel-voucher messages.

Payloads are built per row with string functions (XML) or ``to_json``
(JSON); text is escaped the way the ERP's importer expects
(``& < > " '``).  Nothing is posted: the payloads are data for
:func:`ledgerspark.plans.export.prepare_import` to wrap and write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank

# Characters escaped in XML text and attribute values, with their references.
XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))
DEFAULT_GROUP = "Sundry Debtors"
DEFAULT_BALANCE = "0"


def xml_escape(c: Column) -> Column:
    out = F.coalesce(c, F.lit(""))
    for ch, ref in XML_ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit(ref))
    return out


def _tag(tag: str, value: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), xml_escape(value), F.lit(f"</{tag}>"))


def ledger_payloads(drafts: DataFrame, fmt: str = "xml", action: str = "Create") -> DataFrame:
    """One create-ledger message per draft ledger; group and balance take defaults when blank."""
    name = F.coalesce(F.col("name"), F.lit(""))
    parent = F.when(blank("parent_group"), F.lit(DEFAULT_GROUP)).otherwise(F.col("parent_group"))
    balance = F.when(blank("opening_balance"), F.lit(DEFAULT_BALANCE)).otherwise(F.col("opening_balance"))
    if fmt == "xml":
        payload = F.concat(
            F.lit('<LEDGER NAME="'), xml_escape(name), F.lit(f'" ACTION="{action}">'),
            F.lit("<NAME.LIST>"), _tag("NAME", name), F.lit("</NAME.LIST>"),
            _tag("PARENT", parent), _tag("OPENINGBALANCE", balance), F.lit("</LEDGER>"))
    else:
        payload = F.to_json(F.struct(F.struct(
            name.alias("name"), F.lit(action).alias("action"), parent.alias("parent"),
            balance.alias("openingbalance")).alias("ledger")))
    return drafts.select("draft_id", "company", F.lit(fmt).alias("fmt"), payload.alias("payload"))


def voucher_payloads(drafts: DataFrame, fmt: str = "xml", action: str = "Create") -> DataFrame:
    """One create-voucher message per draft with its postings in order.

    Empty voucher number, party and narration are left out.  The JSON list
    key is ``allledgerentrieslist``.
    """
    entries = F.coalesce(F.col("ledger_entries"), F.array())

    def opt(c):
        return F.when(~blank(c), F.col(c))

    if fmt == "xml":
        lines = F.array_join(F.transform(entries, lambda e: F.concat(
            F.lit("<ALLLEDGERENTRIES.LIST>"), _tag("LEDGERNAME", e["ledger_name"]),
            _tag("AMOUNT", F.coalesce(e["amount"], F.lit("0"))), F.lit("</ALLLEDGERENTRIES.LIST>"))), "")

        def optional(tag, c):
            return F.when(~blank(c), _tag(tag, F.col(c))).otherwise(F.lit(""))

        payload = F.concat(
            F.lit('<VOUCHER VCHTYPE="'), xml_escape(F.col("voucher_type")), F.lit(f'" ACTION="{action}">'),
            _tag("DATE", F.col("date")), optional("VOUCHERNUMBER", "voucher_number"),
            optional("PARTYLEDGERNAME", "party_ledger"), optional("NARRATION", "narration"), lines,
            F.lit("</VOUCHER>"))
    else:
        items = F.transform(entries, lambda e: F.struct(F.coalesce(e["ledger_name"], F.lit("")).alias("ledgername"),
                                                        F.coalesce(e["amount"], F.lit("0")).alias("amount")))
        payload = F.to_json(F.struct(F.struct(
            F.coalesce(F.col("voucher_type"), F.lit("")).alias("vouchertype"), F.lit(action).alias("action"),
            F.coalesce(F.col("date"), F.lit("")).alias("date"), items.alias("allledgerentrieslist"),
            opt("narration").alias("narration"), opt("voucher_number").alias("vouchernumber"),
            opt("party_ledger").alias("partyledgername")).alias("voucher")))
    return drafts.select("draft_id", "company", F.lit(fmt).alias("fmt"), payload.alias("payload"))


def cancel_payloads(keys: DataFrame, fmt: str = "xml") -> DataFrame:
    """Alter messages marking each (company, guid[, voucher_type]) as cancelled; type defaults to Sales."""
    vtype = (F.coalesce(F.col("voucher_type"), F.lit("Sales")) if "voucher_type" in keys.columns
             else F.lit("Sales"))
    if fmt == "xml":
        payload = F.concat(F.lit('<VOUCHER VCHTYPE="'), xml_escape(vtype), F.lit('" ACTION="Alter">'),
                           _tag("GUID", F.col("guid")), F.lit("<ISCANCELLED>Yes</ISCANCELLED></VOUCHER>"))
    else:
        payload = F.to_json(F.struct(F.struct(
            vtype.alias("vouchertype"), F.lit("Alter").alias("action"), F.col("guid").alias("guid"),
            F.lit("Yes").alias("iscancelled")).alias("voucher")))
    return keys.select("company", "guid", F.lit(fmt).alias("fmt"), payload.alias("payload"))

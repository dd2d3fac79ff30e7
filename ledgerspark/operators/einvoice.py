"""E-invoice readiness checks and version 1.1 e-invoice JSON payloads.

Lookups against the ledger and stock masters are joins on (company, name)
against reduced master sides (one row per name), and per-voucher facts from
stock lines are folded back with one aggregate per voucher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank, money
from .tax import array_sum

EINVOICE_TYPES = ("Sales", "Credit Note", "Sales - GST Invoice")
INVOICE_TYPES = ("Sales", "Credit Note")
# E-invoice document type codes by voucher type; anything else is an invoice.
DOC_TYPES = {"Sales": "INV", "Credit Note": "CRN", "Debit Note": "DBN"}


def _party_gstins(ledgers: DataFrame) -> DataFrame:
    return (ledgers.filter(~blank("gstin")).groupBy("company", F.col("name").alias("party_ledger"))
            .agg(F.min("gstin").alias("ledger_gstin")))


def _seller_gstins(ledgers: DataFrame) -> DataFrame:
    return (ledgers.filter((F.col("parent_group") == "Sales Accounts") & ~blank("gstin"))
            .groupBy("company").agg(F.min("gstin").alias("seller_gstin")))


def _items_without_hsn(vouchers: DataFrame, items: DataFrame) -> DataFrame:
    with_hsn = (items.filter(~blank("hsn_code")).select("company", F.col("name").alias("item"))
                .distinct().withColumn("has_hsn", F.lit(True)))
    lines = (vouchers.filter(F.size("inventory_entries") > 0)
             .select("company", "guid", F.explode("inventory_entries").alias("e"))
             .select("company", "guid", F.col("e.stock_item_name").alias("item")))
    return (lines.join(with_hsn, ["company", "item"], "left")
            .groupBy("company", "guid").agg(F.bool_or(F.col("has_hsn").isNull()).alias("hsn_missing")))


def validate_einvoices(vouchers: DataFrame, ledgers: DataFrame, items: DataFrame, seller=None) -> DataFrame:
    """Errors and warnings for every Sales, Credit Note and GST invoice voucher."""
    v = vouchers.filter(F.col("voucher_type").isin(*EINVOICE_TYPES))
    j = (v.join(_party_gstins(ledgers), ["company", "party_ledger"], "left")
         .join(_seller_gstins(ledgers), "company", "left")
         .join(_items_without_hsn(v, items), ["company", "guid"], "left"))
    seller_col = F.lit(seller) if seller else F.col("seller_gstin")
    checks_e = [
        ("missing invoice number", blank("voucher_number")),
        ("missing party", blank("party_ledger")),
        ("missing buyer GSTIN", blank("party_gstin") & F.col("ledger_gstin").isNull()),
        ("missing seller GSTIN", seller_col.isNull()),
    ]
    checks_w = [
        ("missing place of supply", blank("place_of_supply")),
        ("not an invoice type", ~F.col("voucher_type").isin(*INVOICE_TYPES)),
        ("item without HSN", F.coalesce(F.col("hsn_missing"), F.lit(False))),
        ("no GST", F.col("gst_amount") == 0),
    ]

    def arr(checks):
        return F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(m)) for m, c in checks]),
                        lambda x: x.isNotNull())

    errors = arr(checks_e)
    return j.select("company", "guid", errors.alias("errors"), arr(checks_w).alias("warnings"),
                    (F.size(errors) == 0).alias("valid"))


VALIDATE_EINVOICES_SQL = """
WITH v AS (SELECT * FROM trn_voucher WHERE voucher_type IN ('Sales', 'Credit Note', 'Sales - GST Invoice')),
pg AS (SELECT company, name, min(gstin) AS g FROM mst_ledger
       WHERE gstin IS NOT NULL AND regexp_matches(gstin, '\\S') GROUP BY 1, 2),
sg AS (SELECT company, min(gstin) AS s FROM mst_ledger WHERE parent_group = 'Sales Accounts'
       AND gstin IS NOT NULL AND regexp_matches(gstin, '\\S') GROUP BY 1),
hs AS (SELECT DISTINCT company, name FROM mst_stock_item
       WHERE hsn_code IS NOT NULL AND regexp_matches(hsn_code, '\\S')),
hm AS (SELECT x.company, x.guid, bool_or(hs.name IS NULL) AS missing
       FROM (SELECT company, guid, unnest(inventory_entries).stock_item_name AS item FROM v) x
       LEFT JOIN hs ON hs.company = x.company AND hs.name = x.item GROUP BY 1, 2),
j AS (SELECT v.*, pg.g AS ledger_gstin, sg.s AS seller_gstin, hm.missing
      FROM v LEFT JOIN pg ON pg.company = v.company AND pg.name = v.party_ledger
      LEFT JOIN sg ON sg.company = v.company LEFT JOIN hm ON hm.company = v.company AND hm.guid = v.guid),
r AS (SELECT company, guid,
  list_filter([
    CASE WHEN voucher_number IS NULL OR NOT regexp_matches(voucher_number, '\\S') THEN 'missing invoice number' END,
    CASE WHEN party_ledger IS NULL OR NOT regexp_matches(party_ledger, '\\S') THEN 'missing party' END,
    CASE WHEN (party_gstin IS NULL OR NOT regexp_matches(party_gstin, '\\S')) AND ledger_gstin IS NULL
         THEN 'missing buyer GSTIN' END,
    CASE WHEN seller_gstin IS NULL THEN 'missing seller GSTIN' END], lambda x: x IS NOT NULL) AS errors,
  list_filter([
    CASE WHEN place_of_supply IS NULL OR NOT regexp_matches(place_of_supply, '\\S') THEN 'missing place of supply' END,
    CASE WHEN voucher_type NOT IN ('Sales', 'Credit Note') THEN 'not an invoice type' END,
    CASE WHEN coalesce(missing, false) THEN 'item without HSN' END,
    CASE WHEN gst_amount = 0 THEN 'no GST' END], lambda x: x IS NOT NULL) AS warnings
  FROM j)
SELECT company, guid, errors, warnings, len(errors) = 0 AS valid FROM r
"""


def _s(c) -> F.Column:
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def build_einvoices(vouchers: DataFrame, ledgers: DataFrame, items: DataFrame, seller=None) -> DataFrame:
    """One e-invoice JSON document per valid voucher; invalid vouchers are skipped.

    The seller GSTIN is the argument, else the lowest GSTIN of a ledger under
    Sales Accounts in the company.  Tax values sum all postings of each head.
    Items are the numbered stock lines with their HSN codes, or one service
    line named by the narration when the voucher has no stock lines.
    Supply type ``B2B``, unit ``NOS`` and item tax rate 0 are fixed values.
    """
    checks = validate_einvoices(vouchers, ledgers, items, seller).filter("valid").select("company", "guid")
    v = vouchers.join(checks, ["company", "guid"], "left_semi")
    hsn = (items.filter(~blank("hsn_code")).groupBy("company", F.col("name").alias("item"))
           .agg(F.min("hsn_code").alias("hsn")))
    lines = (v.select("company", "guid", F.posexplode("inventory_entries").alias("pos", "e"))
             .select("company", "guid", "pos", F.col("e.stock_item_name").alias("item"),
                     F.col("e.quantity").alias("qty"), F.col("e.rate").alias("rate"),
                     F.col("e.amount").alias("amount"))
             .join(hsn, ["company", "item"], "left"))
    item_struct = F.struct(
        (F.col("pos") + 1).cast("string").alias("SlNo"), F.col("item").alias("PrdDesc"),
        F.lit("N").alias("IsServc"), F.coalesce("hsn", F.lit("")).alias("HsnCd"),
        _s(F.abs("qty")).alias("Qty"), F.lit("NOS").alias("Unit"),
        F.coalesce(_s("rate"), F.lit("0")).alias("UnitPrice"), _s(F.abs("amount")).alias("TotAmt"),
        _s(F.abs("amount")).alias("AssAmt"), F.lit("0").alias("GstRt"), F.lit("0").alias("IgstAmt"),
        F.lit("0").alias("CgstAmt"), F.lit("0").alias("SgstAmt"))
    item_lists = (lines.groupBy("company", "guid")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", item_struct.alias("it")))).alias("its"))
                  .select("company", "guid", F.transform("its", lambda x: x["it"]).alias("items")))
    seller_col = F.lit(seller) if seller else F.col("seller_gstin")
    j = (v.join(item_lists, ["company", "guid"], "left")
         .join(_party_gstins(ledgers), ["company", "party_ledger"], "left")
         .join(_seller_gstins(ledgers), "company", "left"))
    taxable = money(F.abs("total_amount") - F.abs("gst_amount"))
    heads = {h: money(F.abs(array_sum(F.col("ledger_entries"), lambda e, h=h: F.when(
        F.upper(e["ledger_name"]).contains(h), e["amount"])))) for h in ("CGST", "SGST", "IGST")}
    service = F.array(F.struct(
        F.lit("1").alias("SlNo"), F.coalesce(F.col("narration"), F.lit("Services")).alias("PrdDesc"),
        F.lit("Y").alias("IsServc"), F.lit("").alias("HsnCd"), F.lit("1").alias("Qty"),
        F.lit("NOS").alias("Unit"), _s(taxable).alias("UnitPrice"), _s(taxable).alias("TotAmt"),
        _s(taxable).alias("AssAmt"), F.lit("0").alias("GstRt"), F.lit("0").alias("IgstAmt"),
        F.lit("0").alias("CgstAmt"), F.lit("0").alias("SgstAmt")))
    doc_type = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in DOC_TYPES.items() for x in kv]),
                                       F.col("voucher_type")), F.lit("INV"))
    payload = F.struct(
        F.lit("1.1").alias("Version"),
        F.struct(F.lit("GST").alias("TaxSch"), F.lit("B2B").alias("SupTyp")).alias("TranDtls"),
        F.struct(doc_type.alias("Typ"), F.col("voucher_number").alias("No"),
                 F.date_format("date", "dd/MM/yyyy").alias("Dt")).alias("DocDtls"),
        F.struct(seller_col.alias("Gstin")).alias("SellerDtls"),
        F.struct(F.when(~blank("party_gstin"), F.col("party_gstin")).otherwise(F.col("ledger_gstin")).alias("Gstin"),
                 F.coalesce("party_ledger", F.lit("")).alias("LglNm"),
                 F.substring("place_of_supply", 1, 2).alias("Loc")).alias("BuyerDtls"),
        F.coalesce(F.col("items"), service).alias("ItemList"),
        F.struct(_s(taxable).alias("AssVal"), _s(heads["CGST"]).alias("CgstVal"),
                 _s(heads["SGST"]).alias("SgstVal"), _s(heads["IGST"]).alias("IgstVal"),
                 _s(money(taxable + heads["CGST"] + heads["SGST"] + heads["IGST"])).alias("TotInvVal"))
        .alias("ValDtls"))
    return j.select("company", "guid", "voucher_number", doc_type.alias("doc_type"),
                    F.to_json(payload).alias("payload"))

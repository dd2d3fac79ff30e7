"""GST return exports (GSTR-1, GSTR-2A, GSTR-3B, GSTR-9) to typed rows.

In the XML form of these reports, section headings (``DSPDISPNAME``) and
amount blocks (``DSPACCINFO``) are siblings, and a block belongs to the last
heading before it.  A struct schema would lose that interleaving, so each
document is tokenized in document order with ``regexp_extract_all``; tokens
keep their position, and a window per file (ordered by position) carries the
current heading forward with ``last(..., ignorenulls=True)``.  Headings may
repeat, so sections are identified by their position, not their name.

Inside a block, every leaf tag is read as (tag, text) pairs; a tag whose
upper-cased name contains one of the head keywords sets that amount, and the
last such tag wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import fields as fx
from .records import vlist, vtext
from .triage import is_ok, landed_files

_TOKEN = r"(?s)<(DSPDISPNAME|DSPACCINFO)(?:\s[^>]*)?(?:/>|>.*?</\1>)"
_LEAF = r"<([A-Za-z0-9_.\-]+)(?:\s[^>]*)?>([^<]*)</\1>"
# Amount heads in the order a tag name is tested against them.
OUTWARD_HEADS = (("taxable_value", ("TAXABLE",)), ("igst", ("IGST",)), ("cgst", ("CGST",)),
                 ("sgst", ("SGST", "SCTAX")), ("cess", ("CESS",)))
INWARD_HEADS = (("taxable_value", ("TAXABLE",)), ("cgst", ("CGST",)), ("sgst", ("SGST", "SCTAX")),
                ("igst", ("IGST",)), ("cess", ("CESS",)), ("itc_available", ("ITC",)))
# JSON block keys of the outward and summary returns.
JSON_KEYS = {"taxable_value": "taxablevalue", "igst": "integratedtax", "cgst": "centraltax",
             "sgst": "statetax", "cess": "cess"}
AMOUNT_COLUMNS = ("taxable_value", "igst", "cgst", "sgst", "cess")


def _head_of(tag: Column, heads) -> Column:
    up = F.upper(tag)
    expr = None
    for name, keys in heads:
        cond = None
        for k in keys:
            c = up.contains(k)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def block_values(block: Column, heads, texts=()) -> dict[str, Column]:
    """Amounts (last matching tag per head, 0 if none) and exact-tag texts of one block."""
    pairs = F.arrays_zip(F.regexp_extract_all(block, F.lit(_LEAF), 1).alias("tag"),
                         F.regexp_extract_all(block, F.lit(_LEAF), 2).alias("val"))
    pairs = F.filter(pairs, lambda p: F.length(p["val"]) > 0)
    out = {}

    def head_is(name):
        return lambda p: _head_of(p["tag"], heads) == F.lit(name)

    def tag_is(tag):
        return lambda p: (F.upper(p["tag"]) == F.lit(tag)) & _head_of(p["tag"], heads).isNull()

    for name, _ in heads:
        last = F.try_element_at(F.filter(pairs, head_is(name)), F.lit(-1))
        out[name] = F.when(last.isNotNull(), fx.amount(last["val"])).otherwise(F.lit(0).cast(fx.MONEY))
    for tag in texts:
        out[tag] = F.try_element_at(F.filter(pairs, tag_is(tag)), F.lit(-1))["val"]
    return out


def _tokens(files: DataFrame) -> DataFrame:
    """One row per heading or block token of ok XML files, with running section and block numbers."""
    toks = F.when(is_ok(), F.regexp_extract_all(F.col("text"), F.lit(_TOKEN), 0))
    rows = (files.filter(F.col("fmt") == "xml")
            .select("file_id", "company", "landed_at", F.posexplode_outer(F.coalesce(toks, F.array())).alias("pos", "tok"))
            .filter(F.col("tok").isNotNull()))
    is_block = F.col("tok").startswith("<DSPACCINFO")
    inner = fx.xml_unescape(F.regexp_extract(F.col("tok"), r"(?s)^<[^>]*>(.*)</[A-Z]+>$", 1))
    heading = F.when(~is_block, fx.strip(inner))
    opens = heading.isNotNull() & (F.length(heading) > 0) & ~heading.startswith("-")
    rows = rows.select("*", is_block.alias("is_block"), F.when(opens, heading).alias("heading"))
    w = Window.partitionBy("file_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "*", F.last("heading", ignorenulls=True).over(w).alias("section"),
        F.sum(F.when(F.col("heading").isNotNull(), 1).otherwise(0)).over(w).cast("int").alias("section_no"),
        F.sum(F.when(F.col("is_block"), 1).otherwise(0)).over(w).cast("int").alias("block_no"))


def _json_sections(files: DataFrame) -> DataFrame:
    """(section_no, section, blocks) of ok JSON returns, keys of ``data`` in document order."""
    # A variant keeps the digits of numbers but not the order of keys, which the key list has.
    keys = F.when(is_ok(), F.json_object_keys(F.get_json_object(F.col("text"), "$.data")))
    rows = (files.filter(F.col("fmt") == "json")
            .select("file_id", "company", "landed_at", F.try_parse_json("text").alias("doc"), F.posexplode(keys).alias("pos", "key")))
    blocks = vlist(F.element_at(F.try_variant_get("doc", "$.data", "map<string,variant>"), F.col("key")), "$")
    return rows.select("file_id", "company", "landed_at", (F.col("pos") + 1).cast("int").alias("section_no"),
                       F.col("key").alias("section"), blocks.alias("blocks"))


def _json_amounts(b: Column) -> dict[str, Column]:
    return {k: fx.amount(vtext(b, key)) for k, key in JSON_KEYS.items()}


def _nonzero(values: dict[str, Column], names=AMOUNT_COLUMNS) -> Column:
    cond = None
    for n in names:
        c = values[n] != 0
        cond = c if cond is None else (cond | c)
    return cond


def ingest_gstr1(files: DataFrame) -> DataFrame:
    """Invoice blocks under their section headings; blocks with any non-zero amount."""
    landed = landed_files(files, "GSTR1")
    t = _tokens(landed).filter(F.col("is_block") & F.col("section").isNotNull())
    vals = block_values(F.col("tok"), OUTWARD_HEADS, ("VOUCHERNUMBER", "PARTYGSTIN"))
    xml = t.select("file_id", "block_no", "company", "section",
                   F.coalesce(fx.strip(fx.xml_unescape(vals["VOUCHERNUMBER"])), F.lit("")).alias("invoice_number"),
                   F.coalesce(fx.strip(fx.xml_unescape(vals["PARTYGSTIN"])), F.lit("")).alias("party_gstin"),
                   *[vals[c].alias(c) for c in AMOUNT_COLUMNS])
    secs = _json_sections(landed)
    js_blocks = (secs.select("file_id", "company", "section_no", "section",
                             F.posexplode_outer("blocks").alias("bpos", "b"))
                 .filter(F.col("b").isNotNull()))
    order = Window.partitionBy("file_id").orderBy("section_no", "bpos")
    jv = _json_amounts(F.col("b"))
    js = js_blocks.select("file_id", F.row_number().over(order).cast("int").alias("block_no"), "company", "section",
                          F.lit("").alias("invoice_number"), F.lit("").alias("party_gstin"),
                          *[jv[c].alias(c) for c in AMOUNT_COLUMNS])
    out = xml.unionByName(js)
    return out.filter(_nonzero({c: F.col(c) for c in AMOUNT_COLUMNS})).select(
        "file_id", "block_no", "company", "section", "invoice_number", "party_gstin", *AMOUNT_COLUMNS)


def ingest_gstr2a(files: DataFrame) -> DataFrame:
    """One supplier claim per block, unless the taxable value and all four heads are 0."""
    landed = landed_files(files, "GSTR2A", "xml")
    t = _tokens(landed).filter(F.col("is_block"))
    vals = block_values(F.col("tok"), INWARD_HEADS, ("PARTYGSTIN", "PARTYNAME", "VOUCHERNUMBER", "SUPPLYTYPE", "DATE"))

    def txt(tag):
        return F.coalesce(fx.strip(fx.xml_unescape(vals[tag])), F.lit(""))

    out = t.select("file_id", "block_no", "company", txt("PARTYGSTIN").alias("supplier_gstin"),
                   txt("PARTYNAME").alias("supplier_name"), txt("VOUCHERNUMBER").alias("invoice_number"),
                   fx.date(vals["DATE"]).alias("invoice_date"), txt("SUPPLYTYPE").alias("supply_type"),
                   *[vals[c].alias(c) for c in ("taxable_value", "igst", "cgst", "sgst", "cess", "itc_available")])
    return out.filter(_nonzero({c: F.col(c) for c in AMOUNT_COLUMNS}))


_SUMMARY_OUT = (("taxable_value", "taxable_value"), ("igst", "integrated_tax"), ("cgst", "central_tax"),
                ("sgst", "state_tax"), ("cess", "cess"))


def _summary_rows(files: DataFrame, request: str) -> tuple[DataFrame, DataFrame]:
    """Heading rows and block rows of a summary return, from XML and JSON alike.

    Returns (headings, blocks): headings have file_id, company, section_no,
    section; blocks have file_id, section_no, order, and the five amounts.
    """
    landed = landed_files(files, request)
    t = _tokens(landed)
    heads = t.filter(F.col("heading").isNotNull()).select("file_id", "company", "section_no", "section")
    vals = block_values(F.col("tok"), OUTWARD_HEADS)
    xml_blocks = (t.filter(F.col("is_block") & F.col("section").isNotNull())
                  .select("file_id", "section_no", F.col("pos").alias("order"), *[vals[c].alias(c) for c in AMOUNT_COLUMNS]))
    secs = _json_sections(landed)
    js_heads = secs.select("file_id", "company", "section_no", "section")
    jb = (secs.select("file_id", "section_no", F.posexplode_outer("blocks").alias("order", "b"))
          .filter(F.col("b").isNotNull()))
    jv = _json_amounts(F.col("b"))
    js_blocks = jb.select("file_id", "section_no", "order", *[jv[c].alias(c) for c in AMOUNT_COLUMNS])
    return heads.unionByName(js_heads), xml_blocks.unionByName(js_blocks)


def ingest_gstr3b(files: DataFrame) -> DataFrame:
    """Per heading, the first block with any non-zero amount; all-zero headings give no row."""
    heads, blocks = _summary_rows(files, "GSTR3B")
    first = (blocks.filter(_nonzero({c: F.col(c) for c in AMOUNT_COLUMNS}))
             .groupBy("file_id", "section_no")
             .agg(F.min_by(F.struct(*AMOUNT_COLUMNS), F.col("order")).alias("b")))
    return heads.join(first, ["file_id", "section_no"]).select(
        "file_id", "section_no", "company", "section", *[F.col("b." + a).alias(o) for a, o in _SUMMARY_OUT])


def ingest_gstr9(files: DataFrame) -> DataFrame:
    """Per heading occurrence, the sum of its blocks; headings with no blocks show zeros."""
    heads, blocks = _summary_rows(files, "GSTR9")
    sums = blocks.groupBy("file_id", "section_no").agg(*[F.sum(c).alias(c) for c in AMOUNT_COLUMNS])
    zero = F.lit(0).cast(fx.MONEY)
    return heads.join(sums, ["file_id", "section_no"], "left").select(
        "file_id", "section_no", "company", "section",
        *[F.coalesce(F.col(a).cast(fx.MONEY), zero).alias(o) for a, o in _SUMMARY_OUT])

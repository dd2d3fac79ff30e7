"""Decode landed ERP responses and label each one ok, empty or error.

Bodies arrive as UTF-8 or as UTF-16 with a byte-order mark.  Decoding stays
in the JVM: UTF-8 is validated with ``try_validate_utf8`` and UTF-16 is
decoded only when it has a byte-order mark and an even length, so a
truncated or corrupt body becomes an ``error`` row instead of failing the
job.  Well-formedness is tested with Spark's own parsers: ``from_xml`` with
a corrupt-record column for XML and ``try_parse_json`` for JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
_PROBE_SCHEMA = f"struct<HEADER: struct<STATUS: string>, {CORRUPT}: string>"
XML_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}
REASONS = ("exception", "status_error", "line_error", "malformed", "status_zero")


def decoded_text(body: Column, encoding: Column) -> Column:
    """Body as text, or null when its bytes cannot be decoded."""
    utf16 = F.lower(encoding).isin("utf-16", "utf16", "utf-16le", "utf-16be")
    bom = F.hex(F.substring(body, 1, 2)).isin("FFFE", "FEFF")
    even = (F.length(body) % 2) == 0
    as_utf8 = F.try_validate_utf8(body.cast("string"))
    text = (F.when(utf16 & bom & even, F.decode(body, "UTF-16"))
            .when(~utf16, as_utf8))
    return F.regexp_replace(text, "^﻿", "")


def strip_text(c: Column) -> Column:
    """Remove surrounding whitespace of any kind (as Python's ``str.strip``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def has_one_root(xml: Column) -> Column:
    """Whether nothing but comments and instructions follows the first root element."""
    root = F.regexp_extract(xml, r"(?s)^(?:<[?!].*?>\s*)*<([^\s/>]+)", 1)
    name = F.concat(F.lit(r"\Q"), root, F.lit(r"\E"))
    tags = F.regexp_extract_all(xml, F.concat(F.lit("</?"), name, F.lit(r"(?:\s[^>]*)?>")), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))

    def step(seen: Column, tag: Column) -> Column:
        closing, alone = tag.startswith("</"), tag.endswith("/>")
        opened = F.when(~closing & (seen["depth"] == 0), 1).otherwise(0)
        return F.struct((seen["depth"] + F.when(closing, -1).when(alone, 0).otherwise(1)).alias("depth"),
                        (seen["roots"] + opened).alias("roots"))

    end = F.concat(F.lit(r"(?s)(?:</"), name, F.lit(r"\s*>|^(?:<[?!].*?>\s*)*<"), name, F.lit(r"(?:\s[^<>]*)?/>)(?:\s|<[?!][^>]*>)*$"))
    return (F.aggregate(tags, start, step)["roots"] == 1) & F.regexp_like(xml, end)


def triage_responses(files: DataFrame, strict: bool = False) -> DataFrame:
    """One row per landed file with its decoded text, status and reason.

    ``strict=True`` treats status 0 as an error rather than an empty answer.
    Columns: file_id, company, request, fmt, file_name, landed_at, text,
    status, reason.  Each step is its own projection so the parse results
    are computed once per file.
    """
    keep = ["file_id", "company", "request", "fmt", "file_name", "landed_at"]
    d = files.select(*keep, decoded_text(F.col("body"), F.col("encoding")).alias("_raw"))
    d = d.select(*keep, F.col("_raw").isNull().alias("_undecodable"), strip_text(F.col("_raw")).alias("text"))
    looks_xml = F.col("text").startswith("<")
    d = d.select("*", F.when(looks_xml, F.from_xml(F.col("text"), _PROBE_SCHEMA, XML_OPTIONS)).alias("_xml"),
                 F.when(~looks_xml, F.try_parse_json(F.col("text"))).alias("_js"))
    xml_ok = F.col("_xml").isNotNull() & F.col("_xml")[CORRUPT].isNull() & has_one_root(F.col("text"))
    json_ok = F.col("_js").isNotNull()
    d = d.select(*keep, "_undecodable", "text", xml_ok.alias("_xml_ok"), json_ok.alias("_json_ok"),
                 strip_text(F.col("_xml")["HEADER"]["STATUS"]).try_cast("int").alias("_xml_status"),
                 strip_text(F.try_variant_get(F.col("_js"), "$.status", "string")).try_cast("int")
                 .alias("_json_status"),
                 F.try_variant_get(F.col("_js"), "$.error", "variant").isNotNull().alias("_json_error"))
    t = F.col("text")
    reason = (F.when(F.col("_undecodable"), "malformed")
              .when(t.startswith("<EXCEPTION>"), "exception")
              .when((F.col("_xml_ok") & (F.col("_xml_status") == -1))
                    | (F.col("_json_ok") & ((F.col("_json_status") == -1) | F.col("_json_error"))), "status_error")
              .when(t.contains("<LINEERROR>"), "line_error")
              .when(~F.col("_xml_ok") & ~F.col("_json_ok"), "malformed")
              .when((F.col("_xml_ok") & (F.col("_xml_status") == 0))
                    | (F.col("_json_ok") & (F.col("_json_status") == 0)), "status_zero"))
    d = d.select(*keep, "text", reason.alias("reason"))
    status = F.when(F.col("reason").isNull(), "ok").when(F.col("reason") == "status_zero", "empty").otherwise("error")
    if strict:
        status = F.when(status == "empty", "error").otherwise(status)
    return d.select(*keep, "text", status.alias("status"), "reason")


def triage_report(files: DataFrame) -> DataFrame:
    """Published columns of the triage: file_id, request, fmt, status, reason."""
    return triage_responses(files).select("file_id", "request", "fmt", "status", "reason")


def landed_files(files: DataFrame, request: str, fmt: str | None = None) -> DataFrame:
    """Triaged files of one request type (and optionally one format), all statuses.

    ``files`` that have a status are triaged already and are only filtered.

    Parsers explode records only from rows whose ``status`` is ok, by
    guarding the record array rather than filtering the rows: a row filter on
    the status would be pushed below the decoding and repeat it inside the
    filter, while the guard keeps each file's decode and parse computed once.
    """
    cond = F.col("request") == request
    if fmt is not None:
        cond = cond & (F.col("fmt") == fmt)
    return files.filter(cond) if "status" in files.columns else triage_responses(files.filter(cond))


def is_ok() -> Column:
    return F.col("status") == "ok"

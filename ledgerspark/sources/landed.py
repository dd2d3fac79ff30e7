"""Landed export files read straight from a folder with Spark's XML source.

The table of landed responses (one row per file, body as bytes) parses each
document as one value, which suits many small files.  A landing folder of
large XML exports is better read with the XML data source and ``rowTag``:
records are streamed out of each file and large files are split across
tasks, so no task holds a whole document.  Records are typed with the same
rules and rejected for the same reasons as in :mod:`ledgerspark.sources.vouchers`
and :mod:`ledgerspark.sources.masters`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fields as fx
from .records import raw_fields, xml_struct
from .vouchers import VOUCHER_XML, _xml_raw, reject_reason, typed_voucher, with_totals

READ_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def _reader(spark: SparkSession, entity: str, schema, encoding: str):
    reader = spark.read.format("xml").option("rowTag", entity).option("charset", encoding).schema(schema)
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader


def landed_vouchers_xml(spark: SparkSession, path: str, company, encoding: str = "UTF-8"
                        ) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) vouchers of the XML files under ``path``.

    ``company`` is a literal or a column expression (for example derived from
    the file path); ``source_file`` names the file each record came from.
    """
    records = _reader(spark, "VOUCHER", VOUCHER_XML, encoding).load(path)
    company_col = company if not isinstance(company, str) else F.lit(company)
    raw = records.select(company_col.alias("company"), F.input_file_name().alias("source_file"),
                         _xml_raw(F.struct(*[F.col(f"`{c}`") for c in records.columns])).alias("raw"))
    raw = raw.select("*", reject_reason(F.col("raw")).alias("reason"))
    accepted = (raw.filter(F.col("reason").isNull())
                .select("source_file", "company", *typed_voucher(F.col("raw"))))
    rejected = (raw.filter(F.col("reason").isNotNull())
                .select(F.lit("voucher").alias("entity_type"), "source_file", F.col("raw")["GUID"].alias("record_guid"),
                        "reason"))
    return with_totals(accepted), rejected


def landed_ledgers_xml(spark: SparkSession, path: str, company, encoding: str = "UTF-8") -> DataFrame:
    """LEDGER records of the XML files under ``path``, typed as the ledger master."""
    tags = ("GUID", "NAME", "ALTERID", "PARENT", "OPENINGBALANCE", "CLOSINGBALANCE", "ISREVENUE",
            "AFFECTSGROSSPROFIT", "GSTIN", "LEDMAILINGNAME")
    records = _reader(spark, "LEDGER", xml_struct(tags), encoding).load(path)
    company_col = company if not isinstance(company, str) else F.lit(company)
    r = records.select(company_col.alias("company"), F.input_file_name().alias("source_file"),
                       *raw_fields("xml", F.struct(*[F.col(c) for c in records.columns]), tags))
    c = F.col
    return (r.filter(c("ALTERID").isNull() | fx.is_integer(c("ALTERID")))
            .select("source_file", "company", c("GUID").alias("guid"), fx.integer(c("ALTERID")).alias("alter_id"),
                    c("NAME").alias("name"), c("PARENT").alias("parent_group"),
                    fx.amount(c("OPENINGBALANCE")).alias("opening_balance"),
                    fx.amount(c("CLOSINGBALANCE")).alias("closing_balance"),
                    fx.boolean(c("ISREVENUE")).alias("is_revenue"),
                    fx.boolean(c("AFFECTSGROSSPROFIT")).alias("affects_gross_profit"),
                    c("GSTIN").alias("gstin"), c("LEDMAILINGNAME").alias("party_name")))

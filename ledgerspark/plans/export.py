"""Sinks: CSV and JSON Lines exports, the table bundle, rendered reports, import envelopes.

Every writer is a distributed Spark write into a fresh folder (one file per
task; exports split them after ``chunk_size`` rows).  Rows are counted while they
are written, so nothing is read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..books import Books
from ..operators import payloads, validation
from ..operators.entries import (
    explode_bill_allocations, explode_cost_allocations, explode_inventory_entries, explode_ledger_entries,
)

CHUNK_SIZE = 5000
# Export aliases for the stored tables and the child tables of vouchers.
TABLE_ALIASES = {
    "ledgers": "mst_ledger", "groups": "mst_group", "stock_items": "mst_stock_item",
    "voucher_types": "mst_voucher_type", "cost_centres": "mst_cost_center", "vouchers": "trn_voucher",
    "ledger_entries": "ledger_entries", "inventory_entries": "inventory_entries",
    "cost_allocations": "cost_allocations", "bill_allocations": "bill_allocations",
    # These exist in the books of a store that has loaded them (Store.books).
    "units": "mst_unit", "stock_groups": "mst_stock_group", "godowns": "mst_godown", "sync_errors": "sync_errors",
}
EXPLODED = {"ledger_entries": explode_ledger_entries, "inventory_entries": explode_inventory_entries,
            "cost_allocations": explode_cost_allocations, "bill_allocations": explode_bill_allocations}
BUNDLE_DEFAULT = ("ledgers", "groups", "stock_items", "vouchers", "ledger_entries", "inventory_entries")
CHILD_LISTS = ("ledger_entries", "inventory_entries", "cost_allocations", "bill_allocations")


def export_table(books: Books, alias: str) -> DataFrame:
    """A table by export alias; vouchers are headers only, children are flat tables."""
    name = TABLE_ALIASES.get(alias, alias)
    if name in EXPLODED:
        return EXPLODED[name](books.trn_voucher)
    df = getattr(books, name)
    if name == "trn_voucher":
        df = df.drop(*CHILD_LISTS)
    return df


def _select(df: DataFrame, columns=None, where: Column | str | None = None, limit: int | None = None) -> DataFrame:
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.orderBy(*df.columns[:1]).limit(limit)
    return df


def _as_text(df: DataFrame) -> DataFrame:
    """Dates as YYYY-MM-DD, decimals with their scale, everything as text; nulls stay null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType,)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observer that counts its rows while they are written."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def export_csv(df: DataFrame, path: str, columns=None, where=None, limit=None, chunk_size: int = CHUNK_SIZE) -> int:
    """Write a projected, filtered table as CSV with a header; returns the rows written.

    A file holds at most ``chunk_size`` rows; 0 sets no limit.
    """
    out, seen = _counted(_as_text(_select(df, columns, where, limit)))
    (out.write.option("header", True).option("maxRecordsPerFile", chunk_size).option("escape", '"')
     .mode("errorifexists").csv(path))
    return seen.get.get("rows", 0)


# Marks a quoted empty field while reading, so that "" reads back as empty
# text and an unquoted empty field as null.
_EMPTY_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read an export back as text: null stays null and empty text stays empty."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("emptyValue", _EMPTY_MARK).schema(schema).csv(path))
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def export_json(df: DataFrame, path: str, columns=None, where=None, limit=None, chunk_size: int = CHUNK_SIZE) -> int:
    """Write JSON Lines with decimals as strings and nulls kept; returns the rows written."""
    out, seen = _counted(_as_text(_select(df, columns, where, limit)))
    (out.write.option("ignoreNullFields", False).option("maxRecordsPerFile", chunk_size)
     .mode("errorifexists").json(path))
    return seen.get.get("rows", 0)


def read_json_export(spark: SparkSession, path: str, columns) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).json(path)


def export_bundle(books: Books, path: str, tables=BUNDLE_DEFAULT) -> DataFrame:
    """One CSV dataset per table under ``path`` and a manifest of row counts beside them."""
    spark = books.spark
    counts = []
    for alias in tables:
        counts.append((alias, export_csv(export_table(books, alias), f"{path}/{alias}", chunk_size=0)))
    manifest = spark.createDataFrame(counts, "table_alias string, row_count long")
    manifest.coalesce(1).write.option("header", True).mode("errorifexists").csv(f"{path}/_manifest")
    return spark.read.option("header", True).schema("table_alias string, row_count long").csv(f"{path}/_manifest")


def html_rows(df: DataFrame) -> DataFrame:
    """Each row as one escaped HTML table row."""
    text = _as_text(df)
    cells = [F.concat(F.lit("<td>"), payloads.xml_escape(F.col(c)), F.lit("</td>")) for c in text.columns]
    return text.select(F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("value"))


def write_report(df: DataFrame, path: str, fmt: str) -> int:
    """Write one report as JSON Lines, CSV or HTML rows; returns the rows written."""
    spark = df.sparkSession
    if fmt == "json":
        return export_json(df, path, chunk_size=0)
    if fmt == "csv":
        return export_csv(df, path, chunk_size=0)
    if fmt == "html":
        # The document is _head, then the row files in any order, then _tail.
        header = "<table><thead><tr>" + "".join(f"<th>{c}</th>" for c in df.columns) + "</tr></thead><tbody>"
        for part, text in (("_head", header), ("_tail", "</tbody></table>")):
            spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(
                f"{path}/{part}")
        rows, seen = _counted(html_rows(df))
        rows.write.mode("errorifexists").text(f"{path}/rows")
        return seen.get.get("rows", 0)
    raise ValueError(f"unknown report format {fmt!r}")


def report_frames(books: Books, as_of) -> dict[str, DataFrame]:
    """The reports that can be generated for a date, by name."""
    from ..operators import inventory, receivables, tax
    v = books.trn_voucher
    return {
        "digest": receivables.daily_digest(v, books.mst_ledger, books.mst_stock_item, as_of)
        .select("company", "sales_total", "purchase_total", "cash_balance", "bank_balance",
                F.array_join("top_overdue", ";").alias("top_overdue"), F.array_join("low_stock", ";").alias("low_stock")),
        "gst": tax.gst_summary(v, as_of, as_of),
        "receivables": receivables.receivables(v, as_of),
        "payables": receivables.payables(v, as_of),
        "stock": inventory.low_stock_items(books.mst_stock_item, 0),
        "einvoice": tax.einvoice_summary(v, as_of, as_of),
    }


def generate_report(books: Books, report: str, as_of, fmt: str, path: str) -> int:
    """Write one named report for ``as_of`` in ``fmt``; GST and e-invoice cover that one day."""
    return write_report(report_frames(books, as_of)[report], path, fmt)


def generate_reports(books: Books, as_of, root: str, formats=("json", "csv", "html"), reports=None) -> list:
    """Write several reports in several formats; each report is computed once.

    The report is first written as Parquet under ``root/_data`` and every
    format is rendered from that copy.  Returns (report, format, path, rows).
    """
    frames = report_frames(books, as_of)
    written = []
    for name in reports or list(frames):
        data = f"{root}/_data/{name}"
        frames[name].write.mode("errorifexists").parquet(data)
        df = books.spark.read.parquet(data)
        for fmt in formats:
            path = f"{root}/{name}.{fmt}"
            written.append((name, fmt, path, write_report(df, path, fmt)))
    return written


# Import envelopes and audit --------------------------------------------------------

IMPORT_IDS = {"ledger": "All Masters", "voucher": "Vouchers"}
BATCH_SIZE = 100
AUDIT_SCHEMA = ("event_at timestamp_ntz, user string, entity_type string, operation string, company string, "
                "record_id string, details string")


def _envelope_xml(import_id: str, company: Column, dups: str, body: Column) -> Column:
    return F.concat(
        F.lit("<ENVELOPE><HEADER><VERSION>1</VERSION><TALLYREQUEST>Import</TALLYREQUEST><TYPE>Data</TYPE>"
              f"<ID>{import_id}</ID></HEADER><BODY><DESC><STATICVARIABLES><IMPORTDUPS>"),
        payloads.xml_escape(F.lit(dups)), F.lit("</IMPORTDUPS><SVCURRENTCOMPANY>"), payloads.xml_escape(company),
        F.lit("</SVCURRENTCOMPANY></STATICVARIABLES></DESC><DATA><TALLYMESSAGE>"), body,
        F.lit("</TALLYMESSAGE></DATA></BODY></ENVELOPE>"))


def _envelope_json(import_id: str, company: Column, body: Column) -> Column:
    key = "svmstimportformat" if import_id == "All Masters" else "svvchimportformat"
    head = F.to_json(F.struct(F.struct(F.lit("JSONEx").alias(key), company.alias("svcurrentcompany"))
                              .alias("static_variables")))
    return F.concat(head.substr(F.lit(1), F.length(head) - 1), F.lit(', "tallymessage": ['), body, F.lit("]}"))


def prepare_import(books: Books, kind: str, fmt: str, path: str, dups: str = "@@DUPCOMBINE",
                   validate: bool = True, batch_size: int = BATCH_SIZE, run_at: dt.datetime | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Validate drafts, wrap valid payloads in per-company import envelopes and write them.

    Payloads are grouped into envelopes of at most ``batch_size`` drafts by
    draft id, so no group grows with the data.  Returns (envelopes written,
    audit rows); the duplicate policy is applied by the ERP on import.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if kind == "voucher":
        drafts = books.draft_vouchers
        checks = validation.validate_vouchers(drafts, books.mst_voucher_type, books.mst_ledger, books.trn_voucher)
        built = payloads.voucher_payloads(drafts, fmt)
    elif kind == "ledger":
        drafts = books.draft_ledgers
        checks = validation.validate_ledgers(drafts, books.mst_ledger, books.mst_group)
        built = payloads.ledger_payloads(drafts, fmt)
    else:
        raise ValueError(f"kind must be 'voucher' or 'ledger', not {kind!r}")
    rows = built.join(checks.select("draft_id", "valid", "errors"), "draft_id")
    ok = rows.filter(F.col("valid")) if validate else rows
    batched = ok.withColumn("batch", F.floor(F.col("draft_id") / batch_size))
    import_id = IMPORT_IDS[kind]
    sep = "" if fmt == "xml" else ", "
    groups = (batched.groupBy("company", "batch")
              .agg(F.array_sort(F.collect_list(F.struct("draft_id", "payload"))).alias("items"),
                   F.count(F.lit(1)).alias("drafts")))
    body = F.array_join(F.transform("items", lambda x: x["payload"]), sep)
    envelope = (_envelope_xml(import_id, F.col("company"), dups, body) if fmt == "xml"
                else _envelope_json(import_id, F.col("company"), body))
    envelopes = groups.select("company", "batch", "drafts", envelope.alias("value"))
    envelopes.select("company", "batch", "value").write.mode("errorifexists").partitionBy("company", "batch").text(path)
    # The declared types keep a company such as 007 as text; each file is one envelope, line breaks included.
    written = (books.spark.read.schema("value string, company string, batch long").option("wholetext", True).text(path)
               .withColumn("value", F.regexp_replace("value", r"\n\z", "")))
    audit = rows.select(
        F.lit(run_at).cast("timestamp_ntz").alias("event_at"), F.lit("system").alias("user"),
        F.lit(kind).alias("entity_type"),
        F.when(F.col("valid") | F.lit(not validate), F.lit("import")).otherwise(F.lit("import_rejected")).alias("operation"),
        "company", F.col("draft_id").cast("string").alias("record_id"),
        F.to_json(F.struct(F.lit(fmt).alias("format"), F.lit(dups).alias("duplicates"),
                           F.floor(F.col("draft_id") / batch_size).alias("batch"), "errors")).alias("details"))
    return written.select("company", "batch", "value"), audit


def append_audit(audit: DataFrame, path: str) -> None:
    audit.write.mode("append").parquet(path)


def audit_log(audit: DataFrame, start=None, end=None, entity=None, operation=None, limit: int = 100) -> DataFrame:
    """Newest write events, filtered by whole days [start, end], entity and operation."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.to_date("event_at") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.to_date("event_at") <= F.lit(end).cast("date"))
    if entity is not None:
        cond = cond & (F.col("entity_type") == entity)
    if operation is not None:
        cond = cond & (F.col("operation") == operation)
    return (audit.filter(cond)
            .orderBy(F.col("event_at").desc(), F.col("entity_type"), F.col("record_id"))
            .limit(limit))


EXPORT_SALES_SQL = """
SELECT guid, strftime(date, '%Y-%m-%d') AS date, voucher_number, party_ledger,
       CAST(total_amount AS VARCHAR) AS total_amount
FROM trn_voucher WHERE voucher_type = 'Sales'
"""
EXPORT_BUNDLE_SQL = """
SELECT 'ledgers' AS table_alias, count(*) AS row_count FROM mst_ledger
UNION ALL SELECT 'groups', count(*) FROM mst_group
UNION ALL SELECT 'stock_items', count(*) FROM mst_stock_item
UNION ALL SELECT 'vouchers', count(*) FROM trn_voucher
UNION ALL SELECT 'ledger_entries', CAST(coalesce(sum(len(ledger_entries)), 0) AS BIGINT) FROM trn_voucher
UNION ALL SELECT 'inventory_entries', CAST(coalesce(sum(len(inventory_entries)), 0) AS BIGINT) FROM trn_voucher
"""

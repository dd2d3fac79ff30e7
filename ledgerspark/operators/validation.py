"""Bulk validation of draft vouchers and ledgers before they are posted to the ERP.

Every check is a column over the draft plus a few lookups against the books:
postings are exploded once, joined to the distinct ledger names of their
company, and folded back into per-draft flags.  Errors come out as an
ordered array of codes; ``valid`` means the array is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank, latest_by_name

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
TRADE_GROUPS = ("Sundry Debtors", "Sundry Creditors")
VOUCHER_ERRORS = ("type_blank", "type_unknown", "date_format", "date_invalid", "date_range", "ledger_blank",
                  "ledger_unknown", "amount_invalid", "unbalanced", "party_unknown", "duplicate_number")


def strip(c) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def codes(*pairs) -> Column:
    """Ordered array of the codes whose condition holds."""
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in pairs]),
                    lambda x: x.isNotNull())


def _names(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select("company", F.col(col).alias("_name")).distinct().withColumn(flag, F.lit(True))


def validate_vouchers(drafts: DataFrame, voucher_types: DataFrame, ledgers: DataFrame,
                      vouchers: DataFrame) -> DataFrame:
    """Error codes in a fixed order and a party warning for each draft voucher."""
    d = drafts.select("draft_id", "company", "voucher_type", "date", "ledger_entries", "voucher_number",
                      "party_ledger")
    lines = d.select("draft_id", "company", F.explode("ledger_entries").alias("e")).select(
        "draft_id", "company", F.col("e.ledger_name").alias("lname"), F.col("e.amount").alias("raw"))
    known = _names(ledgers, "name", "known").withColumnRenamed("company", "_c")
    amt = strip(F.col("raw"))
    valid_amt = F.coalesce(amt.rlike(AMOUNT_PATTERN), F.lit(False))
    per_line = (lines.join(known, (F.col("company") == F.col("_c")) & (F.col("lname") == F.col("_name")), "left")
                .select("draft_id", blank("lname").alias("is_blank"),
                        (~blank("lname") & F.col("known").isNull()).alias("is_unknown"),
                        valid_amt.alias("amount_ok"),
                        F.when(valid_amt, amt.try_cast("decimal(38,18)")).alias("amount")))
    folded = per_line.groupBy("draft_id").agg(
        F.bool_or("is_blank").alias("any_blank"), F.bool_or("is_unknown").alias("any_unknown"),
        F.bool_or(~F.col("amount_ok")).alias("any_bad_amount"), F.sum("amount").alias("total"))
    types = _names(voucher_types, "name", "type_known")
    party = (latest_by_name(ledgers).select("company", F.col("name").alias("_name"),
                                            F.col("parent_group").alias("party_group"))
             .withColumn("party_known", F.lit(True)))
    numbers = _names(vouchers.filter(~F.col("is_cancelled")), "voucher_number", "number_taken")

    def lookup(df, names, col):
        return df.join(names.withColumnRenamed("company", "_c"),
                       (F.col("company") == F.col("_c")) & (F.col(col) == F.col("_name")), "left").drop("_c", "_name")

    j = lookup(d, types, "voucher_type")
    j = lookup(j, party, "party_ledger")
    j = lookup(j, numbers, "voucher_number")
    j = j.join(folded, "draft_id", "left")
    date_ok_format = F.coalesce(F.col("date").rlike(r"^[0-9]{8}$"), F.lit(False))
    parsed = F.try_to_date(F.col("date"), "yyyyMMdd")
    errors = codes(
        ("type_blank", blank("voucher_type")),
        ("type_unknown", ~blank("voucher_type") & F.col("type_known").isNull()),
        ("date_format", ~date_ok_format),
        ("date_invalid", date_ok_format & parsed.isNull()),
        ("date_range", parsed.isNotNull() & ((F.year(parsed) < 2000) | (F.year(parsed) > 2100))),
        ("ledger_blank", F.col("any_blank")),
        ("ledger_unknown", F.col("any_unknown")),
        ("amount_invalid", F.col("any_bad_amount")),
        ("unbalanced", ~F.coalesce(F.col("any_bad_amount"), F.lit(False))
         & (F.coalesce(F.col("total"), F.lit(0)) != 0)),
        ("party_unknown", ~blank("party_ledger") & F.col("party_known").isNull()),
        ("duplicate_number", ~blank("voucher_number") & F.col("number_taken").isNotNull()),
    )
    warnings = codes(("party_not_trade", ~blank("party_ledger") & F.col("party_known").isNotNull()
                      & ~F.coalesce(F.col("party_group").isin(*TRADE_GROUPS), F.lit(False))))
    return j.select("draft_id", "company", errors.alias("errors"), warnings.alias("warnings"),
                    (F.size(errors) == 0).alias("valid"))


def validate_ledgers(drafts: DataFrame, ledgers: DataFrame, groups: DataFrame) -> DataFrame:
    """Errors for each draft ledger: name_blank, name_exists, parent_unknown."""
    names = _names(ledgers, "name", "exists").withColumnRenamed("company", "_c")
    parents = _names(groups, "name", "parent_known").withColumnRenamed("company", "_c")
    d = drafts.select("draft_id", "company", "name", "parent_group", strip(F.col("name")).alias("_trimmed"))
    j = (d.join(names, (F.col("company") == F.col("_c")) & (F.col("_trimmed") == F.col("_name")), "left")
         .drop("_c", "_name")
         .join(parents, (F.col("company") == F.col("_c")) & (F.col("parent_group") == F.col("_name")), "left")
         .drop("_c", "_name"))
    errors = codes(
        ("name_blank", blank("name")),
        ("name_exists", ~blank("name") & F.col("exists").isNotNull()),
        ("parent_unknown", ~blank("parent_group") & F.col("parent_known").isNull()),
    )
    return j.select("draft_id", "company", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


VALIDATE_LEDGERS_SQL = """
SELECT d.draft_id, d.company,
  list_filter([
    CASE WHEN d.name IS NULL OR NOT regexp_matches(d.name, '\\S') THEN 'name_blank' END,
    CASE WHEN d.name IS NOT NULL AND regexp_matches(d.name, '\\S') AND EXISTS (
           SELECT 1 FROM mst_ledger l WHERE l.company = d.company
             AND l.name = regexp_replace(d.name, '^\\s+|\\s+$', '', 'g')) THEN 'name_exists' END,
    CASE WHEN d.parent_group IS NOT NULL AND regexp_matches(d.parent_group, '\\S') AND NOT EXISTS (
           SELECT 1 FROM mst_group g WHERE g.company = d.company AND g.name = d.parent_group)
         THEN 'parent_unknown' END], lambda x: x IS NOT NULL) AS errors
FROM draft_ledgers d
"""
VALIDATE_LEDGERS_SQL = ("SELECT draft_id, company, errors, len(errors) = 0 AS valid FROM ("
                        + VALIDATE_LEDGERS_SQL + ")")

VALIDATE_VOUCHERS_SQL = """
WITH e AS (
  SELECT d.draft_id, d.company, x.ledger_name AS n, regexp_replace(x.amount, '^\\s+|\\s+$', '', 'g') AS a
  FROM (SELECT draft_id, company, unnest(ledger_entries) AS x FROM draft_vouchers) d),
f AS (
  SELECT draft_id,
    bool_or(n IS NULL OR NOT regexp_matches(n, '\\S')) AS any_blank,
    bool_or(n IS NOT NULL AND regexp_matches(n, '\\S') AND NOT EXISTS (
      SELECT 1 FROM mst_ledger l WHERE l.company = e.company AND l.name = e.n)) AS any_unknown,
    bool_or(NOT coalesce(regexp_matches(a, '^-?[0-9]+(\\.[0-9]+)?$'), false)) AS any_bad,
    sum(CASE WHEN regexp_matches(a, '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST(a AS DECIMAL(38,8)) END) AS total
  FROM e GROUP BY draft_id),
p AS (SELECT company, name, parent_group FROM (
  SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn FROM mst_ledger)
  WHERE rn = 1),
j AS (
  SELECT d.*, f.any_blank, f.any_unknown, f.any_bad, f.total,
    EXISTS (SELECT 1 FROM mst_voucher_type t WHERE t.company = d.company AND t.name = d.voucher_type) AS type_known,
    p.name IS NOT NULL AS party_known, p.parent_group AS party_group,
    EXISTS (SELECT 1 FROM trn_voucher v WHERE v.company = d.company AND NOT v.is_cancelled
            AND v.voucher_number = d.voucher_number) AS number_taken,
    coalesce(regexp_matches(d.date, '^[0-9]{8}$'), false) AS fmt_ok,
    try_strptime(d.date, '%Y%m%d') AS parsed
  FROM draft_vouchers d LEFT JOIN f ON f.draft_id = d.draft_id
  LEFT JOIN p ON p.company = d.company AND p.name = d.party_ledger),
r AS (
  SELECT draft_id, company, list_filter([
    CASE WHEN voucher_type IS NULL OR NOT regexp_matches(voucher_type, '\\S') THEN 'type_blank' END,
    CASE WHEN voucher_type IS NOT NULL AND regexp_matches(voucher_type, '\\S') AND NOT type_known THEN 'type_unknown' END,
    CASE WHEN NOT fmt_ok THEN 'date_format' END,
    CASE WHEN fmt_ok AND parsed IS NULL THEN 'date_invalid' END,
    CASE WHEN parsed IS NOT NULL AND (year(parsed) < 2000 OR year(parsed) > 2100) THEN 'date_range' END,
    CASE WHEN coalesce(any_blank, false) THEN 'ledger_blank' END,
    CASE WHEN coalesce(any_unknown, false) THEN 'ledger_unknown' END,
    CASE WHEN coalesce(any_bad, false) THEN 'amount_invalid' END,
    CASE WHEN NOT coalesce(any_bad, false) AND coalesce(total, 0) <> 0 THEN 'unbalanced' END,
    CASE WHEN party_ledger IS NOT NULL AND regexp_matches(party_ledger, '\\S') AND NOT party_known THEN 'party_unknown' END,
    CASE WHEN voucher_number IS NOT NULL AND regexp_matches(voucher_number, '\\S') AND number_taken THEN 'duplicate_number' END
  ], lambda x: x IS NOT NULL) AS errors,
  list_filter([CASE WHEN party_ledger IS NOT NULL AND regexp_matches(party_ledger, '\\S') AND party_known
                     AND coalesce(party_group NOT IN ('Sundry Debtors', 'Sundry Creditors'), true)
                    THEN 'party_not_trade' END], lambda x: x IS NOT NULL) AS warnings
  FROM j)
SELECT draft_id, company, errors, warnings, len(errors) = 0 AS valid FROM r
"""

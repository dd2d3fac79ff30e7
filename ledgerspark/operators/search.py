"""Text search over ledger names, narrations and parties.

Substring search uses ``ilike`` (``%`` and ``_`` in the text stay wildcards).
Fuzzy search ranks candidates by Jaccard similarity of character trigrams,
computed with array functions inside each row; the per-company top-k is a
ranked filter that Spark applies partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trigram_similarity


def _top(df: DataFrame, parts, order, limit: int) -> DataFrame:
    w = Window.partitionBy(*parts).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def search(ledgers: DataFrame, vouchers: DataFrame, text: str, limit: int = 20) -> DataFrame:
    """Ledgers, vouchers and parties whose text contains ``text``, case-insensitively.

    Kinds: ``ledger`` (id guid, text name), ``voucher`` (non-cancelled; id
    guid, text the narration when it matches, else the party) and ``party``
    (distinct matching parties; id and text the name).  Per company and kind
    the first ``limit`` by text, then id.
    """
    schema = "company string, kind string, id string, text string"
    if text is None or not text.strip():
        return ledgers.sparkSession.createDataFrame([], schema)
    pattern = f"%{text}%"
    led = (ledgers.filter(F.col("name").ilike(pattern))
           .select("company", F.lit("ledger").alias("kind"), F.col("guid").alias("id"),
                   F.col("name").alias("text")))
    live_v = vouchers.filter(~F.col("is_cancelled"))
    narr_hit = F.coalesce(F.col("narration").ilike(pattern), F.lit(False))
    party_hit = F.coalesce(F.col("party_ledger").ilike(pattern), F.lit(False))
    vch = (live_v.filter(narr_hit | party_hit)
           .select("company", F.lit("voucher").alias("kind"), F.col("guid").alias("id"),
                   F.when(narr_hit, F.col("narration")).otherwise(F.col("party_ledger")).alias("text")))
    party = (live_v.filter(party_hit).select("company", "party_ledger").distinct()
             .select("company", F.lit("party").alias("kind"), F.col("party_ledger").alias("id"),
                     F.col("party_ledger").alias("text")))
    found = led.unionByName(vch).unionByName(party)
    return _top(found, ["company", "kind"], [F.col("text").asc(), F.col("id").asc()], limit)


SEARCH_SQL = """
WITH f AS (
  SELECT company, 'ledger' AS kind, guid AS id, name AS text FROM mst_ledger WHERE name ILIKE '%steel%'
  UNION ALL
  SELECT company, 'voucher', guid,
         CASE WHEN coalesce(narration ILIKE '%steel%', false) THEN narration ELSE party_ledger END
  FROM trn_voucher WHERE NOT is_cancelled AND (narration ILIKE '%steel%' OR party_ledger ILIKE '%steel%')
  UNION ALL
  SELECT DISTINCT company, 'party', party_ledger, party_ledger FROM trn_voucher
  WHERE NOT is_cancelled AND party_ledger ILIKE '%steel%')
SELECT company, kind, id, text FROM (
  SELECT *, row_number() OVER (PARTITION BY company, kind ORDER BY text, id) rn FROM f) WHERE rn <= 20
"""


def fuzzy_search(ledgers: DataFrame, vouchers: DataFrame, text: str, limit: int = 20,
                 threshold: float = 0.3) -> DataFrame:
    """Ledger names and voucher parties ranked by substring match or trigram similarity.

    A candidate containing the lower-cased text scores 1.0; otherwise it needs
    a similarity above ``threshold``.  Per company the ``limit`` best by score,
    then name, then kind.
    """
    cands = (ledgers.select("company", F.lit("ledger").alias("kind"), "name").distinct()
             .unionByName(vouchers.filter(F.col("party_ledger").isNotNull())
                          .select("company", F.lit("party").alias("kind"), F.col("party_ledger").alias("name"))
                          .distinct()))
    needle = (text or "").lower()
    contains = F.lit(bool(needle)) & F.lower(F.col("name")).contains(F.lit(needle))
    similarity = trigram_similarity(F.col("name"), text or "")
    score = F.when(contains, F.lit(1.0)).otherwise(similarity)
    hits = (cands.filter(F.col("name").isNotNull())
            .select("company", "kind", "name", score.alias("score"))
            .filter(F.col("score") > threshold))
    return _top(hits, ["company"], [F.col("score").desc(), F.col("name").asc(), F.col("kind").asc()], limit)


FUZZY_SEARCH_SQL = """
WITH c AS (
  SELECT DISTINCT company, 'ledger' AS kind, name FROM mst_ledger WHERE name IS NOT NULL
  UNION
  SELECT DISTINCT company, 'party', party_ledger FROM trn_voucher WHERE party_ledger IS NOT NULL),
t AS (SELECT *, '  ' || lower(name) || ' ' AS s FROM c),
g AS (SELECT *, list_distinct(list_transform(range(1, length(s) - 1), lambda i: substring(s, i, 3))) AS tg FROM t),
q AS (SELECT list_distinct(list_transform(range(1, length(s) - 1), lambda i: substring(s, i, 3))) AS qg
      FROM (SELECT '  ' || lower('Shree Hardware Pune') || ' ' AS s)),
sc AS (SELECT company, kind, name,
         CASE WHEN contains(lower(name), lower('Shree Hardware Pune')) THEN 1.0
              ELSE len(list_intersect(tg, qg)) / len(list_distinct(list_concat(tg, qg))) END AS score
       FROM g, q)
SELECT company, kind, name, CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY score DESC, name, kind) rn
  FROM sc WHERE score > 0.3) WHERE rn <= 20
"""

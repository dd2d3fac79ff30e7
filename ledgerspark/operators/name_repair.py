"""Ledger names that no master has, each with the most similar one that exists.

Names are compared by their character trigrams, every unknown name with every
ledger of its company.  At a low threshold no filter leaves out many of these
pairs, so no row is made for a pair.  Unknown names and ledgers are cut into
blocks, every two blocks of a company meet in one group, and there the shared
trigrams are counted from lists of the ledgers that have each trigram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trigrams

#: Names in a block, on average: what one group holds at once of either side.
BLOCK_NAMES = 5000


def used_names(vouchers: DataFrame, drafts: DataFrame, claims: DataFrame) -> DataFrame:
    """(company, name, uses): how often each party and posting name occurs; blank names are left out."""
    parts = [claims.select("company", F.col("supplier_name").alias("name"))]
    for df in (vouchers, drafts):
        parts.append(df.select("company", F.explode(F.concat(F.array("party_ledger"), F.coalesce(
            F.col("ledger_entries.ledger_name"), F.array().cast("array<string>")))).alias("name")))
    return (parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(~F.col("name").rlike(r"^\s*$"))
            .groupBy("company", "name").agg(F.count(F.lit(1)).alias("uses")))


def _closest(threshold: float):
    """A function for two blocks of a company: the ledger closest to each unknown name, or null."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def closest(unknown: pa.Table, ledgers: pa.Table) -> pa.Table:
        # Of equally similar ledgers the first one counts, which is the smallest name.
        ledgers = ledgers.sort_by("name")
        grams = pa.chunked_array([*ledgers["grams"].chunks, *unknown["grams"].chunks], ledgers["grams"].type).combine_chunks()
        sizes = pc.list_value_length(grams).to_numpy(zero_copy_only=False)
        ends, n = np.cumsum(sizes), len(ledgers)
        codes = grams.flatten().dictionary_encode()
        kinds, codes = len(codes.dictionary), codes.indices.to_numpy()
        cut = ends[n - 1] if n else 0
        # The ledgers with trigram g are having[first[g]:first[g + 1]].
        having = np.repeat(np.arange(n), sizes[:n])[np.argsort(codes[:cut], kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.bincount(codes[:cut], minlength=kinds))]).tolist()
        best, scores = np.zeros(len(unknown), np.int64), np.zeros(len(unknown))
        for k in range(len(unknown) if n else 0):
            own = codes[ends[n + k] - sizes[n + k]:ends[n + k]].tolist()
            shared = np.bincount(np.concatenate([having[first[g]:first[g + 1]] for g in own]), minlength=n)
            score = shared / (sizes[:n] + len(own) - shared)
            best[k] = score.argmax()
            scores[k] = score[best[k]]
        missing = scores <= threshold
        return pa.table({
            "company": unknown["company"], "name": unknown["name"], "uses": unknown["uses"],
            "ledger": ledgers["name"].take(pa.array(best, mask=missing)), "score": pa.array(scores, mask=missing)})

    return closest


def match_orphan_names(used: DataFrame, ledgers: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The names of ``used`` (company, name, uses) without a ledger, with ``suggestion`` and ``score``.

    The suggestion is the company's ledger name with the highest trigram
    similarity above ``threshold``, of equal ones the smallest; null if there is none.
    """
    known = ledgers.select("company", "name").filter("company is not null and name is not null").distinct()
    orphans = used.join(known, ["company", "name"], "left_anti")

    def blocks(names: DataFrame, count: str) -> DataFrame:
        return names.groupBy("company").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NAMES).cast("int").alias(count))

    # Companies without ledgers keep their unknown names; ledgers of companies without unknown names are not needed.
    sizes = F.broadcast(blocks(orphans, "orphan_block").join(blocks(known, "ledger_block"), "company", "left"))

    def dealt(names: DataFrame, own: str, other: str, how: str):
        """Each name in its own block, once for every block of the other side."""
        others = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
        return (names.withColumn("grams", trigrams(F.col("name"))).join(sizes, "company", how)
                .withColumn(own, F.pmod(F.xxhash64("name"), F.coalesce(own, F.lit(1))).cast("int"))
                .withColumn(other, F.explode(others)).groupBy("company", "orphan_block", "ledger_block"))

    found = (dealt(orphans, "orphan_block", "ledger_block", "left")
             .cogroup(dealt(known, "ledger_block", "orphan_block", "inner"))
             .applyInArrow(_closest(threshold), "company string, name string, uses long, ledger string, score double"))
    best = F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("minus"), "ledger")))
    return (found.groupBy("company", "name").agg(F.first("uses").alias("uses"), best.alias("best"))
            .select("company", "name", "uses", F.col("best.ledger").alias("suggestion"), (-F.col("best.minus")).alias("score")))


MATCH_ORPHAN_NAMES_SQL = """
WITH u AS (
  SELECT company, party_ledger AS name FROM trn_voucher
  UNION ALL SELECT company, unnest(ledger_entries).ledger_name FROM trn_voucher
  UNION ALL SELECT company, party_ledger FROM draft_vouchers
  UNION ALL SELECT company, unnest(ledger_entries).ledger_name FROM draft_vouchers
  UNION ALL SELECT company, supplier_name FROM supplier_claims),
l AS (SELECT DISTINCT company, name FROM mst_ledger WHERE name IS NOT NULL),
o AS (SELECT company, name, count(*) AS uses FROM u WHERE trim(name) <> ''
      AND NOT EXISTS (SELECT 1 FROM l WHERE l.company = u.company AND l.name = u.name) GROUP BY 1, 2),
og AS (SELECT *, '  ' || lower(name) || ' ' AS s FROM o),
lg AS (SELECT *, '  ' || lower(name) || ' ' AS s FROM l),
a AS (SELECT company, name, list_distinct(list_transform(range(1, length(s) - 1), lambda i: substring(s, i, 3))) AS g FROM og),
b AS (SELECT company, name, list_distinct(list_transform(range(1, length(s) - 1), lambda i: substring(s, i, 3))) AS g FROM lg),
p AS (SELECT a.company, a.name, b.name AS ledger,
             len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g))) AS score
      FROM a JOIN b ON a.company = b.company),
r AS (SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY score DESC, ledger) AS rn FROM p WHERE score > 0.3)
SELECT o.company, o.name, o.uses, r.ledger AS suggestion, r.score
FROM o LEFT JOIN r ON r.company = o.company AND r.name = o.name AND r.rn = 1
"""

"""The chart of accounts as a tree: groups resolved to their top-level group.

A group names its parent by name within its company; ``Primary`` marks the
top.  The closure is computed by pointer jumping: every round each open group
replaces its pointer with its pointer's pointer, so a chain of depth ``d``
resolves in about ``log2(d)`` rounds whatever its length, and a cycle shows
itself as a distance that outgrows the number of groups in the company.
Each round is one equi-join; the state is checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import latest_by_name, money, sum_if, sum_money
from ..session import shared_dir

ROOT_PARENT = "Primary"
UNRESOLVED = "(unresolved)"


def _cut(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)


def group_hierarchy(groups: DataFrame) -> DataFrame:
    """One row per group: root name, depth, and broken or cyclic flags.

    Parents resolve by exact name within the company; duplicate names pick the
    highest alter_id, then the greatest guid.
    """
    nodes = groups.select("company", "guid", "name", "parent")
    parents = latest_by_name(groups.select("company", "guid", "name", "alter_id")).select(
        "company", F.col("name").alias("parent"), F.col("guid").alias("parent_guid"))
    sizes = groups.groupBy("company").agg(F.count(F.lit(1)).alias("n_groups"))

    # kind: 'root' (target = root name, dist = depth), 'broken' (dist = steps
    # taken before the missing parent) or 'open' (target = ancestor guid).
    start = (nodes.join(parents, ["company", "parent"], "left")
             .join(sizes, "company")
             .select("company", "guid", "name", "n_groups",
                     F.when(F.col("parent") == ROOT_PARENT, "root")
                     .when(F.col("parent_guid").isNull(), "broken")
                     .otherwise("open").alias("kind"),
                     F.when(F.col("parent") == ROOT_PARENT, F.col("name"))
                     .when(F.col("parent_guid").isNotNull(), F.col("parent_guid"))
                     .alias("target"),
                     F.when(F.col("parent") == ROOT_PARENT, F.lit(0))
                     .when(F.col("parent_guid").isNull(), F.lit(0))
                     .otherwise(F.lit(1)).cast("long").alias("dist")))
    state = _cut(start)
    while True:
        is_open = (F.col("kind") == "open") & (F.col("dist") <= F.col("n_groups"))
        if state.filter(is_open).limit(1).count() == 0:
            break
        hop = state.select("company", F.col("guid").alias("target"),
                           F.col("kind").alias("t_kind"), F.col("target").alias("t_target"),
                           F.col("dist").alias("t_dist"))
        stepped = state.join(hop, ["company", "target"], "left")
        advance = is_open & F.col("t_kind").isNotNull()
        state = _cut(stepped.select(
            "company", "guid", "name", "n_groups",
            F.when(advance, F.col("t_kind")).otherwise(F.col("kind")).alias("kind"),
            F.when(advance, F.col("t_target")).otherwise(F.col("target")).alias("target"),
            F.when(advance, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist")))
    cyclic = (F.col("kind") == "open")
    return state.select(
        "company", "guid", "name",
        F.when(F.col("kind") == "root", F.col("target")).alias("root"),
        F.when(F.col("kind") == "root", F.col("dist"))
        .when(F.col("kind") == "broken", F.col("dist")).cast("int").alias("depth"),
        (F.col("kind") == "broken").alias("broken"),
        cyclic.alias("cyclic"))


def balance_by_primary_group(ledgers: DataFrame, groups: DataFrame) -> DataFrame:
    """Closing balances rolled up to each ledger's top-level group.

    The resolved hierarchy is per group (small); ledgers join it by
    (company, group name) after duplicate group names are reduced.
    """
    roots = group_hierarchy(groups)
    named = (roots.join(groups.select("company", "guid", "alter_id"), ["company", "guid"])
             .groupBy("company", "name")
             .agg(F.max_by("root", F.struct("alter_id", "guid")).alias("root")))
    joined = ledgers.join(named.withColumnRenamed("name", "parent_group"),
                          ["company", "parent_group"], "left")
    root = F.coalesce(F.col("root"), F.lit(UNRESOLVED)).alias("root")
    return joined.groupBy("company", root).agg(
        F.count(F.lit(1)).alias("ledgers"),
        sum_if(F.col("closing_balance") > 0, "closing_balance").alias("debit"),
        money(-sum_if(F.col("closing_balance") < 0, "closing_balance")).alias("credit"),
        sum_money("closing_balance").alias("net"))


GROUP_HIERARCHY_SQL = """
WITH RECURSIVE pick AS (
  SELECT company, name, guid FROM (
    SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn
    FROM mst_group) WHERE rn = 1),
walk(company, start_guid, cur_guid, cur_parent, depth, path, done) AS (
  SELECT company, guid, guid, parent, 0, [guid], false FROM mst_group
  UNION ALL
  SELECT w.company, w.start_guid, p.guid, g.parent, w.depth + 1, list_append(w.path, p.guid),
         list_contains(w.path, p.guid)
  FROM walk w JOIN pick p ON p.company = w.company AND p.name = w.cur_parent
  JOIN mst_group g ON g.guid = p.guid
  WHERE w.cur_parent <> 'Primary' AND NOT w.done),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_guid ORDER BY depth DESC) rn FROM walk)
  WHERE rn = 1)
SELECT g.company, g.guid, g.name,
       CASE WHEN NOT l.done AND l.cur_parent = 'Primary'
            THEN (SELECT name FROM mst_group x WHERE x.guid = l.cur_guid) END AS root,
       CAST(CASE WHEN l.done THEN NULL ELSE l.depth END AS INTEGER) AS depth,
       (NOT l.done AND l.cur_parent <> 'Primary') AS broken,
       l.done AS cyclic
FROM mst_group g JOIN last l ON l.start_guid = g.guid
"""

BALANCE_BY_PRIMARY_GROUP_SQL = GROUP_HIERARCHY_SQL.replace("SELECT g.company, g.guid, g.name,", """, h AS (
SELECT g.company, g.guid, g.name, g.alter_id,""", 1).rstrip() + """),
r AS (SELECT company, name, root FROM (
        SELECT *, row_number() OVER (PARTITION BY company, name ORDER BY alter_id DESC, guid DESC) rn FROM h)
      WHERE rn = 1)
SELECT l.company, coalesce(r.root, '(unresolved)') AS root, count(*) AS ledgers,
       CAST(coalesce(sum(closing_balance) FILTER (WHERE closing_balance > 0), 0) AS DECIMAL(18,4)) AS debit,
       CAST(-coalesce(sum(closing_balance) FILTER (WHERE closing_balance < 0), 0) AS DECIMAL(18,4)) AS credit,
       CAST(coalesce(sum(closing_balance), 0) AS DECIMAL(18,4)) AS net
FROM mst_ledger l LEFT JOIN r ON r.company = l.company AND r.name = l.parent_group
GROUP BY 1, 2
"""

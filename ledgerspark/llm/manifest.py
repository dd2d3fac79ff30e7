"""A Merkle manifest of a dataset, with proofs that single documents belong to it.

Each document is a leaf.  The leaves of a group (such as a source) stand in
ascending order of their whole-number ids; runs of 16 neighbours are hashed
into one node until one is left, and the groups' nodes are reduced in the same
way to one root.

No leaf is sorted to find its place.  Every group has bitmaps of its ids, one
for each block of 32,768 ids, and a directory of how many rows earlier blocks
hold.  A leaf's place is the directory's entry for its block and the number of
bits set below its own.  Each node then goes to a slot of its run by place, so
that a level is one aggregation over small keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import prefix_sums, save

RUN = 16
BLOCK_BITS = 15


def row_hash(*values: Column) -> Column:
    """SHA-256 (hex) of columns; each as ``-`` if null, else as its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def leaf_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, leaf, ...) with ``place`` (from 0 within its group) and ``n`` (the group's leaves).

    Rows without id come first.  Equal ids are ordered by their leaf.
    """
    block, bit = F.shiftright("id", BLOCK_BITS), F.col("id").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    rows = leaves.withColumn("block", F.struct("group", block.alias("block"))).withColumn("bit", bit)
    bitmaps = save(rows.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"), F.count(F.lit(1)).alias("rows")),
                   "id-bitmaps")
    counts = bitmaps.select("block", "block.group", F.col("block.block").alias("number"), "rows")
    totals = bitmaps.groupBy(F.struct("block.group").alias("own")).agg(F.sum("rows").alias("n"))
    directory = (prefix_sums(counts, "group", ["number"], "rows").withColumn("own", F.struct("group"))
                 .join(totals, "own").select("block", F.col("before").alias("earlier"), "n"))
    blocks = bitmaps.withColumn("repeats", F.col("rows") != F.bitmap_count("bits")).join(directory, "block")
    # In a bitmap, bit b is bit b % 8 of byte b / 8.
    whole = F.bitmap_count(F.substring(F.col("bits"), F.lit(1), F.shiftright("bit", 3).cast("int")))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.shiftright("bit", 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    below = F.bit_count(byte.bitwiseAND((F.pow(F.lit(2), F.col("bit") % 8) - 1).cast("int")))
    found = rows.join(blocks.filter("not repeats"), "block").withColumn("place", F.col("earlier") + whole + below)
    # Blocks in which ids repeat or are missing are numbered row by row.
    crowded = rows.join(blocks.filter("repeats").select("block", "earlier", "n"), "block").withColumn("one", F.lit(1))
    numbered = prefix_sums(crowded, "block", ["id", "leaf"], "one").withColumn("place", F.col("earlier") + F.col("before"))
    kept = [*leaves.columns, "place", "n"]
    return found.select(*kept).unionByName(numbered.select(*kept))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Reduce ``nodes`` (tree, place, n, digest, item) level by level until every tree has one node.

    Each level has a row for every run: ``tree``, ``place`` (of the run's own
    node), ``n`` (nodes in the level below), ``slots`` and ``digest``.  A tree
    that is down to one node keeps it as it is.
    """
    levels, widest = [], nodes.agg(F.max("n")).first()[0] or 0
    while widest > 1 or not levels:
        slots = F.map_from_entries(F.collect_list(F.struct((F.col("place") % RUN).alias("slot"), F.struct("digest", "item"))))
        runs = (nodes.groupBy("tree", "n", F.shiftright("place", 4).alias("run")).agg(slots.alias("filled"))
                .select("tree", "n", F.col("run").alias("place"), F.transform(
                    F.sequence(F.lit(0), F.size("filled") - 1), lambda k: F.col("filled")[k.cast("long")]).alias("slots")))
        joined = F.sha2(F.array_join("slots.digest", ""), 256)
        runs = save(runs.withColumn("digest", F.when(F.col("n") > 1, joined).otherwise(F.col("slots")[0]["digest"])), "runs")
        levels.append(runs)
        nodes = runs.select("tree", "place", F.ceil(F.col("n") / RUN).alias("n"), "digest", F.lit(None).cast("int").alias("item"))
        widest = -(-widest // RUN)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes of all trees with the siblings on their way up.

    ``tops`` has the way on from each tree's last node: ``tree``, ``place`` 0,
    ``path`` and further columns that all nodes of the tree take over.
    """
    taken = [c for c in tops.columns if c not in ("tree", "place", "path")]
    for runs in reversed(levels):
        digests = F.col("slots.digest")
        own = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("slot")), "").alias("left"),
                       F.array_join(F.slice(digests, F.col("slot") + 2, F.lit(RUN)), "").alias("right"))
        path = F.when(F.col("n") > 1, F.concat(F.array(own), F.col("path"))).otherwise(F.col("path"))
        tops = (runs.drop("digest").join(tops, ["tree", "place"])
                .select("tree", "place", "n", "slots", "path", *taken, F.posexplode("slots").alias("slot", "node"))
                .select("tree", (F.col("place") * RUN + F.col("slot")).alias("place"), path.alias("path"), *taken,
                        F.col("node.digest").alias("digest"), F.col("node.item").alias("item")))
        if runs is not levels[0]:
            tops = tops.drop("digest", "item")
    return tops


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves``: a whole-number ``id``, a ``group`` and the ``leaf`` (hex SHA-256) of every document.

    Returns ``id``, ``group``, ``leaf``, any further columns as struct
    ``item``, the group's ``subroot``, the dataset's ``root`` and the ``path``:
    for each level from the leaf up, the digests ``left`` and ``right`` of it,
    each joined without a separator.  Groups are ordered with null first, and
    rows without id come first in theirs.  Repeated rows are leaves of their
    own.  An empty table gives an empty manifest.
    """
    more = [c for c in leaves.columns if c not in ("id", "group", "leaf")]
    rows = save(leaves.select(F.col("id").cast("long").alias("id"), "group", "leaf",
                              F.struct(F.lit(None).cast("int").alias("_"), *more).alias("item")), "leaves")
    nodes = leaf_places(rows).select(F.struct("group").alias("tree"), "place", "n", F.col("leaf").alias("digest"),
                                     F.struct("id", "item").alias("item"))
    group_levels = _climb(nodes)
    subroots = group_levels[-1].select(F.lit(0).alias("all"), F.col("tree").alias("item"), "digest", F.lit(1).alias("one"))
    placed = prefix_sums(subroots, "all", ["item"], "one")
    n_groups = F.count(F.lit(1)).over(Window.partitionBy())
    crown_levels = _climb(placed.select(F.col("all").alias("tree"), F.col("before").alias("place"), n_groups.alias("n"),
                                        "digest", "item"))
    siblings = "array<struct<left:string,right:string>>"
    root = crown_levels[-1].select("tree", "place", F.array().cast(siblings).alias("path"), F.col("digest").alias("root"))
    groups = _descend(crown_levels, root).select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                                                 "root", F.col("digest").alias("subroot"))
    found = _descend(group_levels, groups)
    return found.select("item.id", "tree.group", F.col("digest").alias("leaf"), F.col("item.item").dropFields("_").alias("item")
                        if more else F.lit(None).alias("item"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_hash(path: Column) -> Column:
    """One SHA-256 over all siblings of ``path``, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def verify_documents(manifest: DataFrame, leaf: Column) -> DataFrame:
    """``manifest`` with the root that ``leaf``, computed anew, leads to, and whether it is the manifest's own."""
    folded = manifest.withColumn("folded_root", fold(leaf, F.col("path")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))

"""Near-duplicate texts by SimHash fingerprints at most two bits apart.

The search has two steps, neither of which pairs up the members of a group:

1. **Pigeonring filter.**  The 64 bits form a ring of eight segments.  If two
   fingerprints differ in at most two bits, some chain of consecutive segments
   keeps its running count of differences within a quarter bit per segment:
   none in the first three segments, one at most up to the seventh.  So they
   share the first three segments and three of the next four.  Fingerprints go
   on that share the first three with another one, and of these the ones that
   share all six: 48 bits, which unrelated fingerprints hardly ever do.
2. **Hamming check.**  Two fingerprints differ in at most two bits exactly if
   flipping at most one bit of each can make them equal.  Every candidate is
   listed under its 65 such neighbours; all that meet at a neighbour are within
   two bits of each other, and there are never more than 65 of them.

Exact copies count once, so a group of any size costs one fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import map_batches, save

SEED = 42
SEGMENTS = 8


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[shingle_words - 1:].tolist()) if len(words) > shingle_words else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (long) for every row."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches):
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return rows.transform(map_batches, run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def chain_candidates(prints: DataFrame) -> DataFrame:
    """The distinct values of column ``fingerprint`` that pass the pigeonring filter with another one."""
    one = F.col("fingerprint")
    width = 64 // SEGMENTS
    turned = [F.shiftleft(one, i * width).bitwiseOR(F.shiftrightunsigned(one, 64 - i * width)) if i else one
              for i in range(SEGMENTS)]
    chains = F.explode(F.array(*[F.struct(F.lit(i).alias("start"), x.alias("bits")) for i, x in enumerate(turned)]))
    listed = prints.select("fingerprint", chains.alias("chain")).select("fingerprint", "chain.*")
    listed = _shared(listed, ["start", F.shiftrightunsigned("bits", 64 - 3 * width)])
    # Of the fourth to seventh segment, each may be the one with a difference; the eighth is not part of the chain.
    masks = [F.struct(F.lit(k).alias("open"), F.col("bits").bitwiseAND(F.lit(_segments({*range(7)} - {k}))).alias("bits"))
             for k in range(3, 7)]
    listed = listed.select("fingerprint", "start", F.explode(F.array(*masks)).alias("chain"))
    return _shared(listed, ["start", F.col("chain")]).select("fingerprint").distinct()


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``fingerprint`` at most two bits apart.

    Values within two bits of each other are connected through a common third
    one at most; not every such pair is listed.
    """
    candidates = chain_candidates(prints)
    flips = F.array(F.lit(0).cast("long"), *[F.lit(np.uint64(1 << i).astype(np.int64).item()) for i in range(64)])
    met = (candidates.select("fingerprint", F.explode(flips).alias("flip"))
           .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting"))
           .agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1))
    return (met.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
            .filter("a != b").distinct())


def _shared(listed: DataFrame, key: list) -> DataFrame:
    """The rows whose key another fingerprint has too."""
    listed = listed.withColumn("key", F.struct(*key))
    shared = (listed.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .filter("a != b").select("key"))
    return listed.join(shared, "key", "left_semi").drop("key")


def _segments(chosen: set[int]) -> int:
    """A signed 64-bit mask of whole segments, counted from the highest bits."""
    width = 64 // SEGMENTS
    mask = sum(((1 << width) - 1) << 64 - width * (k + 1) for k in chosen)
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """Columns ``id``, ``fingerprint`` and ``component_id``, one row per row of ``docs``.

    Rows whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own
    included.  Null and empty texts have fingerprint 0 and are linked like any
    other.  Rows with equal ids are one node of the graph.  A row without id
    takes the component of its fingerprint, which is null if no row with an id
    has it.  An empty table gives an empty result.
    """
    prints = save(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    first = distinct.filter("first_id is not null")
    links = near_fingerprints(first.select("fingerprint"))
    edges = (links.join(first.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a")), "a")
             .join(first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b")), "b")
             .select("id_a", "id_b"))
    # An id that several rows share ties their fingerprints together.
    tied = (prints.groupBy("id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y"))
            .filter("id is not null and x != y").select("id"))
    edges = edges.unionByName(prints.join(tied, "id").join(first, "fingerprint")
                              .select(F.col("id").alias("id_a"), F.col("first_id").alias("id_b")))
    components = connected_components(edges)
    labels = (distinct.join(components, F.col("first_id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group: the one with the group's smallest id.

    Rows without id stay, and so do all rows that share the kept id.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words)
    dropped = groups.filter("id != component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

"""Near-duplicate vectors by cosine, found with cross-polytope hashing.

Vectors are rotated by sign flips and fast Hadamard transforms; the hash of a
rotation is the signed axis nearest to the vector.  Three rotations make one
bucket of a table, and each vector is also listed in its next best bucket
(multiprobe).  Every pair that meets in a bucket is checked by its exact
cosine.  Equal vectors are compared once, and large buckets are cut into
blocks that tasks compare two by two, so no bucket has to fit into one task.
Tasks return sums and spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import map_batches, save, with_fields

ROTATIONS = 3
HASHES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (their length a power of two) through the fast Walsh-Hadamard transform."""
    step = 1
    while step < x.shape[1]:
        halves = x.reshape(len(x), -1, 2, step)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(x.shape)
        step *= 2
    return x


def buckets(vectors: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """Two bucket numbers for each row and table: the nearest and the next best one."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng([seed, size])
    rows, out = np.arange(len(vectors)), np.empty((len(vectors), tables, 2), np.int64)
    for table in range(tables):
        code, cheapest, other = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.inf), None
        for _ in range(HASHES):
            turned = padded
            for _ in range(ROTATIONS):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], size))
            turned = turned / np.linalg.norm(turned, axis=1, keepdims=True)
            best, next_best = np.argsort(-np.abs(turned), axis=1)[:, :2].T
            loss = np.abs(turned[rows, best]) - np.abs(turned[rows, next_best])
            axis, next_axis = (2 * k + (turned[rows, k] < 0) for k in (best, next_best))
            probe = code * 2 * size + next_axis
            other = probe if other is None else np.where(loss < cheapest, probe, other * 2 * size + axis)
            cheapest, code = np.minimum(cheapest, loss), code * 2 * size + axis
        out[:, table, 0], out[:, table, 1] = code, other
    return out


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       min_cosine: float = 0.95, tables: int = 8, block_rows: int = 2048,
                       seed: int = 7) -> DataFrame:
    """Columns ``id``, ``n_links`` and ``component_id``, one row per row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``
    that the hashing finds; ``component_id`` is the smallest id reachable over
    links, the row's own included.  Vectors that are null, empty, zero or hold
    null or non-finite numbers have no links, and only vectors of equal length
    are compared.  Repeated rows count each.  An empty table gives an empty
    result.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(fine & F.exists(vector, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.when(usable, vector).alias("vector"))
    classes = rows.filter("vector is not null").groupBy("vector").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes = save(_hashed(classes.withColumn("class", F.xxhash64("vector", F.lit(seed))), tables, seed),
                   "vector-classes")

    listed = (classes.select("class", F.size("vector").alias("size"), F.posexplode("codes").alias("at", "code"))
              .select("class", F.struct("size", F.floor(F.col("at") / 2).alias("table"), "code").alias("bucket")))
    blocks = (listed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("bucket", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.col("class"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))
    dealt = (listed.join(blocks, "bucket").select("class", "bucket", own.alias("own"), F.explode(pairs).alias("pair"))
             .join(classes.select("class", "copies", "vector", "codes"), "class")
             .select("bucket.table", "bucket.code", F.xxhash64("bucket", "pair").alias("block"),
                     (F.col("pair.i") != F.col("pair.j")).alias("two"), "own", "class", "copies", "vector", "codes"))
    found = save(dealt.repartition("block").sortWithinPartitions("block")
                 .transform(map_batches, lambda batches: _compare(batches, min_cosine), "class long, links long, root long"),
                 "vector-links")

    first = classes.select("class", "first_id")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    edges = (found.select("class", "root").distinct().join(first, "class")
             .join(first.select(F.col("class").alias("root"), F.col("first_id").alias("root_id")), "root")
             .select("first_id", "root_id"))
    labels = (classes.join(links, "class", "left")
              .join(connected_components(edges), F.col("first_id") == F.col("node"), "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    return rows.join(labels, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def _hashed(classes: DataFrame, tables: int, seed: int) -> DataFrame:
    """``classes`` with ``codes``: the nearest and the next best bucket in each table, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            codes: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                at = [k for k, v in enumerate(vectors) if len(v) == size]
                found = buckets(_unit(np.array([vectors[k] for k in at])), tables, seed)
                for k, row in zip(at, found.reshape(len(at), -1).tolist()):
                    codes[k] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "codes"])

    return classes.transform(map_batches, run, with_fields(classes, codes="array<long>"))


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` at length one; scaled first, so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each block; the rows of a block arrive one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            if held and start < end and held[0].column("block")[0].as_py() != block[start]:
                yield from _links(pa.Table.from_batches(held), min_cosine)
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield from _links(pa.Table.from_batches(held), min_cosine)


def _links(rows: pa.Table, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links inside one block, or between two blocks, of a bucket.

    A pair that also meets in an earlier bucket is left to that one, so that it
    counts once.
    """
    if len(rows) < 2:
        return
    column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
    table, code = column["table"][0].as_py(), column["code"][0].as_py()
    x = _unit(column["vector"].flatten().to_numpy().reshape(len(rows), -1))
    a, b = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
    if column["two"][0].as_py():
        own = column["own"].to_numpy()
        a, b = (v[own[a] != own[b]] for v in (a, b))
    codes = column["codes"].flatten().to_numpy().reshape(len(rows), -1, 2)
    for other in range(table + 1):
        p, q = codes[a, other], codes[b, other]
        met = (p[:, :, None] == q[:, None, :]) & ((p < code)[:, :, None] | (other < table))
        new = ~met.any(axis=(1, 2))
        a, b = a[new], b[new]
    if not len(a):
        return
    copies = column["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root = np.arange(len(rows))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            break
        root = low
    classes, at = column["class"].to_numpy(), np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays([pa.array(classes[at]), pa.array(links[at].astype(np.int64)),
                                      pa.array(classes[root[at]])], ["class", "links", "root"])

"""Mixing sources to target weights by systematic sampling.

Each source gets a target size by its weight.  All documents of a source are
then expected in ``target / size`` copies.  Put in order, their expected copies
are summed up; with one random offset added, a document is taken once for each
whole number that its share of the sum crosses.

Documents stand in order of their size.  The words taken from a source then
differ from its target by less than its longest document has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import pack, prefix_sums, save


def source_targets(sizes: DataFrame, max_copies: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size, weight) with the column ``target``.

    The sum of all sizes is shared by weight.  No target passes ``max_copies``
    times its source's size; what a source cannot take is shared among the
    others by weight.  In order of how soon their weight fills them, the full
    sources come first; the level that the others reach follows from what these
    leave.  The table has one row for each source.
    """
    full = F.col("source_size") * F.lit(float(max_copies))
    by_level = Window.orderBy(full / F.col("weight"), "source")
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(later)
    return (sizes.withColumn("open_level", F.when(full / F.col("weight") >= level, level))
            .withColumn("level", F.max("open_level").over(Window.partitionBy()))
            .withColumn("target", F.when(F.col("open_level").isNull(), full).otherwise(F.col("level") * F.col("weight")))
            .drop("open_level", "level"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_col: str = "doc_id",
                source_col: str = "source", size_col: str = "size", max_copies: float = 3.0, seed: int = 42,
                draws: int = 32) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Sources take the weights in turn, in order of their names and null last;
    rows without a source form one of their own.  ``copies`` is how often the
    mix takes the row, ``max_copies`` times at most (rounded up).  A null size
    counts as 0; a source without any words has the target 0 and gives no
    copies.  Rows with equal ids count one by one.  The same rows and seed
    always give the same mix.

    Each source has one offset: of ``draws`` random ones, the one whose copies
    come nearest to the target, which matters to sources of few documents.
    """
    rows = docs.select(pack(docs).alias("row"), F.col(f"`{source_col}`").alias("source"),
                       F.coalesce(F.col(f"`{size_col}`"), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.col(f"`{id_col}`"), F.lit(seed)).alias("shuffled"), F.lit(1).alias("one"))
    placed = save(prefix_sums(rows, "source", ["size", "shuffled"], "one"), "placed")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = (placed.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (turn % len(weights) + 1).cast("int"))))
    # Tables with one row for each source: Spark sends them along if their size allows.
    targets = save(source_targets(sizes, max_copies).select(F.struct("source").alias("of"), "source_size", "target"), "targets")
    mixed = placed.withColumn("of", F.struct("source")).join(targets, "of")
    offsets = [F.pmod(F.xxhash64("of", F.lit(seed), F.lit(k)), F.lit(1 << 20)) / float(1 << 20) for k in range(draws)]
    misses = F.array(*[F.abs(F.sum(F.col("size") * _copies(x, max_copies)) - F.first("target")) for x in offsets])
    chosen = save(mixed.groupBy("of").agg(misses.alias("misses")).select("of", F.array(*offsets)[
        F.array_position("misses", F.array_min("misses")).cast("int") - 1].alias("offset")), "offsets")
    return mixed.join(chosen, "of").select("row", "size", "source_size", "target",
                                           _copies(F.col("offset"), max_copies).alias("copies"))


def _copies(offset: Column, max_copies: float) -> Column:
    """How many whole numbers lie between the sums of expected copies before and after a row."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor(share * (F.col("before") + 1) + offset) - F.floor(share * F.col("before") + offset)
    return F.least(crossed, F.ceil(F.lit(float(max_copies)))).cast("long")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each row as often as it was taken."""
    taken = mixed.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return taken.select("row.*")

"""Connected components of a large graph as Spark joins.

Alternating star contraction: each round first points every node's larger
neighbours at its smallest one, then every node's smaller neighbours at the
smallest of them.  The edge list never grows, and the rounds needed rise with
the logarithm of a component's diameter.  When nothing changes any more, every
component is one star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node that has an edge to another one.

    ``edges`` has two columns of node ids; direction, repetition and loops do
    not matter, and edges with a null end are ignored.  ``component`` is the
    smallest node id of the component.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    stars = save(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                 .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    before, now = None, _state(stars)
    while now != before and now[0]:
        both = stars.unionByName(stars.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
        low = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
        large = (both.join(low, "hi").filter(F.col("lo") > F.col("hi"))
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())
        low = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(low, "hi").filter(F.col("lo") != F.col("root"))
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
        stars = save(small.unionByName(low.withColumnRenamed("root", "lo")).distinct(), "edges")
        before, now = now, _state(stars)
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))


def _state(stars: DataFrame) -> tuple:
    """A small fingerprint of the edge set."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

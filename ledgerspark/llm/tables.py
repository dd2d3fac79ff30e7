"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ..session import fresh_path

_shipped: set[str] = set()


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it as read back.

    This cuts the lineage with a copy that every executor can read again
    after another executor was lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def pack(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that added columns cannot clash with their names."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def with_fields(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with further fields, given as name and type."""
    return StructType([*df.schema.fields, *[StructField(name, DataType.fromDDL(kind)) for name, kind in kinds.items()]])


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``DataFrame.mapInArrow`` for functions of this package, which Python workers get sent if need be."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def ship_package(spark: SparkSession) -> None:
    """Send this library to the Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="library-")) / f"{root.name}.zip"
        with ZipFile(archive, "w") as out:
            for file in root.rglob("*.py"):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)


def prefix_sums(df: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """``df`` with the column ``before``: the sum of ``value`` over the rows that precede a row in its group.

    ``value`` is a whole number of 0 or more that fits a long, and ``group`` may
    be null.  Rows are dealt by ranges of (group, order), so that a group of any
    size is spread over many tasks; only one sum for each group and task meets
    in one place.  The dealt rows are written, because ranges are drawn anew in
    each run.
    """
    names = [F.col(f"`{c}`") for c in (group, *order)]

    def run(batches):
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(value)
            ends = pc.cumulative_sum(values, start=total)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.subtract(ends, values), pa.array([part] * len(batch), pa.int32())],
                [*batch.schema.names, "before", "part"])
            total = ends[-1].as_py() if len(ends) else total

    dealt = save(df.withColumn(value, F.col(f"`{value}`").cast("long")).repartitionByRange(*names)
                 .sortWithinPartitions(*names).transform(
                     lambda rows: map_batches(rows, run, with_fields(rows, before="long", part="int"))), "prefix-sums")
    key = F.struct(F.col(f"`{group}`"))
    parts = dealt.groupBy(key.alias("own"), F.col("part").alias("of")).agg(F.min("before").alias("first"),
                                                                           F.sum(value).alias("sum"))
    earlier = Window.partitionBy("own").orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("own", "of", (F.coalesce(F.sum("sum").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (dealt.join(parts, (key == F.col("own")) & (F.col("part") == F.col("of")))
            .select(*[F.col(f"`{c}`") for c in df.columns], (F.col("before") + F.col("shift")).alias("before")))

"""Lines that many documents repeat, found with levelled sorted runs of line hashes.

Every batch of documents is anti-joined with the runs of the earlier ones.  The
lines that are new form its own run: their hashes with the number of documents
that hold each and the largest document id among them, sorted by hash.  So each
line stands in one run only.  What a batch adds to known lines is kept apart; as
most lines never return, that is little.  When a level has ``fanout`` runs, they
are merged into one run of the next level, so a new batch never rewrites the
whole history.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, pack, save, with_fields

BLANKS = b" \t\n\r\x0b\x0c"
#: Lines with more than this share of all entries are joined by broadcast: there are at most 10,000 of them.
COMMON_SHARE = 1e-4


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer blanks and in lower case (A-Z); None if it is too short."""
    line = line.strip(BLANKS)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """Columns ``id`` and ``line`` (hash): each distinct long line of each row."""

    def run(batches):
        for batch in batches:
            ids, at, lines = batch.column(0), [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                if text:
                    found = {line_key(x, min_chars) for x in text.encode().split(b"\n")} - {None}
                    at += [k] * len(found)
                    lines += found
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at, pa.int64())), pa.array(lines, pa.binary())],
                                             ["id", "line"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.transform(map_batches, run, f"id {rows.schema['id'].dataType.simpleString()}, line binary")


class LineRuns:
    """The levelled runs.  Batches must not share documents; a row without id counts for no document."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []
        self.returned: list[DataFrame] = []

    def add(self, keys: DataFrame) -> DataFrame:
        """Add a new batch, given its ``line_keys``, and compact the levels that are full.

        Returns the batch's new lines, which no earlier batch holds.
        """
        batch = (keys.filter("id is not null").distinct().groupBy("line")
                 .agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last_id")))
        if self.levels:
            batch = save(batch, "batch-lines")
            known = reduce(DataFrame.unionByName, self._runs()).select("line")
            self.returned.append(save(batch.join(known, "line", "left_semi"), "returned-lines"))
            if len(self.returned) > self.fanout:
                self.returned = [save(_summed(self.returned), "returned-lines")]
            batch = batch.join(known, "line", "left_anti")
        new = run = save(batch.sortWithinPartitions("line"), "line-run")
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return new
            merged = reduce(DataFrame.unionByName, self.levels[level])
            run = save(merged.repartition("line").sortWithinPartitions("line"), "line-run")
            self.levels[level], level = [], level + 1

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def repeated(self, min_docs: int = 3) -> DataFrame:
        """Columns ``line``, ``docs`` and ``last_id`` of all lines that at least ``min_docs`` documents hold."""
        return _summed(self._runs() + self.returned).filter(F.col("docs") >= min_docs)


def _summed(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("line").agg(
        F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3,
                        min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, its text without repeated lines, with two counts.

    A line of at least ``min_chars`` characters that ``min_docs`` documents or
    more hold stays only in the one with the largest id, there as often as it
    occurs.  Lines are compared without outer blanks and whatever the case of
    A-Z.  ``n_lines`` counts the lines before, ``n_dropped`` those taken out.
    Null and empty texts are one empty line and come back as they are.  Rows
    with the same id are one document.  Rows without id keep all their lines.
    The table is added to the runs in ``batches`` parts by id.
    """
    keys = save(line_keys(docs, id_col, text_col, min_chars)
                .withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))), "line-keys")
    runs = LineRuns(fanout=max(2, batches - 1))
    for batch in range(batches):
        runs.add(keys.filter(F.col("batch") == batch).select("id", "line"))
    repeated = save(runs.repeated(min_docs), "repeated-lines")
    is_common = F.col("docs") > COMMON_SHARE * keys.count()
    common = F.broadcast(repeated.filter(is_common))
    held = keys.join(common, "line").unionByName(
        keys.join(common, "line", "left_anti").join(repeated.filter(~is_common), "line"))
    drops = held.filter("id < last_id").groupBy("id").agg(F.collect_set("line").alias("drop"))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), pack(docs).alias("row")).join(drops, "id", "left")
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            row, texts, n_lines, n_dropped = batch.column(0), [], [], []
            for text, drop in zip(row.field(at).to_pylist(), batch.column(1).to_pylist()):
                lines = (text or "").encode().split(b"\n")
                n_lines.append(len(lines))
                if drop:
                    drop = set(drop)
                    lines = [x for x in lines if line_key(x, min_chars) not in drop]
                    text = b"\n".join(lines).decode()
                texts.append(text)
                n_dropped.append(n_lines[-1] - len(lines))
            fields = [pa.array(texts, row.type[at].type) if k == at else row.field(k) for k in range(row.type.num_fields)]
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(fields, fields=list(row.type)), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["row", "n_lines", "n_dropped"])

    rows = rows.select("row", "drop")
    return rows.transform(map_batches, run, with_fields(rows.select("row"), n_lines="long", n_dropped="long"))

"""Token ids of documents in compact binary files.

The ids of all documents follow each other in ascending document order.  They
are cut into blocks of 65,536 ids; the four bytes of a block's ids are
transposed into byte planes, so that equal high bytes stand together, and each
plane is compressed with zstandard.  Blocks are grouped into chunks of whole
documents.  A file set is a Parquet dataset with a row for each chunk: its
planes, and the chunk index (documents, their lengths, and where the chunk
starts), which can be read without the planes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from .tables import map_batches

BLOCK_IDS = 65_536
#: Cached pieces of text in a worker process; about 200 bytes each.
CACHED = 1_000_000
#: Characters of a stretch that is not encoded together with others.
LONG = 100
#: Bytes of text that are encoded together.
TOGETHER = 8_000_000
#: Blanks that stand together or at the end, and blanks other than spaces and line breaks.
UNEVEN = (r"[ \n][ \n]|[ \n]\z|[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
SINGLE_BLANK = re.compile(r"(?=[ \n]\S)")
#: How byte-level vocabularies write a space and a line break.
SPACE, LINE_BREAK = "\u0120", "\u010a"
MARKS = ".,;:!?*%#)"


class CachedEncoder:
    """Byte-level BPE of whole texts, with the ids of frequent stretches kept.

    The tokenizer never joins what stands before a space or line break with
    what follows, if the next character is not blank.  So texts are cut there,
    and each distinct stretch is encoded once.  A stretch is written without
    the space before it, but with a line break before it; the first one of a
    text gets a line break, whose id is taken out again.
    """

    current: CachedEncoder | None = None

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        # Texts with one of the vocabulary's special tokens are encoded whole.
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.alone = re.compile("|".join([r"\s", *special]))
        self.uneven = "|".join([UNEVEN, *special])
        pieces = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(pieces.values()) + 1, bool)
        self.begins[[k for piece, k in pieces.items() if piece[0] in (SPACE, LINE_BREAK)]] = True
        self.line_break = np.array([pieces[LINE_BREAK]], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.n_chars = 0

    @classmethod
    def of(cls, definition: str) -> CachedEncoder:
        """The worker process's encoder; later tasks go on with what it has kept."""
        if cls.current is None or cls.current.definition != definition:
            cls.current = cls(definition)
        return cls.current

    def _encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for k in range(0, len(texts), 100):
            found = self.tokenizer.encode_batch_fast(texts[k:k + 100], add_special_tokens=False)
            out += [np.array(e.ids, "<u4").tobytes() for e in found]
        return out

    def _learn(self, stretches: list[str], even: bool) -> None:
        """Encode new stretches; words all at once, as a text that is cut again where they begin."""
        alone = [x for x in stretches if len(x) > LONG or not even and self.alone.search(x, 1)]
        # Blanks at the beginning of a text must not meet the line break before it.
        found = self._encode([x[1:] if x[0] == "\n" else " " + x for x in alone])
        self.known.update((x, self.line_break + ids if x[0] == "\n" else ids) for x, ids in zip(alone, found))
        words = [x for x in stretches if x not in self.known] if alone else stretches
        for k in range(0, len(words), 1000):
            some = words[k:k + 1000]
            found = self._encode([(" " + " ".join(some)).replace(" \n", "\n")])[0]
            cuts = [*(4 * np.flatnonzero(self.begins[np.frombuffer(found, "<u4")])).tolist(), len(found)]
            self.known.update(zip(some, map(found.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def _ids(self, stretches: pa.Array, even: bool) -> pa.Array:
        """The ids of each stretch.  Those not seen for long are forgotten."""
        if len(self.known) > CACHED // 2 or self.n_chars > CACHED * 8:
            self.known, self.older, self.marks, self.n_chars = {}, self.known, {}, 0
        # Marks at the end of a word are a piece of their own.
        words = stretches.to_numpy(zero_copy_only=False).tolist()
        n_marks = pc.subtract(pc.binary_length(stretches), pc.binary_length(pc.utf8_rtrim(stretches, MARKS))).to_numpy()
        ends = {}
        for k, n in zip((rows := np.flatnonzero(n_marks)).tolist(), n_marks[rows].tolist()):
            if words[k][-n - 1:-n].isalnum() and (even or not self.special.search(words[k])):
                words[k], ends[k] = words[k][:-n], words[k][-n:]
        ids = list(map(self.known.get, words))
        missing = [k for k, found in enumerate(ids) if found is None]
        new = {words[k] for k in missing}
        self.n_chars += sum(map(len, new))
        again = {x: found for x in new if (found := self.older.get(x))}
        self.known.update(again)
        self._learn(list(new - again.keys()), even)
        for k in missing:
            ids[k] = self.known[words[k]]
        marks = list(set(ends.values()) - self.marks.keys())
        self.marks.update(zip(marks, self._encode(marks)))
        for k, end in ends.items():
            ids[k] += self.marks[end]
        return pa.array(ids, pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text and the end id after them, as little-endian unsigned 32-bit integers."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        step = max(1, TOGETHER * len(texts) // max(1, texts.nbytes))
        for k in range(0, len(texts), step):
            some = texts[k:k + step]
            uneven = pc.match_substring_regex(some, self.uneven)
            even = pc.replace_substring(some.filter(pc.invert(uneven)), "\n", " \n")
            even = pc.split_pattern(pc.binary_join_element_wise(pa.scalar("\n", even.type), even, pa.scalar("", even.type)), " ")
            cut = pa.array(map(self._cut, some.filter(uneven).to_pylist()), even.type)
            found = {False: self._join(even, end_id, even=True), True: self._join(cut, end_id, even=False)}
            for which in uneven.to_pylist():
                yield next(found[which])

    def _join(self, parts: pa.ListArray, end_id: int, even: bool) -> Iterator[np.ndarray]:
        """The ids of texts that are given as their stretches; ``even`` ones hold no further blanks."""
        if not len(parts):
            return
        stretches = parts.flatten().dictionary_encode()
        found = self._ids(stretches.dictionary, even).take(stretches.indices)
        ends = np.cumsum(pc.binary_length(found).to_numpy())[np.cumsum(pc.list_value_length(parts).to_numpy()) - 1] // 4
        starts = [0, *ends.tolist()]
        # The line break before the next text gives its place to the end id.
        ids = np.append(np.frombuffer(found.buffers()[2], "<u4", starts[-1]), np.uint32(end_id))
        ids[starts] = end_id
        for start, end in zip(starts, starts[1:]):
            yield ids[start + 1:end + 1]

    def _cut(self, text: str) -> list[str]:
        """The stretches of a text with any blanks."""
        if self.special.search(text):
            return ["\n" + text]
        first, *rest = SINGLE_BLANK.split(text)
        return ["\n" + first, *[x[1:] if x[0] == " " else x for x in rest]]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, chunk_ids: int = 1_000_000) -> str:
    """Encode every text, append ``end_id``, write the file set and return its path.

    Null and empty texts consist of the end id alone.  Documents without id
    come first; those with equal ids are ordered by their text.  Without
    ``path`` a new folder in the shared folder is used.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        encoder, packer = CachedEncoder.of(definition.value), zstandard.ZstdCompressor(level=3)
        shard, start, size, ids, lengths, held = TaskContext.get().partitionId(), 0, 0, [], [], []

        def chunk():
            values = np.concatenate(held)
            planes = [packer.compress(np.ascontiguousarray(plane)) for k in range(0, len(values), BLOCK_IDS)
                      for plane in values[k:k + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T]
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([len(values)], pa.int64()),
                 pa.ListArray.from_arrays([0, len(ids)], pa.array(ids, id_kind)),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.binary()))],
                ["shard", "start", "n_ids", "ids", "lengths", "planes"])

        for batch in batches:
            id_kind = batch.schema.types[0]
            for key, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1), end_id)):
                ids.append(key)
                held.append(found)
                lengths.append(len(found))
                size += lengths[-1]
                if size >= chunk_ids:
                    yield chunk()
                    start, size, ids, lengths, held = start + size, 0, [], [], []
        if ids:
            yield chunk()

    path = path or fresh_path(docs.sparkSession, "token-files")
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .transform(map_batches, run, f"shard int, start long, n_ids long, ids array<{id_type}>, lengths array<long>, planes array<binary>")
     .write.option("compression", "uncompressed").parquet(path))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns ``id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rows = chunks.join(bases, "shard").select((F.col("base") + F.col("start")).alias("start"), "ids", "lengths", "planes")
    id_type = rows.schema["ids"].dataType.elementType.simpleString()

    def run(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for k in range(len(batch)):
                planes = [np.frombuffer(unpacker.decompress(p.as_py()), np.uint8) for p in batch.column("planes")[k]]
                values = b"".join(np.stack(planes[b:b + 4], axis=1).tobytes() for b in range(0, len(planes), 4))
                ends = np.cumsum(batch.column("lengths")[k].as_py())
                starts = np.concatenate([[0], ends[:-1]])
                first = batch.column("start")[k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[k].values, pa.array(starts + first, pa.int64()),
                     pa.array([values[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["id", "start", "ids"])

    return rows.transform(map_batches, run, f"id {id_type}, start long, ids binary")

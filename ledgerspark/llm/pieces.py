"""SentencePiece BPE encoding of texts of any length, and decoding.

Texts up to ``chunk_chars`` are encoded whole.  Longer ones are cut into chunks
that are encoded in parallel, wherever the cuts fall.  What a chunk needs to
know about the text before it is its boundary state: the piece that covers the
cut.  In a BPE encoding every piece must be compatible with the next one (merged
together, the two stay apart), and only one sequence of compatible pieces covers
a text.  So each chunk first gives its transfer matrix in the max-plus semiring:
0 where a state at its start can lead to a state at its end, minus infinity
(left out) elsewhere.  The matrices of a text are combined from chunk to chunk,
which fixes the states, and every chunk then traces its own pieces back.

The functions suit models that mark spaces with U+2581, put one before the
text, never hold that mark after another character, fall back on bytes and
leave characters as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, save, with_fields

SPACE = "▁"
#: Words and pairs of pieces that a worker process keeps, and rows that it handles at a time.
CACHED, CACHED_PAIRS, ROWS = 100_000, 1 << 15, 500
WORD_START = re.compile(r"(?<=[^ ]) ")
FREE_PLACE = re.compile(f"[^{SPACE}]{SPACE}")


class PieceCoder:
    """One worker's view of a SentencePiece model, given as the bytes of its file."""

    current: PieceCoder | None = None

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = model
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(k) for k in range(size)]
        plain = [not (self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k)) for k in range(size)]
        self.rank = {name: k for k, name in enumerate(names) if plain[k]}
        self.score = {name: self.library.get_score(k) for name, k in self.rank.items()}
        self.byte_ids = {int(name[3:5], 16): k for k, name in enumerate(names) if self.library.is_byte(k)}
        self.longest = max(map(len, self.rank), default=1)
        self.bytes_of = np.array([name.replace(SPACE, " ").encode() if plain[k] else bytes([int(name[3:5], 16)])
                                  if self.library.is_byte(k) else b"" for k, name in enumerate(names)], dtype=object)
        self.known: dict[str, bytes] = {}
        self.compatible = lru_cache(CACHED_PAIRS)(lambda a, b: self._merge(a + b) == [a, b])

    @classmethod
    def of(cls, model: bytes) -> PieceCoder:
        """The worker process's coder; later tasks go on with what it has kept."""
        if cls.current is None or cls.current.model != model:
            cls.current = cls(model)
        return cls.current

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers; each distinct word is encoded once."""
        if not text:
            return b""
        words = text.split(" ")
        if "" in words or SPACE in text:
            words = [text] if SPACE in text else WORD_START.split(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > CACHED:
                self.known.clear()
            new = list(set(words).difference(self.known))
            self.known.update((w, np.array(ids, "<i4").tobytes()) for w, ids in zip(new, self.library.encode(new, num_threads=1)))
            # A space at the end of the text is a word of its own, which the library takes for nothing.
            self.known[""] = self.ids([SPACE])
            return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(self.bytes_of[ids].tolist()).decode("utf-8", "replace")[1:]

    def ids(self, pieces: list[str]) -> bytes:
        """Ids of pieces; a character that the model lacks becomes its bytes."""
        out: list[int] = []
        for piece in pieces:
            out += [self.rank[piece]] if piece in self.rank else [self.byte_ids[b] for b in piece.encode()]
        return np.array(out, "<i4").tobytes()

    def _merge(self, text: str) -> list[str]:
        """BPE of a short text: again and again join the neighbours that make the best piece, the first if several do."""
        parts = list(text)
        while True:
            found = [(-self.score[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def starting(self, text: str, at: int) -> list[str]:
        """All pieces that can start at a place, its single character always among them."""
        return [text[at]] + [p for n in range(2, min(self.longest, len(text) - at) + 1) if (p := text[at:at + n]) in self.rank]

    def covering(self, text: str, cut: int) -> list[tuple[int, str]]:
        """The possible states at a cut: (characters beyond it, piece) of pieces that start before and reach it."""
        return [(at + len(p) - cut, p) for at in range(max(0, cut - self.longest), cut)
                for p in self.starting(text, at) if at + len(p) >= cut]

    def paths(self, text: str, begin: int, end: int, states: list[tuple[int, str]]) -> dict:
        """Where pieces lead from the states at ``begin``, up to the first ones that reach ``end``.

        By (place, piece before it): the start states that lead there as a bit
        mask, and the node before.  A place between a word and the next space is
        reached by one node only, since no piece lies across it.
        """
        open_places: dict[int, dict[str, tuple[int, tuple | None]]] = {}
        for k, (beyond, piece) in enumerate(states):
            mask, _ = open_places.setdefault(begin + beyond, {}).get(piece, (0, None))
            open_places[begin + beyond][piece] = (mask | 1 << k, None)
        found: dict = {}
        for at in range(begin, end + self.longest):
            here = open_places.pop(at, {})
            found.update({(at, piece): node for piece, node in here.items()})
            if at >= end or at >= len(text):
                continue
            for piece, (mask, _) in here.items():
                for after in self.starting(text, at):
                    if not piece or self.compatible(piece, after):
                        there = open_places.setdefault(at + len(after), {})
                        before = there.get(after)
                        there[after] = (mask | before[0], before[1]) if before else (mask, (at, piece))
        return found


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  chunk_chars: int = 50_000) -> DataFrame:
    """Columns ``id`` and ``ids`` (array of int), one row per row of ``docs``.

    The ids equal those of the SentencePiece library for the whole text.  Null
    and empty texts have no ids.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))

    def whole(batches):
        coder = PieceCoder.of(model.value)
        for batch in _slices(batches):
            yield _with_ids(batch.column(0), [coder.encode(t) for t in batch.column(1).to_pylist()], "id")

    short = rows.filter(~giant).transform(map_batches, whole, f"id {id_type}, ids array<int>")
    chunks = save(_chunks(rows.filter(giant), model, chunk_chars, id_type).repartition("row", "chunk"), "text-chunks")
    return short.unionByName(_encode_chunks(chunks, model, id_type))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in short parts, so that a worker holds few texts and ids at once."""
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def _with_ids(keys: pa.Array, found: list[bytes], *names: str) -> pa.RecordBatch:
    offsets = np.cumsum([0, *[len(x) // 4 for x in found]]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
    return pa.RecordBatch.from_arrays([keys, ids], [*names, "ids"])


def _chunks(rows: DataFrame, model, chunk_chars: int, id_type: str) -> DataFrame:
    """Chunks of long texts, each with as many characters around it as a piece may have."""

    def run(batches):
        around = PieceCoder.of(model.value).longest
        for batch in batches:
            for row, key, text in zip(*[c.to_pylist() for c in batch.columns]):
                text = SPACE + text.replace(" ", SPACE)
                for chunk, begin in enumerate(range(0, len(text), chunk_chars)):
                    first, end = max(0, begin - around), min(begin + chunk_chars, len(text))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([key], batch.schema.types[1]), pa.array([chunk], pa.int32()),
                         pa.array([begin - first], pa.int32()), pa.array([end - first], pa.int32()),
                         pa.array([text[first:end + around]])], ["row", "id", "chunk", "begin", "end", "text"])

    return rows.select(F.monotonically_increasing_id().alias("row"), "id", "text").transform(
        map_batches,
        run, f"row long, id {id_type}, chunk int, begin int, end int, text string")


START = (0, "")


def _encode_chunks(chunks: DataFrame, model, id_type: str) -> DataFrame:
    """Transfer matrices by chunk, the states between chunks by text, then the pieces by chunk."""
    state = "struct<beyond:int,piece:string>"

    def transfer(batches):
        coder = PieceCoder.of(model.value)
        for batch in batches:
            for r in batch.to_pylist():
                starts = coder.covering(r["text"], r["begin"]) if r["chunk"] else [START]
                found = _span(coder, r["text"], r["begin"], r["end"], starts)
                links = [{"a": dict(zip(("beyond", "piece"), starts[k])), "b": {"beyond": at - r["end"], "piece": piece}}
                         for (at, piece), (mask, _) in found.items() if at >= r["end"] for k in range(len(starts)) if mask >> k & 1]
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "chunk": r["chunk"], "links": links}], kinds)

    pair = pa.struct([("beyond", pa.int32()), ("piece", pa.string())])
    kinds = pa.schema([("row", pa.int64()), ("chunk", pa.int32()), ("links", pa.list_(pa.struct([("a", pair), ("b", pair)])))])
    matrices = chunks.select("row", "chunk", "begin", "end", "text").transform(
        map_batches,
        transfer, f"row long, chunk int, links array<struct<a:{state},b:{state}>>")

    def settle(found: pa.Table) -> pa.Table:
        """The states between the chunks of one text; a text has at most 2 GB, so its small matrices fit."""
        rows = sorted(found.to_pylist(), key=lambda r: r["chunk"])
        reached, steps = {START}, []
        for r in rows:
            step = {tuple(x["b"].values()): tuple(x["a"].values()) for x in r["links"] if tuple(x["a"].values()) in reached}
            steps.append(step)
            reached = set(step)
        at, out = next(s for s in reached if s[0] == 0), []
        for r, step in zip(rows[::-1], steps[::-1]):
            out.append({"row": r["row"], "chunk": r["chunk"], "a": dict(zip(("beyond", "piece"), step[at])),
                        "b": dict(zip(("beyond", "piece"), at))})
            at = step[at]
        return pa.Table.from_pylist(out, pa.schema([("row", pa.int64()), ("chunk", pa.int32()), ("a", pair), ("b", pair)]))

    states = matrices.groupBy("row").applyInArrow(settle, f"row long, chunk int, a {state}, b {state}")

    def trace(batches):
        coder = PieceCoder.of(model.value)
        for batch in batches:
            keys, found = [], []
            for r in batch.to_pylist():
                found.append(_trace(coder, r["text"], r["begin"], r["end"], tuple(r["a"].values()), tuple(r["b"].values())))
                keys.append({"row": r["row"], "id": r["id"], "chunk": r["chunk"]})
            key = pa.array(keys, pa.struct([("row", pa.int64()), ("id", batch.schema.field("id").type), ("chunk", pa.int32())]))
            yield _with_ids(key, found, "key")

    traced = chunks.join(states, ["row", "chunk"]).select("row", "id", "chunk", "begin", "end", "text", "a", "b").transform(
        map_batches,
        trace, f"key struct<row:bigint,id:{id_type},chunk:int>, ids array<int>")
    parts = traced.groupBy("key.row").agg(F.first("key.id").alias("id"), F.sort_array(
        F.collect_list(F.struct("key.chunk", "ids"))).alias("parts"))
    return parts.select("id", F.flatten("parts.ids").alias("ids"))


def _free_places(text: str, begin: int, end: int) -> tuple[int, int] | None:
    """The first and last place from ``begin`` to ``end`` where a space follows another character."""
    first = FREE_PLACE.search(text, begin - 1, end)
    if not first:
        return None
    last = end - 1
    while not FREE_PLACE.match(text, last - 1):
        last -= 1
    return first.start() + 1, last


def _span(coder: PieceCoder, text: str, begin: int, end: int, starts: list[tuple[int, str]]) -> dict:
    """``coder.paths`` from ``begin`` to ``end``, without looking at the words between free places."""
    free = _free_places(text, begin + coder.longest, end)
    if not free:
        return coder.paths(text, begin, end, starts)
    head = coder.paths(text, begin, free[0], starts)
    mask = 0
    for (at, _), (own, _) in head.items():
        mask |= own if at == free[0] else 0
    tail = coder.paths(text, free[1], end, [START])
    return {node: (mask, before) for node, (_, before) in tail.items()}


def _back(nodes: dict, node: tuple | None) -> list[str]:
    """The pieces that lead to a node, without that of the state at the start."""
    pieces: list[str] = []
    while nodes[node][1] is not None:
        pieces.append(node[1])
        node = nodes[node][1]
    return pieces[::-1]


def _trace(coder: PieceCoder, text: str, begin: int, end: int, start: tuple[int, str], stop: tuple[int, str]) -> bytes:
    """The ids of the pieces that start in a chunk, given the states at both ends."""
    goal = (end + stop[0], stop[1])
    free = _free_places(text, begin + coder.longest, end)
    if not free:
        return coder.ids(_back(coder.paths(text, begin, end, [start]), goal))
    head = coder.paths(text, begin, free[0], [start])
    first = coder.ids(_back(head, next(node for node in head if node[0] == free[0])))
    # The words between begin with the space that encoding adds by itself.
    between = coder.encode(text[free[0] + 1:free[1]].replace(SPACE, " ")) if free[1] > free[0] else b""
    return first + between + coder.ids(_back(coder.paths(text, free[1], end, [START]), goal))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (columns ``id`` and ``ids``) with ``text``; null ids give a null text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.select("id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder.of(model.value)
        for batch in _slices(batches):
            texts = [coder.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return rows.transform(map_batches, run, with_fields(rows, text="string"))

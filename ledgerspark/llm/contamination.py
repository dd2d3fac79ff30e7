"""Benchmark passages in training documents, retrieved by BM25 and verified.

The test items are held in an inverted index whose posting lists are cut into
blocks with their largest score contributions.  Every passage of every document
is a query: blocks whose bound stays below the threshold are skipped (block-max
WAND), the items of the others are scored in full.  Scores are relative to the
item's own score against itself, so one threshold suits items of any length.
A retrieved item counts only if the passage holds the wording of both its
question and its answer, a few changed words aside.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, save, with_fields

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
#: Changed, missing or added words that an item may have anywhere.
EDITS = 3
#: Words in which so many edits leave three fifths.
LEAST_WORDS = 8


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(part: list[str], size: int = 3) -> set[tuple[str, ...]]:
    size = min(size, len(part)) or 1
    return {tuple(part[k:k + size]) for k in range(len(part) - size + 1)}


def in_order(part: list[str], passage: list[str]) -> float:
    """The share of the part's words that stand in their order at the place of the passage that has most of them."""
    places = defaultdict(list)
    for k, t in enumerate(part):
        places[t].append(k)
    shifts = Counter(at - k for at, t in enumerate(passage) for k in places.get(t, ()))
    # Added and missing words move the rest of the part, so neighbouring shifts count together.
    near = Counter()
    for shift, n in shifts.items():
        for k in range(shift - EDITS, shift + EDITS + 1):
            near[k] += n
    best = 0
    for shift, n in near.most_common():
        if n <= best:
            break
        row = [0] * (len(part) + 1)
        for t in passage[max(0, shift - EDITS):max(0, shift + len(part) + EDITS)]:
            if t in places:
                before = row
                row = [0]
                for k, own in enumerate(part):
                    row.append(before[k] + 1 if own == t else max(before[k + 1], row[k]))
        best = max(best, row[-1])
    return best / len(part)


@dataclass
class Statistics:
    """What BM25 must know of all items: their number, mean and greatest length, and how many hold each term."""

    items: int
    mean: float
    longest: int
    spread: dict[str, int]

    @classmethod
    def of(cls, texts: list[list[str]]) -> Statistics:
        sizes = [len(w) for w in texts]
        return cls(len(sizes), sum(sizes) / max(len(sizes), 1), max(sizes, default=0), Counter(t for w in texts for t in set(w)))


class ItemIndex:
    """A block-max inverted index of test items, given as (id, text).

    ``known`` are the statistics of all items if these are only some of them.
    """

    def __init__(self, items: list[tuple], min_score: float, known: Statistics | None = None):
        self.min_score = min_score
        texts = [(key, text, words(text)) for key, text in items]
        texts = [x for x in texts if x[2]]
        known = known or Statistics.of([w for _, _, w in texts])
        self.ids = [key for key, _, _ in texts]
        self.parts = [self._parts(text) for _, text, _ in texts]
        self.length = known.longest + EDITS
        spread = known.spread
        self.weights: list[dict[str, float]] = []
        postings: dict[str, dict[int, float]] = defaultdict(dict)
        self.needed: set[str] = set()
        for k, (_, _, w) in enumerate(texts):
            own = {t: math.log(1 + (known.items - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (K1 + 1)
                   / (n + K1 * (1 - B + B * len(w) / known.mean)) for t, n in Counter(w).items()}
            total = sum(own.values())
            own = {t: v / total for t, v in own.items()}
            self.weights.append(own)
            for t, v in own.items():
                postings[t][k // BLOCK_ITEMS] = max(v, postings[t].get(k // BLOCK_ITEMS, 0))
            # Without one of these rarest terms a passage cannot reach the threshold.
            left = 1.0
            for t in sorted(own, key=lambda t: (spread[t], -own[t], t)):
                if left < min_score:
                    break
                self.needed.add(t)
                left -= own[t]
        self.postings = {t: (np.array(list(p)), np.array(list(p.values()))) for t, p in postings.items()}

    @staticmethod
    def _parts(text: str) -> list[tuple[set, list[str]]]:
        """Shingles and words of the question and of the answer, which is the last sentence or else the second half.

        The words of a short part include its neighbours up to ``LEAST_WORDS``:
        alone, they could all be among the changed ones.
        """
        whole = words(text)
        sentences = [w for s in SENTENCE_END.split(text.strip()) if (w := words(s))]
        if len(sentences) > 1:
            question, answer = [t for s in sentences[:-1] for t in s], sentences[-1]
        else:
            question, answer = whole[:(len(whole) + 1) // 2], whole[len(whole) // 2:]
        return [(shingles(question), whole[:max(len(question), LEAST_WORDS)]),
                (shingles(answer), whole[-max(len(answer), LEAST_WORDS):])]

    def retrieve(self, terms: set[str]) -> Iterator[tuple[int, float]]:
        """Places and scores of all items that reach the threshold for a passage with these terms."""
        lists = [self.postings[t] for t in terms if t in self.postings]
        if not lists:
            return
        bound = np.bincount(np.concatenate([x[0] for x in lists]), np.concatenate([x[1] for x in lists]))
        for block in np.flatnonzero(bound >= self.min_score - 1e-9).tolist():
            for k in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.ids))):
                score = sum(v for t, v in self.weights[k].items() if t in terms)
                if score >= self.min_score - 1e-9:
                    yield k, score

    def find(self, text: str | None, min_overlap: float) -> dict:
        """By item id: the best passage as (score, question overlap, answer overlap, first word)."""
        found: dict = {}
        own = words(text)
        if self.needed.isdisjoint(own):
            return found
        last = -1
        for at in (k for k, t in enumerate(own) if t in self.needed):
            # Passages are two items long and start at every item's length, so each item lies whole in one.
            for start in range(max(0, at // self.length - 1), at // self.length + 1):
                if start <= last:
                    continue
                last = start
                passage = own[start * self.length:(start + 2) * self.length]
                held = None
                for k, score in self.retrieve(set(passage)):
                    held = held or [shingles(passage, n) for n in (1, 2, 3)]
                    overlaps = [len(part & held[len(next(iter(part))) - 1]) / len(part) for part, _ in self.parts[k]]
                    if min(overlaps) < 1:
                        overlaps = [max(x, in_order(part, passage)) for x, (_, part) in zip(overlaps, self.parts[k])]
                    if min(overlaps) >= min_overlap and score > found.get(self.ids[k], (0,))[0]:
                        found[self.ids[k]] = (score, *overlaps, start * self.length)
        return found


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.6,
                            min_overlap: float = 0.6, shard_items: int = 20_000) -> DataFrame:
    """The test items that documents contain, one row per document and item.

    Columns: ``id``, ``item_id``, ``score`` (BM25 relative to the item's own,
    0.6 or more), ``question_overlap`` and ``answer_overlap`` (shares of their
    three-word shingles in the passage, or of their words in order at one place
    of it if that is more) and ``first_word`` (where the passage
    starts).  Only the best passage of a document for an item is listed.  Items
    and documents without words match nothing; so do items without id.  The
    items are indexed and sent out in shards of ``shard_items``, so that a
    benchmark of any size fits into memory.  Term weights and passages come from
    the statistics of all items, so the result is the same for any shard size.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    tests = items.select(F.col(f"`{item_id_col}`").alias("item_id"), F.col(f"`{item_text_col}`").alias("text"))
    item_type = tests.schema["item_id"].dataType
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item_id {item_type.simpleString()}, score double, "
              "question_overlap double, answer_overlap double, first_word long")
    totals, source = _with_spread(tests)
    source, result = source.toLocalIterator(), None
    shard = list(islice(source, shard_items))
    while shard or result is None:
        spread = {t: n for row in shard for t, n in zip(row["terms"], row["spread"])}
        index = ItemIndex([(row["item_id"], row["text"]) for row in shard], min_score, Statistics(*totals, spread))
        part = rows.transform(map_batches, _search(docs.sparkSession.sparkContext.broadcast(index), min_overlap), schema)
        result = part if result is None else result.unionByName(part)
        shard = list(islice(source, shard_items))
    return result


def _with_spread(tests: DataFrame) -> tuple[tuple[int, float, int], DataFrame]:
    """Number, mean and greatest length of all items, and the items with their terms and how many items hold each."""

    def run(batches):
        for batch in batches:
            found = [words(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([list(dict.fromkeys(w)) for w in found], pa.list_(pa.string())),
                 pa.array(map(len, found), pa.int64())], ["item_id", "text", "terms", "size"])

    split = tests.filter("item_id is not null and text is not null").transform(
        map_batches, run, with_fields(tests, terms="array<string>", size="long"))
    split = save(split.filter("size > 0").withColumn("row", F.monotonically_increasing_id()), "benchmark-items")
    totals = split.agg(F.count("size"), F.coalesce(F.avg("size"), F.lit(0.0)), F.coalesce(F.max("size"), F.lit(0))).first()
    terms = split.select("row", F.explode("terms").alias("term"))
    counted = terms.join(terms.groupBy("term").agg(F.count("row").alias("n")), "term").groupBy("row").agg(
        F.collect_list(F.struct("term", "n")).alias("found"))
    return tuple(totals), split.select("row", "item_id", "text").join(counted, "row").select(
        "item_id", "text", F.col("found.term").alias("terms"), F.col("found.n").alias("spread"))


def _search(index, min_overlap: float):
    def run(batches):
        for batch in batches:
            at, found = [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                for item, values in index.value.find(text, min_overlap).items():
                    at.append(k)
                    found.append((item, *values))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *map(pa.array, zip(*found))],
                    ["id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

    return run


def drop_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``find_benchmark_passages`` lists."""
    return docs.join(found.select(F.col("id").alias(id_col)).distinct(), id_col, "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])

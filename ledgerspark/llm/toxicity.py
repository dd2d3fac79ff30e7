"""Toxic documents by two Kneser-Ney letter models, one for each class.

Both models give every letter a probability after the five letters before it
and fall back on the same continuation counts, which are gathered from all
documents.  An expression is as toxic as its letters' mean log-likelihood in
the toxic model exceeds that in the ordinary one, so the word's length does not
matter, rare spellings borrow from their parts, and spellings that neither class
has seen say nothing.  A document's toxicity comes from its strongest
expressions, measured against the number of its distinct words: among many
ordinary words, some look toxic by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

WORD = re.compile(r"\w+")
CONTEXT = 5
DISCOUNT = 0.75
#: Ordinary words become rarer with their toxicity x about as exp(-RARITY * x).
RARITY = 12
#: Words that one task holds at a time.
VOCABULARY = 400_000


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def grams(word: str) -> list[str]:
    """The word's letters, each with those before it; control characters mark start and end."""
    padded = "\x02" * CONTEXT + word + "\x03"
    return [padded[k:k + CONTEXT + 1] for k in range(len(word) + 1)]


@dataclass
class ToxicityModel:
    """Log ratios of letters after their context, and where toxic text begins.

    ``ratios`` holds what either class has seen; ``unseen`` the ratio for any
    other letter after a context, where only the weights of the shared counts
    differ between the classes.  Unknown contexts say nothing.
    """

    ratios: dict[str, float] = field(default_factory=dict)
    unseen: dict[str, float] = field(default_factory=dict)
    threshold: float = 1.0
    known: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of_counts(cls, counts: dict[str, tuple[int, int]], shared: dict[str, float]) -> ToxicityModel:
        """From counts by class, and the shared probability of a letter after a context shorter by one."""
        contexts: dict[str, list[int]] = {}
        for gram, pair in counts.items():
            seen = contexts.setdefault(gram[:-1], [0, 0, 0, 0])
            for label, n in enumerate(pair):
                seen[label] += n
                seen[2 + label] += n > 0
        weights = {c: [DISCOUNT * s[2 + k] / s[k] if s[k] else 1.0 for k in (0, 1)] for c, s in contexts.items()}
        ratios = {}
        for gram, pair in counts.items():
            total, weight = contexts[gram[:-1]], weights[gram[:-1]]
            ordinary, toxic = (max(pair[k] - DISCOUNT, 0) / max(total[k], 1) + weight[k] * shared[gram[1:]] for k in (0, 1))
            ratios[gram] = math.log(toxic / ordinary)
        return cls(ratios, {c: math.log(w[1] / w[0]) for c, w in weights.items()})

    def weight(self, word: str) -> float:
        """How much likelier a letter of ``word`` is in toxic text, as a mean log ratio, weighted by rarity."""
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= VOCABULARY:
                self.known.clear()
            found = [self.ratios[g] if g in self.ratios else self.unseen.get(g[:-1], 0.0) for g in grams(word)]
            value = self.known[word] = math.exp(RARITY * sum(found) / len(found))
        return value

    def toxicity(self, text: str | None) -> float:
        """The text's strongest expressions, less what as many ordinary words would reach by chance."""
        own = set(words(text))
        return math.log(math.fsum(map(self.weight, own)) / len(own)) / RARITY if own else 0.0

    def score(self, text: str | None) -> float:
        """0 to 1, with 0.7 at the threshold; 0 without a fitted model."""
        if not self.ratios:
            return 0.0
        return 1 / (1 + math.exp(4 * (self.threshold - self.toxicity(text))) * 0.3 / 0.7)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 5_000) -> ToxicityModel:
    """Fit the models on at most ``max_rows`` labelled documents of each class, picked by a hash of their id.

    ``labels`` holds ids and 0/1 labels; rows with a null in either are left
    out.  A quarter of them only sets the threshold.  The shared continuation
    counts come from every row of ``docs``.  If a class has no labelled document,
    the model scores everything 0.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    known = known.filter("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    sample = None
    for label in (0, 1):
        part = known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_rows)
        sample = part if sample is None else sample.unionByName(part)
    judge = F.pmod(F.xxhash64(F.lit("threshold"), "id"), F.lit(4)) == 0
    sample = sample.withColumn("judge", judge).persist()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # At most 2 * max_rows ids and labels are broadcast.
    counted = (texts.join(F.broadcast(sample), "id", "left")
               .select("text", F.when(~F.col("judge"), F.col("label")).alias("label"))
               .transform(map_batches, _count, "gram string, ordinary long, toxic long")
               .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))).persist()
    labelled = counted.filter("ordinary + toxic > 0")
    shorter, context = F.substring("gram", 2, CONTEXT), F.substring("gram", 2, CONTEXT - 1)
    follows = counted.groupBy(shorter.alias("shorter"), context.alias("context")).agg(F.count(F.lit(1)).alias("n"))
    totals = follows.groupBy("context").agg(F.sum("n").alias("total"))
    # What the driver and the workers hold is bounded by the labelled sample.
    rows = (labelled.select("gram", "ordinary", "toxic", shorter.alias("shorter")).join(follows, "shorter")
            .join(totals, "context").select("gram", "ordinary", "toxic", "shorter", F.col("n") / F.col("total"))).toArrow()
    gram, ordinary, toxic, shorter, share = (column.to_pylist() for column in rows.columns)
    counted.unpersist()
    if not (any(ordinary) and any(toxic)):
        sample.unpersist()
        return ToxicityModel()
    model = ToxicityModel.of_counts(dict(zip(gram, zip(ordinary, toxic))), dict(zip(shorter, share)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([shared.value.toxicity(t) for t in batch.column(0).to_pylist()], pa.float64())],
                ["label", "value"])

    seen = texts.join(F.broadcast(sample.filter("judge")), "id").select("text", "label").transform(map_batches, measured, "label int, value double")
    values = np.array([tuple(r) for r in seen.collect()])
    sample.unpersist()
    model.threshold = best_threshold(values.reshape(-1, 2))
    model.known = {}
    return model


def best_threshold(values: np.ndarray) -> float:
    """The middle of the gap that parts rows of (label, value) with the best F1 for label 1; 1 without such rows."""
    if not (values[:, 0] == 1).any():
        return 1.0
    label, value = values[np.argsort(-values[:, 1], kind="stable")].T
    found = 2 * np.cumsum(label) / (np.arange(len(label)) + 1 + label.sum())
    found[:-1][value[:-1] == value[1:]] = 0
    best = int(np.argmax(found))
    return float(value[best] + (value[best + 1] if best + 1 < len(value) else value[best])) / 2


def _count(batches):
    """Letters with their context in the distinct words of texts: documents' words by class, 0 for other texts."""
    seen: tuple[Counter, Counter, set] = (Counter(), Counter(), set())

    def out():
        total: dict[str, list[int]] = {}
        for label in (0, 1):
            for word, n in seen[label].items():
                for gram in grams(word):
                    total.setdefault(gram, [0, 0])[label] += n
        for word in seen[2]:
            for gram in grams(word):
                if gram not in total:
                    total[gram] = [0, 0]
        for part in seen:
            part.clear()
        pairs = np.array(list(total.values()), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                          ["gram", "ordinary", "toxic"])

    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[2 if label is None else label].update(set(words(text)))
            if sum(map(len, seen)) > VOCABULARY:
                yield out()
    yield out()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``score`` (0 to 1, higher: more toxic), one row per row of ``docs``.

    Null and empty texts score as ordinary ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches):
        for batch in batches:
            scores = [shared.value.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return rows.transform(map_batches, run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, min_score: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``min_score``, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t) < min_score for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.transform(map_batches, run, docs.schema)

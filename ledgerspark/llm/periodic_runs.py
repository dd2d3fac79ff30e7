"""Stretches of text that repeat with a fixed period, such as a phrase said over and over.

A run is a stretch of words with a smallest period q that no neighbouring word
extends.  Its start s and s + q begin a *maximal pair*: the same words follow
both, and the words before them and after the common part differ.  So the runs
are found among the maximal pairs of a text, without extending anything:

1. Suffixes whose first few words occur again in their text are sorted by
   prefix doubling, for many texts at once, with the number of words that
   neighbours in this order share (LCP).
2. The LCP intervals are merged from the longest common part up.  Each keeps
   its places in order, with the word to the left of each as their class.
3. Where two intervals meet, each place and its nearest one of the other
   interval are a maximal pair if their classes differ.  It is a run if their
   distance is short against the common part.  Of pairs that cover the same
   words, the shortest distance is the period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

#: Texts are searched together up to about this many bytes.
TOGETHER = 4_000_000


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text; a text without any has one empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))


def find_runs(texts: pa.ListArray, min_words: int = 6, min_repeats: int = 4) -> dict[int, list[tuple[int, int, int]]]:
    """The runs (start, length, period) of the texts that have any, by the text's number; ``texts`` are lists of words.

    A run has ``min_words`` words and ``min_repeats`` periods or more, at least two.
    """
    counts = pc.list_value_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # Words are numbered from 1, and a 0 follows each text.
    owner = np.repeat(np.arange(len(texts)), counts + 1)
    starts = np.concatenate([[0], np.cumsum(counts + 1)])
    words = np.zeros(len(owner), np.int64)
    inner = np.ones(len(owner), bool)
    inner[starts[1:] - 1] = False
    words[inner] = texts.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    # The fewest words that a run's start shares with the place one period on.
    least = min(max(min_words, min_repeats * q) - q for q in range(1, min_words + 1))
    repeated = _repeated(words, owner, least, min_repeats)
    if not repeated.any():
        return {}
    inside = _of_texts(owner, owner[repeated])
    places, common = _sorted_suffixes(words[inside], owner[inside], repeated[inside])
    places = np.flatnonzero(inside)[places]
    best: dict[int, dict[tuple[int, int], int]] = {}
    for lo, hi in _promising(places, common, words, least):
        text = int(owner[places[lo]])
        found = best.setdefault(text, {})
        for i, period, shared in _maximal_pairs(places[lo:hi].tolist(), common[lo + 1:hi].tolist(), words):
            length = shared + period
            if length >= min_words and length >= min_repeats * period:
                key = (i - int(starts[text]), length)
                found[key] = min(period, found.get(key, period))
    return {text: sorted((start, length, period) for (start, length), period in found.items())
            for text, found in best.items() if found}


def _repeated(words: np.ndarray, owner: np.ndarray, least: int, min_repeats: int) -> np.ndarray:
    """The places whose next ``least`` words occur again in the text, in texts that may hold a run.

    At the start of a run, the next place with the same words is a period away
    at most, and as many such places follow as the run's common part allows.
    Words are compared by hash, so a few places too many can be among them.
    """
    out = np.zeros(len(words), bool)
    n = len(words) - least + 1
    if n <= 0:
        return out
    spread = words.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    spread ^= spread >> np.uint64(29)
    mixed, whole = owner[:n].astype(np.uint64), np.ones(n, bool)
    for k in range(least):
        mixed = (mixed ^ spread[k:k + n]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        whole &= words[k:k + n] > 0
    at = np.flatnonzero(whole)
    mixed = mixed[at]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return out
    at = at[twice[np.minimum(np.searchsorted(twice, mixed), len(twice) - 1)] == mixed]
    out[at] = True
    mixed_at = np.zeros(n, np.uint64)
    mixed_at[np.flatnonzero(whole)] = mixed
    order = np.lexsort((at, mixed_at[at]))
    gaps = np.full(len(at), len(words), np.int64)
    same = np.diff(mixed_at[at][order]) == 0
    gaps[order[:-1][same]] = np.diff(at[order])[same]
    missing = np.flatnonzero(~out)
    stretch = np.append(missing, len(words))[np.searchsorted(missing, at)] - at
    busy = owner[at[stretch > (min_repeats - 1) * gaps - least]]
    return out & _of_texts(owner, busy)


def _of_texts(owner: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each place belongs to one of the texts."""
    chosen = np.zeros(owner[-1] + 1, bool)
    chosen[texts] = True
    return chosen[owner]


def _sorted_suffixes(words: np.ndarray, owner: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted places in the order of the words that follow, and how many words each shares with the one before.

    Suffixes of different texts share nothing.
    """
    n = len(words)
    # Ranks by the first 1, 2, 4, ... words; a text's end differs from every word and from other ends.
    rank = np.unique(np.where(words > 0, owner * (words.max() + 1) + words, -1 - np.arange(n)), return_inverse=True)[1]
    ranks, step = [rank.astype(np.int32)], 1
    while True:
        following = np.full(n, -1, np.int64)
        following[:max(n - step, 0)] = rank[step:]
        values, rank = np.unique(rank.astype(np.int64) * (n + 1) + following + 1, return_inverse=True)
        if len(values) == n:
            break
        ranks.append(rank.astype(np.int32))
        step *= 2
    places = np.flatnonzero(wanted)
    places = places[np.argsort(rank[places])]
    left, right = places[:-1].copy(), places[1:].copy()
    common = np.zeros(len(places), np.int64)
    for power in reversed(range(len(ranks))):
        same = ranks[power][left] == ranks[power][right]
        common[1:][same] += 1 << power
        left[same] += 1 << power
        right[same] += 1 << power
    return places, common


def _promising(places: np.ndarray, common: np.ndarray, words: np.ndarray, least: int):
    """The groups of neighbours that share ``least`` words or more and may hold a run.

    These have two classes of words to the left, and two places whose distance
    is no longer than the longest common part.
    """
    group = np.cumsum(common < least)
    bounds = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
    firsts, sizes = bounds[:-1], np.diff(bounds)
    before = np.where(places > 0, words[places - 1], 0)
    classes = np.maximum.reduceat(before, firsts) != np.minimum.reduceat(before, firsts)
    # The start of a text is a class of its own, and differs from every word.
    gaps = np.diff(places[np.lexsort((places, group))], append=0)
    gaps[firsts + sizes - 1] = np.iinfo(np.int64).max
    longest = np.maximum.reduceat(np.where(common >= least, common, 0), firsts)
    good = (sizes > 1) & classes & (np.minimum.reduceat(gaps, firsts) <= longest)
    return zip(firsts[good].tolist(), (firsts + sizes)[good].tolist())


def _maximal_pairs(places: list[int], common: list[int], words: np.ndarray):
    """Maximal pairs (place, distance, common words) of nearest places, from the longest common part up."""
    intervals, depths = [[places[0]]], []

    def meet():
        shared, small, large = depths.pop(), intervals.pop(), intervals.pop()
        if len(small) > len(large):
            small, large = large, small
        for i in small:
            k = bisect_left(large, i)
            for j in large[max(k - 1, 0):k + 1]:
                lo, hi = min(i, j), max(i, j)
                if hi - lo <= shared and (not lo or not words[lo - 1] or words[lo - 1] != words[hi - 1]):
                    yield lo, hi - lo, shared
        for i in small:
            insort(large, i)
        intervals.append(large)

    for place, shared in zip(places[1:], common):
        while depths and depths[-1] >= shared:
            yield from meet()
        intervals.append([place])
        depths.append(shared)
    while depths:
        yield from meet()


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by single spaces: of each run only the first period stays."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return " ".join(w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                  min_repeats: int = 4) -> DataFrame:
    """Columns ``id``, ``runs`` (start, length and period in words, in order) and ``collapsed`` for every row.

    Words are what stands between ASCII blanks, numbered from 0.  ``collapsed``
    is the text without the repeats, its words joined by single spaces.  Null
    and blank texts have no runs and collapse to an empty text.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(ids, texts):
        words = split_words(texts)
        found = find_runs(words, min_words, min_repeats)
        runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(k, ())] for k in range(len(ids))]
        kept = pc.binary_join(words, " ")
        if found:
            changed = [collapse(words[k].as_py(), own) for k, own in found.items()]
            mask = np.zeros(len(ids), bool)
            mask[list(found)] = True
            kept = pc.replace_with_mask(kept, pa.array(mask), pa.array([x for _, x in sorted(zip(found, changed))], kept.type))
        return pa.RecordBatch.from_arrays([ids, pa.array(runs, pa.list_(run_type)), kept], ["id", "runs", "collapsed"])

    def run(batches):
        for batch in batches:
            size, first = 0, 0
            for k, n in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
                size += n or 0
                if size >= TOGETHER or k == len(batch) - 1:
                    part = batch.slice(first, k + 1 - first)
                    yield search(part.column(0), part.column(1))
                    size, first = 0, k + 1

    return rows.transform(map_batches, run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                            "runs array<struct<start:long,length:long,period:long>>, collapsed string")

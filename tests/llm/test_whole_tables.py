"""Source mixing, manifests and periodic runs against plain versions, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import manifest, mixing, periodic_runs
from ledgerspark.llm.tables import prefix_sums


def test_prefix_sums_equal_running_sums(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), rng.randint(0, 50), k, rng.randint(0, 9)) for k in range(2000)]
    df = spark.createDataFrame(rows, "source string, size int, id long, words int").repartition(5)
    totals, expected = defaultdict(int), {}
    for source, size, key, words in sorted(rows, key=lambda r: r[1:3]):
        expected[key] = totals[source]
        totals[source] += words
    found = prefix_sums(df, "source", ["size", "id"], "words")
    assert found.columns == [*df.columns, "before"]
    assert {r.id: r.before for r in found.collect()} == expected


def plain_targets(sizes, weights, most):
    """Share the total by weight again and again, each time among the sources that are not full."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_a_mix_meets_its_targets(spark):
    rng = random.Random(7)
    sources = {"big": 900, "b": 60, "c": 40, "ä": 30, "Z": 5, None: 50}
    rows = [(k, s, None if k % 50 == 7 else int(rng.paretovariate(1.3) * 20)) for k, s in enumerate(
        s for s, n in sources.items() for _ in range(n))]
    rows += [(None, "b", 10), (3, "big", 9), (3, "big", 9), (5000, "wordless", 0), (5001, "wordless", None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, size long, copies int, row string")
    mixed = mixing.mix_sources(docs.repartition(4))
    found = mixed.select("row.*", F.struct("size", "source_size", "target", "copies").alias("mix")).collect()
    assert len(found) == len(rows)
    sizes, taken, longest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.mix.size == (r.size or 0) and 0 <= r.mix.copies <= 3
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        longest[r.source] = max(longest[r.source], r.mix.size)
        target[r.source] = r.mix.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = plain_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    assert target == pytest.approx(expected) and sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(9))
    assert again.exceptAll(mixed).isEmpty()
    emitted = mixing.emit_copies(mixed)
    assert emitted.columns == docs.columns and emitted.count() == sum(r.mix.copies for r in found)


def test_an_empty_table_gives_an_empty_mix_and_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_sources(docs).count() == 0
    leaves = spark.createDataFrame([], "id long, group string, leaf string")
    assert manifest.build_manifest(leaves).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("groups", [{"only": 1}, {"only": 17}, {"a": 300, "b": 1, None: 16, "é": 5}])
def test_manifest_root_and_proofs(spark, groups):
    # Ids are far apart, negative, missing and repeated.
    rng = random.Random(9)
    rows = [(rng.choice([None, -5, 7, 40_000, 1 << 40, *range(-40_000, 40_000, 97)]), g) for g, n in groups.items() for _ in range(n)]
    rows = [(key, g, sha(f"leaf {k % 50}")) for k, (key, g) in enumerate(rows)]
    found = manifest.build_manifest(spark.createDataFrame(rows, "id long, group string, leaf string").repartition(3))
    checked = manifest.verify_documents(found, F.col("leaf")).withColumn(
        "forged", manifest.fold(F.sha2("leaf", 256), F.col("path"))).collect()
    members = defaultdict(list)
    for key, g, leaf in rows:
        members[g].append((key is not None, key or 0, leaf))
    subroots = {g: plain_root([x[2] for x in sorted(own)]) for g, own in members.items()}
    root = plain_root([subroots[g] for g in sorted(subroots, key=lambda g: (g is not None, (g or "").encode()))])
    assert sorted(map(str, ((r.id, r.group, r.leaf) for r in checked))) == sorted(map(str, rows))
    assert all(r.root == root and r.subroot == subroots[r.group] and r.verified and r.forged != root for r in checked)


def plain_runs(words, min_words, min_repeats):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k > start and k - start + period >= max(min_words, min_repeats * period):
                found.setdefault((start, k - start + period), period)
            k += k == start
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (4, 2), (3, 3)])
def test_runs_equal_a_search_of_every_period(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [str(rng.randrange(rng.choice([1, 2, 3, 5]))) for _ in range(rng.randint(0, 60))]
            start, period = rng.randint(0, len(words)), rng.randint(1, 8)
            texts.append([w if k < start else words[start + (k - start) % min(period, len(words) - start)]
                          for k, w in enumerate(words)] + words[:rng.randint(0, 9)])
        found = periodic_runs.find_runs(pa.array(texts, pa.list_(pa.string())), min_words, min_repeats)
        assert [found.get(k, []) for k in range(len(texts))] == [plain_runs(t, min_words, min_repeats) for t in texts]


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "a a a a a", "a  a a\ta a a\u00a0a", "x " + "to be or " * 5 + "not", "one two", "b " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a a a a a"), 4: ([], "a a a a a a\u00a0a"),
                     5: ([(1, 15, 3)], "x to be or not"), 6: ([], "one two"), 7: ([(0, 30_000, 1)], "b")}

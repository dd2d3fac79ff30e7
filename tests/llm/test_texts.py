"""The text operators against plain versions of the same rules, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ledgerspark.llm import (contamination, licenses, pieces, repeated_lines, simhash, token_files, toxicity)

ODD_TEXTS = [None, "", " ", "\n", "\n\n a  b \t\n", "a", "x" * 300, "ÄÖ ß É é", " lead and trail ", "line\r\nline\rline"]
FOX = "the quick brown fox jumps over the lazy dog near the river bank while seven old sheep sleep under a tree"


def frame(spark, rows, columns="doc_id long, text string, id string, row int, label int"):
    """Rows of (id, text), with further columns whose names operators also use themselves."""
    return spark.createDataFrame([(*r, "x", 1, 2)[:5] for r in rows], columns).repartition(3)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def made_texts(n, seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 80))) for _ in range(n)]


@pytest.mark.parametrize("rows", [[], [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, FOX), (3, "a")]])
def test_every_operator_takes_odd_and_empty_tables(spark, rows):
    docs = frame(spark, rows)
    items = spark.createDataFrame([(None, FOX), (1, None), (2, "")], "item_id long, text string")
    assert licenses.license_scan(docs).count() == len(rows)
    assert simhash.near_duplicate_groups(docs).count() == len(rows)
    assert repeated_lines.drop_repeated_lines(docs).count() == len(rows)
    assert contamination.find_benchmark_passages(docs, items).count() == 0
    assert contamination.find_benchmark_passages(docs, items.limit(0)).count() == 0
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} <= {0.0}
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_licence_phrases_and_templates(spark):
    notice = licenses.TEMPLATES["mit-text"].replace("<<beginOptional>>(including the next paragraph)<<endOptional>>", "")
    texts = ["Some MIT-License, and the mit license.", "Licensed under the Apache License, Version 2.0.",
             "licensed under the Apache License of version 2.0", notice.replace("<<var;words=1-12>>", "the authors"),
             notice.replace("<<var;words=1-12>>", "the authors").replace("free of charge", "free of all charge"),
             "This work is licensed under the GNU General Public License, version 3."]
    found = by_id(licenses.license_scan(frame(spark, enumerate(texts))))
    assert tuple(found[0])[1:] == (7, 2, 1, 5, "mit", "mit", 0.5)
    assert tuple(found[1])[1:] == (8, 1, 3, 3, "apache", "apache,apache-2.0", 1.0)
    assert (found[2].labels, found[2].score) == ("apache", 0.5)
    assert found[3].labels == "mit-text" and found[4].labels == ""
    assert found[5].labels == "gpl,gpl-3.0"


def test_whole_licences_and_gnu_notices():
    templates = licenses.all_templates()
    automaton = licenses.WordAutomaton(templates)
    labels = lambda text: licenses.scan(text, automaton, {})["labels"]
    filled = {k: re.sub("<<var.*?>>", "the authors", re.sub("<<(begin|end)Optional>>", " ", t)) for k, t in licenses.TEMPLATES.items()}
    for name in ("bsd-2-clause", "bsd-3-clause", "isc"):
        assert labels(filled[name]) == name
        assert labels(filled[name].rsplit(" ", 1)[0]) == ""
    for name in ("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "mpl-2.0", "apache-2.0"):
        text = templates[f"{name}-text"]
        assert f"{name}-text" in labels(f"Copying\n{text}\nThe end").split(",")
        assert f"{name}-text" not in labels(text.rsplit(" ", 1)[0]).split(",")
    notice = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published
                by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    for name, version, label in (("General Public License", "3", "gpl-3.0"), ("General Public License", "2", "gpl-2.0"),
                                 ("Lesser General Public License", "2.1", "lgpl-2.1"), ("Affero General Public License", "3", "agpl-3.0")):
        assert labels(notice.format(name, version)) == label


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closure(keys, linked):
    """The smallest key reachable from each key."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_groups_equal_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    texts = made_texts(60) + ODD_TEXTS
    for text in texts[:40]:
        words = text.split()
        for _ in range(2):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = frame(spark, enumerate(texts))
    prints = [plain_fingerprint(t) for t in texts]
    expected = closure(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = by_id(simhash.near_duplicate_groups(docs))
    assert {k: r.fingerprint % (1 << 64) for k, r in found.items()} == dict(enumerate(prints))
    assert {k: r.component_id for k, r in found.items()} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_unrelated_fingerprints_are_no_candidates(spark):
    # Sharing three of eight segments, as these do in groups of ten, is common by chance in a large table.
    rng = random.Random(2)
    values = [(k // 10 << 40 | rng.getrandbits(40)) - (1 << 63) for k in range(20_000)]
    near = [values[0] ^ 1 << 20 ^ 1 << 3, values[7] ^ 1 << 62]
    prints = spark.createDataFrame([(v,) for v in values + near], "fingerprint long")
    assert {r[0] for r in simhash.chain_candidates(prints).collect()} == {values[0], values[7], *near}


def test_fingerprints_up_to_two_bits_apart_connect(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(3)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    expected = closure(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    assert closure(values, lambda a, b: (a, b) in set(map(tuple, links)) or (b, a) in set(map(tuple, links))) == expected


def test_repeated_lines_equal_a_plain_version(spark):
    rng = random.Random(2)
    long = [f"this line number {k} is long enough to count É" for k in range(12)] + ["é" * 19, "é" * 20, "short line"]
    texts = [*ODD_TEXTS, *["\n".join(rng.choice([" ", "", "\t"]) + (x.upper() if rng.random() < .3 and "é" not in x.lower() else x)
                                     for x in rng.choices(long, k=rng.randint(1, 6))) for _ in range(30)]]
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\r\x0b\x0c"))
    held = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held[key(line)].add(k)
    found = {r.row.doc_id: r for r in repeated_lines.drop_repeated_lines(frame(spark, enumerate(texts))).collect()}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == k]
        assert (found[k].row.text or "", found[k].n_lines, found[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert found[k].row.label == 2


def test_runs_of_several_batches_know_what_one_run_would(spark):
    docs = frame(spark, [(k, "\n".join(f"a line that is long enough {j}" for j in range(k % 5))) for k in range(30)])
    keys, one, many = repeated_lines.line_keys(docs), repeated_lines.LineRuns(), repeated_lines.LineRuns(fanout=2)
    one.add(keys)
    # Documents of batch k hold the lines 0 to k - 1, so each batch has one new line.
    for k in range(5):
        assert many.add(keys.filter(f"id % 5 = {k}")).count() == min(k, 1)
    assert sorted(map(tuple, one.repeated().collect())) == sorted(map(tuple, many.repeated().collect()))
    assert sum(map(len, many.levels)) == 2


def test_benchmark_passages_are_found_whole_and_changed(spark):
    texts = made_texts(40, seed=9)
    question, answer = "What did the old keeper of the northern lighthouse write into his book?", "He wrote that storms follow silence."
    item = f"{question} {answer}"
    texts += [f"{texts[0]} {item} {texts[1]}", f"{texts[2]}\n{item.upper()}", item.replace("northern", "southern"),
              f"{texts[3]} {question}", f"{texts[4]} {answer}", " ".join(sorted(item.split()))]
    items = spark.createDataFrame([(7, item), (8, " ".join(made_texts(3, seed=77))), (9, FOX)], "item_id long, text string")
    found = [sorted(map(tuple, contamination.find_benchmark_passages(
        frame(spark, enumerate(texts)), items, shard_items=shard).collect())) for shard in (1, 2, 100)]
    assert [r[:2] for r in found[0]] == [(40, 7), (41, 7), (42, 7)]
    assert found[0] == found[1] == found[2]
    kept = contamination.drop_contaminated(frame(spark, enumerate(texts)), contamination.find_benchmark_passages(
        frame(spark, enumerate(texts)), items))
    assert kept.count() == len(texts) - 3


def test_items_with_up_to_three_edits_at_any_place_are_found():
    """Invented items whose last sentence has one, three, six and many words."""
    texts = made_texts(60, seed=12)
    items = [f"{FOX}. Yes.", f"{FOX}. Seven old sheep.", f"{FOX}. It jumped over them all.", f"Who slept there? {FOX}.", FOX]
    for item in items:
        index, own = contamination.ItemIndex([(1, item), *((k, t) for k, t in enumerate(texts[:20], 2))], 0.6), item.split()
        for n in (1, 2, 3):
            for at in range(len(own) - n + 1):
                for new in (["changed"] * n, []):
                    text = " ".join([texts[30], *own[:at], *new, *own[at + n:], texts[31]])
                    assert 1 in index.find(text, 0.6), (item, text)
                text = " ".join([texts[32], *own[:at], *["added"] * n, *own[at:], texts[33]])
                assert 1 in index.find(text, 0.6), (item, text)
        assert 1 not in index.find(" ".join([texts[34], *own[:len(own) // 2], texts[35]]), 0.6)
        assert 1 not in index.find(" ".join(sorted(own)), 0.6)


def test_block_bounds_lose_no_item():
    texts = made_texts(100, seed=4)
    index = contamination.ItemIndex(list(enumerate(texts)), 0.6)
    for k, text in enumerate(texts):
        words = set(contamination.words(text))
        plain = {j for j, w in enumerate(index.weights) if sum(v for t, v in w.items() if t in words) >= 0.6 - 1e-9}
        assert {j for j, _ in index.retrieve(words)} == plain and k in plain
        assert not index.needed.isdisjoint(words)


def test_toxicity_on_held_out_documents(spark):
    """Invented insults with several endings."""
    texts, labels, rng = made_texts(400, seed=6), [], random.Random(6)
    for k in range(400):
        if k % 4 == 0:
            texts[k] = texts[k] + " zonk" + rng.choice(["ing", "ed", "er", "est", "ly"])
        labels.append((k, int(k % 4 == 0)))
    docs = frame(spark, enumerate(texts))
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:200], "doc_id long, toxic int"))
    scores = by_id(toxicity.score_toxicity(docs, model))
    right = sum((scores[k].score >= 0.7) == bool(toxic) for k, toxic in labels[200:])
    assert right >= 185
    assert toxicity.drop_toxic(docs, model).count() == sum(r.score < 0.7 for r in scores.values())


def test_long_ordinary_documents_are_not_toxic():
    """Invented words, and invented insults with several endings."""
    rng = random.Random(8)
    ordinary = lambda n: ["".join(rng.choice("aeionrstlz") for _ in range(rng.randint(3, 9))) for _ in range(n)]
    toxic = lambda n: ["zonk" + rng.choice(["ing", "ed", "er", "est", "ly", "s", ""]) for _ in range(n)]
    counts, follows = defaultdict(lambda: [0, 0]), defaultdict(set)
    for label, known in enumerate((ordinary(4000), ordinary(1000) + toxic(30))):
        for gram in (g for word in known for g in toxicity.grams(word)):
            counts[gram][label] += 1
            follows[gram[1:]].add(gram)
    totals = defaultdict(int)
    for shorter, before in follows.items():
        totals[shorter[:-1]] += len(before)
    model = toxicity.ToxicityModel.of_counts(counts, {s: len(b) / totals[s[:-1]] for s, b in follows.items()})
    texts = [(k % 4 == 0, " ".join(ordinary(60) + toxic(3 * (k % 4 == 0)))) for k in range(400)]
    model.threshold = toxicity.best_threshold(np.array([(label, model.toxicity(t)) for label, t in texts[:200]]))
    assert sum((model.score(t) >= 0.7) == label for label, t in texts[200:]) >= 195
    for n in (600, 3000, 12000):
        assert all(model.score(" ".join(ordinary(n))) < 0.7 for _ in range(10))
    assert all(model.score(" ".join(ordinary(600) + toxic(30))) >= 0.7 for _ in range(10))


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


LONG_TEXTS = ["x" * 700, "日本語 のテキスト" * 40, "a  b   c " * 60, "ab\n\ncd\t" * 70, "▁a▁ b" * 50, "hello world " * 30 + "z" * 200,
              "supercalifragilistic" * 20, "<|endoftext|> 🙂 don't" * 20, "\x1c \x85x　 y\r\n z" * 9]


def test_pieces_equal_the_library_whatever_the_chunks(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, *made_texts(20), *LONG_TEXTS, " ".join(made_texts(10))]
    docs = frame(spark, enumerate(texts))
    for chunk_chars in (50, 171, 50_000):
        encoded = pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), chunk_chars=chunk_chars)
        found = by_id(pieces.decode_pieces(encoded, vocabulary("piece_bpe_32k.model")))
        for k, text in enumerate(texts):
            assert found[k].ids == library.encode(text or ""), (chunk_chars, text)
            assert found[k].text == (text or "").replace("▁", " ")


def test_token_files_give_back_what_the_tokenizer_makes(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, *made_texts(20), *LONG_TEXTS, "one\ntwo three \n four\n\nfive", "one\n\n<|endoftext|> two <|endoftext|>",
             "no\u00a0break\x1c it's 12345 -- \u3000 wide  \tgaps \x85 end"]
    docs = frame(spark, enumerate(texts))
    for chunk_ids in (100, 1_000_000):
        path = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), chunk_ids=chunk_ids)
        found, start = by_id(token_files.read_token_files(spark, path)), 0
        for k, text in enumerate(texts):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert found[k].start == start and np.frombuffer(found[k].ids, "<u4").tolist() == ids, text
            start += len(ids)


def test_words_that_are_known_are_not_encoded_again(monkeypatch):
    import pyarrow as pa

    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder, sent = token_files.CachedEncoder(file.read()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    texts = pa.array(["Rain fell, then snow.\nSnow stayed", "Wind rose; then rain.", "two\n\nparts  here "])
    first = [ids.tolist() for ids in encoder.encode(texts, 0)]
    assert sent
    sent.clear()
    assert [ids.tolist() for ids in encoder.encode(texts, 0)] == first
    assert not sent

"""Classes of near copies against a comparison of all pairs."""

import random

import numpy as np
import pytest

from fleetgold.llm import minhash

SCHEMA = "doc_id long, text string, key string, row int"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = [shingles(d[1]) for d in docs]
    label = [d[0] for d in docs]
    near = [[j for j, b in enumerate(sets) if a and b and len(a & b) >= 0.8 * len(a | b)] for a in sets]
    for _ in docs:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(docs))]
    return {d[0]: c for d, c in zip(docs, label, strict=True) if sets[docs.index(d)]}


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(2)
    # Texts made up for the test: bases, copies of copies with ever more edits, and odd ones.
    texts = [None, "", " ", "short", "short", "four words in all", "la " * 50, "la " * 70]
    for _ in range(12):
        base = [str(rng.randrange(10**6)) for _ in range(rng.choice([6, 90, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(base))
            if rng.random() < 0.8:
                base = [w if rng.random() > 0.01 else str(rng.randrange(10**6)) for w in base]
    rng.shuffle(texts)
    docs = [(i, t, "k", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, SCHEMA)
    expected = brute(docs)
    got = minhash.near_copies(df).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    assert len(set(expected.values())) < len(expected) - 10
    kept = minhash.without_near_copies(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) | {d[0] for d in docs if not shingles(d[1])}


def test_null_and_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b", "k", 1), (None, "c d", "k", 1), (3, "a b", "k", 1), (3, "a b", "k", 1),
                                (3, None, "k", 1)], SCHEMA)
    assert sorted((r.doc_id or 0, r.text or "") for r in minhash.without_near_copies(df).collect()) == [(0, "c d"), (3, ""), (3, "a b")]
    assert minhash.without_near_copies(df.limit(0)).count() == 0


def test_registers_agree_with_probability_jaccard():
    runs = np.arange(1, 3001, dtype=np.uint64) * np.uint64(7919)
    a, b = runs[:2000], runs[500:2500]
    row = np.repeat([0, 1], 2000)
    sig = minhash.signatures(row, np.concatenate([a, b]), np.ones(4000), 2, 4096)
    assert abs((sig[0] == sig[1]).mean() - 1500 / 2500) < 0.04


def test_copies_that_repeat_a_passage_are_found(spark):
    # Texts made up for the test: one of each pair holds half of what they share fifty times.
    rng = random.Random(3)
    fresh = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    docs = []
    for i in range(0, 160, 2):
        half, rest = fresh(100), fresh(100)
        docs += [(i, " ".join(half + rest + fresh(20)), "k", 1), (i + 1, " ".join(half * 50 + rest + fresh(20)), "k", 1)]
    assert all(len(shingles(a[1]) & shingles(b[1])) >= 0.8 * len(shingles(a[1]) | shingles(b[1])) for a, b in zip(docs[::2], docs[1::2], strict=True))
    got = {r.doc_id: r.class_id for r in minhash.near_copies(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {i: i - i % 2 for i in range(160)}

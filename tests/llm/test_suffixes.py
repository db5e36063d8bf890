"""Repeated byte passages against plain Python over all texts."""

import random

import pytest

from fleetgold.llm import suffixes
from fleetgold.llm.suffixes import without_repeated_bytes

SCHEMA = "doc_id long, text string, n_chars long, row string, found int"


def plain(docs, length):
    """Bytes, removed bytes, gaps and the rest of each text, by the definition."""
    seen, out = {}, {}
    for doc_id, text, *_ in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i:i + length], doc_id) < doc_id:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def made_up_texts(seed, n=150):
    """Texts made up for the test: fresh letters, shared passages, edited copies and monotone runs."""
    rng = random.Random(seed)
    fresh = lambda k: "".join(rng.choice("abcdefgé ") for _ in range(k))
    passages = [fresh(rng.randint(30, 300)) for _ in range(8)]
    texts = [None, "", "short", "x" * 400, "x" * 90 + "y", "ab" * 120, "éa" * 100]
    while len(texts) < n:
        text = "".join(fresh(rng.randint(0, 80)) if rng.random() < 0.5 else rng.choice(passages)[rng.randint(0, 20):] for _ in range(rng.randint(0, 6)))
        if texts[-1] and rng.random() < 0.3:  # an edited copy
            text = texts[-1][:rng.randint(0, 200)] + "#" + texts[-1][rng.randint(0, 200):]
        texts.append(text)
    texts += rng.sample(texts, 12)
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[i], 0, "r", 1) for i in order]


@pytest.mark.parametrize(("length", "crowd"), [(50, 1000), (50, 3), (30, 0)])
def test_repeated_bytes_equal_plain_search(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    docs = made_up_texts(length)
    out = without_repeated_bytes(spark.createDataFrame(docs, SCHEMA).repartition(5), length).collect()
    assert {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out} == plain(docs, length)
    assert sum(r.n_removed for r in out) > 5000


def test_stretches_do_not_change_runs(monkeypatch):
    import numpy as np
    data = np.random.default_rng(2).integers(97, 100, 30_000).astype(np.uint8)
    offsets = np.array([0, 0, 9_000, 9_020, 30_000])
    whole = [np.concatenate([getattr(r, c) for r in suffixes.runs_of(data, offsets, 50)]) for c in ("first", "last", "mark_key", "key")]
    monkeypatch.setattr(suffixes, "STRETCH", 700)
    cut = [np.concatenate([getattr(r, c) for r in suffixes.runs_of(data, offsets, 50)]) for c in ("first", "last", "mark_key", "key")]
    assert all((a == b).all() for a, b in zip(whole, cut, strict=True))


def test_odd_tables(spark):
    assert without_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "a passage that is quite long enough to be found again"
    rows = [(1, text, 0, "r", 1), (1, text, 0, None, 1), (None, text, 0, "r", None)]  # a repeated id and a null one
    out = without_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.row.doc_id or 9, r.n_removed) for r in out) == [(1, 0), (1, 0), (9, len(text))]

"""Test items planted in made-up documents, exact and edited."""

import random

import numpy as np

from fleetgold.llm import decontamination as dec


def plain_score(item, passage, gap=0.5, miss=0.5):
    best, above = 0, [0] * (len(passage) + 1)
    for a in item:
        row = [0]
        for j, b in enumerate(passage):
            row.append(max(0, above[j] + (1 if a == b else -miss), above[j + 1] - gap, row[j] - gap))
        above, best = row, max(best, *row)
    return best


def test_alignment_equals_cell_by_cell():
    rng = np.random.default_rng(1)
    items, passages = rng.integers(2, 6, (20, 9)), rng.integers(2, 6, (20, 15))
    assert dec.align(items, passages).tolist() == [plain_score(*x) for x in zip(items.tolist(), passages.tolist(), strict=True)]


def test_planted_items_are_found_and_others_left(spark):
    rng = random.Random(9)
    vocabulary = ["the", "of", "and", "in"] * 40 + [f"word{i}" for i in range(2000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(rng.randint(12, 40)) for _ in range(15)]
    docs, planted = [], set()
    for i in range(120):
        words = text(rng.randint(0, 300))
        if i % 4 == 0:
            k = i // 4 % 15
            copy = [w for w in items[k] if i % 8 or rng.random() > 0.1]
            copy = [w.upper() + "," if i % 8 == 0 and rng.random() < 0.2 else w for w in copy]
            words[5:5] = copy
            planted.add((i, k))
        docs.append((i, " ".join(words), "x"))
    docs += [(None, " ".join(items[3]), "x"), (500, None, "x"), (501, "", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, key string")
    bench = spark.createDataFrame([*((k, " ".join(w)) for k, w in enumerate(items)), (98, "too short"), (99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dec.leaks(df, bench).collect()} == planted | {(None, 3)}
    kept = dec.without_leaks(df, bench)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {i for i, _ in planted} - {None}
    assert dec.leaks(df, bench.limit(0)).count() == 0 and dec.leaks(df.limit(0), bench).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark, monkeypatch):
    # Texts made up for the test: every sixth word of the item is another one in its copy.
    item = [f"w{i}" for i in range(20)]
    copy = [f"new{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    other = [f"v{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(["before", *copy, "after"])), (2, " ".join(item)), (3, "w0 w1 w2 and no more")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other))], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.score) for r in dec.leaks(docs, bench).collect()} == {(1, 7, 0.775), (2, 7, 1.0)}
    assert [r.doc_id for r in dec.leaks(docs.where("doc_id = 1"), bench).collect()] == [1]
    monkeypatch.setattr(dec, "PORTION", 10)
    assert dec.leaks(docs, bench).count() == 2


def test_short_items_are_found_as_exact_copies_only(spark):
    docs = spark.createDataFrame([(1, "Well: who wrote Faust?"), (2, "who wrote the Faust"), (3, "Faust"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote Faust"), (2, "wrote the"), (3, ""), (4, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.score) for r in dec.leaks(docs, bench).collect()} == {(1, 1, 1.0), (2, 2, 1.0)}

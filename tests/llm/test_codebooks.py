"""Vector codes and codebooks against plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest

from fleetgold.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string, salt int"


def plain(rows, entries, parts=4, rounds=4):
    """Codes, errors and codebooks by the definition, in Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in np.float32(v).tolist()], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        out = []
        for c in cut:
            far = [[sum((a - b) ** 2 for a, b in zip(c[p], e, strict=True)) for e in books[p]] for p in range(parts)]
            out.append([(d.index(min(d)), min(d)) for d in far])
        return out

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, f in zip(cut, found, strict=True) if f[p][0] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    errors = [sum(d for _, d in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + e
    return sorted((i, [e for e, _ in f], err, by_label[label])
                  for (i, _, label), f, err in zip(kept, found, errors, strict=True)), books


@pytest.mark.parametrize("size", [1, 0.5, 5000])
def test_codes_equal_plain_lloyd(spark, size):
    rng = random.Random(3)
    centres = [[rng.gauss(0, size) for _ in range(8)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, size / 5) for x in rng.choice(centres)], rng.choice([1, 1, 2, None]), "x", 1) for i in range(160)]
    rows += [(200 + i, rows[7][1], 1, "x", 1) for i in range(60)]  # one vector many times
    rows += [(300, None, 1, None, None), (301, [1.0] * 7 + [None], 1, "x", 1), (302, [float("nan")] * 8, 2, "x", 1),
             (303, [0.0] * 8, 1, "x", 1), (5, rows[9][1], 2, "x", 1)]
    rng.shuffle(rows)
    codes, books = codebooks.compressed(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=12)
    expected, expected_books = plain(rows, 12)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id, list(r.code), r.error, r.label_error) for r in codes.collect()) == expected


def test_few_or_no_vectors(spark):
    codes, books = codebooks.compressed(spark.createDataFrame([(1, [0.5, -0.5, 2.0], 1, "x", 1), (None, [1.0], None, "x", 1)], SCHEMA))
    assert books.shape == (4, 2, 1) and books[:, 0, 0].tolist() == [512, -512, 2048, 0]
    assert sorted((r.error, r.label_error) for r in codes.collect()) == [(0, 0), (0, 0)]
    codes, books = codebooks.compressed(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_whole_table(spark, data_dir):
    root = data_dir / "sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected, books = plain(rows, 256)
    text = ",".join(str(x) for part in books for entry in part for x in entry)
    got = codebooks.compressed_embeddings(spark, str(root)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) \
        == [(i, "".join(f"{e:02x}" for e in code), err, both) for i, code, err, both in expected]
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}

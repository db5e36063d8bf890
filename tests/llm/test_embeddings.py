"""Embedding links against a comparison of all pairs."""

import numpy as np
import pytest

from fleetgold.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def brute(rows, threshold=0.98):
    """Links and smallest reachable id of each row, from all pairs."""
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or [0.0]], float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units = [unit(np.float32(r[1]).tolist() if r[1] and None not in r[1] else r[1]) for r in rows]
    near = [[i != j and rows[i][2] is not None and rows[i][2] == rows[j][2] and units[i] is not None
             and units[j] is not None and float(units[i] @ units[j]) >= threshold for j in range(len(rows))]
            for i in range(len(rows))]
    label = [r[0] for r in rows]
    for _ in rows:
        label = [min([label[i], *(label[j] for j in range(len(rows)) if near[i][j])]) for i in range(len(rows))]
    return {r[0]: (sum(near[i]), label[i]) for i, r in enumerate(rows)}


def near(spark, rows):
    out = embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)
    return {r.vec_id: (r.n_links, r.component_id) for r in out}


@pytest.mark.parametrize("block", [1024, 7])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = []
    for i in range(150):
        v = centres[i % 12] + rng.standard_normal(16) * rng.choice([0, 0.05, 0.12, 0.2])
        rows.append((i, v.tolist(), int(i % 12 % 5), "x"))
    # Odd vectors made up for the test.
    rows += [(200, None, 1, "x"), (201, [0.0] * 16, 1, "x"), (202, [float("nan")] * 16, 1, "x"),
             (203, [None] + [1.0] * 15, 1, "x"), (204, [float("inf")] * 16, 1, "x"),
             (205, rows[0][1], None, None), (206, [], 1, None)]
    assert near(spark, rows) == brute(rows)


def test_empty_table_and_null_id(spark):
    assert near(spark, []) == {}
    assert near(spark, [(None, [1.0, 0.0], 1, None), (3, [1.0, 0.0], 1, None)]) == {None: (0, None), 3: (0, 3)}

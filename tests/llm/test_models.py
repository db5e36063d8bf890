"""Learned scores on held-out rows and exact sums on small tables.

All texts are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetgold.llm import compression, language, likelihood, quality, toxicity
from fleetgold.llm.gru import BiGRU
from fleetgold.llm.sampling import sample_texts

ODD = [None, "", " \n ", "a" * 5000, "¿?", "中文 ü"]


def words(rng, n, letters="abcdefg"):
    return [rng.choice(letters) + rng.choice("aeiou") + rng.choice(letters) for _ in range(n)]


def test_gradients_equal_differences():
    net = BiGRU(hidden=3, width=4, word_slots=16, gram_slots=16, window=4, dtype=np.float64)
    v, _, ids = toxicity._windows(net, pa.array(["a bb ccc dddddd ee f g", "x", "q r"]))
    target = np.arange(len(ids)) % 2.0
    _, grads = net.gradients(v, ids, target)
    for k, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for step in (1e-5, -2e-5):
            net.p[k][at] += step
            losses.append(net.gradients(v, ids, target)[0])
        assert math.isclose(g[at], (losses[0] - losses[1]) / 2e-5, rel_tol=1e-4, abs_tol=1e-9)
        net.p[k][at] += 1e-5


def test_toxic_documents_are_told_apart(spark):
    rng = random.Random(1)
    docs = []
    for i in range(400):
        text = words(rng, rng.randint(5, 120))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["vile", "scorn"])
        docs.append((i, " ".join(text), 7))
    docs += [(1000 + i, t, 7) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score int")
    labels = df.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    kept = toxicity.without_toxic(df, labels)
    assert kept.columns == df.columns
    left = {r.doc_id for r in kept.collect()}
    right = sum((i in left) == (i % 4 != 0) for i in range(200, 400))
    assert right >= 190
    assert toxicity.without_toxic(df, labels.limit(0)).count() in (0, len(docs))


def test_quality_from_good_and_unlabelled_texts(spark):
    rng = random.Random(2)
    bad = lambda i: i % 4 == 0
    docs = [(i, " ".join(w + "##" if bad(i) else w for w in words(rng, rng.randint(8, 90)))) for i in range(800)]
    docs += [(1000 + i, t) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    labels = df.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.scored(df, quality.fit(df, labels)).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] < 0.5) == bad(i) for i in range(400, 800)) >= 390
    assert quality.fit(df, labels.limit(0)) is None
    # No document at all, or none of those marked good.
    assert quality.fit(df.limit(0), labels) is None and quality.fit(df.where("doc_id % 4 = 0"), labels) is None
    assert quality.scored(df.limit(0), None).count() == 0
    assert {r.score for r in quality.scored(df.limit(3), None).collect()} == {0.5}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(words(rng, rng.randint(3, 60), ["abcd", "dcfg", "üéad"][i % 3])), f"l{i % 3}") for i in range(300)]
    docs += [(1000 + i, t, None) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r.lang_pred for r in language.identify(df, path, F.col("doc_id") < 150).collect()}
    assert sum(got[i] == f"l{i % 3}" for i in range(150, 300)) >= 145
    assert [got[1000 + i] for i in (0, 1, 2, 4)] == ["und"] * 4 and got[1005] != "und"
    assert {r.lang_pred for r in language.identify(df, path, F.lit(False)).collect()} == {"und"}
    assert language.identify(df.limit(0), path).count() == 0


def test_words_are_counted_for_each_language(spark):
    rows = [("a", "Ab ab, c1"), ("b", "ab"), ("a", "AB"), ("a", ""), ("b", "x" * 40)]
    counts = language.run_counts(spark.createDataFrame(rows, "label string, text string"))
    assert {(r.label, bytes(r.run)): r.n for r in counts.collect()} == {
        ("a", b" ab"): 3, ("a", b" c"): 1, ("b", b" ab"): 1, ("b", b" " + b"x" * 32): 1, ("b", b"x" * 8): 1}


def test_forward_sums_all_segmentations():
    pieces = language.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    p = np.random.default_rng(1).random((len(pieces.hashes), 1))
    spelled, size, _, _ = language.distinct_runs(pa.array(["other"]))
    (_, lattice), = language.lattices(spelled, size, pieces)
    arcs = {(start, start + n): p[piece[0], 0] for start, n, _, piece in lattice.arcs}

    def total(at):
        return 1 if at == size[0] else sum(x * total(b) for (a, b), x in arcs.items() if a == at)

    assert len(arcs) > 8
    assert math.isclose(lattice.forward(p)[size[0], 0, 0], total(0))


def plain_log10(counts, context, byte):
    """Prediction by partial matching in plain steps; ``counts`` has the
    Counter of following bytes for each context."""
    out, excluded = 0.0, set()
    for start in range(len(context) + 1):
        follow = counts.get(context[start:])
        if not follow:
            continue
        left = {b: n for b, n in follow.items() if b not in excluded}
        if byte in left:
            return out + math.log10(left[byte] / (sum(left.values()) + len(left)))
        if left:
            out += math.log10(len(left) / (sum(left.values()) + len(left)))
        excluded = set(follow)
    return out - math.log10(256 - len(excluded))


def places_of(text):
    """Each byte of a text and its end, with the five bytes before it."""
    data = b"\xff" * 5 + re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()) + b"\xff"
    return [(data[i - 5:i], data[i]) for i in range(5, len(data))]


def followers(texts):
    counts = {}
    for text in texts:
        for context, byte in places_of(text):
            for start in range(6):
                counts.setdefault(context[start:], Counter())[byte] += 1
    return counts


def test_byte_probabilities_add_up_to_one():
    rng = random.Random(4)
    grams, n = compression.distinct(compression.grams(pa.array([" ".join(words(rng, 2000)), "é", None]))[0])
    trie = compression.Trie(grams, n)
    for gram in compression.grams(pa.array(["gab fed xyz é"]))[0]:
        each = (gram >> np.uint64(8) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.log10(each)).sum(), 1)


def test_scores_equal_a_plain_model_however_little_is_shared(spark, monkeypatch):
    rng = random.Random(6)
    docs = [(i, " ".join(words(rng, rng.randint(0, 40))).title()) for i in range(40)]
    docs += [(100 + i, t) for i, t in enumerate(ODD)] + [docs[2], docs[3], (3, docs[3][1].replace(" ", "\n"))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    counts = followers(t for i, t in docs if i % 7 != 2)
    expected = sorted((i, sum(plain_log10(counts, *place) for place in places_of(t))) for i, t in docs)
    for common, together in ((1 << 21, 1 << 18), (300, 500), (0, 50)):
        monkeypatch.setattr(likelihood, "COMMON_GRAMS", common)
        monkeypatch.setattr(compression, "TOGETHER", together)
        got = sorted((r.doc_id, r.score) for r in likelihood.scored(df, F.col("doc_id") % 7 != 2).collect())
        assert [i for i, _ in got] == [i for i, _ in expected]
        assert np.allclose([s for _, s in got], [s for _, s in expected], rtol=1e-9)


def test_likelihoods_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON", 40)
    rng = random.Random(5)
    docs = [(i, " ".join(words(rng, rng.randint(0, 40))).title()) for i in range(60)]
    docs += [(100 + i, t) for i, t in enumerate(ODD)] + [docs[3], (None, "Bab")]
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for i, t in docs if i is not None and i % 7 != 2 for w in tokens(t))
    total = sum(counts.values())
    df = spark.createDataFrame(docs, "doc_id long, text string")
    out = likelihood.scored(df, F.col("doc_id") % 7 != 2).collect()
    assert len(out) == len(docs)
    texts = dict(docs)
    for r in out:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    assert likelihood.scored(df.limit(0), F.lit(True)).count() == 0


def test_samples_hold_the_smallest_hashes_and_each_id_once(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), (F.col("id") < 4990).cast("int").alias("mark"))
    again = spark.range(3000).select(F.lit(7).cast("long").alias("doc_id"), F.concat(F.lit("u"), "id").alias("text"), F.lit(1).alias("mark"))
    odd = spark.createDataFrame([(None, "x", 1), (6000, "y", None), (4999, None, 0)], "doc_id long, text string, mark int")
    docs = docs.unionByName(again).unionByName(odd)
    got = {(r.label, r.doc_id): r.text for r in sample_texts(docs, docs, "mark", 50).collect()}
    ranked = docs.where("mark = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(50)
    assert got == {(1, r.doc_id): f"t{r.doc_id}" for r in ranked.collect()} | {(0, i): f"t{i}" for i in range(4990, 5000)}
    assert sample_texts(docs.limit(0), docs.limit(0), "mark", 50).count() == 0

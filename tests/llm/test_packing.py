"""Packing against the tokenizer itself."""

import os

import numpy as np
from tokenizers import Tokenizer

from fleetgold.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test, with characters on which splitters differ.
TEXTS = ["Don't STOP ½ x² 中文 ﬁ İstanbul <|endoftext|> a<|endoftext|>b 12_3 __a_ \x1c q\x85r \xa0z µ ª ß é ́x Ⅷ ΟΔΟΣ",
         None, "", "  \n ", "we'LL 'Tis ×÷ ¿qué? ''s naïve", "one word " * 3000, "a" * 5000]


def test_every_token_lies_in_one_piece_and_windows_fit(spark):
    texts = TEXTS * 9
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    pieces = packing.pack(docs, PATH, window=256, group_windows=8).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == (i or None)), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 256
    assert packing.pack(docs.limit(0), PATH).count() == 0


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(3).integers(1, 3000, 400)
    loads = np.bincount(packing.spread(sizes, 40), sizes)
    assert loads.sum() == sizes.sum() and loads.max() - loads.min() < 0.01 * loads.mean()
    assert np.bincount(packing.fill(np.array([60, 60, 60]), 100), [60, 60, 60]).max() == 60

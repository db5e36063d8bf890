"""Repeated passages and lines against plain Python over all texts."""

import random
import re

from fleetgold.llm.lines import without_repeated_lines
from fleetgold.llm.substrings import without_repeats

SCHEMA = "doc_id long, text string, n_chars long, row string, keys int"


def made_up_texts(seed, n=120):
    """Texts made up for the test: fresh words with shared passages, copies and junk."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(15, 60))] for _ in range(6)]
    texts = [None, "", " \n\t ", "la " * 90, "x y " * 30]
    while len(texts) < n:
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [word() for _ in range(rng.randint(0, 25))] if rng.random() < 0.4 else rng.choice(passages)
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\r\n", "\xa0", "  "]) for w in words))
    texts += rng.sample(texts[5:], 5)
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[i], len(texts[i] or ""), "r", 1) for i in order]


def test_passages_equal_plain_search(spark):
    docs = made_up_texts(4)
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(docs):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    out = without_repeats(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in out} == expected
    assert sum(r.n_removed for r in out) > 500
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_copies_of_line_runs_go(spark):
    long, other = "one two three four five six seven eight nine ten", "a b c d e f g h i j k"
    docs = [(1, f"{long}\nshort\n{other}\n", 0, "r", 1), (2, f"new\n{long}\nshort\nnew end", 0, "r", 1),
            (3, "new\nshort\nunlike", 0, "r", 1), (4, f"{other}\r\n{other}\nrest", 0, "r", 1),
            (5, "\n1 2 3\n4 5 6\n7 8 9\n10 11 12 13\n", 0, "r", 1), (6, "é\n1 2 3\n4 5 6\n7 8 9\n10 11 12 13\nü", 0, "r", 1),
            (7, None, 0, "r", 1), (8, "", 0, "r", 1), (None, long, 0, None, None), (9, f"{long}é", 0, "r", 1)]
    out = without_repeated_lines(spark.createDataFrame(docs, SCHEMA))
    assert out.columns == ["doc_id", "text", "n_chars", "row", "keys"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {1: docs[0][1], 2: "new\nnew end", 3: docs[2][1], 4: "\nrest", 5: docs[4][1], 6: "é\nü", 7: None, 8: "",
                   None: "", 9: f"{long}é"}
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_runs_of_any_number_of_lines_go_whole(spark):
    """Against a plain search for runs of lines that an earlier text holds."""
    rng = random.Random(5)
    line = lambda: " ".join(str(rng.randrange(10**9)) for _ in range(rng.randint(1, 6)))
    footers = [["a b c d", "e f g h", "i j k l"], *([line() for _ in range(rng.randint(2, 9))] for _ in range(12))]
    texts = [[line(), *footers[i % 13], line(), *rng.choice(footers), line()] for i in range(60)]
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 10]
        gone = set()
        for a, b in sorted(runs):
            if tuple(lines[a:b]) in seen:
                gone.update(range(a, b))
            seen.add(tuple(lines[a:b]))
        expected[i] = [x for k, x in enumerate(lines) if k not in gone]
    docs = [(i, "\n".join(x), 0, "r", 1) for i, x in enumerate(texts)]
    got = {r.doc_id: r.text.splitlines() for r in without_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == expected
    assert "a b c d" in got[0] and "a b c d" not in got[13]

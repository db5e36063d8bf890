"""Chat repair against a search through all repairs."""

import hashlib
import random
import re
from functools import cache

import pytest

from fleetgold.llm import conversations as cv

SCHEMA = "conv_id long, turn int, role string, text string, at string, fault string"


def plain(rows):
    """Faults, cost, edits and repaired lines of one chat, by the definition."""
    rows = sorted(((t is not None, t or 0), r or " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append(1 if not letters else 2 if (role, text) in seen else 3 if letters[-1] not in ".!?" else 0)
        seen.add((role, text))
    due = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserts=0):
        """Cheapest (cost, edits, lines) from turn i on, after a turn of role ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        need = due[last][-1]
        name = {"u": "user", "a": "assistant"}[need]
        if inserts < 3 and (later := best(i, need, inserts + 1)):
            found.append((5 + later[0], "I" + later[1], (f"{name}:", *later[2])))
        if i < len(rows):
            role, text = rows[i][1:]
            more = 5 if faults[i] == 3 else 0
            if later := best(i + 1, last):
                found.append((2 + later[0], "D" + later[1], later[2]))
            if faults[i] in (0, 3):
                if role[:1] and role[:1] in due[last] and (later := best(i + 1, role[:1])):
                    found.append((more + later[0], "K" + later[1], (f"{role}:{text}", *later[2])))
                if later := best(i + 1, need):
                    found.append((1 + more + later[0], "R" + later[1], (f"{name}:{text}", *later[2])))
        return min(found, default=None)

    cost, audit, lines = best(0, "")
    turns = [t[1] for t, *_ in rows if t[0]]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in (1, 2, 3)), illegal, cost, audit, digest), lines


def made_up_chats(seed):
    """Chats made up for the test: few texts, wrong roles, gaps, nulls and repeats."""
    rng = random.Random(seed)
    chats = {}
    for c in [None, *range(40)]:
        n = 90 if c == 7 else rng.randint(1, 9)
        roles = ["system", *["user", "assistant"] * n][rng.randint(0, 1):][:n]
        chats[c] = [(rng.choice([i, i, i, i + 1, None]), rng.choice([r, r, r, "user", "tool", "", None]),
                     rng.choice([f"Text {i}.", f"Text {i}!", f"cut {i}", "Same.", "", " \n", None, f"é {i}? "])) for i, r in enumerate(roles)]
    return chats


@pytest.mark.parametrize("piece", [1 << 14, 4])
def test_repairs_equal_a_full_search(spark, monkeypatch, piece):
    """With pieces of four turns, most chats are solved piece by piece."""
    monkeypatch.setattr(cv, "PIECE", piece)
    chats = made_up_chats(piece)
    rows = [(c, *t, "x", None) for c, turns in chats.items() for t in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in cv.repair_report(table).collect()}
    assert got == {c: plain(turns)[0] for c, turns in chats.items()}
    lines = {}
    for r in sorted(cv.repaired_turns(cv.repaired(table)).collect(), key=lambda r: (r.at, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {c: list(plain(turns)[1]) for c, turns in chats.items() if plain(turns)[1]}


def test_no_turns(spark):
    assert cv.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

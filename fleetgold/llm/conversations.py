"""Repairing the turn structure of chats at the lowest cost.

A well-formed chat is empty, or a system turn or none and then user and
assistant turns in pairs. Edits keep (K), rename the role of (R), delete (D) or
insert (I) turns; of equally cheap repairs the one whose edits read first in
ASCII order is taken. Each chat is solved by depth-first branch and bound.

Turns are put in order once and cut into pieces of bounded size. Chats inside
one piece are solved there. A chat that spans pieces is solved in each of them
for every pair of states it may enter and leave with; the cheapest chain of
states then says which of these repairs hold. So no task needs a whole chat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgold.operators.ranking import join_null_safe
from fleetgold.runtime import materialize, run_folder

#: Turns of a piece, at most.
PIECE = 1 << 14
SPACES = " \t\n\x0b\x0c\r"
NONE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Cost of each edit, and of leaving a truncated turn in.
RENAME, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5

# States of a chat: at its start, after the system turn, after a user turn, and
# after an assistant turn. WANTED is the turn due next, AFTER the state it leads to.
START, GREETED, ASKED, ANSWERED = range(4)
STATES = range(4)
WANTED, AFTER = "uuau", (ASKED, ASKED, ANSWERED, ASKED)
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 60


def _after(state: int, initial: str) -> int | None:
    """The state that a turn leads to, if it may stand there."""
    if initial == WANTED[state]:
        return AFTER[state]
    return GREETED if state == START and initial == "s" else None


def _edits(state: int, initial: str, fault: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and next state."""
    out = [("D", DELETE, state)]
    if fault in (NONE, TRUNCATED):
        more = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        if (to := _after(state, initial)) is not None:
            out.append(("K", more, to))
        out.append(("R", RENAME + more, AFTER[state]))
    return out


EDITS = {(q, i, f): _edits(q, i, f) for q in STATES for i in "sua?" for f in range(4)}


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):  # more than two in a row never pay
        costs = [min(costs[q], INSERT + costs[AFTER[q]]) for q in STATES]
    return costs


def suffix_bounds(initials: str, faults: list[int], leave: int | None) -> list[list[int]]:
    """For each turn and state, the least that the rest can cost. The rest ends
    in state ``leave``, or with ``None`` ends the chat."""
    end = [0 if q == leave else NEVER for q in STATES]
    if leave is None:
        end = _with_inserts([0 if q in (START, ANSWERED) else NEVER for q in STATES])
    bounds = [end]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        after = bounds[-1]
        bounds.append(_with_inserts([min(c + after[to] for _, c, to in EDITS[q, initial, fault]) for q in STATES]))
    return bounds[::-1]


def cheapest(initials: str, faults: list[int], enter: int = START, leave: int | None = None,
             bounds: list[list[int]] | None = None) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, ties to the first in ASCII order.

    Branches wait on a stack, the most promising on top. One is cut off if its
    cost and the bound for the rest exceed the best repair found, or if an
    earlier branch reached the same turn and state at no higher cost: that one
    also reads first, since equal branches are tried in ASCII order.
    """
    bounds = bounds or suffix_bounds(initials, faults, leave)
    n = len(initials)
    best, audit = NEVER, ""
    reached: dict[tuple[int, int], int] = {}
    steps: list[tuple[int, str]] = []  # the step before, and this one's letter
    stack = [(0, enter, 0, -1)]
    while stack:
        at, state, cost, step = stack.pop()
        if cost + bounds[at][state] >= best or reached.get((at, state), NEVER) <= cost:
            continue
        reached[at, state] = cost
        if at == n and (state == leave if leave is not None else state in (START, ANSWERED)):
            letters = []
            while step >= 0:
                step, letter = steps[step]
                letters.append(letter)
            best, audit = cost, "".join(reversed(letters))
            continue
        options = [(cost + c + bounds[at + 1][to], letter, at + 1, to, cost + c)
                   for letter, c, to in EDITS[state, initials[at], faults[at]]] if at < n else []
        if at < n or leave is None:
            to = AFTER[state]
            options.append((cost + INSERT + bounds[at][to], "I", at, to, cost + INSERT))
        for total, letter, after, to, paid in sorted(options, reverse=True):
            if total < min(best, NEVER):
                steps.append((step, letter))
                stack.append((after, to, paid, len(steps) - 1))
    return best, audit


def _crossings(key: tuple, turns: pd.DataFrame) -> pd.DataFrame:
    """Of one piece of a long chat: the cost from each state to each other, the
    ASCII order of these repairs, and the cost of ending the chat here."""
    turns = turns.sort_values("at")
    initials, faults = "".join(turns["initial"]), turns["fault"].tolist()
    to_state = [suffix_bounds(initials, faults, t) for t in STATES]
    to_end = suffix_bounds(initials, faults, None)[0]
    costs, order = [], []
    for s in STATES:
        found = [cheapest(initials, faults, s, t, to_state[t]) if to_state[t][0][s] < NEVER else (NEVER, "") for t in STATES]
        ranked = sorted(STATES, key=lambda t: found[t][1])
        costs += [c for c, _ in found]
        order += [ranked.index(t) for t in STATES]
    return pd.DataFrame({"conv_id": [turns["conv_id"].iloc[0]], "piece": [turns["piece"].iloc[0]],
                         "costs": [costs], "order": [order], "ends": [to_end]})


def _chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states in which the cheapest repair of one chat enters and leaves its pieces."""
    pieces = pieces.sort_values("piece")
    # For each state: cost so far, place among the prefixes in ASCII order, state before.
    here = {START: (0, 0)}
    back: list[dict[int, int]] = []
    for costs, order in zip(pieces["costs"][:-1], pieces["order"][:-1], strict=True):
        found = {}
        for t in STATES:
            ways = [(c + int(costs[4 * s + t]), (o, int(order[4 * s + t])), s) for s, (c, o) in here.items() if costs[4 * s + t] < NEVER]
            if ways:
                found[t] = min(ways)
        places = {p: i for i, p in enumerate(sorted(p for _, p, _ in found.values()))}
        back.append({t: s for t, (_, _, s) in found.items()})
        here = {t: (c, places[p]) for t, (c, p, _) in found.items()}
    ends = pieces["ends"].iloc[-1]
    state = min((c + int(ends[s]), o, s) for s, (c, o) in here.items())[2]
    enter, leave = [state], [-1]
    for step in reversed(back):
        leave.append(state)
        state = step[state]
        enter.append(state)
    return pd.DataFrame({"conv_id": pieces["conv_id"], "piece": pieces["piece"], "enter": enter[::-1], "leave": leave[::-1]})


def _solve(turns: pd.DataFrame) -> pd.DataFrame:
    """The edits of every turn in a piece, and the turns they put in its place."""
    turns = turns.sort_values("at")
    chat = turns["conv_id"].to_numpy()
    same = (chat[1:] == chat[:-1]) | (pd.isna(chat[1:]) & pd.isna(chat[:-1]))
    starts = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(chat)]])
    initials, faults = "".join(turns["initial"]), turns["fault"].tolist()
    enter, leave = turns["enter"].tolist(), turns["leave"].tolist()
    out: list[tuple[str, list[str], str | None, list[str]]] = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        state = enter[a]
        letters = cheapest(initials[a:b], faults[a:b], state, leave[a] if leave[a] >= 0 else None)[1]
        edits, before, at = "", [], a
        for letter in letters:
            edits += letter
            due = WANTED[state]
            if letter == "I":
                before.append(ROLES[due])
                state = AFTER[state]
                continue
            role = None if letter == "D" else "" if letter == "K" else ROLES[due]
            state = state if letter == "D" else _after(state, initials[at]) if letter == "K" else AFTER[state]
            out.append((edits, before, role, []))
            edits, before, at = "", [], at + 1
        if edits:  # inserted at the end
            last = out.pop()
            out.append((last[0] + edits, *last[1:3], before))
    columns = list(zip(*out, strict=True))
    return pd.DataFrame({"at": turns["at"].to_numpy(), **dict(zip(("edits", "before", "new_role", "after"), columns, strict=True))})


def repaired(turns: DataFrame) -> DataFrame:
    """Each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other
    columns are ignored) with its fault and what its repair does.

    Turns stand in order of ``turn`` (nulls first), then role and text; ``at``
    grows in that order. A null role or text counts as one space. ``fault`` is
    the first that holds of 1 blank, 2 duplicate (role and text seen earlier in
    the chat) and 3 truncated (the text's last letter is none of ``.!?``), or 0.
    ``edits`` are the letters of the edits; ``before`` and ``after`` list the roles of
    empty turns inserted around it; ``new_role`` is null where the turn is deleted.
    Rows with a null ``conv_id`` form one chat. An empty table stays empty.
    """
    spark = turns.sparkSession
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role")]
    # Only the first letters say where a text goes, as these keys are sampled.
    ordered = materialize(
        rows.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, F.asc("text"))
        .withColumn("at", F.monotonically_increasing_id()), run_folder(spark, "conversations"))

    bare = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    flags = ordered.select(
        "conv_id", "at", F.floor(F.col("at") / PIECE).alias("piece"), F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(bare == "", BLANK).when(~F.substring(bare, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(NONE).alias("fault"))
    # Rows are the same if both hashes are: 128 bits together.
    firsts = (ordered.groupBy(F.xxhash64("conv_id", "role", "text").alias("h"), F.xxhash64("text", "role", "conv_id").alias("g"))
              .agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first")))
    codes = materialize(
        flags.join(firsts, "at", "left")
        .withColumn("fault", F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault")))
        .drop("first"), run_folder(spark, "conversations"))

    long = codes.groupBy("conv_id").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b").select("conv_id", F.lit(1).alias("long"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    states = (join_null_safe(codes, long, ["conv_id"]).groupBy("conv_id", "piece")
              .applyInPandas(_crossings, f"conv_id {kind}, piece long, costs array<long>, order array<long>, ends array<long>")
              .groupBy("conv_id").applyInPandas(_chain, f"conv_id {kind}, piece long, enter int, leave int"))
    entered = (join_null_safe(codes, states, ["conv_id", "piece"], "left")
               .withColumn("enter", F.coalesce("enter", F.lit(START))).withColumn("leave", F.coalesce("leave", F.lit(-1))))
    plan = entered.groupBy("piece").applyInPandas(
        _solve, "at long, edits string, before array<string>, new_role string, after array<string>")
    done = ordered.join(codes.select("at", "fault"), "at").join(plan, "at")
    return done.withColumn("new_role", F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The chats after repair: ``(conv_id, at, step, role, text)``, in order of
    ``at`` and ``step``."""
    empty = lambda roles: F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    own = F.array(F.struct(F.col("new_role").alias("role"), F.col("text")))
    kept = F.when(F.col("new_role").isNotNull(), own).otherwise(F.filter(own, lambda _: F.lit(False)))
    return (repairs.select("conv_id", "at", F.posexplode(F.concat(empty("before"), kept, empty("after"))).alias("step", "t"))
            .select("conv_id", "at", "step", "t.role", "t.text"))


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per chat: missing turn numbers, faults, neighbours whose roles
    cannot follow each other, and the repair's cost, edits and SHA-256 (of the
    repaired ``role:text`` lines).

    Each chat streams through one task in order, because a SHA-256 can only be
    taken from start to end; what is held of it are its edit letters.
    """
    repairs = repaired(turns)
    price = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = None, None

        def row() -> pa.RecordBatch:
            gaps = now["high"] - now["low"] + 1 - now["turns"] if now["turns"] else 0
            audit = "".join(now["edits"])
            values = [seen[0], gaps, *now["faults"][1:], now["illegal"], now["kept"] + sum(price[k] * audit.count(k) for k in price),
                      audit, now["hash"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

        for batch in batches:
            schema = pa.schema([pa.field("conv_id", batch.schema.field("conv_id").type), *(
                pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())])
            for r in batch.to_pylist():
                if seen != (r["conv_id"],):
                    if now:
                        yield row()
                    seen = (r["conv_id"],)
                    now = {"turns": 0, "low": None, "high": None, "faults": [0] * 4, "illegal": 0, "kept": 0, "edits": [],
                           "hash": hashlib.sha256(), "role": None, "lines": 0}
                if r["turn"] is not None and r["turn"] != now["high"]:
                    now["low"] = r["turn"] if now["low"] is None else now["low"]
                    now["high"], now["turns"] = r["turn"], now["turns"] + 1
                now["faults"][r["fault"]] += 1
                if now["role"] is not None and now["role"] + r["role"][:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                now["role"] = r["role"][:1]
                now["edits"].append(r["edits"])
                if r["new_role"] is not None and r["fault"] == TRUNCATED:
                    now["kept"] += LEAVE_TRUNCATED
                own = [f"{r['new_role']}:{r['text']}"] if r["new_role"] is not None else []
                for line in [*(f"{x}:" for x in r["before"]), *own, *(f"{x}:" for x in r["after"])]:
                    now["hash"].update((("\n" if now["lines"] else "") + line).encode())
                    now["lines"] += 1
        if now:
            yield row()

    lean = repairs.withColumn("text", F.when(F.col("new_role").isNotNull(), F.col("text")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (lean.repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .mapInArrow(summed, f"conv_id {kind}, {REPORT}"))

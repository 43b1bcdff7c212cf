"""Conversation repairs against a search over all edits."""

import hashlib
import heapq
import re

import numpy as np

from spoofscan.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows):
    """Cost, edits and repaired lines by a best-first search over edits in ASCII order."""
    faults, queue, done = _faults(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, initials, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        if (at, initials[-1:], cost, audit) in done or not re.match("^s?(ua)*u?$", initials):
            continue
        done.add((at, initials[-1:], cost, audit))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, initials + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, initials, lines))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, initials + role[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, initials + new[0], (*lines, f"{new}:{text}")))


def _made_up(seed, n):
    """Made-up turns with missing numbers, nulls, copies, blanks and texts that break off."""
    rng = np.random.default_rng(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None], ["Yes.", "No!", "Why? ", "Well", " \n", None, "So."]
    return [(int(t) if t else None, roles[rng.integers(6)], f"{texts[k]}" if (k := rng.integers(7)) != 5 else None) for t in np.sort(rng.integers(0, 2 * n, n))]


def _read(turns):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha1(r[2].encode()).hexdigest()))


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversations, "FIRST_BLOCK", 2)
    made = {i: _made_up(i, 1 + i % 7) for i in range(60)}
    table = spark.createDataFrame([(i, *turn) for i, turns in made.items() for turn in turns], SCHEMA)
    got = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    assert len(got) == len(made)
    for i, turns in made.items():
        rows, r = _read(turns), got[i]
        cost, audit, lines = _cheapest(rows)
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        faults, numbers = _faults(rows), [t for t, *_ in rows if t is not None]
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_long_conversations_do_not_depend_on_checkpoints(spark, monkeypatch):
    turns = [(1, *t) for t in _made_up(99, 3000)] + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")]
    table = spark.createDataFrame(turns, SCHEMA)
    many = sorted(map(tuple, conversations.repair_conversations(table).collect()), key=str)
    monkeypatch.setattr(conversations, "FIRST_BLOCK", 10_000)
    assert many == sorted(map(tuple, conversations.repair_conversations(table).collect()), key=str)
    assert [m[6:8] for m in many if m[0] is None] == [(0, "KK")]
    assert conversations.repair_conversations(table.limit(0)).count() == 0

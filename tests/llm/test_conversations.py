"""Conversation repair against a search of all edits."""

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm import conversations

# all turns here are made up for the tests
TEXTS = ["Hello.", "What now?", "Yes!", "no end", "", " \n", "Done. ", "ünd.\t"]


def best_edits(turns):
    """Cheapest edits, ties to the smallest letters, by trying all of them in order of cost."""
    queue, settled = [(0, "", 0, "")], set()
    while queue:
        cost, audit, row, roles = heapq.heappop(queue)
        state = (row, roles[-1:])
        if row == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if state in settled:
            continue
        settled.add(state)
        fits = lambda role: roles[-1:] + role in ("s", "u", "su", "ua", "au")
        for role in "ua":
            if fits(role):
                heapq.heappush(queue, (cost + 2, audit + "I", row, roles + role))
        if row < len(turns):
            initial, mark = turns[row]
            heapq.heappush(queue, (cost + 3, audit + "D", row + 1, roles))
            if mark != "x":
                extra = mark == "t"
                if fits(initial):
                    heapq.heappush(queue, (cost + extra, audit + "K", row + 1, roles + initial))
                for role in "ua":
                    if fits(role):
                        heapq.heappush(queue, (cost + 2 + extra, audit + "R", row + 1, roles + role))
    raise AssertionError


@pytest.mark.parametrize("block", [3, conversations.BLOCK])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        turns = [(rng.choice("suuaa?"), rng.choice("   tx")) for _ in range(rng.randint(1, 14))]
        assert conversations.cheapest_edits("".join(t[0] for t in turns), "".join(t[1] for t in turns)) == best_edits(turns)


def expected(rows):
    """Figures and repaired text of one conversation, from its rows in order."""
    seen, marks = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        mark = "b" if not end else "d" if (role, text) in seen else " " if end[-1] in ".!?" else "t"
        seen.add((role, text))
        marks.append(mark)
    initials = [role[:1] if role[:1] in ("s", "u", "a") else "?" for _, role, _ in rows]
    cost, audit = best_edits([(i, "x" if m in "bd" else m) for i, m in zip(initials, marks)])
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = (0, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1].startswith("u") else "user"
        out.append(f"{role}:{text}")
    return (gaps, *(marks.count(m) for m in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()), out


def test_tables_with_every_odd_case(spark):
    rng = random.Random(8)
    rows = [(conv, rng.choice([None, *range(6)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             rng.choice([None, *TEXTS]), "extra") for conv in [None, *range(80)] for _ in range(rng.randint(1, 9))]
    rows += [(100, i, "user", f"{i}.", "long") for i in range(300)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(7)
    digests = {(r.role, r.text): r.digest for r in df.selectExpr(
        "coalesce(role, '') role", "coalesce(text, '') text", "xxhash64(coalesce(role, ''), coalesce(text, '')) digest").collect()}
    got = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(df).collect()}
    lines = {}
    for r in conversations.repair_conversations(df).orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(got) == {row[0] for row in rows}
    for conv, found in got.items():
        own = [(turn, role or "", text or "") for c, turn, role, text, _ in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], digests[r[1:]]))
        want, out = expected(own)
        assert found == want
        assert lines.get(conv, []) == out
    assert conversations.audit_conversations(df.limit(0)).count() == 0

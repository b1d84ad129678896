"""Repair of conversations against a brute-force version, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from pitwall.llm import conversation_repair


def brute_force(turns):
    """All of one conversation's summary, from the last turn to the first with whole strings."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    @cache
    def best(i, last, inserted):
        """Cheapest cost, edits and repaired turns from turn ``i`` on, after a role with initial ``last``."""
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        after = "assistant" if last == "u" else "user"
        if inserted < 3:
            cost, edits, kept = best(i, after[0], inserted + 1)
            found.append((cost + 3, "I" + edits, (after + ":", *kept)))
        if i < len(turns):
            cost, edits, kept = best(i + 1, last, 0)
            found.append((cost + 4, "D" + edits, kept))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                _, role, text = turns[i]
                if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                    cost, edits, kept = best(i + 1, role[:1], 0)
                    found.append((cost + extra, "K" + edits, (f"{role}:{text}", *kept)))
                cost, edits, kept = best(i + 1, after[0], 0)
                found.append((cost + 3 + extra, "R" + edits, (f"{after}:{text}", *kept)))
        return min(found, default=(10**9, "", ()))

    cost, edits, kept = best(0, "", 0)
    checksum = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, checksum


def random_turns(seed):
    rng = random.Random(seed)
    roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""], ["assistant"], ["system", "user"]])
    texts = ["Yes.", "No!", "cut", " ", "", "Why? ", "é.", *(f"Text {i}." for i in range(12)), *(f"open {i}" for i in range(4))]
    return [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 14))]


def test_conversations_match_brute_force(spark):
    conversations = {i: random_turns(i) for i in range(400)}
    rows = [(i, *t, "x") for i, turns in conversations.items() for t in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.audit_conversations(table).collect()}
    for i, turns in conversations.items():
        assert found[i] == brute_force(turns), turns
    assert conversation_repair.audit_conversations(table.limit(0)).count() == 0


def test_null_columns(spark):
    table = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, None, "Yes.")],
                                  "conv_id long, turn int, role string, text string")
    (row,) = conversation_repair.audit_conversations(table).collect()
    assert row[0] is None and tuple(row)[1:] == brute_force([(None, "", ""), (1, "user", "Hi."), (2, "", "Yes.")])


@pytest.mark.parametrize("seed", range(3))
def test_long_conversations_are_decided_on_the_way(seed, monkeypatch):
    """Settling often, seldom or never gives the same edits."""
    rng = random.Random(seed)
    turns = [(i, rng.choice(["user", "assistant", "assistant"]), rng.random() < 0.2, rng.random() < 0.3) for i in range(3000)]

    def edits(every):
        monkeypatch.setattr(conversation_repair, "OPEN_EDITS", every)
        repair, found, held = conversation_repair.Repair(), [], 0
        for i, role, gone, cut in turns:
            found += [e for e, *_ in repair.add((i, role), role[0], gone, cut)]
            held = max(held, len(repair.waiting))
        return "".join([*found, *(e for e, *_ in repair.finish())]), held

    never, _ = edits(10**9)
    assert edits(7)[0] == edits(64)[0] == never
    assert edits(64)[1] < 300


def test_equal_hashes_are_checked(monkeypatch):
    monkeypatch.setattr(conversation_repair, "_PRIME", 3)
    for seed in range(60):
        repair, turns = conversation_repair.Repair(), random_turns(seed)
        turns = sorted({(i, role, f"{i} {text}.") for i, (_, role, text) in enumerate(turns)})
        found = [e for t in turns for e, *_ in repair.add(t, t[1][:1], False, False)] + [e for e, *_ in repair.finish()]
        assert "".join(found) == brute_force(turns)[6]

"""Repair of conversations against a plain recursive search. All turns are made up."""

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from fleetscope.llm import conversations
from fleetscope.llm.corpus import set_up

SPACES = " \t\n\x0b\x0c\r"
NEXT = {"": {"system": "s", "user": "u"}, "s": {"user": "u"}, "u": {"assistant": "a"}, "a": {"user": "u"}}
SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def plain_repair(turns):
    """Faults, cost, audit and repaired turns of one conversation, by trying every edit at every turn."""
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, state, inserts):
        fitting = "assistant" if state == "u" else "user"
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def after(cost, edit, line, *rest):
            found.extend((cost + c, edit + a, line + lines) for c, a, lines in best(*rest))

        if inserts:
            after(2, "I", ((fitting, ""),), i, NEXT[state][fitting], inserts - 1)
        if i < len(turns):
            _, role, text = turns[i]
            after(3, "D", (), i + 1, state, 3)
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                after(2 + cut, "R", ((fitting, text),), i + 1, NEXT[state][fitting], 3)
                if role in NEXT[state]:
                    after(cut, "K", ((role, text),), i + 1, NEXT[state][role], 3)
        return [min(found)] if found else []

    cost, audit, lines = best(0, "", 3)[0]
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = zip(turns, turns[1:])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


def made_turns(rng, n):
    """Turns in order, so that those with one number are equal: roles and texts are mixed at random."""
    turns, number = [], None
    for _ in range(n):
        turn = number, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice(
            ["Yes.", "No!", "And", " \n", None, "", "Go on?  \n", "a.b", "End. ", *(f"Text {i}." for i in range(9))]
        )
        turns += [turn] * rng.choice([1, 1, 1, 1, 2, 3])
        number = (number or 0) + rng.choice([1, 1, 1, 2, 5])
    return turns


@pytest.fixture(params=[4096, 2])
def piece_turns(request, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_TURNS", request.param)


def test_repairs_are_the_cheapest(spark, piece_turns):
    set_up(spark)
    rng = random.Random(8)
    wanted = {i: made_turns(rng, rng.choice([1, 2, 4, 7, 12])) for i in range(60)} | {60: made_turns(rng, 40)}
    rows = [(i, *turn, "x", 1) for i, turns in wanted.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(i,) for i in [*wanted, 99, 99]], "conv_id long")

    audits = conversations.audit_conversations(turns)
    lines = {}
    for r in sorted(conversations.repaired_turns(turns, audits).collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    report = {r.conv_id: r for r in conversations.repair_report(turns, every).collect()}
    assert set(report) == {*wanted, 99}
    for i, turns in wanted.items():
        figures, repaired = plain_repair(turns)
        assert tuple(report[i])[1:8] == figures, turns
        assert lines.get(i, []) == list(repaired)
        assert report[i].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    assert tuple(report[99])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())


def test_a_conversation_of_equal_turns_is_split(spark, piece_turns):
    """One turn repeated many times: all but the first are deleted."""
    set_up(spark)
    turns = spark.createDataFrame([(1, 5, "user", "Yes.", "", 0)] * 50, SCHEMA)
    (found,) = conversations.audit_conversations(turns).collect()
    assert tuple(found) == (1, 0, 0, 49, 0, 49, 149, "K" + "D" * 49 + "I")
    assert conversations.audit_conversations(turns.limit(0)).collect() == []


def test_audits_are_compared_without_spelling_them_out():
    rng = random.Random(4)
    audits = conversations.Audits()
    known = [0]
    for _ in range(400):
        known.append(audits.extended(rng.choice(known[-9:]), rng.choice("DK")))
    for a, b in (rng.sample(known, 2) for _ in range(3000)):
        assert audits.before(a, b) == (audits.spelled(a) < audits.spelled(b))


def test_audits_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(conversations.Audits, "_MODULUS", 3)
    test_audits_are_compared_without_spelling_them_out()

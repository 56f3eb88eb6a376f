"""Conversation repair against an exhaustive search. All chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from contrail.llm import conversations

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, place string"
FIGURES = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def cheapest(rows):
    """Cost, letters and lines of the best of all edits, for (role, text, fault) rows."""
    best = None
    places = range(len(rows) + 1)
    for n_new in range(len(rows) + 3):
        if best and best[0] < 5 * n_new:
            break
        for new in itertools.combinations_with_replacement(places, n_new):
            for old in itertools.product("KRD", repeat=len(rows)):
                cost, letters, lines, options = 5 * n_new, "", [], []
                for i in places:
                    letters += "I" * new.count(i)
                    options += [("", "ua")] * new.count(i)
                    if i < len(rows):
                        role, text, fault = rows[i]
                        letters += old[i]
                        cost += {"K": 0, "R": 1, "D": 2}[old[i]] + 5 * (fault == "truncated" and old[i] != "D")
                        if old[i] != "D":
                            cost += 1000 * (fault in ("blank", "duplicate"))
                            options.append((text, "ua" if old[i] == "R" else (role,)))
                if best and (cost, letters) >= best[:2]:
                    continue
                for roles in itertools.product(*(x for _, x in options)):
                    if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "x" for r in roles)):
                        names = [{"u": "user", "a": "assistant"}.get(r, r) for r in roles]
                        best = cost, letters, [f"{r}:{t}" for r, (t, _) in zip(names, options)]
                        break
    return best


def summary(conv_id, turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.strip(BLANKS)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns if t[0] is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, lines = cheapest(rows)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversation(rng, longest):
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool"], ["Yes.", "No!", "and then", " \n", "", None, "Why? ", "Änd."]
    return [(rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, longest))]


@pytest.mark.parametrize("part_bits", [10, 1])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, part_bits):
    monkeypatch.setattr(conversations, "PART_BITS", part_bits)
    rng = random.Random(part_bits)
    talks = {i: conversation(rng, 4) for i in range(120)} | {
        1000: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
        1001: [(0, "system", "Alone.")],
        1002: [(0, "user", "Same.")] * 4,
        None: [(0, "assistant", "No question."), (1, "user", "No answer.")]}
    rows = [(i, *t, "own", "own") for i, turns in talks.items() for t in turns]
    edits = conversations.repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {tuple(r) for r in conversations.summarize_repairs(edits).select(FIGURES).collect()}
    assert found == {summary(i, turns) for i, turns in talks.items()}


def test_a_long_conversation_in_parts_is_repaired_as_a_whole(spark, monkeypatch):
    rng = random.Random(3)
    turns = [(1, k, rng.choice(["user", "assistant"]), f"Line {k}{rng.choice(['.', '.', ''])}", "", "") for k in range(3000)]
    df = spark.createDataFrame(turns, SCHEMA).repartition(7)
    whole = None
    for bits in (12, 4):
        monkeypatch.setattr(conversations, "PART_BITS", bits)
        found = conversations.summarize_repairs(conversations.repair_turns(df)).collect()
        assert len(found) == 1 and (whole is None or found == whole)
        whole = found


def test_edits_hold_the_repaired_turns_in_order(spark):
    rows = [(7, 1, "user", "What?", "", ""), (7, 2, "assistant", "It is", "", ""), (7, 3, "user", "Go on.", "", "")]
    edits = conversations.repair_turns(spark.createDataFrame(rows, SCHEMA))
    kept = edits.where("edit <> 'D'").orderBy("position").select("edit", "role", "text", "turn").collect()
    assert [tuple(r) for r in kept] == [("K", "user", "What?", 1), ("R", "assistant", "Go on.", 3)]
    empty = conversations.repair_turns(spark.createDataFrame([], SCHEMA))
    assert conversations.summarize_repairs(empty.withColumn("x", F.lit(1))).count() == 0

"""Conversation repair against an exhaustive search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from supplyops.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, number string"


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Try every edit of every turn, and up to two inserted turns between them."""
    faults = faults_of(turns)
    best = None

    def search(i, cost, edits, out):
        nonlocal best
        if best and cost > best[0]:
            return
        initials = "".join(role[:1] for role, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", initials):
            best = min(best or (cost, edits, out), (cost, edits, out), key=lambda b: b[:2])
        if not edits.endswith("II"):
            for role in ("user", "assistant"):
                search(i, cost + 5, edits + "I", [*out, (role, "")])
        if i < len(turns):
            _, role, text = turns[i]
            search(i + 1, cost + 2, edits + "D", out)
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] == "truncated" else 0
                if role[:1] in ("s", "u", "a") and role:
                    search(i + 1, cost + extra, edits + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    search(i + 1, cost + extra + 1, edits + "R", [*out, (new, text)])
    search(0, 0, "", [])
    return best


def expected(turns):
    cost, edits, out = cheapest(turns)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, roles = faults_of(turns), [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    content = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, content)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_equals_exhaustive_search(spark, small_batches):
    rng = random.Random(11)
    conversations = {}
    for conv_id in range(250):
        turns = [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  rng.choice(["Yes.", "No!", "So it is?", "cut off", " \t\n", "", "Ünï. \n", f"Turn {rng.random()}."])) for _ in range(rng.randrange(1, 6))]
        conversations[conv_id] = sorted(turns, key=lambda t: (-1 if t[0] is None else t[0], *t[1:]))
    rows = [(c, *t, "clash") for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(repaired).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_repaired_turns(spark):
    rows = [(7, 0, "system", "Be brief."), (7, 1, "user", "Why?"), (7, 1, "user", "Why?"), (7, 2, "user", "Because."), (7, 5, "user", "And then?")]
    rows = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = [(r.number, r.turn, r.role, r.text, r.edit, r.fault) for r in repair_conversations(rows).orderBy("number").collect()]
    assert got == [(0, 0, "system", "Be brief.", "K", ""), (1, 1, "user", "Why?", "D", ""), (2, 1, "user", "Why?", "D", "duplicate"),
                   (3, 2, "user", "Because.", "K", ""), (4, 5, "assistant", "And then?", "R", "")]


def test_one_very_long_conversation_and_one_very_long_text(spark):
    turns = [(1, i, "tool", f"Turn {i}.") for i in range(60_000)] + [(2, 0, "user", "word " * 2_000_000 + "."), (2, 1, "assistant", "Yes.")]
    report = {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame([(*t, "") for t in turns], SCHEMA))).collect()}
    assert report[1].audit == "R" * 60_000 and report[1].cost == 60_000 and report[1].illegal == 59_999
    assert report[2].audit == "KK"


def test_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 1, "user", "Lost.", ""), (1, None, None, None, None), (2, None, None, "Hello.", None)], SCHEMA)
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in repair_report(repair_conversations(rows)).collect()}
    assert got == {1: (0, 1, 2, "D"), 2: (0, 0, 2, "D")}
    assert repair_report(repair_conversations(rows.limit(0))).collect() == []

"""Conversation repair against trying every edit, on small invented conversations."""

import collections
import hashlib
import heapq
import itertools

import numpy as np
import pytest

from tessera.llm import conversation_repair as repair


def cheapest(rows):
    """Cheapest edits of ``rows`` (role, fault) by searching all of them in order of cost, then letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and roles in ("", "sa", "a"):
            return cost, audit
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        due = "a" if roles.endswith("u") else "u"
        # Only how the roles end matters; "s" may only open.
        then = lambda initial: initial if initial != "s" or roles == "" else None
        heapq.heappush(heap, (cost + 5, audit + "I", at, due))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, due))
                if role[:1] == due or (role[:1] == "s" and roles == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, then(role[:1])))
    raise AssertionError


def expected_report(rows):
    """Counts, cheapest edits and digest for the turns (number, role, text) of one conversation."""
    rows = sorted(((n, r or "", t or "") for n, r, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = cheapest([(r[1], f) for r, f in zip(rows, faults)])
    numbers = {r[0] for r in rows} - {None}
    lines, left, last = [], iter(rows), ""
    for letter in audit:
        role, text = next(left)[1:] if letter != "I" else ("", "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[0]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_are_the_cheapest_of_least_letters():
    random = np.random.default_rng(7)
    kinds, faults = ("x", "s", "u", "a"), ("", "blank", "truncated")
    short = [list(c) for n in range(4) for c in itertools.product(range(12), repeat=n)]
    for turns in short + [random.integers(0, 12, n).tolist() for n in range(4, 25) for _ in range(40)]:
        cost, audit = cheapest([(kinds[t % 4], faults[t // 4]) for t in turns])
        conversation = repair.Conversation(0)
        conversation.turns = bytearray(turns)
        conversation.solve()
        assert conversation.cost == cost
        # Inserts at the very end are written when the conversation closes.
        assert list(conversation.close())[-1][-2] == audit


@pytest.fixture(scope="module")
def rows():
    # Turns made up for the test: lost numbers, doubled, blank, cut off and mislabelled ones.
    random = np.random.default_rng(8)
    texts = ["Hello there.", "What now?", "No end", " \t", "", None, "Fine!  \n", "So.", "ä is it?", "Good. But", "x.", "y.", "z!"]
    roles = ["user", "assistant"] * 5 + ["system", "tool", None, "", "User"]
    out = [(int(c) if c else None, int(n) if n else None, roles[r], texts[t]) for c, n, r, t in
           zip(random.integers(0, 60, 600), random.integers(0, 15, 600), random.integers(0, 15, 600), random.integers(0, 13, 600))]
    long = [(99, i, "user" if i % 2 else "assistant", f"line {i}.") for i in range(500)]
    return out + out[:20] + long


def test_reports_and_turns(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, name string").repartition(3)
    names = spark.createDataFrame([(5,), (1000,), (1000,)], "conv_id long")
    talks = collections.defaultdict(list)
    for conv, *turn in rows:
        talks[conv].append(turn)
    expected = {conv: expected_report(turns) for conv, turns in talks.items()}
    assert {r[0]: r[1:] for r in repair.repair_report(df).collect()} == expected
    got = repair.repair_report(df, names).collect()
    assert len(got) == len(expected) + 1
    assert {r[0]: r[1:] for r in got} == expected | {1000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    lines = collections.defaultdict(list)
    for r in repair.repair_turns(df).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(lines[c]).encode()).hexdigest() for c in expected} == {c: e[-1] for c, e in expected.items()}
    assert repair.repair_report(df.limit(0)).count() == repair.repair_turns(df.limit(0)).count() == 0


def test_one_report_each_in_large_tables(spark):
    # Turns made up for the test, enough of them that the names end up in fewer tasks than the turns.
    rows = spark.range(40000).selectExpr("id div 4 conv_id", "id % 4 turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                         "concat(repeat(sha2(cast(id as string), 512), 16), '.') text")
    got = repair.repair_report(rows, rows)
    assert got.count() == 10000
    assert got.groupBy("audit", "cost").count().collect() == [("KKKK", 0, 10000)]

"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tremorlake.llm import conversation_repair as repair
from tremorlake.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def judged(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        state = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, state))
    return out


def cheapest(rows):
    """Edits in order of (cost, audit); the first that gives a sound conversation is the repair."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, i, done = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in done)
        if i == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, done
        if not SOUND.fullmatch(initials) and not any(SOUND.fullmatch(initials + rest) for rest in ("a", "ua")):
            continue
        if len(done) < len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, audit + "I", i, (*done, (role, ""))))
        if i < len(rows):
            role, text, state = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, done))
            if state not in ("blank", "duplicate"):
                more = state == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, (*done, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 2, audit + "R", i + 1, (*done, (new, text))))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = judged(rows)
    cost, audit, done = cheapest(faults)
    turns = [r[0] for r in rows if r[0] is not None]
    roles = [r[1][:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[sum(f[2] == kind for f in faults) for kind in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest())


@pytest.mark.parametrize("bits", [10, 1])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)  # blocks of two turns split most conversations
    rng = random.Random(bits)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why?\n", "Line\nbreak.", "So. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"{i}.")
            for c in range(120) for i in range(rng.randint(1, 6))]
    rows += [(500, 3, "user", "Only one.")] * 2
    turns = spark.createDataFrame(rows + [(None, 1, None, None), (None, 2, "user", "Hi.")], SCHEMA).selectExpr("*", "1 AS at", "2 AS block")
    ids = spark.createDataFrame([(c,) for c in (*range(120), 500, 999)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(turns.repartition(3), ids).collect()}
    groups = defaultdict(list)
    for c, *row in rows:
        groups[c].append(row)
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: expected(g) for c, g in groups.items()}
    assert repair.repaired(turns).report.where("conv IS NULL").first().audit == "DKI"


def test_long_conversation_and_no_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5000) if i != 2500]
    found = repair.repaired(spark.createDataFrame(rows, SCHEMA))
    report = found.report.first()
    assert (report.gaps, report.cost, report.audit.replace("K", "")) == (1, 2, "I") and found.turns.count() == 5000
    assert repair.repaired(spark.createDataFrame([], SCHEMA)).report.collect() == []

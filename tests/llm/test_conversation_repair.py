"""Repair of conversations, compared with a shortest-path search over whole audits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from retentio.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, block string, edit int"
EMPTY = hashlib.sha256().hexdigest()


def follows(said: str, role: str) -> bool:
    """Whether a turn whose role starts with `role` may come after one that starts with `said` ('' at the start)."""
    return role == "a" if said == "u" else role == "u" or (role == "s" and said == "")


def cheapest_repair(turns: list[tuple], faults: list[str]) -> tuple[int, str, list[str]]:
    """Cost, audit and repaired lines, by trying edits in order of cost and audit."""
    queue, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, said, lines = heapq.heappop(queue)
        if (at, said) in done:
            continue
        done.add((at, said))
        if at == len(turns) and said in ("", "a"):
            return cost, audit, lines
        reroled = [r for r in ("user", "assistant") if follows(said, r[0])]
        for role in reroled:
            heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], [*lines, f"{role}:"]))
        if at < len(turns):
            role, text = turns[at][2:4]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, said, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                if follows(said, role[:1]):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], [*lines, f"{role}:{text}"]))
                for new in reroled:
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, new[0], [*lines, f"{new}:{text}"]))


def plain_report(rows: list[tuple], conv_ids: list[int]) -> list[tuple]:
    """The expected report, sorted."""
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn is not None, turn, " " if role is None else role, " " if text is None else text))
    found = []
    for conv in conv_ids:
        turns = sorted(conversations[conv], key=lambda t: (t[0], t[1] or 0, t[2], t[3]))
        numbers = {t[1] for t in turns if t[0]}
        faults, seen = [], set()
        for _, _, role, text in turns:
            core = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
            faults.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
            seen.add((role, text))
        initials = [t[2][:1] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        cost, audit, lines = cheapest_repair(turns, faults)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        found.append((conv, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up turns in any order: missing, repeated, blank, unfinished, with odd roles and NULLs. The last two columns clash."""
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n\t", None, "Good. \r\n", " ", "ß.", "x" * 5000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    found = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 14)):
            row = (conv, rng.choice([turn, turn, turn, turn + 20, None]), rng.choice(roles[: rng.choice([2, 5, 8])]), rng.choice(texts[: rng.choice([3, 11])]) , "b", 1)
            found += [row] * rng.choice([1, 1, 1, 1, 3])
    calm = [(500, i, ("user", "assistant")[i % 2], f"Line {i}.", "b", 1) for i in range(60)]
    return found + calm + [(501, None, None, None, None, None)] * 40 + [(None, 1, "user", "Lost.", "b", 1)]


@pytest.mark.parametrize("size", [1, 3, 1024])
def test_repairs_equal_search_over_audits(spark, rows, size, monkeypatch):
    monkeypatch.setattr(conversation_repair, "TURNS_OF_BLOCK", size)
    monkeypatch.setattr(conversation_repair, "MOST_NODES", 500)
    conversations = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i, "extra") for i in [*range(150), 500, 501, 777, 777, None]], "conv_id long, audit string")
    got = sorted(map(tuple, conversation_repair.repair_report(conversations, ids).collect()))
    assert got == plain_report(rows, [*range(150), 500, 501, 777])
    assert got[-1] == (777, 0, 0, 0, 0, 0, 0, "", EMPTY)


def test_repaired_turns_alternate_and_keep_their_texts(spark):
    rows = [(1, 0, "system", "Be kind.", "", 0), (1, 1, "user", "Hello.", "", 0), (1, 2, "user", "Hi there.", "", 0), (1, 4, "user", "Bye.", "", 0)]
    conversations = spark.createDataFrame(rows, TURNS)
    blocks = conversation_repair.repair_blocks(conversations)
    turns = conversation_repair.repaired_turns(conversations, blocks).orderBy("block", "place")
    assert [tuple(t) for t in turns.select("turn", "role", "text", "edit").collect()] == [
        (0, "system", "Be kind.", "K"), (1, "user", "Hello.", "K"), (None, "assistant", "", "I"),
        (2, "user", "Hi there.", "K"), (4, "assistant", "Bye.", "R"),
    ]


def test_no_conversations_give_no_rows(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_report(nothing, nothing).count() == 0

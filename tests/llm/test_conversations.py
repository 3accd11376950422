"""Repair of conversations, against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from feedmart.llm import conversations
from feedmart.llm.conversations import audit_conversations, cheapest_edits, conversation_checksums, repair_conversations


def search(turns: str) -> tuple[int, str]:
    """Cheapest edits by trying every edit at every turn, whatever the number of roles."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if i < len(turns):
            cost, rest = best(i + 1, last, inserts)
            found.append((cost + 3, "D" + rest))
            for role in follow[last] if turns[i] != "-" else "":
                same = role == turns[i].lower()
                if same or role != "s":
                    cost, rest = best(i + 1, role, inserts)
                    found.append((cost + turns[i].isupper() + (0 if same else 2), ("K" if same else "R") + rest))
        for role in follow[last].strip("s") if inserts else "":
            cost, rest = best(i, role, inserts - 1)
            found.append((cost + 2, "I" + rest))
        return min(found, default=(1 << 30, ""))

    return best(0, "", 6)


@pytest.mark.parametrize("step", [2, 256])
def test_edits_are_the_cheapest_and_least(monkeypatch, step):
    monkeypatch.setattr(conversations, "STEP", step)
    cheapest_edits.cache_clear()
    rng = random.Random(24)
    for _ in range(1500):
        turns = "".join(rng.choice("suaSUAx-uaua") for _ in range(rng.randint(0, 9)))
        assert cheapest_edits(turns) == search(turns)


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello."),
        (1, 2, "assistant", "Hi there"),
        (1, 5, "user", "Bye!  "),
        (2, 0, "user", "Again?"),
        (2, 0, "user", "Again?"),
        (2, 1, "user", " \n"),
        (2, 2, "assistant", "Yes."),
        (3, None, "user", "First."),
        (3, None, None, None),
        (3, 4, "assistant", "Last."),
        (None, 7, "tool", "x.\n"),
        (4, 1, "system", "Alone."),
    ]
    schema = "conv_id long, turn int, role string, text string, audit string"
    turns = spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(3)
    audits = audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (2, 0, 0, 1, 0, 3, "KKKKI"),
        2: (0, 1, 1, 0, 2, 6, "KDDK"),
        3: (0, 1, 0, 0, 1, 3, "DKK"),
        None: (0, 0, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 3, "D"),
    }
    repaired = repair_conversations(turns, audits)
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: (str(r.conv_id), r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be kind.", "user:Hello.", "assistant:Hi there", "user:Bye!  ", "assistant:"],
        2: ["user:Again?", "assistant:Yes."],
        3: ["user:First.", "assistant:Last."],
    }
    sums = {r.conv_id: r.sha256 for r in conversation_checksums(repaired).collect()}
    assert sums == {key: hashlib.sha256("\n".join(some).encode()).hexdigest() for key, some in lines.items()}
    assert audit_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(4001).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Part ', id, '.') AS text"
    )
    turns = turns.where("turn % 1000 <> 500")
    row = audit_conversations(turns).collect()[0]
    assert (row.gaps, row.cost, row.audit.count("I")) == (4, 10, 5)
    assert repair_conversations(turns, audit_conversations(turns)).count() == 4002

"""Repairs of conversations against a search through all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np

from cohort_lake.llm.turn_repair import cheapest_edits, repair_report

# Which role may follow: 0 start, 1 after the system, 2 after a user, 3 after an assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def search_edits(initials, must_go, unfinished):
    @lru_cache(None)
    def rest(turn, state, inserted):
        found = [(0, "")] if turn == len(initials) and state in (0, 3) else []

        def edit(cost, name, after):
            if after:
                found.append((cost + after[0], name + after[1]))

        if turn < len(initials):
            edit(2, "D", rest(turn + 1, state, 0))
            for role in "sua" if not must_go[turn] else "":
                extra = 5 if unfinished[turn] else 0
                if (state, role) in NEXT and role == initials[turn]:
                    edit(extra, "K", rest(turn + 1, NEXT[state, role], 0))
                elif (state, role) in NEXT and role != "s":
                    edit(extra + 1, "R", rest(turn + 1, NEXT[state, role], 0))
        for role in "ua" if inserted < 3 else "":
            if (state, role) in NEXT:
                edit(5, "I", rest(turn, NEXT[state, role], inserted + 1))
        return min(found, default=None)

    return rest(0, 0, 0)


def test_edits_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(4000):
        initials = rng.choices(["u", "a", "s", " ", ""], [4, 4, 2, 1, 1], k=rng.randrange(10))
        share = rng.random() * 0.6
        must_go = np.array([rng.random() < share for _ in initials], bool)
        unfinished = np.array([rng.random() < share for _ in initials], bool) & ~must_go
        assert cheapest_edits(initials, must_go, unfinished) == search_edits(initials, must_go, unfinished)


def test_report(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"),
        (2, None, "system", "Be brief."), (2, 0, "assistant", "Yes?"), (2, 1, "assistant", "No."),
        (3, 5, None, None), (None, 0, "user", "A."), (None, 1, "assistant", "B. "),
    ]
    messages = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {row["conv_id"]: tuple(row)[1:] for row in repair_report(messages, ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDD", digest("user:Hi.\nassistant:Hello!")),
        2: (0, 0, 0, 0, 2, 1, "KRK", digest("system:Be brief.\nuser:Yes?\nassistant:No.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A.\nassistant:B. ")),
    }
    assert repair_report(messages.limit(0)).count() == 0


def test_long_conversation(spark):
    messages = spark.range(6000).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, if(id % 50 = 9, '', '.')) as text")
    row = repair_report(messages).first()
    assert (row["truncated"], row["illegal"], len(row["audit"])) == (120, 0, 6000)

"""Structure repair against all possible repairs of short conversations."""

import itertools
import random
import re

from qualnet.llm.chat_repair import DELETE, INSERT, REROLE, TRUNCATED, lightest_repair, repair_chats, repair_digests

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(roles, faults):
    """(cost, audit) of every repair with up to two insertions between turns."""
    inserts = [("", "")] + [("I" * n, "".join(p)) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    choices = []
    for role, fault in zip(roles, faults):
        options = [(DELETE, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED * (fault == "truncated")
            options += [(extra, "K", role)] + [(REROLE + extra, "R", r) for r in "ua"]
        choices.append(options)
    for gaps in itertools.product(inserts, repeat=len(roles) + 1):
        if sum(len(g[0]) for g in gaps) > 3:
            continue
        for edits in itertools.product(*choices):
            audit, left = gaps[0]
            cost = INSERT * len(audit)
            for (more, initial, role), (added, inserted) in zip(edits, gaps[1:]):
                cost += more + INSERT * len(added)
                audit += initial + added
                left += role + inserted
            if SOUND.fullmatch(left):
                yield cost, audit


def test_repair_is_the_lightest():
    pick = random.Random(4)
    for _ in range(150):
        n = pick.randint(0, 3)
        roles = pick.choices("suax", k=n)
        faults = pick.choices(["", "", "truncated", "blank", "duplicate"], k=n)
        cost, edits = lightest_repair(roles, faults)
        assert (cost, "".join(e for e, _ in edits)) == min(all_repairs(roles, faults)), (roles, faults)


def test_long_conversation():
    cost, edits = lightest_repair(["user"] * 20_000, [""] * 20_000)
    assert cost == 20_000 and len(edits) == 20_000


def test_repaired_turns(spark):
    # Made-up turns with every fault, NULLs, repeated numbers and a column that clashes with the result's.
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"), (1, 4, "user", "And", "x"),
            (2, 0, "system", "Be kind.", "x"), (2, None, None, None, "x"), (2, 2, "user", "Why?\n", "x"), (2, 2, "user", "Why?\n", "x"),
            (3, None, "assistant", " ", "x"), (None, 7, "user", "So.", "x"), (None, 8, "assistant", "Yes.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_chats(turns).collect()}
    assert (got[1].gaps, got[1].truncated, got[1].illegal, got[1].cost, got[1].audit) == (2, 1, 0, 3, "KKD")
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].illegal, got[2].audit) == (1, 1, 1, 2, "DKKDI")
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "Why?\n"), ("assistant", "")]
    assert (got[3].gaps, got[3].blank, got[3].cost, got[3].repaired) == (0, 1, 3, [])
    assert got[None].cost == 0 and len(got[None].repaired) == 2
    asked = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    digests = {r.conv_id: r for r in repair_digests(turns, asked).collect()}
    assert digests.keys() == {1, 9} and digests[9].audit == "" and digests[9].cost == 0
    assert repair_chats(turns.limit(0)).count() == 0

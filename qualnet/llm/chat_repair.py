"""Repair of conversation structure by the lightest derivation.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Its turns can be kept, given another role or deleted, and empty
ones inserted, each at a cost. The repair with the lowest cost is found with an
agenda in the manner of Knuth's generalisation of shortest paths:

* An item (row, role) says: from this row on, the turns can be repaired so that they
  may follow a turn of this role. Its weight is the cost and the edits' initials.
* A deduction puts one edit in front of an item and gives another one. It raises the
  cost, or reads one more row at the same cost, so a weight never falls.
* The lightest item on the agenda is therefore final when popped. The search ends
  when the goal is: the whole conversation, with nothing before it.

From one item, edits with the same initial lead to one and the same next item. Two
derivations of an item at the same cost thus already differ in their first initial, and
items need only remember that and the item it leads to, not the whole string of edits.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of changing a role, deleting a turn, inserting one, and leaving a text cut off.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: Which initial may follow which; "" is the start.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ENDS = ("", "a")
_last_sign = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def find_faults(turns: list[dict]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none ('')."""
    seen, faults = set(), []
    for turn in turns:
        said = turn["role"], turn["text"]
        last = _last_sign.search(turn["text"])
        faults.append("blank" if not last else "duplicate" if said in seen else "" if last[0] in ".!?" else "truncated")
        seen.add(said)
    return faults


def lightest_repair(roles: list[str], faults: list[str]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost, and its edits: (initial, initial of the role it leaves, '' where none is left).

    Of several cheapest repairs, the one whose initials come first in ASCII order.
    """
    n = len(roles)
    # Weight first: cost, rows read, the edit's initial. Then the item, its edit's role and the item after the edit.
    agenda = [(0, 0, "", (n, role), "", None) for role in ENDS]
    final: dict[tuple[int, str], tuple] = {}
    while (0, "") not in final:
        cost, read, initial, item, left, after = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = cost, initial, left, after
        row, role = item
        before = [previous for previous, now in FOLLOWS if now == role]
        deductions = [(INSERT, "I", (row, previous), role) for previous in before if role in ROLES]
        if row:
            fault = faults[row - 1]
            deductions.append((DELETE, "D", (row - 1, role), ""))
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                for previous in before:
                    if roles[row - 1][:1] == role:
                        deductions.append((extra, "K", (row - 1, previous), role))
                    if role in ROLES:
                        deductions.append((REROLE + extra, "R", (row - 1, previous), role))
        for more, edit, found, kept in deductions:
            if found not in final:
                heapq.heappush(agenda, (cost + more, n - found[0], edit, found, kept, item))
    edits, item = [], (0, "")
    while final[item][3]:
        _, initial, left, after = final[item]
        edits.append((initial, left))
        item = after
    return final[0, ""][0], edits


def _repair(conv_id: int | None, turns: list[dict]) -> dict:
    faults = find_faults(turns)
    roles = [turn["role"] for turn in turns]
    cost, edits = lightest_repair(roles, faults)
    numbers = {turn["turn"] for turn in turns} - {None}
    rows = iter(turns)
    repaired = []
    for initial, left in edits:
        turn = {"role": "", "text": ""} if initial == "I" else next(rows)
        if initial != "D":
            repaired.append({"role": turn["role"] if initial == "K" else ROLES[left], "text": turn["text"]})
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": "".join(initial for initial, _ in edits), "repaired": repaired}


def repair_chats(turns: DataFrame) -> DataFrame:
    """Repair every conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are taken by turn number, NULL first, then by role and text. A turn is
    blank (without a visible sign), or else a duplicate (role and text seen
    earlier), or else truncated (not ended by ``.``, ``!`` or ``?``), or sound.
    The result holds conv_id, gaps (numbers missing between the first and the
    last turn), the number of each fault, illegal (neighbouring roles that may
    not follow each other), cost, audit and repaired. Audit has one letter for each
    edit: K keep, R change the role, D delete, I insert an empty turn.

    A NULL role or text counts as one space; rows with a NULL conv_id form one
    conversation. An empty table gives an empty result. A conversation is one
    training example, so one task holds all of it.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    chats = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([_repair(row["conv_id"], row["turns"]) for row in rows], _arrow_schema())

    return chats.mapInArrow(repair, RESULT)


def _arrow_schema() -> pa.Schema:
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    said = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.schema([*((name, pa.int64()) for name in numbers), ("audit", pa.string()), ("repaired", pa.list_(said))])


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The results of :func:`repair_chats`, with a hash in place of the repaired turns.

    repaired_sha256 is that of ``role:text`` for each turn, joined by newlines. Every
    conv_id of ``conversations`` has a row; where no turn of it is left, all counts are 0.
    """
    told = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_chats(turns).withColumn("repaired", told)
    asked = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    joined = asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(F.col("asked").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                         F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))

"""Repair the order of turns in conversations at the lowest cost.

A sound conversation is empty, or alternates between user and assistant, from a user's turn
to an assistant's, after one system turn at most. Its turns are aligned with such role
sequences of every feasible length, as Wagner and Fischer align two strings. The matrix is
filled from the end, where all sequences agree, so one matrix serves every length. Ukkonen's
bands leave out cells that no repair as cheap as a simple first one can reach. The edits of
all cheapest alignments are traced, and those that come first in ASCII order count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # what the edits cost, and a turn kept without its end
ROLES = ("user", "assistant")  # at an even and an odd number of turns before the end
NEVER = 1 << 40


class Faults(NamedTuple):
    blank: np.ndarray
    duplicate: np.ndarray
    truncated: np.ndarray


def find_faults(roles: list[str], texts: list[str]) -> Faults:
    """The first fault of each turn: no text, a repeat of an earlier turn, or no sentence end."""
    found, seen = np.zeros((3, len(roles)), bool), set()
    for i, (role, text) in enumerate(zip(roles, texts, strict=True)):
        text_end = text.rstrip(BLANKS)[-1:]
        if not text_end:
            found[0, i] = True
        elif (role, text) in seen:
            found[1, i] = True
        elif text_end not in SENTENCE_ENDS:
            found[2, i] = True
        seen.add((role, text))
    return Faults(*found)


class Alignment:
    """Costs of aligning the last turns with the last roles of an alternating sequence.

    ``initials`` are the first letters of the roles. ``must_go`` marks turns that have to be
    deleted, ``unfinished`` those that cost more when kept.
    """

    def __init__(self, initials: list[str], must_go: np.ndarray, unfinished: np.ndarray):
        self.initials, self.must_go = initials, must_go
        size = len(initials)
        self.extra = np.where(unfinished, UNFINISHED, 0)
        self.usable = np.append(np.cumsum(~must_go[::-1])[::-1], 0)  # turns from here on that may stay
        # A first repair deletes every faulty turn, and one more if their number is odd.
        left = [initial for initial, bad in zip(initials, must_go | unfinished, strict=True) if not bad]
        relabelled = sum(initial != ROLES[i % 2][0] for i, initial in enumerate(left))
        spare = DELETE * (size - len(left) + len(left) % 2) + RELABEL * relabelled - DELETE * int(must_go.sum())
        # A cell is a turn and the difference between the roles that remain and the usable turns.
        self.low = spare // DELETE + 1
        width = self.low + spare // INSERT + 2
        offsets = np.arange(width) - self.low
        ramp = INSERT * np.arange(width)
        self.costs = np.full((size + 1, width), NEVER)
        for turn in range(size, -1, -1):
            remaining = self.usable[turn] + offsets
            if turn == size:
                cost = np.where(remaining == 0, 0, NEVER)
            else:
                after = self.costs[turn + 1]
                if must_go[turn]:
                    cost = DELETE + after
                else:
                    cost = self.extra[turn] + after + np.where(self.fits(turn, remaining), 0, RELABEL)
                    cost[remaining < 1] = NEVER
                    cost[:-1] = np.minimum(cost[:-1], DELETE + after[1:])
                cost[remaining < 0] = NEVER
            self.costs[turn] = np.minimum(ramp + np.minimum.accumulate(cost - ramp), NEVER)

    def fits(self, turn: int, remaining: np.ndarray | int) -> np.ndarray | bool:
        """Whether a turn has the role that stands ``remaining`` places before the end."""
        initial = self.initials[turn]
        return remaining % 2 == 0 if initial == "u" else (remaining % 2 == 1) & (initial == "a")

    def cost(self, turn: int, remaining: int) -> int:
        place = remaining - int(self.usable[turn]) + self.low
        return int(self.costs[turn, place]) if remaining >= 0 and 0 <= place < self.costs.shape[1] else NEVER

    def whole_pairs(self, turn: int, least: int) -> list[tuple[int, int]]:
        """Cost of each sequence of at least ``least`` roles that starts with a user at ``turn``."""
        first = max(int(self.usable[turn]) - self.low, least)
        return [(self.cost(turn, remaining), remaining) for remaining in
                range(first + first % 2, int(self.usable[turn]) - self.low + self.costs.shape[1], 2)]

    def trace(self, turn: int, remaining: int) -> str:
        """Initials of the cheapest edits from here to the end, the first ones in ASCII order."""
        edits = []
        while turn < len(self.initials) or remaining:
            cost = self.cost(turn, remaining)
            if turn < len(self.initials) and cost == DELETE + self.cost(turn + 1, remaining):
                edits.append("D")
                turn += 1
            elif cost == INSERT + self.cost(turn, remaining - 1):
                edits.append("I")
                remaining -= 1
            else:
                edits.append("K" if self.fits(turn, remaining) else "R")
                turn, remaining = turn + 1, remaining - 1
        return "".join(edits)


def cheapest_edits(initials: list[str], must_go: np.ndarray, unfinished: np.ndarray) -> tuple[int, str]:
    """Cost and initials of the edits (Delete, Insert, Keep, Relabel) that make a conversation sound."""
    aligned = Alignment(initials, must_go, unfinished)
    found = [(cost, "", 0, remaining) for cost, remaining in aligned.whole_pairs(0, 0)]
    for turn in range(len(initials)):
        if initials[turn] == "s" and not must_go[turn]:
            before = DELETE * turn + int(aligned.extra[turn])
            found += [(before + cost, "D" * turn + "K", turn + 1, remaining) for cost, remaining in aligned.whole_pairs(turn + 1, 2)]
    least = min(cost for cost, *_ in found)
    return least, min(start + aligned.trace(turn, remaining) for cost, start, turn, remaining in found if cost == least)


def apply_edits(edits: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The repaired turns. Relabelled and inserted turns get the role that their place asks for."""
    turns, left = iter(zip(roles, texts, strict=True)), len(edits) - edits.count("D")
    repaired = []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLES[left % 2], "text": text})
            left -= 1
    return repaired


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` with its faults, the ``cost`` and ``audit`` of its repair, and the ``repaired`` turns.

    ``gaps`` counts numbers missing between the first and the last ``turn``; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours
    whose roles do not follow each other. Blank and repeated turns are deleted.

    Turns without a number come first; those that share one follow by role and text. Null roles
    and texts count as a blank. Rows without a conv_id form one conversation. The ids in
    ``conversations`` are reported even if they have no messages: no faults, no edits. A
    conversation is one value of the result, so it must fit in memory.
    """
    message = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = messages.select("conv_id", message.alias("message"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns")).select(
        "conv_id", *(F.col("turns")[name].alias(name) for name in ("turn", "role", "text")))
    schema = (f"conv_id {gathered.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
              "illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conv_id, turns, roles, texts in batch.itertuples(index=False):
                numbers = {int(turn) for turn in turns if not pd.isna(turn)}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                faults, initials = find_faults(roles, texts), [role[:1] for role in roles]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                cost, audit = cheapest_edits(initials, faults.blank | faults.duplicate, faults.truncated)
                found.append((conv_id, gaps, *(int(fault.sum()) for fault in faults), illegal, cost, audit, apply_edits(audit, roles, texts)))
            frame = pd.DataFrame(found, columns=[part.split()[0] for part in schema.split(", ")[:9]])
            yield frame.astype({"conv_id": batch["conv_id"].dtype})

    return gathered.mapInPandas(repair, schema)


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of each conversation, with a digest of the repaired ``role:text`` lines."""
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    return repair_conversations(messages, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")

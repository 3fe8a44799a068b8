"""Cheapest repair of chat conversations whose turns are lost, repeated or mislabelled.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every turn can be kept, given another role or
deleted, and empty turns can be inserted. Each edit is a deduction: from the
item "the first i turns are repaired and the last role is r", at some cost, an
item further on follows. Items wait in an agenda ordered by cost and then by
the letters of their edits, and the first time an item leaves it, it is final,
because every deduction makes an item dearer or its letters longer (Knuth's
generalisation of shortest paths). The repair is the first final goal item.

Long conversations are repaired in blocks. Each block is deduced from every
role that the one before it can end with, and the two items combine into one,
so memory doesn't grow with the texts of a conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
# The last role of a repaired beginning, "" if it has no turns, and the roles that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GOALS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# Turns that are repaired together.
BLOCK_TURNS = 128

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
_BLANKS = " \t\n\x0b\x0c\r"
_RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")


@lru_cache(maxsize=10_000)
def repairs(turns: tuple[tuple[str, str], ...], before: str, last: bool
            ) -> dict[str, tuple[int, str]]:
    """The lightest edits that take ``turns`` from the role ``before`` to each final role.

    A turn is its role's initial and its fault: "b" (blank), "d" (duplicate),
    "t" (truncated) or "". The result maps the last role after the turns to
    cost and edits (K, R, D, I); with ``last`` it has the cheapest goal alone.
    """
    agenda, final, ends = [(0, "", 0, before)], set(), {}
    while agenda:
        cost, audit, at, role = heapq.heappop(agenda)
        if (at, role) in final:
            continue
        final.add((at, role))
        if at == len(turns):
            if not last or role in GOALS:
                ends[role] = (cost, audit)
            if last and ends or len(ends) == len(FOLLOWS):
                break
        else:
            initial, fault = turns[at]
            heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, role))
            if fault not in ("b", "d"):
                kept = cost + (CUT_OFF if fault == "t" else 0)
                if initial and initial in FOLLOWS[role]:
                    heapq.heappush(agenda, (kept + KEEP, audit + "K", at + 1, initial))
                for new in ROLES:
                    if new in FOLLOWS[role]:
                        heapq.heappush(agenda, (kept + REROLE, audit + "R", at + 1, new))
        for new in ROLES:
            if new in FOLLOWS[role]:
                heapq.heappush(agenda, (cost + INSERT, audit + "I", at, new))
    return ends


class _Repair:
    """Repairs one conversation, handed over turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.low = self.high = self.previous = None
        self.distinct = 0
        self.block: list[tuple[str, str, str]] = []  # role, text, fault
        # For each last role so far: cost, edits, and the digest of the repaired turns.
        self.ends = {"": (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str) -> None:
        if role is None:  # the conversation has no turn here
            return
        self.blank += fault == "b"
        self.duplicate += fault == "d"
        self.truncated += fault == "t"
        if self.previous is not None:
            self.illegal += (self.previous[:1] + role[:1]) not in ("su", "ua", "au")
        self.previous = role
        if turn is not None:
            self.distinct += turn != self.high  # turns come in order
            self.low = turn if self.low is None else self.low
            self.high = turn
        if len(self.block) == BLOCK_TURNS:
            self._finish_block(last=False)
        self.block.append((role, text, fault))

    def _finish_block(self, last: bool) -> None:
        turns = tuple((role[:1], fault) for role, _, fault in self.block)
        best: dict[str, tuple[int, str, str, str]] = {}
        for before, (cost, audit, _) in self.ends.items():
            for role, (more, edits) in repairs(turns, before, last).items():
                item = (cost + more, audit + edits, before, edits)
                best[role] = min(best.get(role, item), item)
        if last:
            goal = min(best, key=best.get)
            best = {goal: best[goal]}
        self.ends = {role: (cost, audit, self._digest(before, edits))
                     for role, (cost, audit, before, edits) in best.items()}
        self.block = []

    def _digest(self, before: str, edits: str):
        """The digest of the repaired turns after this block's edits."""
        digest, role, rows = self.ends[before][2].copy(), before, iter(self.block)
        for edit in edits:
            name, text, _ = next(rows) if edit != "I" else ("", "", "")
            if edit == "D":
                continue
            if edit != "K":
                name = ROLES["a" if role == "u" else "u"]
            digest.update(f"{chr(10) if role else ''}{name}:{text}".encode())
            role = name[:1]
        return digest

    def result(self) -> tuple:
        self._finish_block(last=True)
        (cost, audit, digest), = self.ends.values()
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                cost, audit, digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _RESULT.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in _RESULT.split(", ")]
    at = None
    for batch in batches:
        done = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
        for conv_id, *turn in zip(*columns, strict=True):
            if at is None or at.conv_id != conv_id:
                if at is not None:
                    done.append(at.result())
                at = _Repair(conv_id)
            at.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
    if at is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(at.result(), types, strict=True)], names)


def _fault(nth: Column) -> Column:
    """The first fault of a turn, given how often its role and text have come up to here."""
    end = F.rtrim(F.col("text"), F.lit(_BLANKS))
    return (F.when(F.col("text").isNull(), "").when(end == "", "b").when(nth > 1, "d")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise(""))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Find the cheapest repair of each conversation, and what was wrong with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name
    (by ``conv_id``) conversations to report even if they have no turns left.
    Turns are taken by ``turn``, nulls first; turns of one number by role and
    text. Null roles and texts count as one space. A role counts by its first
    letter: s, u or a. Other columns are left out.

    Returns one row per conversation: ``conv_id``; ``gaps`` (turn numbers that
    are missing in between); ``blank``, ``duplicate`` (role and text came
    before) and ``truncated`` (doesn't end with ``.``, ``!`` or ``?``) turns,
    each turn counted for its first fault; ``illegal`` pairs of neighbouring
    roles; ``cost`` and ``audit`` (letters of the edits in order: K keep, R give
    another role, D delete, I insert) of the repair, the first in ASCII order of
    equally cheap ones; and ``repaired_sha256`` of the repaired turns, written
    ``role:text`` and joined by line feeds. Deleting costs 2, a new role 1, an
    inserted turn 5, and a truncated turn that stays 5 more. Blank and duplicate
    turns are always deleted. A conversation without turns has
    zeros, no edits and the digest of the empty text.

    All turns of a conversation pass through one task, as their digest is one
    chain; they are streamed, and only the edits are held in memory.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
                          for c in ("role", "text")])
    if ids is not None:  # a row without a role stands for the conversation itself
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long")).distinct(),
                                allowMissingColumns=True)
    # The numbering needs no shuffle of its own: it keeps to the rows of one conversation.
    nth = F.expr("row_number() over (partition by conv_id, role, text order by turn nulls first)")
    return (rows.repartition("conv_id").withColumn("nth", nth)
            .withColumn("fault", _fault(F.col("nth")))
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "nth")
            .select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repair, _RESULT))


def damaged(conversations: DataFrame) -> DataFrame:
    """Conversations with faults put in, to measure how repairs turn out.

    The checksum of ``conv_id:turn`` decides for each turn: of 20 turns, about
    one is lost, one emptied, one loses its ``.``, ``!`` and ``?``, one comes
    twice and one gets the role user. Nulls count as one space.
    """
    conv_id, turn, role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" "))
                                 for c in ("conv_id", "turn", "role", "text"))
    key = F.concat(conv_id, F.lit(":"), turn)
    return (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                 (F.crc32(key.cast("binary")) % 20).alias("fate"))
            .where("fate != 0")
            .select("conv_id", "turn",
                    F.when(F.col("fate") == 4, "user").otherwise(F.col("role")).alias("role"),
                    F.when(F.col("fate") == 1, "")
                    .when(F.col("fate") == 2, F.translate("text", ".!?", ""))
                    .otherwise(F.col("text")).alias("text"),
                    F.explode(F.when(F.col("fate") == 3, F.array(F.lit(1), F.lit(2)))
                              .otherwise(F.array(F.lit(1)))).alias("copy"))
            .drop("copy"))

"""Repairs the structure of conversations with the fewest possible edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every turn is kept (K), deleted (D) or given the role
that fits (R), and empty turns may be inserted (I). Turns that are blank, or that
repeat an earlier turn of the conversation, must go. Keeping a text that breaks
off costs extra.

Iterative-deepening A* finds the edits: a depth-first search tries the letters
in ASCII order under a rising bound of the cost. A table remembers how much was
left to spend where a search failed, so nothing fails twice. The first path that
ends well is the cheapest, and the least in ASCII order among equally cheap ones.
Long conversations are searched in pieces, from the last to the first, with the
cost of what follows as the cost of ending a piece; this gives the same edits.

Turns are ordered by number, nulls first, then by role and text. A null text is
blank, and turns with a null conversation id form one conversation. Only the
columns named here are read, so further columns never matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canopia.llm.storage import map_batches
from canopia.sources.vector_text import with_rank

DELETE, INSERT, RELABEL, TRUNCATED = 4, 3, 3, 3
#: State after a turn of each role (system, user, assistant, any other) from each
#: state: 0 before the first turn, then 1 to 3 by the role of the last turn.
AFTER = ((1, 2, None, None), (None, 2, None, None), (None, None, 3, None), (None, 2, None, None))
#: The only state that a new user or assistant turn can lead to.
FITTING = (2, 2, 3, 2)
#: Cost of ending a conversation in each state: the missing turns are inserted.
CLOSING = (0, 2 * INSERT, INSERT, 0)
FINE, CUT_OFF, UNWANTED = range(3)
#: Turns searched at once.
PIECE = 16
BLANKS = " \t\n\x0b\f\r"
ROLE_OF = {2: "user", 3: "assistant"}


def _least(code: int) -> int:
    """What a turn costs at least, whatever stands around it."""
    role, kind = divmod(code, 3)
    return DELETE if kind == UNWANTED else TRUNCATED if kind == CUT_OFF else RELABEL if role == 3 else 0


@lru_cache(maxsize=1 << 17)
def search(turns: bytes, state: int, closing: tuple[int, ...]) -> tuple[int, str]:
    """Cost and letters of the best edits from ``state``; ``closing`` is the cost of ending in each state.

    A turn is coded as three times its role number plus its fault.
    """
    rest = [0] * (len(turns) + 1)
    for k in range(len(turns) - 1, -1, -1):
        rest[k] = rest[k + 1] + _least(turns[k])
    failed: dict[tuple[int, int], int] = {}

    def descend(k: int, at: int, left: int) -> str | None:
        if k == len(turns):
            return "" if closing[at] <= left else None
        if rest[k] > left or failed.get((k, at), -1) >= left:
            return None
        role, kind = divmod(turns[k], 3)
        extra = TRUNCATED if kind == CUT_OFF else 0
        moves = [("D", k + 1, at, DELETE), ("I", k, FITTING[at], INSERT)]
        if kind != UNWANTED:
            if AFTER[at][role] is not None:
                moves.append(("K", k + 1, AFTER[at][role], extra))
            moves.append(("R", k + 1, FITTING[at], RELABEL + extra))
        for letter, following, to, cost in moves:
            if cost <= left:
                found = descend(following, to, left - cost)
                if found is not None:
                    return letter + found
        failed[k, at] = left
        return None

    bound = rest[0] + min(closing)
    while (found := descend(0, state, bound)) is None:
        bound += 1
    return bound, found


def edits(turns: bytes) -> list[str]:
    """Letters for each turn of a conversation: insertions before it, then its own; final insertions come last."""
    starts = range(0, len(turns), PIECE)
    closing, found = CLOSING, []
    for a in reversed(starts):
        low = min(closing)
        rest = tuple(c - low for c in closing)
        found.append([search(turns[a : a + PIECE], s, rest) for s in (range(4) if a else (0,))])
        closing = tuple(cost + low for cost, _ in found[-1])
    state, out = 0, []
    for options in reversed(found):
        own = ""
        for letter in options[state][1]:
            own += letter
            if letter != "D":
                state = AFTER[state][turns[len(out)] // 3] if letter == "K" else FITTING[state]
            if letter != "I":
                out.append(own)
                own = ""
    if out:
        out[-1] += "I" * (CLOSING[state] // INSERT)
    return out


def _steps(turns: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Per turn: its letters, their cost, and the roles they yield (None: the turn's own)."""
    state = 0
    for code, letters in zip(turns, edits(turns)):
        role, kind = divmod(code, 3)
        cost, roles = 0, []
        for letter in letters:
            cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RELABEL}[letter]
            if letter == "D":
                continue
            state = AFTER[state][role] if letter == "K" else FITTING[state]
            roles.append(None if letter == "K" else ROLE_OF[state])
            if letter in "KR" and kind == CUT_OFF:
                cost += TRUNCATED
        yield letters, cost, roles


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted turns as one byte each, and edit a conversation once its last turn is read."""
    names = ["place", "letters", "cost", "roles", "clashes"]
    conversation, codes, places = None, bytearray(), []

    def edited() -> Iterator[pa.RecordBatch]:
        place = np.concatenate(places)
        role = np.frombuffer(bytes(codes), np.uint8) // 3
        follows = np.array([[False, True, False, False], [False, False, True, False], [False, True, False, False], [False] * 4])
        clash = np.concatenate([[False], ~follows[role[:-1], role[1:]]])
        steps, at = _steps(bytes(codes)), 0
        while at < len(place):
            part = [step for _, step in zip(range(min(1 << 16, len(place) - at)), steps)]
            letters, costs, roles = zip(*part)
            columns = [
                pa.array(place[at : at + len(part)]),
                pa.array(letters),
                pa.array(costs, pa.int64()),
                pa.array(roles, pa.list_(pa.string())),
                pa.array(clash[at : at + len(part)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
            at += len(part)

    for batch in batches:
        key, code, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conversation", "code", "place"))
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if key[a] != conversation and places:
                yield from edited()
                codes, places = bytearray(), []
            conversation = key[a]
            codes += code[a:b].astype(np.uint8).tobytes()
            places.append(place[a:b])
    if places:
        yield from edited()


def repair(turns: DataFrame) -> DataFrame:
    """One row per given turn, numbered by ``place`` in the order of all conversations.

    ``fault`` is blank, duplicate, truncated or null; ``clashes`` marks a role
    that may not follow the one before it. ``letters`` are the edits, ``cost``
    what they cost, and ``repaired`` the turns that stand in its place.
    """
    # A row number keeps repeated rows apart, so that a mass of them spreads over several tasks.
    given = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    ordered = with_rank(given, ["conv_id", "turn", "role", "text", "row"], "place").drop("row")
    same = [F.xxhash64("role", "text").alias("a"), F.hash("text", "role").alias("b")]
    first = ordered.groupBy("conv_id", *same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    seen = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (
        F.when(seen == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    judged = ordered.join(first, "place", "left").withColumn("fault", fault)
    role = F.coalesce(F.array_position(F.array(F.lit("s"), F.lit("u"), F.lit("a")), F.left("role", F.lit(1))), F.lit(0))
    kind = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", CUT_OFF).otherwise(UNWANTED)
    coded = judged.select(
        F.xxhash64("conv_id").alias("conversation"), "place", (F.pmod(role - 1, F.lit(4)) * 3 + kind).cast("int").alias("code")
    )
    coded = coded.repartition("conversation").sortWithinPartitions("place")
    found = map_batches(coded, _search_batches, "place long, letters string, cost long, roles array<string>, clashes boolean")
    # Inserted turns are empty; the given turn stands where its own letter, K or R, does.
    at = F.regexp_instr("letters", F.lit("[KR]")) - 1
    repaired = F.transform(
        "roles", lambda r, k: F.struct(F.coalesce(r, "role").alias("role"), F.when(k == at, F.col("text")).otherwise("").alias("text"))
    )
    return judged.join(found, "place").select(
        "conv_id", "turn", "role", "text", "place", "fault", "clashes", "letters", "cost", repaired.alias("repaired")
    )


REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string"""


class _Report:
    """Running totals of one conversation; its text passes through the digest and is not kept."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.distinct = conversation, None, 0
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.letters, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, row: dict) -> None:
        turn = row["turn"]
        if turn is not None and (self.turns is None or turn != self.turns[1]):
            self.turns = (self.turns[0] if self.turns else turn, turn)
            self.distinct += 1
        if row["fault"]:
            self.counts[row["fault"]] += 1
        self.counts["illegal"] += row["clashes"]
        self.counts["cost"] += row["cost"]
        self.letters.append(row["letters"])
        for turn in row["repaired"]:
            self.digest.update(("" if self.empty else "\n").encode() + f"{turn['role']}:{turn['text']}".encode())
            self.empty = False

    def row(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        text = {"audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}
        return {"conv_id": self.conversation, "gaps": gaps, **self.counts, **text}


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`.

    ``gaps`` counts missing turn numbers, ``illegal`` roles that clash, and
    ``audit`` joins all letters. ``repaired_sha256`` is the digest of the
    repaired turns, one line ``role:text`` each.
    """
    schema = REPORT.replace("conv_id long", f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if open_ is None or row["conv_id"] != open_.conversation:
                    if open_ is not None:
                        done.append(open_.row())
                    open_ = _Report(row["conv_id"])
                open_.add(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if open_ is not None:
            yield pa.RecordBatch.from_pylist([open_.row()], arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    rows = repaired.select("conv_id", "place", "turn", "fault", "clashes", "cost", "letters", "repaired")
    return map_batches(rows.repartition("conv_id").sortWithinPartitions("place"), run, schema)

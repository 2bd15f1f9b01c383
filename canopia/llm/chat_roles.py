"""Repairs the role order of conversations at least cost and renders them for chat training.

A legal conversation is an optional system turn, then user and assistant in
turn, ending with the assistant. Every given turn may stay, merge into the turn
before it, or change its role, and empty turns may be put in between. Dynamic
programming over the states of this rule finds the cheapest repair.

A conversation may be longer than one task can hold. So the sorted turns are
dealt out by range, and each partition first reports, for the conversations at
its edges, the least cost between every two states. These small tables are
chained to find the states at the cuts; then every partition repairs its own
turns between known states. The result is that of one pass over the whole.

Each turn gives one piece of the rendered text, and the pieces of a
conversation in order are the whole of it, so no conversation is ever gathered.
Turns with equal numbers are ordered by role and text. Turns with a null
conversation id belong to one conversation, null turn numbers come first, and a
null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopia.llm.storage import map_batches, unused, with_fields
from canopia.session import work_dir

ROLES = ("system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
START = 3  # the state before the first turn; states 0 to 2 are the role of the last turn
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 2, 5, 3
#: Empty turns that end a conversation legally from each state.
CLOSING = {0: (1, 2), 1: (2,), 2: (), START: ()}


def _moves(role: int | None) -> list[tuple[int, int, int, tuple[int, ...], bool]]:
    """``(state, next state, cost, inserted roles, merged)`` for a turn, cheapest kind of repair first."""
    out = []
    for state in range(4):
        for new in range(3):
            relabel = 0 if new == role else RELABEL
            if new in FOLLOWS[state]:
                out.append((state, new, relabel, (), False))
            if state == new:
                out.append((state, new, MERGE + relabel, (), True))
            out += [(state, new, INSERT + relabel, (x,), False) for x in FOLLOWS[state] if new in FOLLOWS[x]]
    return sorted(out, key=lambda move: (move[2], move[4], len(move[3]), move[0], move[1]))


MOVES = {role: _moves(role) for role in (None, 0, 1, 2)}


def role_number(role: str | None) -> int | None:
    role = (role or "").strip().lower()
    role = ALIASES.get(role, role)
    return ROLES.index(role) if role in ROLES else None


def _forward(roles: list[int | None], costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least costs after the last turn, and the move taken into each state at every turn."""
    costs, taken = costs.tolist(), np.full((len(roles), 4), -1, dtype=np.int8)
    for k, role in enumerate(roles):
        after = [np.inf] * 4
        for number, (state, new, cost, _, _) in enumerate(MOVES[role]):
            if costs[state] + cost < after[new]:
                after[new] = costs[state] + cost
                taken[k, new] = number
        costs = after
    return np.array(costs), taken


def between(roles: list[int | None]) -> np.ndarray:
    """Least cost from every state to every state over the given turns."""
    start = np.where(np.eye(4, dtype=bool), 0, np.inf)
    return np.array([_forward(roles, row)[0] for row in start])


def repair(roles: list[int | None], first: int = START, last: int | None = None) -> list[tuple]:
    """The cheapest moves from state ``first`` to ``last``, or to a legal end if that is ``None``."""
    costs, taken = _forward(roles, np.where(np.arange(4) == first, 0, np.inf))
    if last is None:
        last = int(np.argmin([c + INSERT * len(CLOSING[s]) for s, c in enumerate(costs)]))
    out = []
    for role, row in zip(reversed(roles), taken[::-1]):
        out.append(MOVES[role][row[last]])
        last = out[-1][0]
    return out[::-1]


def _edges(pieces: list[dict]) -> dict[int, dict[str, int]]:
    """States at the cuts: per partition, ``first`` of its first conversation and ``last`` of its last one."""
    out: dict[int, dict[str, int]] = {}
    pieces = sorted(pieces, key=lambda p: (p["part"], p["place"]))
    groups: list[list[dict]] = []
    for piece in pieces:
        same = groups and groups[-1][-1]["part"] != piece["part"] and groups[-1][-1]["conv"] == piece["conv"]
        groups[-1].append(piece) if same else groups.append([piece])
    for group in groups:
        costs, steps = np.where(np.arange(4) == START, 0, np.inf), []
        for piece in group:
            every = costs[:, None] + np.array(piece["costs"], dtype=np.float64).reshape(4, 4)
            steps.append(every.argmin(axis=0))
            costs = every.min(axis=0)
        state = int(np.argmin([c + INSERT * len(CLOSING[s]) for s, c in enumerate(costs)]))
        for k in range(len(group) - 1, 0, -1):
            state = int(steps[k][state])
            out.setdefault(group[k]["part"], {})["first"] = state
            out.setdefault(group[k - 1]["part"], {})["last"] = state
    return out


def _conversations(batches: Iterator[pa.RecordBatch]) -> list[tuple]:
    """(id, first row, end row) of each conversation of a partition."""
    ids = [x for batch in batches for x in batch.column("conv_id").to_pylist()]
    out, at = [], 0
    for conv, own in groupby(ids):
        n = sum(1 for _ in own)
        out.append((conv, at, at + n))
        at += n
    return out


def _message(role: int, text: str) -> str:
    return f"<|im_start|>{ROLES[role]}\n{text}"


def format_chat(turns: DataFrame) -> DataFrame:
    """Add ``new_role``, ``action`` (keep, merge or relabel), ``inserted`` and ``rendered`` to every turn.

    ``inserted`` counts the empty turns put before this one, or behind it at
    the end. Control marks inside a text are broken up by a space.
    """
    work_dir(turns.sparkSession)  # registers the checkpoint folder
    turns = turns.drop("new_role", "action", "inserted", "rendered")
    row = unused(turns, "row")
    keys = ["conv_id", "turn", "role", "text", row]
    dealt = turns.withColumn(row, F.monotonically_increasing_id())
    dealt = dealt.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(row).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        found = _conversations(batches)
        if found:
            roles = [role_number(x) for batch in batches for x in batch.column("role").to_pylist()]
            places = sorted({0, len(found) - 1})
            columns = {
                "part": pa.array([TaskContext.get().partitionId()] * len(places), pa.int32()),
                "place": pa.array(places, pa.int32()),
                "conv": pa.array([str(found[k][0]) for k in places], pa.string()),
                "costs": pa.array([between(roles[found[k][1] : found[k][2]]).ravel() for k in places], pa.list_(pa.float64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    pieces = map_batches(dealt.select("conv_id", "role"), ends, "part int, place int, conv string, costs array<double>")
    edges = _edges([row.asDict() for row in pieces.collect()])  # at most two rows per partition

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        found, cut = _conversations(batches), edges.get(TaskContext.get().partitionId(), {})
        roles = [role_number(x) for batch in batches for x in batch.column("role").to_pylist()]
        moves, final = [], set()
        for k, (_, a, b) in enumerate(found):
            last = cut.get("last") if k == len(found) - 1 else None
            moves += repair(roles[a:b], cut.get("first", START) if k == 0 else START, last)
            if last is None:
                final.add(b - 1)
        at = 0
        for batch in batches:
            rows = [
                _render(text, roles[k], moves[k], k in final) for k, text in enumerate(batch.column("text").to_pylist(), at)
            ]
            at += batch.num_rows
            types = (pa.string(), pa.string(), pa.int32(), pa.string())
            new = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            names = [*batch.schema.names, "new_role", "action", "inserted", "rendered"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return map_batches(dealt, run, with_fields(turns, "new_role string, action string, inserted int, rendered string"))


def _render(text: str | None, role: int | None, move: tuple, final: bool) -> tuple[str, str, int, str]:
    state, new, _, inserted, merged = move
    text = (text or "").replace("<|im_", "<| im_")
    end = "<|im_end|>\n"
    if merged:
        out = f"\n{text}"
    else:
        empty = "".join(_message(x, "") + end for x in inserted)
        out = (end if state != START else "") + empty + _message(new, text)
    closing = CLOSING[new] if final else ()
    if final:
        out += end + "".join(_message(x, "") + end for x in closing)
    action = "merge" if merged else "keep" if new == role else "relabel"
    return ROLES[new], action, len(inserted) + len(closing), out

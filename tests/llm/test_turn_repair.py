"""Structure repair of conversations against an exhaustive search. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from canopia.llm import turn_repair

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost and, of equally cheap edits, the least letters: all edits in order of cost and letters.

    ``turns`` holds an initial and a fault: 0 none, 1 cut off, 2 must go.
    """
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, letters, k, roles = heapq.heappop(heap)
        if k == len(turns) and LEGAL.fullmatch(roles):
            return cost, letters
        key = (k, roles[-1:], letters, cost)
        if key in seen or not any(LEGAL.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        seen.add(key)
        for role in "ua":
            heapq.heappush(heap, (cost + 3, letters + "I", k, roles + role))
        if k < len(turns):
            initial, fault = turns[k]
            heapq.heappush(heap, (cost + 4, letters + "D", k + 1, roles))
            if fault < 2:
                heapq.heappush(heap, (cost + 3 * fault, letters + "K", k + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + 3 * fault, letters + "R", k + 1, roles + role))


def letters_of(turns: list[tuple[str, int]]) -> tuple[int, str]:
    steps = list(turn_repair._steps(bytes("suax".index(r) * 3 + f for r, f in turns)))
    return sum(cost for _, cost, _ in steps), "".join(letters for letters, _, _ in steps)


@pytest.mark.parametrize("piece", [1, 2, 16])
def test_edits_are_the_cheapest_and_least(monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    draw = random.Random(3)
    for _ in range(250):
        turns = [(draw.choice("suuaaax"), draw.choice([0, 0, 0, 1, 2])) for _ in range(draw.randrange(1, 6))]
        assert letters_of(turns) == cheapest(turns), turns


def test_long_conversations_do_not_depend_on_the_piece(monkeypatch):
    draw = random.Random(4)
    turns = [("ua"[k % 2] if draw.random() < 0.9 else "s", draw.choice([0] * 8 + [1, 2])) for k in range(60)]
    whole = letters_of(turns)
    monkeypatch.setattr(turn_repair, "PIECE", 60)
    assert letters_of(turns) == whole


def test_reports(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"),
        (2, None, "user", "Why"), (2, 5, "assistant", None), (2, 7, "assistant", "So.  \n"),
        (3, 0, None, "?"), (None, 0, "assistant", "é."), (4, 1, "user", " \t"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.selectExpr("*", "'mine' as place", "1 as fault", "2 as _pid", "3 as row")
    got = {r.conv_id: r for r in turn_repair.report(turn_repair.repair(turns)).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(got[1])[1:] == (1, 0, 1, 0, 1, 4, "KKKD", digest("system:Be brief.", "user:Hi?", "assistant:Hello!"))
    assert tuple(got[2])[1:] == (1, 1, 0, 1, 1, 7, "KDK", digest("user:Why", "assistant:So.  \n"))
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 0, 4, "D", digest())
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:é."))
    assert tuple(got[4])[1:] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert turn_repair.report(turn_repair.repair(turns.limit(0))).count() == 0

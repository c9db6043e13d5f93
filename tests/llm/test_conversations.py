"""Repair of conversations against trying all edits."""

import hashlib
import heapq
import random
import re
from itertools import groupby

from quorum.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def faults(rows):
    """The first fault of each turn."""
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(SPACE)
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Edits in the order of their cost and letters until one gives a legal conversation."""
    told, todo = faults(rows), [(0, "", 0, "", ())]
    while True:
        cost, edits, used, roles, left = heapq.heappop(todo)
        if used == len(rows) and LEGAL.fullmatch(roles):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in left)
        names = {"u": "user", "a": "assistant"}
        ways = [(5, "I", 0, role, (names[role], "")) for role in "ua"]
        if used < len(rows):
            role, text = rows[used]
            ways.append((2, "D", 1, "", None))
            if told[used] in ("", "truncated"):
                more = 5 * (told[used] == "truncated")
                ways += [(more, "K", 1, role[:1] or "?", (role, text))] + [(more + 1, "R", 1, r, (names[r], text)) for r in "ua"]
        for price, edit, step, role, turn in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):  # else no end is legal
                heapq.heappush(todo, (cost + price, edits + edit, used + step, roles + role, left + (turn,) * (turn is not None)))


def expected(rows):
    found = []
    key = lambda row: (row[0] is not None, row[0] or 0)
    for conv_id, own in groupby(sorted(rows, key=key), key=lambda row: row[0]):
        own = sorted(((t, r or "", x or "") for _, t, r, x in own), key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
        turns, told, initials = [t for t, _, _ in own if t is not None], faults([row[1:] for row in own]), [r[:1] for _, r, _ in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, edits, text = cheapest([row[1:] for row in own])
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        found.append((conv_id, gaps, *map(told.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()))
    return found


def made_up(count):
    """Made-up chat turns with every kind of fault, in tables with columns that clash."""
    deal = random.Random(11)
    rows = [(conv, deal.choice([None, *range(7)]), deal.choice(["user", "assistant", "user", "assistant", "system", None, "other", ""]),
             deal.choice(["Yes.", "No!", "Why?", "Well", "One. ", "é. \n", " \t", "", None, f"text {deal.random()}."])) for conv in range(count) for _ in range(deal.randrange(1, 7))]
    return rows + rows[:9] + [(None, 1, "user", "nameless"), (None, 2, "assistant", "nameless.")]


def test_repairs_equal_trying_all_edits(spark, sorted_rows):
    rows = made_up(90)
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, head string, count int").repartition(3)
    found = conversations.repair_report(turns).collect()
    assert sorted_rows(found) == sorted_rows(expected(rows))


def plain_repair(rows, piece):
    """The same steps without Spark, pieces of ``piece`` turns."""
    told = [(i, role[:1], 1, fault == "blank", fault == "duplicate", fault == "truncated") for i, ((role, _), fault) in enumerate(zip(rows, faults(rows)))]
    pieces = [(0, i, *conversations.solve(told[i : i + piece], i == 0)) for i in range(0, len(told), piece)]
    return conversations.join_pieces(iter(pieces))[-2:]


def test_pieces_and_equal_hashes_change_nothing(monkeypatch):
    deal = random.Random(3)
    cases = [[(deal.choice(["user", "assistant", "system", "other"]), deal.choice([f"{i}.", f"{i}", ""])) for i in range(deal.randrange(1, 9))] for _ in range(150)]
    best = [cheapest(rows)[:2] for rows in cases]
    for piece in (1, 3, 100):
        assert [plain_repair(rows, piece) for rows in cases] == best
    monkeypatch.setattr(conversations, "hash_of", lambda text: 0)
    assert [plain_repair(rows, 3) for rows in cases] == best


def test_a_very_long_conversation(spark):
    rows = [(1, i, "user", f"{i}.") for i in range(30_000)] + [(1, 5, "user", "5.")] * 3000
    found = conversations.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).first()
    assert found.audit == "".join("KR"[i % 2] + "D" * 3000 * (i == 5) for i in range(30_000))
    assert (found.cost, found.duplicate, found.gaps) == (15_000 + 6000, 3000, 0)


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

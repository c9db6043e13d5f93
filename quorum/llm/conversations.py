"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A training conversation is an optional system turn and then user and assistant in alternation.
The cheapest edits that lead there are found row by row: for each state of the alternation the best
edits so far are kept. Edits are linked nodes that share their beginnings, so keeping another state
costs one node a row. Long conversations are cut into pieces that tasks solve on their own, for each
state in which a piece may begin; the pieces' answers are then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quorum.session import reliable_checkpoint

SPACES = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5  # costs; to keep a turn costs nothing
ROLES = {"u": "user", "a": "assistant"}
# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role that is due in each state, and the insertions that complete a conversation there.
DUE = {0: "u", 1: "u", 2: "a", 3: "u"}
ENDINGS = {0: "", 1: "II", 2: "I", 3: ""}
STATES = tuple(DUE)
# Turns that a piece of a conversation holds, and different characters that order texts of one turn.
PIECE = 10_000
HEAD = 32
ORDER = ["turn", "role", "head", "digest"]
# Rows that Python hands back at a time.
BATCH = 500
MODULUS, BASE = (1 << 61) - 1, 0x1F3D5B79


class Edits(NamedTuple):
    """The edits of all turns so far: the last turn's, and the nodes 1, 2, 4, ... turns before."""

    hash: int
    last: str
    before: list[Edits]


START = Edits(0, "", [])


def extend(edits: Edits, last: str) -> Edits:
    before, k = [edits], 0
    while k < len(before[k].before):
        before.append(before[k].before[k])
        k += 1
    return Edits((edits.hash * BASE + hash_of(last)) % MODULUS, last, before)


@lru_cache(maxsize=1 << 12)
def hash_of(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=7).digest(), "big") + 1


def part(a: Edits, b: Edits, differ) -> tuple[Edits, Edits]:
    """The first nodes of two equally long lines that ``differ``; the lines themselves do."""
    for k in reversed(range(len(a.before))):
        if k < len(a.before) and differ(a.before[k], b.before[k]):
            a, b = a.before[k], b.before[k]
    return a, b


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether a's text sorts before b's; both cover the same turns.

    The longest common beginning is searched by hashes. Equal beginnings are always one node, as
    they lead to one state, so other nodes with equal hashes are a chance match: then the nodes
    themselves are searched.
    """
    if a is b:
        return False
    first, second = part(a, b, lambda x, y: x.hash != y.hash)
    if a.hash == b.hash or first.before[0] is not second.before[0]:
        first, second = part(a, b, lambda x, y: x is not y)
    return first.last < second.last


def written(edits: Edits) -> str:
    found = []
    while edits.before:
        found.append(edits.last)
        edits = edits.before[0]
    return "".join(reversed(found))


@lru_cache(maxsize=None)
def steps(role: str, cut_short: bool) -> list[tuple[int, int, int, str]]:
    """Ways to keep or rerole a turn, insertions before it included: ``from, to, cost, edits``."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, cost, inserted = start, CUT_SHORT * cut_short, ""
        for _ in range(len(STATES)):
            ways = [("K", 0, NEXT.get((state, role)))] + [("R", REROLE, NEXT.get((state, to))) for to in ROLES if to != role]
            for edit, price, to in ways:
                if to is not None:
                    best[start, to] = min(best.get((start, to), (99, "")), (cost + price, inserted + edit))
            state, cost, inserted = NEXT[state, DUE[state]], cost + INSERT, inserted + "I"
    return [(start, to, *way) for (start, to), way in best.items()]


def advance(best: dict[int, tuple[int, Edits]], ways: list[tuple[int, int, int, str]]) -> dict[int, tuple[int, Edits]]:
    """The cheapest edits to each state after one more turn or piece; of equals the first by text."""
    found: dict[int, tuple[int, Edits]] = {}
    for start, to, price, text in ways:
        if start in best:
            cost, edits = best[start]
            if to not in found or cost + price <= found[to][0]:
                longer = extend(edits, text)
                if to not in found or cost + price < found[to][0] or comes_first(longer, found[to][1]):
                    found[to] = cost + price, longer
    return found


FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long"
PIECES = ("piece long, blank long, duplicate long, truncated long, illegal long, first_turn long, last_turn long, turns long, first_role string, last_role string, "
          "ways array<struct<start:int,to:int,cost:bigint,edits:string>>")


def legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def solve(rows: list[tuple], begins: bool) -> tuple:
    """One piece of a conversation: ``PIECES`` without its number. ``begins``: no other piece comes before it."""
    blank = duplicate = truncated = illegal = turns = 0
    first_turn = last_turn = last_role = None
    best = {start: {start: (0, START)} for start in (STATES[:1] if begins else STATES)}
    for turn, role, count, is_blank, is_repeat, cut_short in rows:
        must_go = count if is_blank or is_repeat else count - 1  # of equal turns, all but the first
        stays = must_go < count
        blank, duplicate, truncated = blank + must_go * is_blank, duplicate + must_go * (not is_blank), truncated + (stays and cut_short)
        illegal += (count - 1) * (not legal(role, role)) + (last_role is not None and not legal(last_role, role))
        if turn is not None and turn != last_turn:
            first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
        last_role = role
        ways = [(state, state, DELETE * count, "D" * count) for state in STATES]
        if stays:
            ways += [(start, to, cost + DELETE * must_go, edits + "D" * must_go) for start, to, cost, edits in steps(role, cut_short)]
        best = {start: advance(states, ways) for start, states in best.items()}
    ways = [{"start": start, "to": to, "cost": cost, "edits": written(edits)} for start, states in best.items() for to, (cost, edits) in states.items()]
    return blank, duplicate, truncated, illegal, first_turn, last_turn, turns, rows[0][1], last_role, ways


def join_pieces(pieces: Iterator[tuple]) -> tuple:
    """Faults, cost and edits of a whole conversation from its pieces, in order."""
    blank = duplicate = truncated = illegal = turns = 0
    first_turn = last_turn = last_role = None
    best = {0: (0, START)}
    for _, _, *counts, first, last, own_turns, first_role, own_last_role, ways in pieces:
        blank, duplicate, truncated, illegal = (a + b for a, b in zip((blank, duplicate, truncated, illegal), counts))
        illegal += last_role is not None and not legal(last_role, first_role)
        if first is not None:
            turns += own_turns - (first == last_turn)
            first_turn, last_turn = first if first_turn is None else first_turn, last
        last_role = own_last_role
        best = advance(best, [(way["start"], way["to"], way["cost"], way["edits"]) for way in ways])
    complete = [(cost + INSERT * len(ENDINGS[state]), state, edits) for state, (cost, edits) in best.items()]
    least = min(cost for cost, _, _ in complete)
    cost, state, edits = complete[0]
    for other in complete[1:]:
        if other[0] < cost or other[0] == cost == least and comes_first(other[2], edits):
            cost, state, edits = other
    gaps = last_turn - first_turn + 1 - turns if turns else 0
    return gaps, blank, duplicate, truncated, illegal, cost, written(edits) + ENDINGS[state]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def by_conversation(rows: DataFrame, work: Callable[[Iterator[tuple[object, Iterator[tuple]]]], Iterator[tuple]], columns: str) -> DataFrame:
    """Hands a task its conversations one by one, each as an iterator over its neighbouring rows.

    ``work`` returns rows of ``conv_id`` and ``columns``.
    """
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: in_batches(work(groupby(rows_of(batches), key=lambda row: row[0])), arrow), schema)


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, text`` and the columns of ``ORDER``, which order the turns of a conversation."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    source = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    return source.select("conv_id", "turn", "role", F.substring("text", 1, HEAD).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"), "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit``, one row per conversation. ``gaps`` are turn numbers missing
    between the first and the last. A turn counts with its first fault: blank, equal in role and
    text to an earlier turn, or cut short (its last visible character is none of ``.!?``).
    ``illegal`` are neighbours other than system-user, user-assistant and assistant-user.

    ``audit`` has a letter per edit, in order: K keeps a turn, R makes it one of user or assistant
    (cost 1), D deletes it (2), and I inserts an empty one (5). Blank and repeated turns must go,
    and a turn that is cut short costs 5 unless deleted. Of equally cheap repairs the first by
    letters is taken. A NULL role or text is empty; a turn with an empty role can't be kept as it
    is. Turns without a number come first, and those with one number are ordered by role and text.
    Turns without a ``conv_id`` are one conversation. Texts never leave the scan, whatever their
    length, and no task holds more than a piece of a conversation, apart from its edits.
    """
    visible = F.rtrim("text", F.lit(SPACES))
    marked = in_order(turns).withColumns({"is_blank": visible == "", "cut_short": ~F.right(visible, F.lit(1)).isin(".", "!", "?")})
    rows = marked.groupBy("conv_id", *ORDER, "is_blank", "cut_short").agg(F.count("*").alias("count"))
    first = rows.groupBy(F.col("conv_id").alias("own_id"), F.col("role").alias("own_role"), F.col("digest").alias("own_digest")).agg(F.min(F.struct("turn")).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("role") == F.col("own_role")) & (F.col("digest") == F.col("own_digest"))
    told = rows.join(first, same).withColumn("is_repeat", ~F.col("first.turn").eqNullSafe(F.col("turn")))
    dealt = told.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)

    def solve_pieces(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 32  # tasks and pieces follow the order of the turns
        for place, (conv_id, own) in enumerate(conversations):
            begins = place > 0  # a task's first conversation may have begun in another task
            while held := [row[1:] for row in islice(own, PIECE)]:
                yield conv_id, number, *solve(held, begins)
                number, begins = number + 1, False

    def join_all(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
        for conv_id, pieces in conversations:
            yield conv_id, *join_pieces(pieces)

    narrow = dealt.select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "count", "is_blank", "is_repeat", "cut_short")
    pieces = by_conversation(narrow, solve_pieces, PIECES)
    return by_conversation(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece"), join_all, f"{FOUND}, cost long, audit string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after their repair: ``conv_id, place, role, text``, places from 0.

    ``repairs`` is what ``repair_conversations`` returned for these turns. The turns of a
    conversation come from one task, together and in order; the task passes them on one by one.
    """
    edits = repairs.select("conv_id", "audit")
    rows = in_order(turns).unionByName(edits, allowMissingColumns=True).select("conv_id", "audit", *ORDER, "text")
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)

    def apply(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
        for conv_id, own in conversations:
            place = state = 0
            for edit in next(own)[1]:
                role, text = ("", "") if edit == "I" else next(own)[1:]
                if edit != "D":
                    role = role if edit == "K" else ROLES[DUE[state]]
                    yield conv_id, place, role, text
                    place, state = place + 1, NEXT[state, role[0]]

    return by_conversation(dealt.select("conv_id", F.coalesce("audit", "role").alias("role"), "text"), apply, "place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: of ``role:text`` of the turns as ``repaired_turns`` returns them, joined by newlines."""

    def digest(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
        for conv_id, own in conversations:
            found = hashlib.sha256()
            for _, place, role, text in own:
                found.update(f"{'\n' if place else ''}{role}:{text}".encode())
            yield conv_id, found.hexdigest()

    return by_conversation(repaired, digest, "repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``repair_conversations`` with the digest of each repaired conversation."""
    repairs = reliable_checkpoint(repair_conversations(turns))
    digests = conversation_digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "own_id")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("own_id")), "left").select(*repairs.columns, digest)

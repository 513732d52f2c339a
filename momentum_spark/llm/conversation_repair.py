"""Repairing the turn structure of conversations at the least cost.

A sound conversation is a system turn or none, then pairs of a user and an assistant
turn; an empty one is sound too.  Turns can be kept, given another role or deleted, and
empty turns inserted.  Which edits are cheapest is a weighted deduction: an item says
that the first turns of a conversation can be read so that the output ends in some
state, and each edit deduces an item from an earlier one and a fact about the next turn.
Knuth's agenda finalises items from the lightest up.  An item weighs its cost, then its
edits as text, so equal costs are settled by the smallest text.

Turns arrive in order and are read in short stretches.  After each, the edits that all
open readings agree on are final, and their turns are passed on.  So the longest
conversation needs no more memory than a short one, unless its readings never agree.
"""

from __future__ import annotations

import hashlib
import heapq
import os.path
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1  # of leaving a truncated turn in the conversation

# What the output ends with: nothing, a system turn, a user turn or a whole pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
NEXT_STATE = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
SOUND = (EMPTY, PAIR)
STRETCH = 32  # turns read at once

FAULTS = ("blank", "duplicate", "truncated")
SOUND_PAIRS = ("su", "ua", "au")
SPACE = " \t\n\v\f\r"

TURNS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("edit", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("old_role", T.StringType()),
        T.StructField("fault", T.StringType()),
        T.StructField("cost", T.LongType()),
    ]
)
REPORTS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        *[T.StructField(name, T.LongType()) for name in ("gaps", *FAULTS, "illegal", "cost")],
        T.StructField("audit", T.StringType()),
        T.StructField("repaired_sha256", T.StringType()),
    ]
)

Weight = tuple[int, str]


def lightest(edges: list[tuple[object, tuple, Weight]], wanted: set | None = None) -> dict[object, Weight]:
    """The lightest weight of each item that ``edges`` deduce, by Knuth's agenda.

    An edge (head, tails, own weight) deduces its head once all its tails are final.  The
    head then weighs the sum of the tails' costs and its own, and the tails' edits followed by
    its own.  No deduction is lighter than what it rests on, so the lightest item on the
    agenda is final.  With ``wanted`` the search ends at the first of these items.
    """
    final: dict[object, Weight] = {}
    waiting: dict[object, list[int]] = {}
    missing = [len(tails) for _, tails, _ in edges]
    agenda: list[tuple[int, str, int, object]] = []

    def deduce(n: int) -> None:
        head, tails, (cost, edit) = edges[n]
        if head not in final:
            heapq.heappush(agenda, (sum(final[t][0] for t in tails) + cost, "".join(final[t][1] for t in tails) + edit, n, head))

    for n, (_, tails, _) in enumerate(edges):
        for t in tails:
            waiting.setdefault(t, []).append(n)
        if not tails:
            deduce(n)
    while agenda:
        cost, edits, _, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, edits)
        if wanted and item in wanted:
            break
        for n in waiting.get(item, ()):
            missing[n] -= 1
            if not missing[n]:
                deduce(n)
    return final


@lru_cache(maxsize=1 << 14)
def read_stretch(turns: str, begun: tuple[tuple[int, Weight], ...], ends: bool) -> tuple[tuple[int, Weight], ...]:
    """Weights of the states that the output can be in after ``turns``.

    ``begun`` holds those before.  A turn is the initial of its role, in upper case if the
    turn is truncated, or ``-`` if it has to go.  When the conversation ends here, only
    the lightest sound state is returned.
    """
    edges: list[tuple[object, tuple, Weight]] = [((0, state), (), weight) for state, weight in begun]
    for i in range(len(turns) + 1):
        for (state, role), after in NEXT_STATE.items():
            if role != "s":
                edges.append(((i, after), ((i, state),), (EDIT_COST[INSERT], INSERT)))
    for i, turn in enumerate(turns):
        edges.append((("turn", i), (), (0, "")))
        for state in range(4):
            edges.append(((i + 1, state), ((i, state), ("turn", i)), (EDIT_COST[DELETE], DELETE)))
        if turn == "-":
            continue
        left = TRUNCATED_COST if turn.isupper() else 0
        for (state, role), after in NEXT_STATE.items():
            tails = ((i, state), ("turn", i))
            if role == turn.lower():
                edges.append(((i + 1, after), tails, (EDIT_COST[KEEP] + left, KEEP)))
            if role != "s":
                edges.append(((i + 1, after), tails, (EDIT_COST[REROLE] + left, REROLE)))
    last = len(turns)
    found = lightest(edges, {(last, state) for state in SOUND} if ends else None)
    return tuple((state, found[last, state]) for state in (SOUND if ends else range(4)) if (last, state) in found)


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault == "truncated" else initial


def repaired_turns(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``TURNS`` for one conversation's (conv_id, turn, role, text, fault) in order."""
    conv_id, state, open_turns, place = None, EMPTY, [], 0
    weights: tuple[tuple[int, Weight], ...] = ((EMPTY, (0, "")),)

    def settle(edits: str) -> Iterator[tuple]:
        nonlocal state, place
        for edit in edits:
            turn = role = fault = None
            text = ""
            if edit != INSERT:
                _, turn, role, text, fault = open_turns[place]
                place += 1
            old, cost = role, EDIT_COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit in (INSERT, REROLE):
                role = "assistant" if state == USER else "user"
            if edit != DELETE:
                state = NEXT_STATE[state, role[0]]
            yield conv_id, turn, edit, role, text, old, fault, cost

    ended = False
    while not ended:
        stretch = []
        for row in turns:
            stretch.append(row)
            if len(stretch) == STRETCH:
                break
        ended = len(stretch) < STRETCH
        conv_id = stretch[0][0] if stretch else conv_id
        open_turns = open_turns[place:] + stretch
        place = 0
        weights = read_stretch("".join(_symbol(row[2], row[4]) for row in stretch), weights, ended)
        if ended:
            yield from settle(min(weight for _, weight in weights)[1])
        else:
            agreed = os.path.commonprefix([edits for _, (_, edits) in weights])
            least = min(cost for _, (cost, _) in weights)
            weights = tuple((s, (cost - least, edits[len(agreed) :])) for s, (cost, edits) in weights)
            yield from settle(agreed)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: T.StructType, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold about ``most`` characters at most, or one row."""
    kinds = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.string() for f in schema]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > most:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], schema.names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], schema.names)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = (repaired_turns(rows) for _, rows in groupby(_rows(batches), key=lambda row: row[0]))
    return _batches((row for turns in conversations for row in turns), TURNS)


def _report(conv_id: int, turns: Iterator[tuple]) -> tuple:
    seen, first, last, before = 0, None, None, None
    faults, illegal, total, audit, digest, started = dict.fromkeys(FAULTS, 0), 0, 0, [], hashlib.sha256(), False
    for _, turn, edit, role, text, old, fault, cost in turns:
        audit.append(edit)
        total += cost
        if edit != INSERT:
            if fault:
                faults[fault] += 1
            if before is not None and before + old[:1] not in SOUND_PAIRS:
                illegal += 1
            before = old[:1]
            if turn is not None:
                seen += turn != last
                first, last = (turn if first is None else first), turn
        if edit != DELETE:
            digest.update(("\n" if started else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            started = True
    gaps = last - first + 1 - seen if seen else 0
    return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches((_report(c, rows) for c, rows in groupby(_rows(batches), key=lambda row: row[0])), REPORTS)


def _edited(conversations: DataFrame) -> DataFrame:
    """Rows of ``TURNS``, with all those of a conversation in one partition and in order."""
    rows = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ("turn", "role", "text")
    # Copies of one text are counted in a group of their own, not within their conversation.
    copies = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *order, F.col("fault").asc_nulls_first())
    return rows.mapInArrow(_repair, TURNS)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (conv_id, turn, role, text) with its edit, and the turns inserted.

    The repaired conversation is what remains without the rows whose edit is ``D``.
    ``role`` and ``text`` are the new ones, ``old_role`` and ``turn`` the old ones (null for an inserted
    turn).  ``fault`` is the first that applies: blank (white space at most), duplicate (role
    and text as in an earlier turn) or truncated (does not end in a full stop, exclamation or
    question mark).  Blank and duplicate turns are deleted.

    Turns are ordered by ``turn``, null first, then role and text.  Null roles and texts count as
    empty, and a role other than system, user or assistant has to change.  Rows without a conv_id
    take no part; other columns are ignored.
    """
    return _edited(conversations)


def conversation_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, and what its repair costs.

    ``gaps`` counts turn numbers missing between the first and the last; blank, duplicate and
    truncated count turns by fault, and illegal counts neighbouring turns whose roles cannot follow each other.
    ``audit`` lists the edits by their initials, and ``repaired_sha256`` is the digest of the
    repaired turns, ``role:text`` joined by line breaks.
    """
    # Rows keep their order within a partition, so this needs no second shuffle.
    return _edited(conversations).mapInArrow(_reports, REPORTS)

"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by pairs. Roles are told by their initials ``s``, ``u`` and
``a``. A row is *blank* without visible text, a *duplicate* if its role and text
came earlier, and *truncated* if its text does not end a sentence; the first of
these counts. The edits, named by their initials:

======  ====  ==========================================================
edit    cost  effect
======  ====  ==========================================================
Keep    0     the row stays; not for a blank row or a duplicate
Rerole  2     the row stays as a user or assistant turn; likewise
Delete  3     the row goes
Insert  2     an empty user or assistant turn is added
======  ====  ==========================================================

A truncated row that is not deleted costs 1 more. Of the cheapest repairs, the
one whose edits spell the first string in ASCII order is chosen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from equirank.runtime import materialize

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
DELETE_COST, CHANGE_COST, TRUNCATED_COST = 3, 2, 1
LEGAL_PAIRS = ("su", "ua", "au")
# What a repair has produced so far: nothing, a system turn, or turns up to a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\v\f\r"
BATCH_CHARS = 1 << 20
ROW_CHARS = 64


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


def _after(state: int) -> int:
    return ASSISTANT if state == USER else USER


@cache
def row_edits(state: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """Edits for one row, in ASCII order: their letters, cost and the state they lead to.

    An insertion stands right before the row that needs it, after any deleted
    rows, which is first in ASCII order. Two of them in a row never pay.
    """
    found = [("D", DELETE_COST, state)]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    follows, skips = _after(state), _after(_after(state))
    if initial == _next_role(follows):
        found.append(("IK", CHANGE_COST + extra, skips))
    found.append(("IR", 2 * CHANGE_COST + extra, skips))
    if initial == _next_role(state):
        found.append(("K", extra, follows))
    elif initial == "s" and state == NOTHING:
        found.append(("K", extra, SYSTEM))
    found.append(("R", CHANGE_COST + extra, follows))
    return found


def suffix_bounds(initials: str, faults: str) -> list[list[int]]:
    """For every row and state, a cost that no repair of it and the rows after it can go below.

    It is the least cost if the conversation might stop after any turn, so it
    misses the true one by no more than the closing turns.
    """
    bounds = [[0] * len(CLOSING)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = bounds[-1]
        bounds.append([min(cost + after[to] for _, cost, to in row_edits(state, initial, fault)) for state in CLOSING])
    return bounds[::-1]


def _first_incumbent(initials: str, faults: str, bounds: list[list[int]]) -> int:
    """The cost of the repair that takes the edit with the lowest bound at each row."""
    spent, state = 0, NOTHING
    for row, (initial, fault) in enumerate(zip(initials, faults), 1):
        _, cost, state = min(row_edits(state, initial, fault), key=lambda edit: edit[1] + bounds[row][edit[2]])
        spent += cost
    return spent + CHANGE_COST * len(CLOSING[state])


def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits of the best repair of rows with these role initials and faults.

    A depth-first branch and bound with its own stack. It tries edits in ASCII
    order, so of equally cheap repairs it meets the first string first. A prefix
    is given up when the bound of the remaining rows shows that it cannot beat
    the incumbent, or when an earlier one led to the same row and state at no
    higher cost. Time and memory grow with the number of rows.
    """
    rows, bounds = len(initials), suffix_bounds(initials, faults)
    # The first incumbent has a cost but no edits yet, so a repair as cheap replaces it.
    best, edits = _first_incumbent(initials, faults, bounds) + 1, None
    reached = [[best] * len(CLOSING) for _ in range(rows + 1)]
    stack = [(0, NOTHING, 0, None)]
    while stack:
        row, state, spent, path = stack.pop()
        if spent >= reached[row][state] or spent + bounds[row][state] >= best:
            continue
        reached[row][state] = spent
        if row == rows:
            total = spent + CHANGE_COST * len(CLOSING[state])
            if total < best:
                best, edits = total, (path, CLOSING[state])
            continue
        for letters, cost, after in reversed(row_edits(state, initials[row], faults[row])):
            stack.append((row + 1, after, spent + cost, (path, letters)))
    found = []
    while edits:
        edits, letters = edits
        found.append(letters)
    return best, "".join(reversed(found))


def _rows(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts read as empty, and a ``row_key`` that equal roles and texts share."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("row_key"), text.alias("text"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows one after another in one partition, by turn (nulls first), role and text hash."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "row_key")


def _tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about BATCH_CHARS characters, as ``size`` counts them."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row) + ROW_CHARS
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _plan(conv_id: object, rows: Iterable[tuple]) -> tuple:
    """One conversation's faults and its cheapest repair, from ``(turn, role, row_key, last)`` rows in order."""
    initials, faults, seen, turns, first, last_turn = [], [], set(), 0, None, None
    for turn, role, row_key, last in rows:
        if turn is not None and turn != last_turn:
            first, last_turn, turns = turn if first is None else first, turn, turns + 1
        faults.append(BLANK if not last else DUPLICATE if row_key in seen else SOUND if last in ".!?" else TRUNCATED)
        initials.append(role[:1] or " ")
        seen.add(row_key)
    initials, faults = "".join(initials), "".join(faults)
    cost, edits = cheapest_repair(initials, faults)
    return (conv_id, last_turn - first + 1 - turns if turns else 0, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)),
            sum(one + two not in LEGAL_PAIRS for one, two in pairwise(initials)), cost, edits)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``gaps`` (whole numbers missing between its first and
    last turn), ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal``
    neighbours by role, ``cost`` and ``audit``, the initials of the edits in order.

    Rows are taken by turn, null turns first; rows of one turn by role, then in
    an order that keeps equal rows together. Null roles and texts count as
    empty, and rows without a ``conv_id`` make one conversation. An empty table
    gives an empty result. No texts are shuffled, only each one's hash and last
    visible character, and a task holds those of one conversation at a time.
    """
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = _rows(turns).select("conv_id", "turn", "role", "row_key", F.right(visible, F.lit(1)).alias("last"))
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (_plan(conv_id, (row[1:] for row in rows)) for conv_id, rows in groupby(_tuples(batches), itemgetter(0)))
        yield from _batches(plans, schema, lambda plan: len(plan[-1]))

    found = StructType([StructField("conv_id", kind)] + [
        StructField(name, LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [StructField("audit", StringType())])
    schema = to_arrow_schema(found)
    return _in_order(rows).mapInArrow(run, found)


def _repaired(audit: str, rows: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of the repaired conversation, from its ``(role, text)`` rows in order."""
    state, rows = NOTHING, iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K" and role.startswith("s"):
            state = SYSTEM
        else:
            role = role if edit == "K" else ROLES[_next_role(state)]
            state = _after(state)
        yield role, text


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its rows."""
    plan = plans.select("conv_id", F.lit(False).alias("is_row"), F.lit(None).cast("long").alias("turn"),
                        F.lit("").alias("role"), F.lit(0).cast("long").alias("row_key"), F.col("audit").alias("text"))
    return _in_order(_rows(turns).select("conv_id", F.lit(True).alias("is_row"), "turn", "role", "row_key", "text")
                     .union(plan), "is_row").select("conv_id", "role", "text")


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    for conv_id, rows in groupby(_tuples(batches), itemgetter(0)):
        yield conv_id, _repaired(next(rows)[2], (row[1:] for row in rows))


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``turn`` (from 0, without gaps), ``role``, ``text``.

    ``plans`` comes from ``plan_repairs`` on the same turns. Texts go through a
    task as a stream, however long the conversation is.
    """
    found = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), StructField("turn", LongType()),
                        StructField("role", StringType()), StructField("text", StringType())])
    schema = to_arrow_schema(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, at, *row) for conv_id, repaired in _repairs(batches) for at, row in enumerate(repaired))
        yield from _batches(rows, schema, lambda row: len(row[3]))

    return _with_plans(turns, plans).mapInArrow(run, found)


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation, its turns written as ``role:text`` lines."""
    found = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), StructField("repaired_sha256", StringType())])
    schema = to_arrow_schema(found)

    def digest(repaired: Iterator[tuple[str, str]]) -> str:
        whole = sha256()
        for at, (role, text) in enumerate(repaired):
            whole.update(f"{chr(10) if at else ''}{role}:{text}".encode())
        return whole.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv_id, digest(repaired)) for conv_id, repaired in _repairs(batches)), schema, lambda row: 0)

    return _with_plans(turns, plans).mapInArrow(run, found)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation and the digest of its repaired turns.

    ``conversations`` lists each ``conv_id`` once. One without any turns has no
    faults, no edits and the digest of an empty text.
    """
    plans = materialize(plan_repairs(turns), "repair_plans")
    found = plans.join(repair_digests(turns, plans).withColumnRenamed("conv_id", "digest_id"),
                       F.col("conv_id").eqNullSafe(F.col("digest_id"))).drop("digest_id")
    names = conversations.select(F.col("conv_id").alias("named"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return names.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"), *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

"""Repair of conversations: the cheapest edits that give every conversation its proper form.

In proper form a conversation may open with a system message, and user and assistant take
turns until an assistant has the last word.  Blank and repeated messages have to go; one
that breaks off costs extra to keep.  Edits and their costs:

    K  keep a message             0
    R  give it the role due       3
    D  delete it                  4
    I  insert the role due        3, with an empty text

Which roles may follow depends on the last message only, so a conversation's least cost
is found backwards, as one number for each of four states.  Storing these for all messages
would take many times the room of the messages' roles; instead only those at about the
square root of all places are stored, and the ones between are worked out again while
walking forward and choosing edits.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_AT_ONCE = 1000
WHITE = " \t\n\x0b\f\r"
KEEP, RENAME, DELETE, INSERT, BROKEN = 0, 3, 4, 3, 3
#: States: nothing yet, and after a system, a user and an assistant message.
FOLLOW = (2, 2, 3, 2)
DUE = ("user", "user", "assistant", "user")
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "?": (None,) * 4}
#: Faults of a message in the order in which the first one counts last.
SOUND, TRUNCATED, DUPLICATE, BLANK = "0123"

Costs = tuple[int, int, int, int]
_NEVER = 1 << 60


def _with_inserts(none: int, system: int, user: int, assistant: int) -> Costs:
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(none, INSERT + user), min(system, INSERT + user), user, assistant


#: What is left to pay after the last message.
END = _with_inserts(0, _NEVER, _NEVER, 0)


def _before(role: str, fault: str, after: Costs) -> Costs:
    """Least costs from before a message on, by those from after it on."""
    costs = [DELETE + c for c in after]
    if fault < DUPLICATE:
        extra = BROKEN if fault == TRUNCATED else 0
        for state, kept in enumerate(AFTER[role]):
            costs[state] = min(costs[state], extra + RENAME + after[FOLLOW[state]])
            if kept is not None:
                costs[state] = min(costs[state], extra + KEEP + after[kept])
    return _with_inserts(*costs)


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and edits of a conversation, given a letter for each message's role and fault.

    Of equally cheap edits, those whose letters come first in ASCII order.
    """
    size = math.isqrt(len(roles)) + 1
    checkpoints, costs = [END], END
    for i in range(len(roles) - 1, -1, -1):
        costs = _before(roles[i], faults[i], costs)
        if i % size == 0:
            checkpoints.append(costs)
    edits, state = [], 0
    checkpoints.pop()
    for start in range(0, len(roles), size):
        block = range(start, min(start + size, len(roles)))
        ahead = [checkpoints.pop()]
        for i in reversed(block):
            ahead.append(_before(roles[i], faults[i], ahead[-1]))
        now = ahead.pop()
        for i in block:
            after = ahead.pop()
            while now[state] != DELETE + after[state] and now[state] == INSERT + now[FOLLOW[state]]:
                edits.append("I")
                state = FOLLOW[state]
            kept, extra = AFTER[roles[i]][state], BROKEN if faults[i] == TRUNCATED else 0
            if now[state] == DELETE + after[state]:
                edits.append("D")
            elif kept is not None and now[state] == extra + KEEP + after[kept]:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = FOLLOW[state]
            now = after
    while END[state]:
        edits.append("I")
        state = FOLLOW[state]
    return costs[0], "".join(edits)


def _messages(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Messages with a digest of their text, by which messages of one turn and role are ordered."""
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = df.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5("text")))


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("?")


def diagnose(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each conversation: what is wrong with it, and the cheapest edits that mend it.

    Returns (conversation, gaps, blank, duplicate, truncated, illegal, cost, audit): missing
    turns, messages by their first fault, neighbours whose roles may not follow each other,
    and the edits with their cost.  Messages are taken by turn, null turns first, those of one
    turn by role and a digest of the text.  A null role or text counts as one space, null ids
    are one conversation, repeated rows are duplicates, and an empty table gives an empty one.

    No text leaves its task.  A task holds a few bytes for each message of one conversation,
    as the row that it returns does.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    rows = _messages(df, conv_col, turn_col, role_col, text_col).select(
        "conv", "turn", "role", "digest", (trimmed == "").alias("blank"), F.substring(trimmed, -1, 1).isin(*".!?").alias("whole")
    )
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(F.col("blank"), BLANK).when(seen > 1, DUPLICATE).when(~F.col("whole"), TRUNCATED).otherwise(SOUND)
    ordered = rows.withColumn("fault", fault).groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "fault"))).alias("m")
    )
    turns = F.filter(F.array_distinct(F.col("m.turn")), lambda t: t.isNotNull())
    lettered = ordered.select(
        "conv",
        F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns), F.lit(0)).cast("long").alias("gaps"),
        F.array_join(F.transform("m.role", _initial), "").alias("roles"),
        F.array_join("m.fault", "").alias("faults"),
    )
    fields = [("gaps", pa.int64()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for gaps, roles, faults in zip(*(c.to_pylist() for c in batch.columns[1:])):
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                rows.append((gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(roles, faults)))
            columns = zip(*rows) if rows else [[]] * len(fields)
            values = [pa.array(c, kind) for c, (_, kind) in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], ["conv", *(name for name, _ in fields)])

    kind = lettered.schema["conv"].dataType.simpleString()
    found = lettered.mapInArrow(mend, f"conv {kind}, " + ", ".join(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in fields))
    return found.withColumnRenamed("conv", conv_col)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, turn, role, text) of all mended messages, and a row without a turn after each conversation.

    A conversation's edits come first, then its messages, which are read one after another
    and never held together.
    """
    conv, turn, state, edits = None, None, 0, iter(())

    def inserts() -> Iterator[tuple]:
        """Messages inserted here; returns the first edit that takes a message, or none at the end."""
        nonlocal turn, state
        for edit in edits:
            if edit != "I":
                return edit
            yield conv, turn, DUE[state], ""
            turn, state = turn + 1, FOLLOW[state]

    for batch in batches:
        for own, audit, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if audit is not None:
                if turn is not None:
                    yield from inserts()
                    yield conv, None, None, None
                conv, turn, state, edits = own, 0, 0, iter(audit)
                continue
            edit = yield from inserts()
            if edit != "D":
                role, state = (role, AFTER[role[:1]][state]) if edit == "K" else (DUE[state], FOLLOW[state])
                yield conv, turn, role, text
                turn += 1
    if turn is not None:
        yield from inserts()
        yield conv, None, None, None


def _mended(df: DataFrame, audits: DataFrame, names: tuple[str, str, str, str], make: Callable, fields: dict[str, str]) -> DataFrame:
    """Rows that ``make`` builds from the mended messages of a task, which has each of its conversations in order."""
    heads = audits.select(F.col(f"`{names[0]}`").alias("conv"), "audit")
    both = _messages(df, *names).unionByName(heads, allowMissingColumns=True)
    both = both.select("conv", "audit", "role", "text", "turn", "digest", F.col("audit").isNull().alias("message"))
    source = both.repartition("conv").sortWithinPartitions("conv", "message", F.asc_nulls_first("turn"), "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            kinds = [first.column(0).type, *(pa.int64() if t == "long" else pa.string() for t in fields.values())]
            made = make(_repaired(itertools.chain([first], batches)))
            while rows := list(itertools.islice(made, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["conv", *fields])

    schema = {"conv": source.schema["conv"].dataType.simpleString()} | fields
    return source.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in schema.items())).withColumnRenamed("conv", names[0])


def repaired_messages(
    df: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The conversations after the edits that ``diagnose`` found: the same four columns, with turns counted from 0."""

    def kept(messages: Iterator[tuple]) -> Iterator[tuple]:
        return (m for m in messages if m[1] is not None)

    fields = {turn_col: "long", role_col: "string", text_col: "string"}
    return _mended(df, audits, (conv_col, turn_col, role_col, text_col), kept, fields)


def repaired_digests(
    df: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conversation, repaired_sha256) of the mended messages, as lines of ``role:text``, to compare conversations by."""

    def hashed(messages: Iterator[tuple]) -> Iterator[tuple]:
        sha = hashlib.sha256()
        for conv, turn, role, text in messages:
            if turn is None:
                yield conv, sha.hexdigest()
                sha = hashlib.sha256()
            else:
                sha.update(f"{chr(10) if turn else ''}{role}:{text}".encode())

    return _mended(df, audits, (conv_col, turn_col, role_col, text_col), hashed, {"repaired_sha256": "string"})

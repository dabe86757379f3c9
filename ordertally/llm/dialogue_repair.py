"""Structure repair of dialogues: the cheapest edits that leave a well-formed chat.

A well-formed dialogue is empty, or has an optional system message and then
user and assistant in turns, ending with the assistant. Each row is kept (K),
given another role (R) or deleted (D), and empty turns may be inserted (I).

The edits are found by iterative-deepening A*: a depth-first search tries them
in ASCII order under a bound on their cost, the bound grows to the least cost
that was cut off, and a table of failed states spares repeated work. So the
first path that is accepted is the cheapest, and of those the least in ASCII
order. A long dialogue is searched in blocks, one search for each pair of states
in which a block can be entered and left, and the blocks are then joined from the
last to the first. That gives the same answer, in time that grows with the
length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertally.llm.storage import written

#: What an edit costs. A truncated row that stays costs TRUNCATED more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Rows of a dialogue that are searched at once.
BLOCK = 32
#: A character that is not white space.
SOLID = r"[^\x20\x09-\x0D]"
#: The states of a dialogue so far: nothing yet, or the last role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each role that may follow a state.
FOLLOWS = {
    NOTHING: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
#: The turn that an insertion or a new role gives in each state.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A row that must go. Other rows have the first letter of their role (o: another one), as a capital if truncated.
GONE = "x"


def _edits(row: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible at ``row`` (empty after the last one): edit, cost, rows taken, state after it."""
    if row:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state]
    if row and row != GONE:
        more = TRUNCATED if row.isupper() else 0
        after = FOLLOWS[state].get(row.lower())
        if after is not None:
            yield "K", more, 1, after
        yield "R", REROLE + more, 1, NEXT[state]


@lru_cache(maxsize=1 << 16)
def _search(rows: str, state: int, leave: int | None) -> tuple[float, str]:
    """Cost and edits for ``rows`` from ``state`` to ``leave``; infinite cost if there is no way.

    Without ``leave`` the dialogue ends here: it must be well-formed, and turns
    may also be inserted after the last row.
    """
    ahead = [0]  # at least so much is still to pay from each row on
    for row in reversed(rows):
        ahead.append(ahead[-1] + (DELETE if row == GONE else 0 if row in "sua" else min(REROLE, TRUNCATED)))
    ahead.reverse()
    failed: dict[tuple[int, int], float] = {}
    path: list[str] = []

    def walk(at: int, state: int, left: float) -> float | None:
        """None once the rest is done for ``left``, with its edits in ``path``; else what it costs at least."""
        need = failed.get((at, state), ahead[at])
        if need > left:
            return need
        if leave is not None and (leave < USER and state > leave or at == len(rows) and state != leave):
            return inf
        if at == len(rows) and (leave is not None or state in (NOTHING, ASSISTANT)):
            return None
        need = inf
        for edit, cost, taken, after in _edits(rows[at : at + 1], state):
            rest = walk(at + taken, after, left - cost)
            if rest is None:
                path.append(edit)
                return None
            need = min(need, cost + rest)
        failed[at, state] = need
        return need

    bound: float | None = ahead[0]
    while bound is not None and bound < inf:
        least, bound = bound, walk(0, state, bound)
    return (inf, "") if bound else (least, "".join(reversed(path)))


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a dialogue, of equal ones the least in ASCII order.

    ``rows`` has one character for each row, as ``GONE`` says. The edits of a
    block end with the one that takes its last row, so those of two ways through
    a block differ before either ends, and comparing blocks compares dialogues.
    """
    blocks = [rows[i : i + BLOCK] for i in range(0, len(rows), BLOCK)] or [""]
    ways = [{state: (*_search(blocks[-1], state, None), NOTHING) for state in FOLLOWS}]
    for block in reversed(blocks[:-1]):
        rest = ways[-1]
        found = {}
        for state in FOLLOWS:
            through = ((*_search(block, state, leave), leave) for leave in FOLLOWS)
            found[state] = min((cost + rest[leave][0], edits, leave) for cost, edits, leave in through)
        ways.append(found)
    state, path = NOTHING, []
    total = ways[-1][NOTHING][0]
    for way in reversed(ways):
        _, edits, state = way[state]
        path.append(edits)
    return int(total), "".join(path)


def _placed(turns: DataFrame) -> DataFrame:
    """The rows of each dialogue with their ``place`` in it, from 1."""
    columns = [F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))]
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.select("conv_id", *columns).withColumn("place", F.row_number().over(order))


def audit_dialogues(turns: DataFrame, dialogues: DataFrame | None = None) -> DataFrame:
    """The faults of each dialogue in ``turns (conv_id, turn, role, text)`` and the edits that repair it.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    turn numbers missing between the first and the last, rows of each fault,
    neighbours whose roles may not follow each other, and cost and initials of
    the cheapest edits. A row counts for its first fault: ``blank`` without a
    visible character, ``duplicate`` if an earlier row has its role and text,
    ``truncated`` if its last visible character is none of ``.!?``. Blank and
    duplicate rows must go.

    Rows are taken by turn, those without one first, and equal turns by role and
    text. A null role or text counts as empty; an empty role can't be kept. Rows
    without a ``conv_id`` are one dialogue. ``dialogues (conv_id)`` names further
    ones to report: without rows they have zeros and no edits. Other columns are
    ignored.

    Texts are sorted within tasks, which spill; only one character for each row
    of a dialogue is ever gathered, as many as the edits that are returned.
    """
    by_dialogue = Window.partitionBy("conv_id").orderBy("place")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(SOLID), "blank")
        .when(F.col("seen"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    pair = F.concat(F.lag("initial").over(by_dialogue), F.col("initial"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    rows = _placed(turns).select("conv_id", "place", "turn", seen.alias("seen"), "text", initial.alias("initial"))
    rows = rows.select("conv_id", "place", "turn", "initial", fault.alias("fault"))
    rows = rows.select(
        "conv_id",
        "place",
        "turn",
        "fault",
        (~F.coalesce(F.col("turn") == F.lag("turn").over(by_dialogue), F.lit(False))).alias("new_turn"),
        (~pair.isin("su", "ua", "au")).alias("illegal"),
        F.when(F.col("fault").isin("blank", "duplicate"), GONE)
        .when(F.col("fault") == "truncated", F.upper(letter))
        .otherwise(letter)
        .alias("letter"),
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & F.col("new_turn"))
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda row: row["letter"])
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(letters, "").alias("letters"),
    )
    if dialogues is not None:
        faults = _with_all(faults, dialogues)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_edits(letters) for letters in batch.column("letters").to_pylist()]
            cost, audit = pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], cost, audit], [*batch.schema.names[:-1], "cost", "audit"])

    schema = StructType(faults.schema.fields[:-1]).add("cost", "long").add("audit", "string")
    return faults.mapInArrow(repair, schema)


def _with_all(faults: DataFrame, dialogues: DataFrame) -> DataFrame:
    """``faults`` and a row of zeros for each of the other ``dialogues``."""
    others = dialogues.select("conv_id").distinct().withColumnRenamed("conv_id", "other")
    others = others.join(faults, F.col("other").eqNullSafe(F.col("conv_id")), "left_anti")
    zeros = [F.lit(0).cast("long").alias(name) for name in faults.columns[1:-1]]
    return faults.unionByName(others.select(F.col("other").alias("conv_id"), *zeros, F.lit("").alias("letters")))


def repair_dialogues(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows ``conv_id, place, role, text`` of the repaired dialogues, ``place`` counting from 1.

    ``audits`` are those of ``audit_dialogues`` for the same ``turns``. Kept rows
    keep their role and text, and inserted turns are empty. The rows of one
    dialogue come one after the other, in order, from one task, which never holds
    more of them than a batch.
    """
    rows = _placed(turns).select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit"))
    plans = audits.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    together = plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    id_type = turns.schema["conv_id"].dataType

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A dialogue's edits come before its rows and are used up by them."""
        edits, at, place, state = "", 0, 0, NOTHING
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            ids, _, roles, texts, audits = (column.to_pylist() for column in batch.columns)
            for conv_id, role, text, audit in zip(ids, roles, texts, audits, strict=True):
                if audit is not None:
                    edits, at, place, state = audit, 0, 0, NOTHING
                elif edits[at] == "D":
                    at += 1
                elif edits[at] == "K":
                    at, place, state = at + 1, place + 1, FOLLOWS[state][role[0]]
                    _add(out, conv_id, place, role, text)
                else:
                    at, place, state = at + 1, place + 1, NEXT[state]
                    _add(out, conv_id, place, ROLE_NAMES[state], text)
                while edits[at : at + 1] == "I":
                    at, place, state = at + 1, place + 1, NEXT[state]
                    _add(out, conv_id, place, ROLE_NAMES[state], "")
            arrays = [pa.array(out[0], batch.schema.field(0).type), pa.array(out[1], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*arrays, *(pa.array(column, pa.string()) for column in out[2:])], ["conv_id", "place", "role", "text"]
            )

    schema = StructType().add("conv_id", id_type).add("place", "long").add("role", "string").add("text", "string")
    return together.mapInArrow(apply, schema)


def _add(out: tuple[list, ...], *values: object) -> None:
    for column, value in zip(out, values, strict=True):
        column.append(value)


def dialogue_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of each repaired dialogue that has rows: its ``role:text`` lines, hashed in passing."""
    repaired = repair_dialogues(turns, audits)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 1:
                    if running:
                        ids.append(current)
                        hashes.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            id_type = batch.schema.field(0).type
            yield _digest_batch(ids, hashes, id_type)
        if running:
            yield _digest_batch([current], [running.hexdigest()], id_type)

    return repaired.mapInArrow(digest, StructType().add(turns.schema["conv_id"]).add("repaired_sha256", "string"))


def _digest_batch(ids: list, hashes: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])


def repair_summary(turns: DataFrame, dialogues: DataFrame | None = None) -> DataFrame:
    """The columns of ``audit_dialogues`` and the SHA-256 of each repaired dialogue, that of no text if nothing is left."""
    audits = written(audit_dialogues(turns, dialogues), "dialogue-audits")
    digests = dialogue_digests(turns, audits).withColumnRenamed("conv_id", "digest_id")
    joined = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").drop("digest_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))

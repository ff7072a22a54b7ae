"""Repair the structure of conversations at the least cost.

A conversation is well formed when it is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Rows are read in order of ``turn`` (NULL first),
then role and text. The first fault of a row counts: blank text, a duplicate of an
earlier role and text, or a text that does not end a sentence.

A row can be kept, given the other role, or deleted; a turn without text can be
inserted before any row and at the end. Blank and duplicate rows must go. The letters of
the edits, in order, are the audit of a repair. Of all cheapest repairs the one with
the least audit is taken, and that audit alone determines the repair.

Each path through the rows has one integer as its weight. Its high digits are the cost;
below them stands the audit, a digit per letter, filled up with zeros at its end. So the
least integer is the cheapest repair with the least audit, and the search is a plain
shortest path from row to row over what may come next.

Long conversations are cut into blocks of rows. A block gives its best edits for each
state before and after it, and the same search over the blocks finds the whole repair.
Texts spread over all tasks; of one conversation only two characters a row, and the
audit, meet in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.storage import materialize

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# A block has 2 to this power of rows at most.
BLOCK_BITS = 8

# What may come next: anything, a user turn after the system's, an assistant turn, a user turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_TURN = {"u": ({_START, _SYSTEM, _ASSISTANT}, _USER), "a": ({_USER}, _ASSISTANT), "s": ({_START}, _SYSTEM)}
_INSERTED = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

# Letters of some edits, their cost, and the state after them.
Edits = tuple[bytes, int, int]


@lru_cache(maxsize=None)
def _edits_of_row(state: int, role: str, fault: str) -> tuple[Edits, ...]:
    """All that can be done at a row: at most one turn is inserted before it.

    Two inserted turns would lead back to the same place at a higher cost.
    """
    found = []
    for letters, cost, at in ((b"", 0, state), (b"I", INSERT_COST, _INSERTED[state])):
        found.append((letters + b"D", cost + DELETE_COST, at))
        if fault not in "bd":
            cost += TRUNCATED_COST * (fault == "t")
            if role in _TURN and at in _TURN[role][0]:
                found.append((letters + b"K", cost, _TURN[role][1]))
            found.append((letters + b"R", cost + REROLE_COST, _INSERTED[at]))
    return tuple(found)


def cheapest_paths(steps: list[dict[int, tuple[Edits, ...]]], start: int) -> dict[int, Edits]:
    """The least path from ``start`` through all steps to each state that can be reached.

    Letters are digits of base 256. Paths of equal cost through the same rows never
    differ only in letters at the end, so the integers of two paths keep their order
    whatever follows.
    """
    width = sum(max(len(letters) for edits in step.values() for letters, _, _ in edits) for step in steps)
    best = {start: (0, 0)}
    for step in steps:
        reached = {}
        for state, (weight, used) in best.items():
            for letters, cost, then in step.get(state, ()):
                length = used + len(letters)
                new = weight + (cost << 8 * width) + (int.from_bytes(letters) << 8 * (width - length))
                if then not in reached or new < reached[then][0]:
                    reached[then] = new, length
        best = reached
    return {
        state: ((weight & ((1 << 8 * width) - 1)).to_bytes(width)[:used], weight >> 8 * width, state)
        for state, (weight, used) in best.items()
    }


_AT_END = {
    _START: ((b"", 0, _ASSISTANT),),
    _USER: ((b"I", INSERT_COST, _ASSISTANT),),
    _ASSISTANT: ((b"", 0, _ASSISTANT),),
}


def _steps_of_rows(codes: str) -> list[dict[int, tuple[Edits, ...]]]:
    return [{state: _edits_of_row(state, *codes[i : i + 2]) for state in range(4)} for i in range(0, len(codes), 2)]


def _step_of_block(codes: str) -> dict[int, tuple[Edits, ...]]:
    """A block of rows as one step: its best edits from each state to each other."""
    rows = _steps_of_rows(codes)
    return {state: tuple(cheapest_paths(rows, state).values()) for state in range(4)}


@lru_cache(maxsize=50_000)
def _repair_rows(codes: str) -> tuple[str, int]:
    letters, cost, _ = cheapest_paths([*_steps_of_rows(codes), _AT_END], _START)[_ASSISTANT]
    return letters.decode(), cost


def best_repair(blocks: list[str]) -> tuple[str, int]:
    """Audit and cost of the best repair of a conversation, given as the codes of its blocks.

    A code is two characters a row: s, u, a or - for its role, and b, d, t or - for its fault.
    """
    if len(blocks) == 1:
        return _repair_rows(blocks[0])
    letters, cost, _ = cheapest_paths([*map(_step_of_block, blocks), _AT_END], _START)[_ASSISTANT]
    return letters.decode(), cost


def turns_of_edits(codes: str, letters: str, state: int) -> tuple[list[list[tuple[str, str | None]]], int]:
    """Per row its edits with the role that each gives (None keeps the row's), and the state after them.

    Edits after the last row's own belong to that row.
    """
    rows, own, place = [], [], 0
    for letter in letters:
        if letter == "I" and place == len(codes):
            own = rows.pop()
        role = None
        if letter == "K":
            state = _TURN[codes[place]][1]
        elif letter != "D":
            state = _INSERTED[state]
            role = _ROLES[state]
        own.append((letter, role))
        if letter != "I" or place == len(codes):
            rows.append(own)
            own = []
        place += 2 * (letter != "I")
    return rows, state


def in_order(conversations: DataFrame) -> DataFrame:
    """The rows with ``at``, a number that grows along each conversation.

    Rows are range-partitioned, so a long conversation spreads over many tasks.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(tasks, *rows.columns).sortWithinPartitions(*rows.columns)
    return materialize(rows.withColumn("at", F.monotonically_increasing_id()), "conversation-rows")


def _codes(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``block`` (its first row), the ``at`` of its rows, their ``codes`` and illegal pairs in it."""
    said = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    known = rows.select(
        "conv_id",
        "at",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(said == "", "b").when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "t").otherwise("-").alias("fault"),
        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"),
    )
    firsts = known.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    coded = known.join(firsts, "at", "left").select("conv_id", "at", F.concat("role", fault).alias("code"))
    blocks = coded.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"))
    blocks = blocks.agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("rows"))
    return blocks.select(
        "conv_id", F.col("rows.at")[0].alias("block"), F.col("rows.at").alias("at"), F.array_join("rows.code", "").alias("codes")
    )


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired rows of conversations, from the result of ``in_order``.

    Reports: ``conv_id``, ``gaps`` (turn numbers missing between the least and the
    greatest), rows by fault, ``illegal`` (adjacent roles that may not follow each
    other), ``cost`` and ``audit``. Repaired rows: ``conv_id``, ``at`` and ``place``
    (their order), ``role`` and ``text``. A NULL ``conv_id`` is a conversation too.
    """
    blocks = materialize(_codes(rows), "conversation-codes")

    def solve(conversations: pa.Array) -> pa.Array:
        found = []
        for blocks in conversations.to_pylist():
            codes = [b["codes"] for b in blocks]
            audit, cost = best_repair(codes)
            faults, roles = "".join(c[1::2] for c in codes), "".join(c[::2] for c in codes)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            report = {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t")}
            found.append(report | {"illegal": illegal, "cost": cost, "audit": audit, "pieces": _pieces(blocks, audit)})
        return pa.array(found, solved)

    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    piece = pa.struct([("block", pa.int64()), ("state", pa.int32()), ("letters", pa.string())])
    solved = pa.struct([*((c, pa.int64()) for c in counts), ("audit", pa.string()), ("pieces", pa.list_(piece))])
    kind = ", ".join(f"{c} long" for c in counts) + ", audit string, pieces array<struct<block: long, state: int, letters: string>>"
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "codes"))).alias("blocks"))
    whole = materialize(whole.select("conv_id", F.arrow_udf(solve, kind)("blocks").alias("r")).select("conv_id", "r.*"), "repairs")
    turns = rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    reports = whole.join(turns, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", *counts, "audit")

    def edits(codes: pa.Array, letters: pa.Array, states: pa.Array) -> pa.Array:
        found = zip(codes.to_pylist(), letters.to_pylist(), states.to_pylist())
        rows = [[[{"edit": e, "to": role} for e, role in row] for row in turns_of_edits(*own)[0]] for own in found]
        return pa.array(rows, pa.list_(pa.list_(pa.struct([("edit", pa.string()), ("to", pa.string())]))))

    pieces = whole.select(F.inline("pieces")).join(blocks, "block")
    per_row = F.arrow_udf(edits, "array<array<struct<edit: string, to: string>>>")("codes", "letters", "state")
    per_row = pieces.select(F.inline(F.arrays_zip("at", per_row.alias("edits"))))
    turn = rows.join(per_row, "at").select("conv_id", "at", "role", "text", F.posexplode("edits").alias("place", "e"))
    text = F.when(F.col("e.edit") == "I", "").otherwise(F.coalesce("text", F.lit("")))
    repaired = turn.where("e.edit <> 'D'").select("conv_id", "at", "place", F.coalesce("e.to", "role").alias("role"), text.alias("text"))
    return reports, repaired


def _pieces(blocks: list[dict], audit: str) -> list[dict]:
    """The part of an audit that belongs to each block, with the state before it."""
    pieces, state, start = [], _START, 0
    for n, block in enumerate(blocks):
        end, rows = start, len(block["codes"]) // 2
        while rows:
            rows -= audit[end] != "I"
            end += 1
        letters = audit[start:] if n == len(blocks) - 1 else audit[start:end]
        pieces.append({"block": block["block"], "state": state, "letters": letters})
        state, start = turns_of_edits(block["codes"], letters, state)[1], end
    return pieces


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    Rows stream through in order; only the state of one digest is held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = {"conv_id": [], "sha256": []}
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        done["conv_id"].append(current)
                        done["sha256"].append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pydict(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [state.hexdigest()]}, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    lines = repaired.select("conv_id", "at", "place", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")
    return lines.select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string")

"""Repair conversations to an optional system turn, then user and assistant in turn.

Rows that are blank or say again what the same role said before are deleted. The cheapest further
edits make the roles fit: deleting a row (3), giving it the role user or assistant (2), or putting in
an empty row of such a role (2). A row that is kept though its text breaks off costs one more.

A dynamic program over runs finds them. A row is a symbol: its role's initial and its fault. What a
symbol makes of the cost of each state is a min-plus matrix, and a run of equal symbols is a power of
it, put together from cached squares. Costs go from a conversation's end to its start, and edits are
then read off from the start. Rows travel in pieces of bounded size and without their texts, so that a
conversation of any length passes through a task of bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .storage import stored

SPACES = " \t\n\x0b\x0c\r"
PIECE_ROWS = 1 << 16
# States: nothing yet, after system, after user, after assistant. The first and last may end.
NEXT = (2, 2, 3, 2)  # where a further user or assistant row leads: there is only one that fits
ROLES = {2: "user", 3: "assistant"}
LEGAL = {(0, 1), (1, 2), (2, 1)}  # initials that may follow each other: system 0, user 1, assistant 2
DELETE, KEEP, RENAME, INSERT, BROKEN_OFF = 3, 0, 2, 2, 1
MUST_GO = 8  # the symbol of blank and repeated rows; others are 2 * role + whether the text breaks off
AT_END = (0, 2 * INSERT, INSERT, 0)
IMPOSSIBLE = 1 << 40


class Edits(NamedTuple):
    """The edits up to and including a row, and the state they lead to."""

    letters: str
    state: int


def _kept_state(symbol: int, state: int) -> int | None:
    """Where keeping a row as it is leads, if it fits."""
    role = symbol // 2
    if role == 0:
        return 1 if state == 0 else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


@cache
def power(symbol: int, exponent: int) -> np.ndarray:
    """The min-plus matrix of ``2 ** exponent`` rows of a symbol: least cost from state to state."""
    if exponent:
        half = power(symbol, exponent - 1)
        return (half[:, :, None] + half[None, :, :]).min(1)
    row = np.full((4, 4), IMPOSSIBLE)
    for state in range(4):
        row[state, state] = DELETE
        if symbol != MUST_GO:
            extra = BROKEN_OFF * (symbol % 2)
            row[state, NEXT[state]] = min(row[state, NEXT[state]], RENAME + extra)
            kept = _kept_state(symbol, state)
            if kept is not None:
                row[state, kept] = min(row[state, kept], KEEP + extra)
    for _ in range(3):  # rows put in before it, never more than three
        row = np.minimum(row, INSERT + row[list(NEXT)])
    return row


def advance(symbol: int, count: int, ahead: np.ndarray) -> np.ndarray:
    """Cost to the end from each state before a run, given the costs after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            ahead = (power(symbol, exponent) + ahead).min(1)
    return ahead


@cache
def choose(symbol: int, ahead: tuple[int, ...], state: int) -> Edits:
    """The cheapest edits for one row; of equally cheap ones, those whose letters come first."""
    before = advance(symbol, 1, np.array(ahead))
    letters = ""
    while True:
        if DELETE + ahead[state] == before[state]:
            return Edits(letters + "D", state)
        if INSERT + before[NEXT[state]] == before[state]:
            letters, state = letters + "I", NEXT[state]
            continue
        kept = _kept_state(symbol, state) if symbol != MUST_GO else None
        if kept is not None and KEEP + BROKEN_OFF * (symbol % 2) + ahead[kept] == before[state]:
            return Edits(letters + "K", kept)
        return Edits(letters + "R", NEXT[state])


def unroll(symbol: int, count: int, ahead: np.ndarray, state: int) -> Iterator[Edits]:
    """The edits of each row of a run, from the costs after it and the state before it."""
    costs = [ahead]
    while len(costs) < count:
        costs.append(advance(symbol, 1, costs[-1]))
    for after in reversed(costs):
        # Only differences between states matter; without the rest, few cases are left to cache.
        edits = choose(symbol, tuple((after - after.min()).tolist()), state)
        state = edits.state
        yield edits


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how to repair it, and the repaired conversations.

    Takes ``conv_id, turn, role, text``. Rows are in order of their turn, null turns first; those of
    one turn are in order of role and of their texts' SHA-256. Null roles and texts count as one
    space, and rows without a conv_id as one conversation.

    The report has, for each conversation: conv_id; gaps (turn numbers missing between the first and
    the last); blank, duplicate and truncated (rows by their first fault); illegal (neighbouring roles
    that may not follow each other); cost; audit (the edits: Keep, Rename the role, Delete, Insert).
    The repaired rows have conv_id, line (a number in order, with gaps), role and text.
    """
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    trimmed = F.rtrim("text", F.lit(SPACES))
    told = rows.select(
        "conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("broken_off"),
    )
    # Copies are counted before they are brought together.
    order = ["conv_id", "turn", "role", "digest"]
    copies = told.groupBy(*order, "blank", "broken_off").agg(F.count(F.lit(1)).alias("copies"))
    placed = copies.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "conversation-rows")
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    letter = F.substring("role", 1, 1)
    initial = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    judged = placed.join(firsts.select("place", F.lit(True).alias("fresh")), "place", "left").select(
        "conv_id", "turn", "place", "role", "digest", "copies", "blank", initial.alias("initial"),
        (F.col("fresh").isNotNull() & ~F.col("blank")).alias("stays"), "broken_off",
    )
    judged = stored(judged, "conversation-faults")

    symbol = F.when(F.col("stays"), 2 * F.col("initial") + F.col("broken_off").cast("int")).otherwise(MUST_GO)
    line = F.struct("place", "initial", symbol.alias("symbol"), "copies", "role", "digest")
    pieces = judged.groupBy("conv_id", F.floor(F.col("place") / PIECE_ROWS).alias("piece")).agg(F.sort_array(F.collect_list(line)).alias("rows"))
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, piece long"
    costed = f"{key}, rows {pieces.schema['rows'].dataType.simpleString()}, ahead array<long>, last boolean"
    edited = f"{key}, audit string, cost long, illegal long, lines array<struct<role: string, said_by: string, digest: binary>>"
    schema = lambda ddl: to_arrow_schema(StructType.fromDDL(ddl))
    from_end = pieces.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece")).mapInArrow(partial(_costs, schema(costed)), costed)
    edits = stored(from_end.sortWithinPartitions("conv_id", "piece").mapInArrow(partial(_edits, schema(edited)), edited), "conversation-edits")

    count = lambda rows, condition: F.sum(F.when(condition, rows).otherwise(0)).alias
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count(F.col("copies"), F.col("blank"))("blank"),
        count(F.col("copies") - F.col("stays").cast("int"), ~F.col("blank"))("duplicate"),
        count(F.lit(1), F.col("stays") & F.col("broken_off"))("truncated"),
    )
    audits = edits.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"], "").alias("audit"),
    )
    report = faults.join(audits, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    lines = edits.select("conv_id", "piece", F.posexplode("lines")).select("conv_id", (F.col("piece") * (4 * PIECE_ROWS) + F.col("pos")).alias("line"), "col.*")
    texts = rows.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.unhex(F.sha2("text", 256)).alias("hash")).agg(F.min("text").alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said_by") == F.col("by")) & (F.col("digest") == F.col("hash"))
    repaired = lines.join(texts, same, "left").select("conv_id", "line", "role", F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def _costs(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with the costs to the conversation's end after them; the last piece comes first."""
    current, ahead = None, np.array(AT_END)
    for batch in batches:
        costs, last = [], []
        for conv_id, rows in zip(batch.column("conv_id").to_pylist(), batch.column("rows"), strict=True):
            last.append((conv_id,) != current)
            if last[-1]:
                current, ahead = (conv_id,), np.array(AT_END)
            costs.append(ahead.tolist())
            for symbol, run in reversed(_runs(rows.as_py())):
                ahead = advance(symbol, sum(count for _, count in run), ahead)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.list_(pa.int64())), pa.array(last)], names=schema.names)


def _runs(rows: list[dict]) -> list[tuple[int, list[tuple[dict, int]]]]:
    """Successive rows of one symbol, with their numbers; copies of a row but for its first must go."""
    symbols = []
    for row in rows:
        stays = row["symbol"] != MUST_GO
        symbols += [(row["symbol"], row, 1)] * stays + [(MUST_GO, row, row["copies"] - stays)] * (row["copies"] > stays)
    return [(symbol, [(row, count) for _, row, count in run]) for symbol, run in groupby(symbols, itemgetter(0))]


def _edits(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's edits and the lines they leave; pieces come in order."""
    current, state, before = None, 0, None
    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if (piece["conv_id"],) != current:
                current, state, before = (piece["conv_id"],), 0, None
            illegal = 0
            for row in piece["rows"]:
                illegal += (before is not None and (before, row["initial"]) not in LEGAL) + row["copies"] - 1
                before = row["initial"]
            runs, ahead = _runs(piece["rows"]), np.array(piece["ahead"])
            costs = []
            for symbol, run in reversed(runs):
                costs.append(ahead)
                ahead = advance(symbol, sum(count for _, count in run), ahead)
            letters, lines, broken_off = [], [], 0
            for (symbol, run), after in zip(runs, reversed(costs), strict=True):
                if symbol == MUST_GO:
                    letters.append("D" * sum(count for _, count in run))
                    continue
                for (row, _), edits in zip(run, unroll(symbol, len(run), after, state), strict=True):
                    state = _add_lines(lines, edits.letters, state, row)
                    letters.append(edits.letters)
                    broken_off += symbol % 2 and edits.letters[-1] != "D"
            while piece["last"] and AT_END[state]:
                letters.append("I")
                state = _add_lines(lines, "I", state, None)
            audit = "".join(letters)
            cost = DELETE * audit.count("D") + RENAME * audit.count("R") + INSERT * audit.count("I") + BROKEN_OFF * broken_off
            done.append({"conv_id": piece["conv_id"], "piece": piece["piece"], "audit": audit, "cost": cost, "illegal": illegal, "lines": lines})
        yield pa.RecordBatch.from_pylist(done, schema)


def _add_lines(lines: list[dict], letters: str, state: int, row: dict | None) -> int:
    """Add the lines that the edits of one row leave; returns the state after them."""
    for letter in letters:
        if letter == "K":
            state = row["initial"] + 1
            lines.append({"role": row["role"], "said_by": row["role"], "digest": row["digest"]})
        elif letter != "D":
            state = NEXT[state]
            text_of = {"said_by": row["role"], "digest": row["digest"]} if letter == "R" else {"said_by": None, "digest": None}
            lines.append({"role": ROLES[state], **text_of})
    return state


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation's lines ``role:text``, joined by line feeds.

    A hash needs all lines in order; they pass through a task one after the other and aren't held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([current[0]], key), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            key = batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True):
                line = f"{role}:{text}".encode()
                if (conv_id,) == current:
                    state.update(b"\n" + line)
                    continue
                if current:
                    yield result()
                current, state = (conv_id,), hashlib.sha256(line)
        if current:
            yield result()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")

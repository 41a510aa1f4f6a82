"""Repairs the turn order of conversations with the fewest and cheapest edits.

A repaired conversation is an optional system message, then pairs of a user and an
assistant message. The best edits follow from the least cost of repairing the rest
of a conversation from each state of that pattern. Long conversations are cut into
chunks, which are solved side by side, from their ends backwards. A chunk first
guesses the costs behind it. Where the next chunk then shows others, it is solved
again, until costs differ only by a constant, which changes no decision. From the
settled costs each chunk traces its edits, in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.plans.materialize import discard, reliable
from basketlens.session import ship_package

#: States: nothing yet, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant message that fits: a user's, or the assistant's after a user's.
_NEXT = (USER, USER, ASSISTANT, USER)
_INSERT, _DELETE, _REROLE, _COMPLETE = 3, 4, 3, 3
#: Costs of ending in each state: missing messages are inserted.
_END = (0, 6, 3, 0)
#: A row is a byte: its role (system, user, assistant or another) and these faults.
_OTHER_ROLE, _MUST_GO, _TRUNCATED = 3, 4, 8
_BLANKS = " \t\n\x0b\f\r"
Costs = tuple[int, int, int, int]


def _ways(after: Costs, row: int, state: int) -> dict[str, tuple[int, int, int]]:
    """Ways to treat a row: least cost from here on, cost of the edit, state behind it."""
    ways = {"D": (_DELETE, state)}
    if not row & _MUST_GO:
        extra, role = _COMPLETE if row & _TRUNCATED else 0, row & 3
        ways["R"] = (_REROLE + extra, _NEXT[state])
        if role == 0 and state == START:
            ways["K"] = (extra, SYSTEM)
        elif role in (1, 2) and _NEXT[state] == role + 1:
            ways["K"] = (extra, role + 1)
    return {letter: (cost + after[to], cost, to) for letter, (cost, to) in ways.items()}


@lru_cache(None)
def _costs(after: Costs, row: int) -> Costs:
    """Least cost from each state before a row on, inserted messages included."""
    own = [min(way[0] for way in _ways(after, row, state).values()) for state in range(4)]
    user, assistant = min(own[USER], _INSERT + own[ASSISTANT]), min(own[ASSISTANT], _INSERT + own[USER])
    return min(own[START], _INSERT + user), min(own[SYSTEM], _INSERT + user), user, assistant


@lru_cache(None)
def _before(after: Costs, row: int) -> Costs:
    """The same without a constant that all states share. Few such costs exist, so each is worked out once."""
    costs = _costs(after, row)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(None)
def _edits(after: Costs, row: int, state: int) -> tuple[str, int, int]:
    """The first in ASCII order of the cheapest edits up to and with a row, their cost and the state behind them."""
    ways = _ways(after, row, state)
    ways["I"] = (_INSERT + _costs(after, row)[_NEXT[state]], _INSERT, _NEXT[state])
    letter = min(ways, key=lambda name: (ways[name][0], name))
    _, cost, to = ways[letter]
    if letter != "I":
        return letter, cost, to
    more, rest, to = _edits(after, row, to)
    return letter + more, cost + rest, to


def _costs_at(rows: bytes, after: Costs) -> list[Costs]:
    """Costs before each row of a chunk, and behind the last."""
    costs = [after]
    for row in reversed(rows):
        costs.append(_before(costs[-1], row))
    return costs[::-1]


def _solved_again(rows: bytes, guess: Costs, front: Costs, after: Costs) -> Costs:
    """Costs before a chunk with ``after`` behind it; ``front`` are those for the ``guess`` behind it."""
    for row in reversed(rows):
        if guess == after:
            return front
        guess, after = _before(guess, row), _before(after, row)
    return after


def _trace(rows: bytes, after: Costs, state: int) -> tuple[str, int, int]:
    """Edits of a chunk that is entered in ``state``, their cost and the state behind it."""
    edits, cost = [], 0
    for row, costs in zip(rows, _costs_at(rows, after)[1:]):
        letters, more, state = _edits(costs, row, state)
        edits.append(letters)
        cost += more
    return "".join(edits), cost, state


def _batch(rows: list[tuple], names: str, types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names.split())


def _is_new(column: pa.Array) -> np.ndarray:
    """Whether each value differs from the one before it; a null equals a null."""
    valid, values = column.is_valid().to_numpy(zero_copy_only=False), column.fill_null(0).to_numpy()
    return np.r_[True, (valid[1:] != valid[:-1]) | (values[1:] != values[:-1])]


_CHUNK = "conv_id long, part long, rows binary, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long"
_CHUNK_TYPES = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 6]
_CHUNK_NAMES = " ".join(column.split()[0] for column in _CHUNK.split(", "))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and batch of sorted rows (conv_id, turn, id, role, blank, truncated, repeated)."""
    part = TaskContext.get().partitionId() << 32
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        last = batch.slice(len(batch) - 1)
        column = lambda name: table[name].combine_chunks()
        new_conv, new_turn = _is_new(column("conv_id")), _is_new(column("turn"))
        same = ~(new_conv | new_turn | _is_new(column("id")))
        blank, truncated, repeated = (column(name).to_numpy(zero_copy_only=False) for name in ("blank", "truncated", "repeated"))
        duplicate = ~blank & (repeated | same)
        truncated = truncated & ~blank & ~duplicate
        codes = column("role").to_numpy() + _MUST_GO * (blank | duplicate) + _TRUNCATED * truncated
        skip = len(table) - len(batch)
        dated = table["turn"].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
        turns, ids = table["turn"].to_pylist(), table["conv_id"].to_pylist()
        new_conv[skip] = True
        starts = np.flatnonzero(new_conv[skip:]) + skip
        found = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(table)]):
            known = a + int(np.argmax(dated[a:b])) if dated[b - 1] else b
            n_turns = int(new_turn[known + 1 : b].sum()) + 1 if known < b else 0
            faults = [int(fault[a:b].sum()) for fault in (blank, duplicate, truncated)]
            found.append((ids[a], part, codes[a:b].astype(np.uint8).tobytes(), turns[known] if known < b else None, turns[b - 1], n_turns, *faults))
            part += 1
        yield _batch(found, _CHUNK_NAMES, _CHUNK_TYPES)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs before each chunk. ``needed`` are those behind it by what is known now, ``guess`` and ``front`` of the last pass."""
    for batch in batches:
        found = []
        for conv_id, part, rows, needed, guess, front in zip(*(column.to_pylist() for column in batch.columns)):
            needed = tuple(needed or _END)
            again = _costs_at(rows, needed)[0] if guess is None else _solved_again(rows, tuple(guess), tuple(front), needed)
            found.append((conv_id, part, rows, needed, again))
        yield _batch(found, "conv_id part rows guess front", [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())])


_SOLVED = "conv_id long, part long, rows binary, guess array<int>, front array<int>"


def _settled(chunks: DataFrame) -> DataFrame:
    """Chunks with the true costs behind each, less a constant, as ``guess``."""
    none = F.lit(None).cast("array<int>")
    solved = reliable(chunks.select("conv_id", "part", "rows", none.alias("needed"), none.alias("guess"), none.alias("front")).mapInArrow(_solve, _SOLVED))
    while True:
        end = F.array(*[F.lit(cost) for cost in _END])
        needed = F.expr("lead(front) OVER (PARTITION BY conv_id ORDER BY part)")
        checked = solved.select("conv_id", "part", "rows", F.coalesce(needed, end).alias("needed"), "guess", "front")
        if checked.where("needed != guess").isEmpty():
            return solved
        previous, solved = solved, reliable(checked.mapInArrow(_solve, _SOLVED))
        discard(previous)


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state behind each chunk for every state before it."""
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        ends = [[_trace(rows, tuple(after), state)[2] for state in range(4)] for rows, after in zip(columns[2], columns[3])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.int32()))], ["conv_id", "part", "rows", "guess", "ends"])


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before each chunk; chunks come in order, conversation by conversation."""
    previous, state = None, START
    for batch in batches:
        states = []
        for conv_id, ends in zip(batch["conv_id"].to_pylist(), batch["ends"].to_pylist()):
            if (conv_id,) != previous:
                previous, state = (conv_id,), START
            states.append(state)
            state = ends[state]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(states, pa.int32())], ["conv_id", "part", "rows", "guess", "state"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        found = [(conv_id, part, *_trace(rows, tuple(after), state)[:2]) for conv_id, part, rows, after, state in zip(*columns)]
        yield _batch(found, "conv_id part edits cost", [pa.int64(), pa.int64(), pa.string(), pa.int64()])


class _Repair:
    """One conversation as its chunks and then its rows come in."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.edits, self.cost, self.faults = conv_id, [], 0, [0, 0, 0, 0]
        self.first_turn = self.last_turn = self.last_role = None
        self.turns, self.place, self.audit = 0, 0, None
        self.hash, self.state, self.is_empty = sha256(), START, True

    def add_chunk(self, rows: bytes, first_turn, last_turn, turns: int, blank: int, duplicate: int, truncated: int, edits: str, cost: int) -> None:
        roles = np.frombuffer(rows, np.uint8) & 3
        if self.last_role is not None:
            roles = np.r_[np.uint8(self.last_role), roles]
        legal = np.isin(roles[:-1] * 4 + roles[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
        self.last_role = roles[-1]
        self.faults = [a + b for a, b in zip(self.faults, (blank, duplicate, truncated, int((~legal).sum())))]
        if first_turn is not None:
            self.turns += turns - (first_turn == self.last_turn)
            self.first_turn = first_turn if self.first_turn is None else self.first_turn
            self.last_turn = last_turn
        self.edits.append(edits)
        self.cost += cost

    def _write(self, role: str, text: str) -> None:
        self.hash.update(("" if self.is_empty else "\n").encode() + f"{role}:{text}".encode("utf-8", "replace"))
        self.is_empty = False

    def _fitting(self) -> str:
        self.state = _NEXT[self.state]
        return "user" if self.state == USER else "assistant"

    def _insert(self) -> None:
        while self.audit[self.place : self.place + 1] == "I":
            self._write(self._fitting(), "")
            self.place += 1

    def add_row(self, role: str, text: str) -> None:
        if self.audit is None:
            self.audit = "".join(self.edits)
        self._insert()
        letter = self.audit[self.place]
        self.place += 1
        if letter == "K":
            self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            self._write(role, text)
        elif letter == "R":
            self._write(self._fitting(), text)

    def result(self) -> tuple:
        # Messages that are still missing at the end.
        missing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[self.state]
        self.audit += "I" * missing
        self._insert()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.faults, self.cost + _INSERT * missing, self.audit, self.hash.hexdigest())


_RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations from their chunks, each followed by the rows that they edit."""
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    names = " ".join(column.split()[0] for column in _RESULT.split(", "))
    repair = None
    for batch in batches:
        done = []
        for conv_id, chunk, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "chunk", "role", "text"))):
            if repair is None or repair.conv_id != conv_id:
                done += [repair.result()] if repair else []
                repair = _Repair(conv_id)
            if chunk:
                repair.add_chunk(*chunk.values())
            else:
                repair.add_row(role, text)
        yield _batch(done, names, types)
    if repair:
        yield _batch([repair.result()], names, types)


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation in ``messages``.

    ``messages`` has the columns conv_id, turn, role and text; others are ignored. A
    null role or text is one space. Rows are taken by turn, nulls first, and rows of the
    same turn by a hash of role and text, so that repeated rows are neighbours. Result:

    - gaps: turns missing between the first and the last;
    - blank, duplicate (role and text came before) and truncated (no end of a sentence)
      rows, each counted by its first fault;
    - illegal: neighbours whose roles don't follow each other;
    - cost and audit of the repair: a letter per Kept, Reroled or Deleted row and Inserted
      message; of equally cheap repairs the first in ASCII order counts;
    - repaired_sha256 of the lines ``role:text`` of the repaired conversation.

    An empty table gives an empty result.
    """
    ship_package(messages.sparkSession)
    filled = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = messages.select("conv_id", "turn", filled("role"), filled("text")).withColumn("id", F.xxhash64("role", "text"))
    trimmed, initial = F.rtrim("text", F.lit(_BLANKS)), F.substring("role", 1, 1)
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(_OTHER_ROLE)
    marked = rows.select("conv_id", "turn", "id", code.alias("role"), (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    first = marked.groupBy("conv_id", "id").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(F.col("conv_id").alias("_conv"), F.col("id").alias("_id"), "first")
    marked = marked.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("id") == F.col("_id")), "left")
    marked = marked.withColumn("repeated", F.coalesce(F.col("first") < F.struct("turn"), F.lit(False))).drop("_conv", "_id", "first")

    order = ("conv_id", "turn", "id")
    chunks = reliable(marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_chunks, _CHUNK))
    solved = _settled(chunks)
    ends = solved.select("conv_id", "part", "rows", "guess").mapInArrow(_exits, "conv_id long, part long, rows binary, guess array<int>, ends array<int>")
    entered = ends.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_enter, "conv_id long, part long, rows binary, guess array<int>, state int")
    edits = entered.repartition("part").mapInArrow(_edit, "conv_id long, part long, edits string, cost long").select(F.col("part").alias("_part"), "edits", "cost")
    values = ("rows", "first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "edits", "cost")
    parts = chunks.join(edits, F.col("part") == F.col("_part")).select("conv_id", F.lit(0).alias("is_row"), F.col("part").alias("turn"), F.lit(0).cast("long").alias("id"), F.struct(*values).alias("chunk"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    texts = rows.select("conv_id", F.lit(1).alias("is_row"), "turn", "id", F.lit(None).cast(parts.schema["chunk"].dataType).alias("chunk"), "role", "text")
    together = parts.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "is_row", "turn", "id")
    return together.select("conv_id", "chunk", "role", "text").mapInArrow(_apply, _RESULT)

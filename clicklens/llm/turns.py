"""Repair the turns of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in
turn, the assistant last. A turn can be kept, given the role that is due or
deleted, and an empty turn can be inserted. Viterbi's algorithm finds the
cheapest edits: for each role that the conversation may have reached, it knows
one best way there. These ways form a tree of back pointers. An edit that no
way builds on any more is dropped, and as soon as all ways share their
beginning, its edits are final and leave memory. So a conversation is read as
a stream, however long it is, and only the part that is still open is held.
Where two ways cost the same, all of their open edits are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.text import WHITESPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off in the middle of a sentence adds unless it is deleted.
UNFINISHED = 3
SENTENCE_ENDS = ".!?"
ROWS_AT_ONCE = 2000
#: Initials of roles that may follow each other.
FOLLOWING = {"su", "ua", "au"}

# Where a conversation stands: before its first turn, or after a turn of a role.
START, SYSTEM, USER, ASSISTANT = range(4)
_DUE = (USER, USER, ASSISTANT, USER)
_ROLE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_COMPLETE = (START, ASSISTANT)


class _Edit:
    """An edit in the tree; ``used`` lists the edits that build on it, ``ends`` counts the best ways that end with it."""

    __slots__ = ("before", "initial", "line", "used", "ends")

    def __init__(self, before: _Edit | None, initial: str, line: tuple[str, str] | None):
        self.before, self.initial, self.line = before, initial, line
        self.used: list[_Edit] = []
        self.ends = 0


class Repair:
    """The cheapest edits of one conversation whose turns arrive in order.

    ``final`` receives ``(initial, line)`` of every edit that is certain; the
    line is the role and text that results, None for a deleted turn.
    """

    def __init__(self):
        self.root = _Edit(None, "", None)
        self.root.ends = 1
        # Per place: cost, last edit in the tree, and edits to be added to it.
        self.ways: list[tuple | None] = [(0, self.root, ()), None, None, None]
        self.final: list[tuple[str, tuple[str, str] | None]] = []

    def turn(self, role: str, text: str, broken: bool, unfinished: bool) -> None:
        """Read the next turn; a broken one can only be deleted."""
        new: list[tuple | None] = [None] * 4
        extra = UNFINISHED if unfinished else 0
        for place, way in enumerate(self._with_inserted()):
            if way is None:
                continue
            self._offer(new, place, way, COST[DELETE], DELETE, None)
            if broken:
                continue
            due = _DUE[place]
            if role[:1] == _ROLE[due][0]:
                self._offer(new, due, way, COST[KEEP] + extra, KEEP, (role, text))
            elif place == START and role[:1] == _ROLE[SYSTEM][0]:
                self._offer(new, SYSTEM, way, COST[KEEP] + extra, KEEP, (role, text))
            self._offer(new, due, way, COST[REROLE] + extra, REROLE, (_ROLE[due], text))
        self._settle(new)

    def finish(self) -> int:
        """End the conversation: all edits become final. Returns their cost."""
        ways = self._with_inserted()
        cost, last, added = min((ways[place] for place in _COMPLETE if ways[place]), key=lambda w: (w[0], self._open(w)))
        path = []
        while last is not self.root:
            path.append((last.initial, last.line))
            last = last.before
        self.final += [*reversed(path), *added]
        return cost

    def _open(self, way: tuple) -> str:
        """The initials of a way's edits that aren't final yet."""
        edit, initials = way[1], [initial for initial, _ in reversed(way[2])]
        while edit is not self.root:
            initials.append(edit.initial)
            edit = edit.before
        return "".join(reversed(initials))

    def _offer(self, ways: list, place: int, way: tuple, cost: int, initial: str, line: tuple[str, str] | None) -> None:
        """Let ``way`` lead to ``place`` by one more edit if that is cheaper, or comes first at the same cost."""
        new, old = (way[0] + cost, way[1], (*way[2], (initial, line))), ways[place]
        if old is None or new[0] < old[0] or new[0] == old[0] and self._open(new) < self._open(old):
            ways[place] = new

    def _with_inserted(self) -> list[tuple | None]:
        """The best way to each place if turns may be inserted first; more than two never pay."""
        ways = list(self.ways)
        for place in range(4):
            if ways[place]:
                self._offer(ways, _DUE[place], ways[place], COST[INSERT], INSERT, (_ROLE[_DUE[place]], ""))
        return ways

    @staticmethod
    def _drop_hopeless(ways: list[tuple | None]) -> None:
        """Drop ways that another one beats whatever turns follow; they would keep the tree from being settled.

        After an assistant turn, all goes on as at the start, except that a
        system turn must be deleted. Between the other two roles, one inserted
        turn leads on.
        """
        cost = [way[0] if way else float("inf") for way in ways]
        complete = min(cost[ASSISTANT], cost[USER] + COST[INSERT])
        limits = {START: complete + COST[DELETE], SYSTEM: complete, ASSISTANT: cost[USER] + COST[INSERT],
                  USER: min(cost[START], cost[SYSTEM], cost[ASSISTANT]) + COST[INSERT]}
        for place, limit in limits.items():
            if cost[place] > limit:
                ways[place] = None

    def _settle(self, new: list[tuple | None]) -> None:
        """Put the new best ways into the tree, drop what none of them uses, and let go of what all of them share."""
        old = [way[1] for way in self.ways if way]
        self._drop_hopeless(new)
        for place, way in enumerate(new):
            if way:
                edit = way[1]
                for initial, line in way[2]:
                    edit.used.append(_Edit(edit, initial, line))
                    edit = edit.used[-1]
                edit.ends += 1
                new[place] = (way[0], edit, ())
        self.ways = new
        for edit in old:
            edit.ends -= 1
            while not edit.ends and not edit.used and edit is not self.root:
                edit.before.used.remove(edit)
                edit = edit.before
        while not self.root.ends and len(self.root.used) == 1:
            self.root = self.root.used[0]
            self.root.before = None
            self.final.append((self.root.initial, self.root.line))


class _Faults:
    """What is wrong with the turns of one conversation as they are read."""

    def __init__(self):
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.initial = None

    def read(self, turn: int | None, role: str, blank: bool, again: bool, unfinished: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        self.blank += blank
        self.duplicate += not blank and again
        self.truncated += not blank and not again and unfinished
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in FOLLOWING
        self.initial = role[:1]

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their faults, each conversation's in order within one partition."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    before = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rest = F.rtrim("text", F.lit(WHITESPACE))
    return rows.repartition("id").select(
        "*", (rest == "").alias("blank"), (F.row_number().over(before) > 1).alias("again"),
        (~F.right(rest, F.lit(1)).isin(*SENTENCE_ENDS)).alias("unfinished")).sortWithinPartitions(
        "id", F.asc_nulls_first("turn"), "role", "text", "again")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(id, repair, faults, cost)`` after each turn, with a cost once the conversation is complete."""
    own, repair, faults = None, None, None
    for batch in batches:
        for key, turn, role, text, blank, again, unfinished in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or key != own:
                if repair is not None:
                    yield own, repair, faults, repair.finish()
                own, repair, faults = key, Repair(), _Faults()
            faults.read(turn, role, blank, again, unfinished)
            repair.turn(role, text, blank or again, unfinished)
            if repair.final:
                yield own, repair, faults, None
    if repair is not None:
        yield own, repair, faults, repair.finish()


def _per_conversation(turns: DataFrame, columns: str, reader: Callable[[], Callable[..., list[tuple]]]) -> DataFrame:
    """Run the repair over ordered turns; a partition's ``reader`` turns what becomes final into rows ``(id, columns)``."""
    kind = turns.schema["id"].dataType.simpleString()
    types = [pa.string() if c.endswith("string") else pa.int64() for c in columns.split(", ")]

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        own = [first.schema.field(0).type, *types]
        names = ["id", *(c.split()[0] for c in columns.split(", "))]
        read, rows = reader(), []

        def full() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), own)], names=names)

        for key, repair, faults, cost in _conversations(chain([first], batches)):
            rows += read(key, repair.final, faults, cost)
            repair.final.clear()
            if len(rows) >= ROWS_AT_ONCE:
                yield full()
                rows.clear()
        if rows:
            yield full()

    return turns.mapInArrow(per_partition, f"id {kind}, {columns}")


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """``(id_col, turn_col, edit, role_col, text_col)``: the turns of every repaired conversation, numbered from 1.

    Turns are read in the order of ``turn_col``, NULL first, then by role and
    text. ``edit`` tells a kept turn (K) from one with a new role (R) and an
    inserted one (I). A turn without visible text, or whose role and text
    occurred before, is always deleted. NULL roles and texts are empty.
    """
    def reader() -> Callable[..., list[tuple]]:
        number = 0

        def read(key, final, _, cost) -> list[tuple]:
            nonlocal number
            lines = [(initial, *line) for initial, line in final if line is not None]
            rows = [(key, number + k, *line) for k, line in enumerate(lines, 1)]
            number = number + len(lines) if cost is None else 0
            return rows

        return read

    return _per_conversation(_in_order(turns, id_col, turn_col, role_col, text_col),
                             "number long, edit string, role string, text string", reader).toDF(
        id_col, turn_col, "edit", role_col, text_col)


def repair_report(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and cost, initials and digest of the cheapest repair.

    Turns are read as by :func:`repaired_turns`. One counts as blank, else as
    duplicate, else as truncated. ``gaps`` are missing turn numbers, ``illegal``
    the neighbours whose roles can't follow each other. ``audit`` lists the
    edits' initials, of equally cheap repairs those that come first in ASCII
    order, and ``repaired_sha256`` is the digest of the resulting ``role:text``
    lines. Conversations of ``ids`` without any turn have zeros, an empty audit
    and the digest of an empty text.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def reader() -> Callable[..., list[tuple]]:
        digest, audit, lines = hashlib.sha256(), [], 0

        def read(key, final, faults, cost) -> list[tuple]:
            nonlocal digest, audit, lines
            for initial, line in final:
                audit.append(initial)
                if line is not None:
                    digest.update(("\n" if lines else "").encode() + ":".join(line).encode())
                    lines += 1
            if cost is None:
                return []
            row = key, *(getattr(faults, c) for c in counts), cost, "".join(audit), digest.hexdigest()
            digest, audit, lines = hashlib.sha256(), [], 0
            return [row]

        return read

    numbers = [*counts, "cost"]
    found = _per_conversation(_in_order(turns, id_col, turn_col, role_col, text_col),
                              f"{', '.join(f'{c} long' for c in numbers)}, audit string, repaired_sha256 string", reader)
    if ids is not None:
        every = ids.select(F.col(id_col).alias("asked")).distinct()
        found = every.join(found, F.col("asked").eqNullSafe(F.col("id")), "left").select(
            F.col("asked").alias("id"), *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in numbers],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    return found.withColumnRenamed("id", id_col)

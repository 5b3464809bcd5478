"""Repair conversations so that users and assistants take turns, with the cheapest edits.

A repaired conversation is empty, or may begin with a system turn and then holds pairs
of a user's and an assistant's turn. Every turn is kept, given the role that fits, or
deleted, and missing turns are inserted. Dynamic programming finds the cheapest edits;
the list of edits is the audit.

Turns are put in order over the whole table and cut into pieces, so a very long
conversation is worked on by many tasks. A piece is summed up by its cheapest audit from
every state a conversation can be in to every other; pieces are then joined in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.corpus import stored

#: Turns of one conversation that are worked on together.
PIECE_TURNS = 4096

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
_SPACES = " \t\n\x0b\x0c\r"

#: What the last turn can be: none yet, or one by system, user or assistant. It decides the roles that may follow.
STATES = ("", "s", "u", "a")
_FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
#: The state after a turn that is given a role or inserted, as it then gets the one that fits.
_FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}


class Audits:
    """Lists of edits that share their beginnings, each known by the number of its last edit.

    Every list is linked to the lists 1, 2, 4, ... edits shorter and has a rolling hash, so
    two of them are compared in steps of the logarithm of their length.
    """

    _FACTOR, _MODULUS = 0x9E3779B1, (1 << 61) - 1

    def __init__(self) -> None:
        self.edit, self.length, self.hash, self.shorter = [""], [0], [0], [[]]

    def extended(self, audit: int, edit: str) -> int:
        shorter, step = [audit], 0
        while step < len(self.shorter[shorter[step]]):
            shorter.append(self.shorter[shorter[step]][step])
            step += 1
        self.edit.append(edit)
        self.length.append(self.length[audit] + 1)
        self.hash.append((self.hash[audit] * self._FACTOR + ord(edit)) % self._MODULUS)
        self.shorter.append(shorter)
        return len(self.edit) - 1

    def spelled(self, audit: int) -> str:
        edits = []
        while audit:
            edits.append(self.edit[audit])
            audit = self.shorter[audit][0]
        return "".join(reversed(edits))

    def _cut(self, audit: int, length: int) -> int:
        while (more := self.length[audit] - length) > 0:
            audit = self.shorter[audit][more.bit_length() - 1]
        return audit

    def _same(self, a: int, b: int) -> bool:
        """Whether two lists of one length are equal; kept lists soon share a beginning."""
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.shorter[a][0], self.shorter[b][0]
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b``."""
        shared = min(self.length[a], self.length[b])
        x, y = self._cut(a, shared), self._cut(b, shared)
        if self.hash[x] == self.hash[y] and self._same(x, y):
            return self.length[a] < self.length[b]
        for step in range(shared.bit_length() - 1, -1, -1):
            if step < len(self.shorter[x]) and self.hash[self.shorter[x][step]] != self.hash[self.shorter[y][step]]:
                x, y = self.shorter[x][step], self.shorter[y][step]
        if self.edit[x] != self.edit[y] and self._same(self.shorter[x][0], self.shorter[y][0]):
            return self.edit[x] < self.edit[y]
        return self.spelled(a) < self.spelled(b)  # two different beginnings had one hash


def cheapest_edits(turns: list[tuple[str, int]], begin: str = "") -> dict[str, tuple[int, str]]:
    """Cost and audit of the cheapest edits that lead from the state ``begin`` to each state.

    ``turns`` are initials of roles with their faults (0: none). Of equally cheap audits
    the first in alphabetical order counts.
    """
    audits, best = Audits(), {begin: (0, 0)}

    def offer(found: dict, state: str, cost: int, audit: int, edit: str) -> None:
        known = found.get(state)
        if known is None or cost <= known[0]:
            audit = audits.extended(audit, edit)
            if known is None or cost < known[0] or audits.before(audit, known[1]):
                found[state] = cost, audit

    def with_inserts(found: dict) -> dict:
        for state in ("", "s", "a", "u"):
            if state in found:
                offer(found, _FITTING[state], found[state][0] + INSERT_COST, found[state][1], INSERT)
        return found

    best = with_inserts(best)
    for role, fault in turns:
        found: dict[str, tuple[int, int]] = {}
        for state, (cost, audit) in best.items():
            offer(found, state, cost + DELETE_COST, audit, DELETE)
            if fault not in (BLANK, DUPLICATE):
                kept = cost + TRUNCATED_COST * (fault == TRUNCATED)
                if (state, role) in _FOLLOWS:
                    offer(found, _FOLLOWS[state, role], kept, audit, KEEP)
                offer(found, _FITTING[state], kept + REROLE_COST, audit, REROLE)
        best = with_inserts(found)
    return {state: (cost, audits.spelled(audit)) for state, (cost, audit) in best.items()}


@dataclass
class Piece:
    """What is known of consecutive turns of one conversation."""

    faults: list[int]
    illegal: int
    numbers: int
    first_number: int | None
    last_number: int | None
    first_role: str
    last_role: str
    #: For each pair of states, cost and audit of the cheapest edits that lead from one to the other.
    edits: dict[tuple[str, str], tuple[int, str]]

    def __add__(self, later: Piece) -> Piece:
        edits: dict[tuple[str, str], tuple[int, str]] = {}
        for (begin, middle), (cost, audit) in self.edits.items():
            for (start, end), (more, edit) in later.edits.items():
                if start == middle:
                    known = edits.get((begin, end))
                    if known is None or cost + more <= known[0]:
                        found = cost + more, audit + edit
                        edits[begin, end] = found if known is None else min(known, found)
        numbers = [n for n in (self.first_number, self.last_number, later.first_number, later.last_number) if n is not None]
        shared = self.last_number is not None and self.last_number == later.first_number
        return Piece(
            [a + b for a, b in zip(self.faults, later.faults)],
            self.illegal + later.illegal + (self.last_role + later.first_role not in _LEGAL_PAIRS),
            self.numbers + later.numbers - shared,
            numbers[0] if numbers else None,
            numbers[-1] if numbers else None,
            self.first_role,
            later.last_role,
            edits,
        )


def summed_up(turns: list[tuple[int | None, str, int]], begins: tuple[str, ...]) -> Piece:
    """One piece from numbers, roles' initials and faults of its turns, for conversations that ``begins`` lead to."""
    roles = [role for _, role, _ in turns]
    numbers = [n for n, _, _ in turns if n is not None]
    edits = {}
    for begin in begins:
        for end, found in cheapest_edits([t[1:] for t in turns], begin).items():
            edits[begin, end] = found
    return Piece(
        [sum(fault == kind for _, _, fault in turns) for kind in (BLANK, DUPLICATE, TRUNCATED)],
        sum(a + b not in _LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
        len(set(numbers)),
        numbers[0] if numbers else None,
        numbers[-1] if numbers else None,
        roles[0],
        roles[-1],
        edits,
    )


def joined(pieces: list[Piece]) -> Piece:
    """All pieces of a conversation as one; neighbours are joined first, so long audits are seldom copied."""
    while len(pieces) > 1:
        pieces = [a + b for a, b in zip(pieces[::2], pieces[1::2])] + pieces[len(pieces) & ~1 :]
    return pieces[0]


def _with_order(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and a digest of the text that puts turns of one number in order."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


def _runs_of_turns(turns: DataFrame) -> DataFrame:
    """One row for up to PIECE_TURNS equal turns, with the fault of the first and whether an equal one came earlier."""
    end = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    equal = turns.withColumn("fault", fault).groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count("*").alias("equal"))
    number = F.struct(F.col("turn").isNotNull(), "turn")
    first = equal.groupBy("conv_id", "role", "digest").agg(F.min(number).alias("first"))
    first = first.select(*(F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "digest")), F.col("first.turn").alias("first_turn"))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("conv_id", "role", "digest", "turn")]
    runs = equal.join(first, same, "left").withColumn("begin", F.explode(F.sequence(F.lit(0), F.col("equal") - 1, F.lit(PIECE_TURNS))))
    seen = F.col("first_digest").isNull() | (F.col("begin") > 0)
    return runs.select(
        "conv_id", "turn", "role", "digest", "begin", "fault", seen.alias("seen"), F.least(F.lit(PIECE_TURNS), F.col("equal") - F.col("begin")).alias("n")
    )


def _pieces(runs: DataFrame) -> DataFrame:
    """Pieces of all conversations, with a ``place`` that puts those of one conversation in order."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, turns, opened, begins = None, [], None, STATES

        def closed(begins: tuple[str, ...]) -> pa.RecordBatch:
            piece = summed_up(turns, begins)
            edits = [{"begin": b, "end": e, "cost": c, "audit": a} for (b, e), (c, a) in piece.edits.items()]
            row = vars(piece) | {"edits": edits, "conv_id": own, "place": opened}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field(0).type), *_PIECE_FIELDS])
            done = []
            for conv, turn, role, fault, seen, n, place in zip(*(c.to_pylist() for c in batch.columns)):
                if opened is None or conv != own or len(turns) + n > PIECE_TURNS:
                    if opened is not None:
                        done.append(closed(begins))
                        begins = ("",) if conv != own else STATES
                    own, turns, opened = conv, [], place
                faults = [DUPLICATE if seen and fault != BLANK else fault] + [fault if fault == BLANK else DUPLICATE] * (n - 1)
                turns.extend((turn, role[:1], f) for f in faults)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if opened is not None:
            yield closed(begins)

    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest", "begin"]
    placed = runs.orderBy(*order).select("conv_id", "turn", "role", "fault", "seen", "n", F.monotonically_increasing_id().alias("place"))
    return placed.mapInArrow(of_batches, f"conv_id {runs.schema['conv_id'].dataType.simpleString()}, {_PIECE_COLUMNS}")


_PIECE_COLUMNS = (
    "place bigint, faults array<bigint>, illegal bigint, numbers bigint, first_number bigint, last_number bigint, first_role string, "
    "last_role string, edits array<struct<begin: string, end: string, cost: bigint, audit: string>>"
)
_EDIT = pa.struct([("begin", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
_PIECE_FIELDS = [
    ("place", pa.int64()),
    ("faults", pa.list_(pa.int64())),
    *((name, pa.int64()) for name in ("illegal", "numbers", "first_number", "last_number")),
    ("first_role", pa.string()),
    ("last_role", pa.string()),
    ("edits", pa.list_(_EDIT)),
]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (its number), ``role`` and ``text``. Turns count in
    the order of their numbers, those without one first; turns of one number are put in
    order by role and a digest of the text. Nulls in ``role`` and ``text`` count as one space.

    Returns one row per conversation: ``gaps`` (numbers missing between the least and the
    largest), the turns whose first fault is that they are ``blank``, ``duplicate`` (role and
    text came earlier) or ``truncated`` (no closing mark at the end), ``illegal`` (neighbours
    whose roles cannot follow each other), ``cost`` and ``audit``. The audit has a letter for
    each edit in order: K keep, R give another role, D delete, I insert an empty turn. Blank
    and duplicate turns are always deleted. Of equally cheap audits it is the first in
    alphabetical order. An empty table gives no rows.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pieces, schema = None, [], None

        def closed() -> dict:
            whole = joined(pieces)
            cost, audit = min(whole.edits["", end] for end in ("", "a") if ("", end) in whole.edits)
            gaps = 0 if whole.first_number is None else whole.last_number - whole.first_number + 1 - whole.numbers
            return dict(zip(names, (own, gaps, *whole.faults, whole.illegal, cost, audit)))

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field(0).type), *((n, pa.int64()) for n in names[1:-1]), ("audit", pa.string())])
            done = []
            for row in batch.to_pylist():
                conv, _ = row.pop("conv_id"), row.pop("place")
                edits = {(e["begin"], e["end"]): (e["cost"], e["audit"]) for e in row.pop("edits")}
                if pieces and conv != own:
                    done.append(closed())
                    pieces = []
                own = conv
                pieces.append(Piece(**row, edits=edits))
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if pieces:
            yield pa.RecordBatch.from_pylist([closed()], schema=schema)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    pieces = _pieces(_runs_of_turns(_with_order(turns)))
    kinds = ", ".join(f"{name} bigint" for name in names[1:-1])
    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(of_batches, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {kinds}, audit string")
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of their audits.

    Returns ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).
    Each conversation stands in one partition and in order; its turns pass through one by
    one, so a long conversation takes time but no memory.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, audit, at, position, state, schema = None, "", 0, 0, "", None

        for batch in batches:
            schema = schema or pa.schema(
                [("conv_id", batch.schema.field(0).type), ("position", pa.int64()), *((n, pa.string()) for n in ("role", "text", "edit"))]
            )
            done: list[tuple] = []
            for conv, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:
                    own, audit, at, position, state = conv, edits, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        state = _FOLLOWS[state, role[:1]] if edit == KEEP else _FITTING[state]
                        done.append((own, position, role if edit == KEEP else _ROLES[state], text, edit))
                        position += 1
                while at < len(audit) and audit[at] == INSERT:
                    state = _FITTING[state]
                    done.append((own, position, _ROLES[state], "", INSERT))
                    at, position = at + 1, position + 1
            columns = zip(*done) if done else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    none = F.lit(None).cast("string")
    rows = _with_order(turns).withColumn("audit", none)
    plans = audits.select("conv_id", F.lit(None).cast("bigint").alias("turn"), none.alias("role"), none.alias("text"), F.lit(None).cast("binary").alias("digest"), "audit")
    together = plans.unionByName(rows).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(
        of_batches, f"conv_id {kind}, position bigint, role string, text string, edit string"
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation that ``repaired_turns`` returns."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if position == 0:
                    if digest:
                        done.append((own, digest.hexdigest()))
                    own, digest = conv, sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _two_columns(done, kind)
        if digest:
            yield _two_columns([(own, digest.hexdigest())], kind)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(of_batches, f"repaired {kind}, repaired_sha256 string")


def _two_columns(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(ids, kind), pa.array(digests, pa.string())], names=["repaired", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audit of each of the ``conversations`` (``conv_id``), and a digest of its repaired turns.

    Conversations without turns have zeros, an empty audit and the digest of no text.
    """
    audits = stored(audit_conversations(turns), "conversation-audits")
    digests = _digests(repaired_turns(turns, audits))
    found = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired")
    found = found.withColumnRenamed("conv_id", "audited")
    wanted = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("audited")), "left").drop("audited")
    return wanted.fillna(0).fillna({"audit": "", "repaired_sha256": sha256(b"").hexdigest()})

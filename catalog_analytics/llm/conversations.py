"""Repair chat transcripts so that users and assistants take turns, with the cheapest edits.

A repaired conversation is empty, or has pairs of a user's and an assistant's
turn after at most one system turn. Each row is kept, given another role or
deleted, and empty turns may be inserted. The edits are chosen by a shortest
path over the rows, whose weights are single whole numbers: the high digits hold
the cost, the low ones the letters of the edits from the first on, with zeros
after the last. So the smallest number is the cheapest repair, and among equally
cheap ones the first in alphabetical order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tokens import record_batch

#: The edits' letters by digit, in alphabetical order: delete, insert, keep, give another role.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
_DIGIT_BITS = 3

#: Where a repaired conversation stands (start, or after a system, user or assistant turn) and which turn may follow.
START, AFTER_ASSISTANT = 0, 3
FOLLOWING = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}

#: What is wrong with a row.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Rows whose edits one number holds; longer conversations take several.
ROWS_AT_ONCE = 256
_DIGITS = 3 * ROWS_AT_ONCE + 8
_COST_AT = _DIGITS * _DIGIT_BITS
_FIRST = _COST_AT - _DIGIT_BITS
_EDITS = (1 << _COST_AT) - 1
_IMPOSSIBLE = 1 << (_COST_AT + 64)
_ROWS_TO_SPARK = 1024


def _after(edit: int, cost: int, rest: int) -> int:
    """The weight of an edit followed by those of ``rest``, whose letters move back by one digit."""
    return (((rest >> _COST_AT) + cost) << _COST_AT) + (edit << _FIRST) + ((rest & _EDITS) >> _DIGIT_BITS)


def _with_insertions(weights: list[int]) -> list[int]:
    """The weights when turns may also be inserted here; more than three in a row only lead back."""
    for _ in range(3):
        for (state, role), following in FOLLOWING.items():
            if role in ROLES:
                weights[state] = min(weights[state], _after(INSERT, INSERT_COST, weights[following]))
    return weights


def _before(row: tuple[str, int], rest: list[int]) -> list[int]:
    """The least weight from each state on, given those after the row."""
    initial, fault = row
    weights = [_after(DELETE, DELETE_COST, weight) for weight in rest]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (state, role), following in FOLLOWING.items():
            if role == initial:
                weights[state] = min(weights[state], _after(KEEP, extra, rest[following]))
            if role in ROLES:
                weights[state] = min(weights[state], _after(REROLE, REROLE_COST + extra, rest[following]))
    return _with_insertions(weights)


def _ranked(weights: list[int]) -> list[int]:
    """Weights whose letters are replaced by one digit with their place in alphabetical order.

    Two repairs that agree so far have come through the same rows, so such a
    digit is only ever compared with another one, and the order stays right.
    """
    order = sorted({weight & _EDITS for weight in weights})
    return [(weight >> _COST_AT << _COST_AT) + (order.index(weight & _EDITS) + 1 << _FIRST) for weight in weights]


def _next_role(state: int) -> str:
    """The role that an inserted or changed turn gets: only one fits."""
    return "a" if (state, "a") in FOLLOWING else "u"


def cheapest_edits(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of rows given by the first letter of their role and their fault."""
    blocks = [rows[i : i + ROWS_AT_ONCE] for i in range(0, len(rows), ROWS_AT_ONCE)]
    weights = _with_insertions([0 if state in (START, AFTER_ASSISTANT) else _IMPOSSIBLE for state in range(4)])
    found = []
    for block in reversed(blocks):
        weights = reduce(lambda rest, row: _before(row, rest), reversed(block), _ranked(weights) if found else weights)
        found.append(weights)
    state, letters = START, []
    for block, start in zip(blocks, reversed(found), strict=True):
        edits, row = start[state] & _EDITS, 0
        last = block is blocks[-1]
        while edits and (last or row < len(block)):
            edit = edits >> _FIRST
            edits = (edits << _DIGIT_BITS) & _EDITS
            letters.append(LETTERS[edit])
            if edit != DELETE:
                state = FOLLOWING[state, block[row][0] if edit == KEEP else _next_role(state)]
            row += edit != INSERT
    return weights[START] >> _COST_AT, "".join(letters)


def _fault(text: str) -> Column:
    """What is wrong with a row by itself."""
    blank = ~F.col(text).rlike(r"[^\x20\x09-\x0D]")
    return F.when(blank, BLANK).when(~F.col(text).rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(FINE)


def _named(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns under fixed names; a null role or text is one space."""
    blank = F.lit(" ")
    return turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), blank).alias("role"),
        F.coalesce(F.col(text), blank).alias("text"),
    )


def _together(turns: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations within tasks, their rows by turn, then role and text."""
    order = [F.asc_nulls_first("conversation"), *first, F.asc_nulls_first("turn"), "role", "text"]
    return turns.repartition("conversation").sortWithinPartitions(*order)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, _ROWS_TO_SPARK)):
        yield record_batch(some, names, types)


def _report(conversation: object, rows: Iterable[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation, of which a few bytes per row are kept."""
    kinds: list[tuple[str, int]] = []
    seen: set[bytes] = set()
    numbers: list[int] = []
    for _, turn, initial, fault, digest in rows:
        kinds.append((initial, DUPLICATE if fault != BLANK and digest in seen else fault))
        seen.add(digest)
        if turn is not None and turn not in numbers[-1:]:
            numbers.append(turn)
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    faults = Counter(fault for _, fault in kinds)
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(kinds))
    return conversation, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, *cheapest_edits(kinds)


def conversation_edits(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    A row's first fault counts: blank; duplicate, if its role and text came
    before; truncated, if the last character that is not white space is none of
    ``.!?``. Blank and duplicate rows must go. A deletion costs 3, another role
    or an inserted turn 2, and each truncated row that stays 1.

    Returns the id, ``gaps`` (numbers missing between the first and last turn),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that may not
    follow each other), ``cost`` and ``audit``, one letter per edit: D deletes,
    I inserts, K keeps, R gives another role.

    Rows come by turn, nulls first, and within a turn by role and text. Rows
    without an id make up one conversation. A null role or text counts as one
    space. An empty table gives an empty result; further columns are ignored.
    """
    rows = _named(turns, id_column, turn_column, role_column, text_column)
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)).alias("digest")
    initial = F.substring("role", 1, 1).alias("initial")
    compact = _together(rows).select("conversation", "turn", initial, _fault("text").alias("fault"), digest)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field(0).type, *[pa.int64()] * len(counts), pa.string()]
            found = (_report(*conversation) for conversation in _conversations(chain([first], batches)))
            yield from _batches(found, ["conversation", *counts, "audit"], types)

    kind = rows.schema["conversation"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in counts)
    return compact.mapInArrow(report, f"conversation {kind}, {columns}, audit string").withColumnRenamed("conversation", id_column)


def _repaired(conversation: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns after the edits, which the first row has."""
    state, place = START, 0
    for edit in next(rows)[1]:
        _, _, turn, role, text = (conversation, None, None, "", "") if edit == "I" else next(rows)
        if edit != "D":
            role = role if edit == "K" else ROLES[_next_role(state)]
            state = FOLLOWING[state, role[0]]
            yield conversation, place, turn, role, text, edit
            place += 1


def repaired_turns(
    turns: DataFrame,
    edits: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The turns of every conversation after the edits of ``conversation_edits``.

    Returns the id, ``place`` (from 0), ``turn`` (the old number, null if
    inserted), ``role``, ``text`` and ``edit``. Each conversation lies whole and in
    order within one partition. Texts stream through their task one by one.
    """
    rows = _named(turns, id_column, turn_column, role_column, text_column)
    letters = edits.select(F.col(id_column).alias("conversation"), "audit")
    both = _together(rows.unionByName(letters, allowMissingColumns=True), F.asc_nulls_last("audit"))
    names = ["conversation", "place", "turn", "role", "text", "edit"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field(0).type, pa.int64(), first.schema.field("turn").type, *[pa.string()] * 3]
            found = (row for conversation in _conversations(chain([first], batches)) for row in _repaired(*conversation))
            yield from _batches(found, names, types)

    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("conversation", "turn")}
    schema = f"conversation {kinds['conversation']}, place long, turn {kinds['turn']}, role string, text string, edit string"
    ordered = both.select("conversation", "audit", "turn", "role", "text")
    return ordered.mapInArrow(repair, schema).withColumnRenamed("conversation", id_column)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each transcript of ``repaired_turns``: its lines ``role:text``, joined by line ends."""

    def digest(conversation: object, rows: Iterator[tuple]) -> tuple:
        found = sha256()
        for place, role, text in (row[1:] for row in rows):
            found.update(f"{chr(10) * (place > 0)}{role}:{text}".encode("utf-8", "replace"))
        return conversation, found.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            found = (digest(*conversation) for conversation in _conversations(chain([first], batches)))
            yield from _batches(found, names, [first.schema.field(0).type, pa.string()])

    id_column = repaired.columns[0]
    names = [id_column, "repaired_sha256"]
    schema = f"`{id_column}` {repaired.schema[id_column].dataType.simpleString()}, repaired_sha256 string"
    return repaired.select(id_column, "place", "role", "text").mapInArrow(digests, schema)

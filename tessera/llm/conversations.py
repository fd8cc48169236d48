"""Cheapest repair of conversations whose turns are lost, doubled, cut or out of turn.

Every conversation becomes a lattice: a node for each turn and each role that
may have spoken last, an arc for each edit.  The cheapest way through it is
found by an auction: nodes carry prices, a path grows along the arc that is
cheapest by price and shrinks where a node proves dearer than its price.  At
the end every arc of every cheapest way is tight (its cost is the difference of
its prices), so the alphabetically first of them is read off the tight arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1  # what edits cost, and what a kept truncated turn adds
START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = ("", "system", "user", "assistant")
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ENDINGS = ((0, ""), (4, "II"), (2, "I"), (0, ""))  # what completes a conversation after its last turn
BLOCK = 64  # turns in one lattice
SPACES = " \t\n\x0b\x0c\r"


class Way(NamedTuple):
    """Cheapest way through a block from one node: its cost, edits and last speaker."""

    cost: int
    edits: str
    last: int


def _arcs(turns: str, marks: str) -> list[list[tuple[str, int, int]]]:
    """For each node the edits that lead on, in alphabetical order: letter, cost, node."""
    arcs = []
    for row, (initial, mark) in enumerate(zip(turns, marks, strict=True)):
        here, after, cut = 4 * row, 4 * row + 4, CUT if mark == "t" else 0
        for last in range(4):
            node = [("D", DELETE, after + last), ("I", INSERT, here + NEXT[last])]
            if mark != "x":
                if (initial, last) in KEPT:
                    node.append(("K", cut, after + KEPT[initial, last]))
                node.append(("R", REROLE + cut, after + NEXT[last]))
            arcs.append(node)
    return arcs


def _auction(arcs: list, prices: list[int], origin: int) -> None:
    """Raise prices until the path from ``origin`` reaches the block's end; then its own price is its distance."""
    path = [origin]
    while (node := path[-1]) < len(arcs):
        price, way = min((cost + prices[to], to) for _, cost, to in arcs[node])
        if prices[node] < price:
            prices[node] = price
            if len(path) > 1:
                path.pop()
        else:
            path.append(way)


def _first_way(arcs: list, prices: list[int], origin: int) -> Way:
    """The alphabetically first way along tight arcs; nodes from which they lead nowhere are left again."""
    node, steps, dead = origin, [], set()
    while node < len(arcs):
        for letter, cost, to in arcs[node]:
            if prices[node] == cost + prices[to] and to not in dead:
                steps.append((letter, node))
                node = to
                break
        else:
            dead.add(node)
            node = steps.pop()[1]
    return Way(prices[origin], "".join(letter for letter, _ in steps), node - len(arcs))


@lru_cache(maxsize=1 << 14)
def cross_block(turns: str, marks: str, ends: tuple[int, ...]) -> tuple[Way, ...]:
    """The cheapest ways through a block from each speaker before it, given what is to pay after each speaker at its end."""
    arcs = _arcs(turns, marks)
    prices = [0] * len(arcs) + list(ends)
    for origin in range(4):
        _auction(arcs, prices, origin)
    return tuple(_first_way(arcs, prices, origin) for origin in range(4))


def cheapest_edits(turns: str, marks: str) -> tuple[int, str]:
    """Cost and letters of the repair of a conversation.

    ``turns`` has the first letter of each role; ``marks`` x for turns that must
    go, t for truncated ones, a space for others.  Blocks are settled from the
    last to the first, each with the prices of the next one at its end.
    """
    ends, paid, chain = tuple(cost for cost, _ in ENDINGS), 0, []
    for begin in reversed(range(0, len(turns), BLOCK)):
        least = min(ends)
        ways = cross_block(turns[begin:begin + BLOCK], marks[begin:begin + BLOCK], tuple(end - least for end in ends))
        ends, paid = tuple(way.cost for way in ways), paid + least
        chain.append(ways)
    last, letters = START, []
    for ways in reversed(chain):
        letters.append(ways[last].edits)
        last = ways[last].last
    return paid + ends[START], "".join(letters) + ENDINGS[last][1]


class Findings(NamedTuple):
    """What is wrong with a conversation, and its cheapest repair."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def examine(rows: Iterable[tuple[int | None, str, str, int]]) -> Findings:
    """Faults and repair of a conversation's turns, in order: turn, role, mark (b, t or space), digest of role and text."""
    turns, marks, seen = [], [], set()
    numbers, lowest, highest, previous = 0, None, 0, None
    for turn, role, mark, digest in rows:
        if turn is not None and turn != previous:
            numbers, lowest, highest, previous = numbers + 1, turn if lowest is None else lowest, turn, turn
        if mark != "b" and digest in seen:
            mark = "d"
        seen.add(digest)
        turns.append(role[:1] if role[:1] in ("s", "u", "a") else "?")
        marks.append(mark)
    order, faults = "".join(turns), "".join(marks)
    cost, audit = cheapest_edits(order, faults.replace("b", "x").replace("d", "x"))
    legal = sum(order[i:i + 2] in ("su", "ua", "au") for i in range(len(order) - 1))
    return Findings(highest - lowest + 1 - numbers if numbers else 0, faults.count("b"), faults.count("d"), faults.count("t"),
                    len(order) - 1 - legal, cost, audit)


def repaired(rows: Iterator[tuple[int | None, str, str]], audit: str) -> Iterator[tuple[str, int | None, str, str]]:
    """Apply edits to turns (turn, role, text): edit, turn, role and text of each turn of the repaired conversation."""
    last = START
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            last = KEPT[role[:1], last]
        else:
            last = NEXT[last]
            role = NAMES[last]
        yield edit, turn, role, text


def _sorted_twice(rows: DataFrame) -> DataFrame:
    """Every conversation in one task, first its turns without texts, then with them, both in the same order.

    So the edits are known when the texts pass by, and no conversation's texts
    are ever held together."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.rtrim(text, F.lit(SPACES))
    mark = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), " ").otherwise("t")
    return (rows.select("conv_id", "turn", role.alias("role"), mark.alias("mark"), F.xxhash64(role, text).alias("digest"), text.alias("text"))
            .withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("text", F.when(F.col("with_text"), F.col("text")))
            .repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest"))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id, findings and repaired turns (to be read before the next one)."""
    names = ["conv_id", "with_text", "turn", "role", "mark", "digest", "text"]
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1024)
            for row in zip(*(batch.column(name)[part:part + 1024].to_pylist() for name in names), strict=True))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        halves = groupby(own, key=lambda row: row[1])
        findings = examine(row[2:6] for row in next(halves)[1])
        yield conv_id, findings, repaired(((row[2], row[3], row[6]) for row in next(halves)[1]), findings.audit)


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of about ``limit`` characters."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds, strict=True)], names=names)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds, strict=True)], names=names)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are taken in order (nulls first; of equal numbers by role and text).  A null
    role or text is empty; turns with a null conv_id are one conversation.

    Returns a row for each conv_id: gaps (turn numbers missing between the first
    and the last), blank, duplicate (role and text seen earlier) and truncated
    (without a final mark) turns, each turn counted by its first fault, illegal
    (neighbours in wrong order), cost and audit of the repair and
    repaired_sha256 (of the repaired turns as role:text lines).

    The repair leaves an optional system turn and pairs of user and assistant.
    Its letters: K keeps a turn, R gives it the role that is due, D deletes it (a
    must for blank and duplicate ones), I inserts an empty turn.
    """
    names = ["conv_id", *Findings._fields, "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audited() -> Iterator[tuple]:
            for conv_id, findings, turns in _walk(batches):
                digest, glue = hashlib.sha256(), ""
                for _, _, role, text in turns:
                    digest.update(f"{glue}{role}:{text}".encode())
                    glue = "\n"
                yield conv_id, *findings, digest.hexdigest()
        return _batches(audited(), names, [id_kind, *[pa.int64()] * 6, pa.string(), pa.string()])

    id_kind = _arrow_kind(rows)
    longs = "".join(f", {name} long" for name in Findings._fields[:-1])
    return _sorted_twice(rows).mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}{longs}, audit string, repaired_sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired turns of every conversation, as ``audit_conversations`` counts and repairs them.

    Returns conv_id, position (from 0), edit (K, R or I), turn (null for inserted
    ones), role and text.  Of a conversation without a usable turn nothing is left.
    """
    names = ["conv_id", "position", "edit", "turn", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ((conv_id, position, *turn) for conv_id, _, own in _walk(batches) for position, turn in enumerate(own))
        return _batches(turns, names, [id_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])

    id_kind = _arrow_kind(rows)
    return _sorted_twice(rows.withColumn("turn", F.col("turn").cast("long"))).mapInArrow(
        run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position long, edit string, turn long, role string, text string")


def _arrow_kind(rows: DataFrame) -> pa.DataType:
    """How the column of conversation ids is sent to Python."""
    return to_arrow_type(rows.schema["conv_id"].dataType)

"""Repairing conversations whose turns do not alternate, at the least cost.

A conversation may open with a system message and then holds pairs of a user's and an assistant's
message, or it holds nothing. Each turn is kept, given another role or deleted, and empty turns may be inserted
anywhere. All ways to do so are parsed side by side with one stack of symbols. Once an
assistant's message closes a pair, the pair and whatever lies below it become one symbol, so the top of the stack
alone decides what may follow: ways that lead to equal tops merge, and the cheapest one stays,
of equally cheap ones the one whose letters sort first.

Long conversations are parsed in blocks, from every top that the block before might leave, and
the blocks' results are joined; no task needs a whole conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractwise.sources.stored import ScratchTables

#: Turns that are parsed in one go.
BLOCK_TURNS = 1000
#: Characters of repaired text that are hashed in one go.
CHUNK_CHARS = 1_000_000

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANKS = " \t\n\x0b\f\r"

#: What each top of the stack may take next, by the first letter of a role, and the top that follows.
NOTHING, SYSTEM, ASKED, PAIRS = "-", "s", "u", "p"
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": PAIRS}, PAIRS: {"u": ASKED}}
COMPLETE = (NOTHING, PAIRS)
_LEGAL = ("su", "ua", "au")
_NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", PAIRS: "user", ASKED: "assistant"}

Ways = dict[str, tuple[int, str]]


class Turn(NamedTuple):
    """Equal rows of one turn: first letter of the role, its first row's fault and how many rows there are."""

    initial: str
    fault: str
    copies: int


def _offer(ways: Ways, top: str, cost: int, edits: str) -> bool:
    if top in ways and ways[top] <= (cost, edits):
        return False
    ways[top] = (cost, edits)
    return True


def _with_insertions(ways: Ways) -> Ways:
    """Add what can be reached by inserting turns."""
    open_tops = list(ways)
    while open_tops:
        top = open_tops.pop()
        cost, edits = ways[top]
        following = FOLLOWS[top][_NEXT_ROLE[top][0]]
        if _offer(ways, following, cost + INSERT_COST, edits + INSERT):
            open_tops.append(following)
    return ways


def parse(turns: list[Turn], top: str = NOTHING) -> Ways:
    """The cheapest (cost, edits) for every top of the stack after ``turns``."""
    ways = _with_insertions({top: (0, "")})
    for initial, fault, copies in turns:
        after: Ways = {}
        again = DELETE * (copies - 1)
        for top, (cost, edits) in ways.items():
            cost += DELETE_COST * (copies - 1)
            _offer(after, top, cost + DELETE_COST, edits + DELETE + again)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST * (fault == "truncated")
            if initial in FOLLOWS[top]:
                _offer(after, FOLLOWS[top][initial], cost, edits + KEEP + again)
            _offer(after, FOLLOWS[top][_NEXT_ROLE[top][0]], cost + REROLE_COST, edits + REROLE + again)
        ways = _with_insertions(after)
    return ways


def _facts(turns: list[Turn], numbers: list[int | None]) -> dict:
    """Counts over one block, and what the counts over its borders need."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, fault, copies in turns:
        if fault:
            faults[fault] += copies if fault in ("blank", "duplicate") else 1
        if fault not in ("blank", "duplicate"):
            faults["duplicate"] += copies - 1
    initials = [t.initial for t in turns]
    illegal = sum(t.copies - 1 for t in turns) + sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
    known = [n for n in numbers if n is not None]
    span = {"low": known[0] if known else None, "high": known[-1] if known else None, "numbers": len(set(known))}
    return faults | span | {"illegal": illegal, "first": initials[0], "last": initials[-1]}


def _joined_blocks(blocks: list[dict]) -> dict:
    """The report on one conversation and the edits of each of its blocks."""
    ways: dict[str, tuple[int, str]] = {NOTHING: (0, "")}
    back: list[dict[str, tuple[str, str]]] = []
    for block in blocks:
        after: Ways = {}
        came: dict[str, tuple[str, str]] = {}
        for path in block["paths"]:
            if path["entry"] in ways:
                cost, edits = ways[path["entry"]]
                if _offer(after, path["exit"], cost + path["cost"], edits + path["edits"]):
                    came[path["exit"]] = path["entry"], path["edits"]
        ways = after
        back.append(came)
    cost, edits, top = min((*ways[top], top) for top in COMPLETE if top in ways)
    parts = []
    for block, came in zip(reversed(blocks), reversed(back)):
        entry, own = came[top]
        parts.append({"block": block["block"], "entry": entry, "edits": own})
        top = entry
    facts = [b["facts"] for b in blocks]
    borders = list(zip(facts, facts[1:]))
    spans = [f for f in facts if f["low"] is not None]
    numbers = sum(f["numbers"] for f in spans) - sum(a["high"] == b["low"] for a, b in zip(spans, spans[1:]))
    report = {k: sum(f[k] for f in facts) for k in ("blank", "duplicate", "truncated", "illegal")}
    report["illegal"] += sum(a["last"] + b["first"] not in _LEGAL for a, b in borders)
    report["gaps"] = spans[-1]["high"] - spans[0]["low"] + 1 - numbers if spans else 0
    return report | {"cost": cost, "audit": edits, "parts": parts}


def _edited(turns: list[tuple[str, int]], entry: str, edits: str) -> Iterator[tuple[list[str], str, str, list[str]]]:
    """For each (initial, copies): roles inserted before it, its edit, its role if changed, roles inserted at the block's end."""
    top, at = entry, 0

    def inserted() -> list[str]:
        nonlocal top, at
        roles = []
        while edits[at : at + 1] == INSERT:
            roles.append(_NEXT_ROLE[top])
            top, at = FOLLOWS[top][_NEXT_ROLE[top][0]], at + 1
        return roles

    for i, (initial, copies) in enumerate(turns):
        before, edit, role = inserted(), edits[at], ""
        if edit == KEEP:
            top = FOLLOWS[top][initial]
        elif edit == REROLE:
            role = _NEXT_ROLE[top]
            top = FOLLOWS[top][role[0]]
        at += copies
        yield before, edit, role, inserted() if i == len(turns) - 1 else []


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _mapped(df: DataFrame, function, schema: str, size: int = 1000) -> DataFrame:
    """``df`` through a function from rows to rows, partition by partition."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches(function(_rows(batches)), arrow, size), schema)


_KEY = ("conv_id", "turn", "role", "digest")
_BLOCK_COLUMNS = {"turns": "turn", "roles": "role", "digests": "digest", "copies": "copies"}


def _parsed_blocks(rows: Iterator[dict], size: int) -> Iterator[dict]:
    """Parse sorted turns in blocks; the partition's first conversation may have begun in an earlier partition."""
    number = TaskContext.get().partitionId() << 33
    held: list[dict] = []
    begun = True

    def block():
        turns = [Turn(r["role"][:1], r["fault"], r["copies"]) for r in held]
        entries = tuple(FOLLOWS) if begun else (NOTHING,)
        paths = [
            {"entry": entry, "exit": top, "cost": cost, "edits": edits}
            for entry in entries
            for top, (cost, edits) in parse(turns, entry).items()
        ]
        columns = {name: [r[c] for r in held] for name, c in _BLOCK_COLUMNS.items()}
        return {"conv_id": held[0]["conv_id"], "block": number, "paths": paths, "facts": _facts(turns, columns["turns"]), **columns}

    for row in rows:
        other = bool(held) and row["conv_id"] != held[0]["conv_id"]
        if other or len(held) == size:
            yield block()
            number, held, begun = number + 1, [], not other
        held.append(row)
    if held:
        yield block()


def _conversations(rows: Iterator[dict]) -> Iterator[dict]:
    """Join consecutive blocks of one conversation."""
    blocks: list[dict] = []
    for row in rows:
        if blocks and row["conv_id"] != blocks[0]["conv_id"]:
            yield {"conv_id": blocks[0]["conv_id"], **_joined_blocks(blocks)}
            blocks = []
        blocks.append(row)
    if blocks:
        yield {"conv_id": blocks[0]["conv_id"], **_joined_blocks(blocks)}


def _turn_edits(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        turns = [(role[:1], copies) for role, copies in zip(row["roles"], row["copies"])]
        for i, (before, edit, role, after) in enumerate(_edited(turns, row["entry"], row["edits"])):
            yield {
                "conv_id": row["conv_id"], "turn": row["turns"][i], "role": row["roles"][i], "digest": row["digests"][i],
                "before": before, "edit": edit, "new_role": role, "after": after,
            }


def _messages(rows: Iterator[dict]) -> Iterator[dict]:
    """Each edit comes right before the rows that it is about; the first of these stands for all."""
    edit = None
    for row in rows:
        new = lambda role: {"conv_id": row["conv_id"], "edit": INSERT, "role": role, "text": ""}
        if row["edit"] is not None:
            edit = row
            yield from map(new, row["before"])
        elif edit is not None:
            if edit["edit"] != DELETE:
                yield {"conv_id": row["conv_id"], "edit": edit["edit"], "role": edit["new_role"] or row["role"], "text": row["text"]}
            yield from map(new, edit["after"])
            edit = None


def repair_conversations(
    rows: DataFrame, scratch: ScratchTables | None = None, block_turns: int = BLOCK_TURNS
) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's cheapest repair; returns a report and the repaired messages.

    ``rows`` has conv_id, turn, role and text. A conversation's rows follow each other by turn, null turns
    first; rows of one turn by role and then by a digest of their text. A null role or text
    counts as one space; rows with a null conv_id form a conversation of their own. Other columns are ignored.

    The report has a row per conversation: gaps (turn numbers missing between the first and the last), rows
    whose first fault is blank, duplicate (same role and text as an earlier one) or truncated (last visible
    character none of ``.!?``), illegal (neighbours whose roles may not follow each other), cost
    and audit (K, R, D and I in order). The messages have conv_id, place (rising within a conversation),
    edit, role and text. Empty tables give empty ones.
    """
    scratch = scratch or ScratchTables()
    id_type, turn_type = (rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    key_types = f"conv_id {id_type}, turn {turn_type}, role string, digest binary"
    texts = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "").otherwise("truncated")
    turns = texts.groupBy(*_KEY, fault.alias("fault")).agg(F.count("*").alias("copies"))
    turns = scratch.store(turns, "conversation_turns")

    same = ("conv_id", "role", "digest")
    first = turns.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(*(F.col(c).alias(f"_{c}") for c in same), "first")
    met = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn")) & (F.col("fault") != "blank")
    turns = turns.join(first, met, "left").withColumn("fault", F.when(later, "duplicate").otherwise(F.col("fault")))

    facts = (
        f"struct<blank: long, duplicate: long, truncated: long, illegal: long, numbers: long, low: {turn_type}, high: {turn_type}, "
        "first: string, last: string>"
    )
    blocks = _mapped(
        turns.select(*_KEY, "fault", "copies").repartitionByRange(*_KEY).sortWithinPartitions(*_KEY),
        partial(_parsed_blocks, size=block_turns),
        f"conv_id {id_type}, block long, turns array<{turn_type}>, roles array<string>, digests array<binary>, copies array<long>, "
        f"paths array<struct<entry: string, exit: string, cost: long, edits: string>>, facts {facts}",
    )
    blocks = scratch.store(blocks, "conversation_blocks")
    report = _mapped(
        blocks.select("conv_id", "block", "paths", "facts").repartition("conv_id").sortWithinPartitions("conv_id", "block"),
        _conversations,
        f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "parts array<struct<block: long, entry: string, edits: string>>",
    )
    report = scratch.store(report, "conversation_repairs")

    parts = report.select(F.inline("parts"))
    edits = _mapped(
        blocks.select("conv_id", "block", "turns", "roles", "digests", "copies").join(parts, "block"),
        _turn_edits,
        f"{key_types}, before array<string>, edit string, new_role string, after array<string>",
    )
    both = edits.unionByName(texts, allowMissingColumns=True)
    messages = _mapped(
        both.repartitionByRange(*_KEY).sortWithinPartitions(*_KEY, F.col("edit").isNull()),
        _messages,
        f"conv_id {id_type}, edit string, role string, text string",
    )
    return report.drop("parts"), messages.select("conv_id", F.monotonically_increasing_id().alias("place"), "edit", "role", "text")


def _chunks(rows: Iterator[dict], most: int) -> Iterator[dict]:
    """Join the lines of neighbouring messages of one conversation."""
    held: list[str] = []
    at, size = None, 0
    for row in rows:
        if held and (row["conv_id"] != at["conv_id"] or size > most):
            yield at | {"text": "\n".join(held)}
            held, size = [], 0
        if not held:
            at = {"conv_id": row["conv_id"], "place": row["place"]}
        held.append(f"{row['role']}:{row['text']}")
        size += len(held[-1])
    if held:
        yield at | {"text": "\n".join(held)}


def _digests(rows: Iterator[dict]) -> Iterator[dict]:
    conv_id = digest = None
    for row in rows:
        if digest is None or row["conv_id"] != conv_id:
            if digest is not None:
                yield {"conv_id": conv_id, "sha256": digest.hexdigest()}
            conv_id, digest = row["conv_id"], hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(row["text"].encode("utf-8", "surrogatepass"))
    if digest is not None:
        yield {"conv_id": conv_id, "sha256": digest.hexdigest()}


def message_digests(messages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(conv_id, sha256) over the messages of each conversation as ``role:text`` lines.

    Neighbouring lines are joined before they are dealt out, and a digest takes them one by one.
    """
    id_type = messages.schema["conv_id"].dataType.simpleString()
    chunks = _mapped(messages, partial(_chunks, most=chunk_chars), f"conv_id {id_type}, place long, text string", 20)
    return _mapped(chunks.repartition("conv_id").sortWithinPartitions("conv_id", "place"), _digests, f"conv_id {id_type}, sha256 string")

"""Conversation repair against a search through all edits; the conversations are made up for these tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from tractwise.llm.chat_repair import message_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        visible = text.rstrip(" \t\n\x0b\f\r")
        if not visible:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """Every choice of an edit per row with up to two insertions between rows."""
    best = None
    gaps = [[""], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    choices = []
    for (_, role, text), fault in zip(rows, faults):
        own = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [("K", extra, [(role, text)])] + [("R", 2 + extra, [(r, text)]) for r in ("user", "assistant")]
        choices.append(own)
    for picked in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(rows) + 1):
            cost, audit, out = 0, "", []
            for i, new in enumerate(inserted):
                new = [r for r in new if r]
                cost, audit, out = cost + 2 * len(new), audit + "I" * len(new), out + [(r, "") for r in new]
                if i < len(rows):
                    cost, audit, out = cost + picked[i][1], audit + picked[i][0], out + picked[i][2]
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = (cost, audit, out)
    return best


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    found = {}
    for conv_id, own in conversations.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
        faults = faults_of(own)
        numbers = [t for t, _, _ in own if t is not None]
        cost, audit, out = cheapest(own, faults)
        initials = [r[:1] for _, r, _ in own]
        found[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost,
            audit,
            "\n".join(f"{r}:{t}" for r, t in out),
        )
    return found


def repaired(spark, rows, block_turns=1000, chunk_chars=1_000_000):
    report, messages = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), block_turns=block_turns)
    digests = {r["conv_id"]: r["sha256"] for r in message_digests(messages, chunk_chars).collect()}
    lines = defaultdict(list)
    for r in messages.orderBy("conv_id", "place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    found = {}
    for r in report.collect():
        text = "\n".join(lines[r["conv_id"]])
        if lines[r["conv_id"]]:
            assert digests[r["conv_id"]] == hashlib.sha256(text.encode()).hexdigest()
        found[r["conv_id"]] = (*(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")), text)
    return found


def odd_conversations(n, seed=2):
    rng = random.Random(seed)
    rows = [(None, 1, "user", "Kept under no id.", "x"), (None, 2, "assistant", "Yes.", "x")]
    for conv_id in range(n):
        for turn in range(rng.randint(1, 3)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = rng.choice(["Well then.", "No!", "no end", None, "", " \n", "Good?  ", "Ü."])
            rows.append((conv_id, rng.choice([turn, turn, turn * 2, None]), role, text, "x"))
    return rows


def test_repairs_equal_the_best_of_all_edits(spark):
    rows = odd_conversations(120)
    assert repaired(spark, rows) == expected(rows)


@pytest.mark.parametrize("size", [1, 2])
def test_blocks_do_not_change_the_result(spark, size):
    rows = odd_conversations(40, seed=6)
    assert repaired(spark, rows, block_turns=size, chunk_chars=5) == expected(rows)


def test_a_long_conversation_spans_partitions(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.", "x") for i in range(20_000) if i != 777]
    found = repaired(spark, rows + [(7, 20_000, "user", "Bye.", "x")] * 3)[7]
    assert found[:6] == (1, 0, 2, 0, 3, 10)
    assert found[6] == "K" * 777 + "I" + "K" * (20_000 - 778) + "KDDI"


def test_an_empty_table_gives_empty_ones(spark):
    report, messages = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == messages.collect() == message_digests(messages).collect() == []

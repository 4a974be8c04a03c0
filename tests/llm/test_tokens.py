import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tractwise.llm.packing import assign_sequences, plan_slots, text_encoder, token_ids, token_pieces
from tractwise.llm.token_counts import MergeCounter, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts: odd white space, special strings, accents, emoji, digits, very long runs.
TEXTS = [
    None, "", " ", "  ", "a", "Hello world", "  two  spaces   three ", "a\n b\n\n c \n d", "it's we'll 'tis don't",
    "x<|endoftext|>y <|endoftext|>", "<|endoftext|>", "naïve éÉ ñandú 漢字 かな 🙂🙂 👩‍👩‍👧", "12345 1,234.50 ½²", "tab\tand\x1cfile\x85next᠎ em",
    "a" * 5000, " " * 3000 + "end", "ab " * 4000, "\r\n\r\n x", "...!!! ???", " nbsp   x",
]
SCHEMA = "doc_id long, text string, extra string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def expected(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def random_texts(n=400, seed=1):
    rng = random.Random(seed)
    alphabet = ["the", "ing", "é", "z", " ", " ", "  ", "\n", "\t", "'s", ".", ",", "42", "漢", "\x1d", " ", "<|endoftext|>", "Q"]
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 30))) for _ in range(n)]


def test_counts_and_ids_equal_the_tokenizer_library(tokenizer):
    with open(PATH, encoding="utf-8") as f:
        model = f.read()
    counter, encoder = MergeCounter(model), text_encoder(model)
    for text in [*TEXTS, *random_texts()]:
        ids = expected(tokenizer, text)
        assert counter.count(text) == len(ids), repr(text)
        assert token_ids(encoder, text or "").tolist() == ids, repr(text)


def test_token_counts_of_odd_rows(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, "again", "x"), (None, "no id", "x")]
    got = sorted(map(tuple, token_counts(spark.createDataFrame(rows, SCHEMA), PATH, limit=100).collect()), key=str)
    want = [(i, len((t or "").encode()), n := len(expected(tokenizer, t)), n > 100) for i, t, _ in rows]
    assert got == sorted(want, key=str)
    assert token_counts(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def check_packing(rows, size):
    """Offsets are gapless from 0 and no sequence is over ``size``."""
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(filled)


def test_pieces_and_packing(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, *random_texts(60), "same text"] + ["same text"] * 300)]
    pieces = token_pieces(spark.createDataFrame(rows, SCHEMA), PATH, size=64).cache()
    packed = assign_sequences(pieces, size=64).collect()
    texts, by_doc = {i: t for i, t, _ in rows}, defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
    assert set(by_doc) == set(texts)
    for doc_id, found in by_doc.items():
        found.sort(key=lambda r: r["piece"])
        ids = [*expected(tokenizer, texts[doc_id]), 0]
        assert [r["start"] for r in found] == [sum(x["length"] for x in found[:k]) for k in range(len(found))]
        assert all(r["length"] == 64 for r in found[1:]) and (len(found) > 1) == (len(ids) > 64)
        assert np.frombuffer(b"".join(bytes(r["ids"]) for r in found), dtype="<u4").tolist() == ids
    total = sum(r["length"] for r in packed)
    assert check_packing(packed, 64) <= 1.02 * -(-total // 64) + 1
    empty = token_pieces(spark.createDataFrame([], SCHEMA), PATH)
    assert assign_sequences(empty).count() == 0


def one_by_one(lengths, size):
    """Best fit decreasing over single pieces; returns the number of sequences."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(room) if r >= length]
        if fitting:
            room[min(fitting, key=lambda i: room[i])] -= length
        else:
            room.append(size - length)
    return len(room)


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_best_fit_over_single_pieces(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 20, 64])
    lengths = [min(size, int(rng.expovariate(1 / (size / 3))) + 1) for _ in range(rng.choice([1, 50, 700]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    runs = plan_slots(counts, size)
    placed = []
    for length, want in counts.items():
        own = sorted((r for r in runs.tolist() if r[0] == length), key=lambda r: r[1])
        for (_, rank, first, each, offset), stop in zip(own, [r[1] for r in own[1:]] + [want]):
            placed += [{"sequence_id": first + k // each, "offset": offset + k % each * length, "length": length} for k in range(stop - rank)]
    assert len(placed) == len(lengths)
    assert check_packing(placed, size) == one_by_one(lengths, size)


def test_checksum_is_the_unsigned_crc32(spark):
    from pyspark.sql import functions as F

    data = np.array([50256, 0], dtype="<u4").tobytes()
    assert spark.createDataFrame([(data,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(data)


def test_rows_wait_for_their_slots_without_a_map(spark):
    pieces = spark.createDataFrame([(i, 0, 0, i % 60 + 1) for i in range(500)], "doc_id long, piece int, start long, length long")
    packed = assign_sequences(pieces, size=64)
    plans, waiting = [packed._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "ArrowEvalPython":
            waiting += [child.schema().simpleString() for child in below]
        plans += below
    assert waiting and not any("map<" in row for row in waiting)

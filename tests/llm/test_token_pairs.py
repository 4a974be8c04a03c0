"""Token alignments against a token-by-token version that uses the tokenizer libraries directly."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tractwise.llm.byte_bpe import byte_letters
from tractwise.llm.token_pairs import PairNumbers, align_tokens

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ends(tokens):
    at, out = 0, []
    for i, spelled in tokens:
        at += len(spelled)
        out.append((at, i))
    return out


def expected(texts):
    letters = {c: b for b, c in enumerate(byte_letters())}
    a_model = Tokenizer.from_file(BYTE_FILE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    rows, counts = [], Counter()
    for text in texts:
        a = b = []
        if text:
            coded = a_model.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
            b = [(i, bytes([int(t[3:5], 16)]) if b_model.is_byte(i) else t.replace("▁", " ").encode())
                 for i, t in ((i, b_model.id_to_piece(i)) for i in b_model.encode(text))]
            if not all(b"".join(t for _, t in x) == (" " + text).encode() for x in (a, b)):
                a = b = []
        a, b = ends(a), ends(b)
        links = [(i, j) for e, i in a for f, j in b if e == f]
        cuts = sorted({e for e, _ in a} & {f for f, _ in b})
        groups, low = [], 0
        for high in cuts:
            groups.append("|".join(",".join(str(i) for e, i in side if low < e <= high) for side in (a, b)))
            low = high
        counts.update(links)
        rows.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (a, b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for a, b, g, links, groups in rows
    ]


def texts_with_odd_ones():
    rng = random.Random(4)
    pieces = ["the", " ", "  ", "\n", "\t", "é", "ß", "▁", "<s>", "<|endoftext|>", "<0x41>", "12", "...", "中文", "\U0001f600", "é", "\x00", "naïve"]
    made = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(60)]
    return [None, "", " ", "a", "token " * 3000, "same text", "same text", *made]


def aligned(spark, texts, **sizes):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(5)
    return [tuple(r)[1:] for r in align_tokens(docs, BYTE_FILE, PIECE_FILE, **sizes).orderBy("doc_id").collect()]


def test_alignment_equals_one_made_token_by_token(spark):
    texts = texts_with_odd_ones()
    assert aligned(spark, texts) == expected(texts)


def test_slices_and_partial_sums_do_not_change_the_result(spark):
    texts = texts_with_odd_ones()[:20]
    assert aligned(spark, texts, slice_tokens=50, fan_in=2) == expected(texts)


def test_an_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, BYTE_FILE, PIECE_FILE).collect() == []


def test_pair_numbers_are_a_minimal_perfect_hash():
    pairs = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 20_000))
    numbers = PairNumbers(pairs)
    assert sorted(numbers.of(pairs)) == list(range(len(pairs)))
    try:
        numbers.of(np.array([(1 << 41) + 5]))
    except KeyError:
        return
    raise AssertionError("an unknown pair got a number")

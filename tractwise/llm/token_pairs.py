"""How the tokens of a byte-level and of a sentence-piece tokenizer line up, and how usual each pairing is.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the two tokens are linked
and a group of tokens closes. The token ids of all texts are stored once. A first reading counts how
often each pair of ids is linked: the distinct pairs get a minimal perfect hash, tasks add their counts
to plain vectors indexed by it, and the vectors are summed as a tree. A second reading aligns the texts
again and looks the counts up.

Of two tokens that end together one is a suffix of the other, so there are never more distinct
pairs than both vocabularies have bytes. This bounds the hash, the vectors and what is broadcast,
whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.byte_bpe import read_tokenizer_file
from tractwise.llm.packing import text_encoder
from tractwise.sources.stored import ScratchTables
from tractwise.sources.tables import read_table

#: Token ids that are aligned in one go, unless one text has more.
SLICE_TOKENS = 500_000
#: Counts per row of a count vector, and vectors that one step of the tree adds up.
BLOCK = 8192
FAN_IN = 16

_SPACE_PIECE = "▁"


def _id_type(lengths: np.ndarray) -> np.dtype:
    """The smallest type that holds every id of a vocabulary."""
    return np.min_scalar_type(len(lengths) - 1).newbyteorder("<")


class Vocabularies:
    """Both tokenizers with the byte lengths of their tokens; special strings in texts are plain text."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self._bytes = text_encoder(byte_json)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        n = self._pieces.get_piece_size()
        self._piece_bytes = [
            bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace(_SPACE_PIECE, " ").encode()
            for i, piece in enumerate(map(self._pieces.id_to_piece, range(n)))
        ]
        self.piece_lengths = np.array([len(b) for b in self._piece_bytes])
        #: Byte-level tokens have one letter for each byte.
        letters = {i: len(token) for token, i in json.loads(byte_json)["model"]["vocab"].items()}
        self.byte_lengths = np.array([letters.get(i, 0) for i in range(1 + max(letters))])
        self.id_types = tuple(_id_type(x) for x in (self.byte_lengths, self.piece_lengths))

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text after one space; none if it is null or empty or the pieces do not spell it."""
        if text:
            pieces = self._pieces.encode(text)
            if b"".join(map(self._piece_bytes.__getitem__, pieces)) == b" " + text.encode():
                ids = self._bytes.encode_to_numpy(" " + text, disallowed_special=())
                return ids.astype(self.id_types[0]), np.array(pieces, self.id_types[1])
        return np.zeros(0, self.id_types[0]), np.zeros(0, self.id_types[1])


@lru_cache(maxsize=1)
def _worker_vocabularies(byte_json: str, piece_model: bytes) -> Vocabularies:
    return Vocabularies(byte_json, piece_model)


class Alignment:
    """Tokens of several texts, one text after the other, and which of them end together."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], byte_lengths: np.ndarray, piece_lengths: np.ndarray):
        self.a_at, self.b_at = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
        self.a, self.b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        a_ends, b_ends = np.cumsum(byte_lengths[self.a]), np.cumsum(piece_lengths[self.b])
        ends = np.zeros((2, 1 + (a_ends[-1] if len(a_ends) else 0)), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        self.a_closes, self.b_closes = ends[1, a_ends], ends[0, b_ends]
        #: The linked pairs as one number each, and where each text's pairs start.
        self.pairs = self.a[self.a_closes] * len(piece_lengths) + self.b[self.b_closes]
        self.pairs_at = np.concatenate(([0], np.cumsum(self.a_closes)))[self.a_at]

    def groups(self) -> list[str]:
        """Each text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.cumsum(closes) - closes for closes in (self.a_closes, self.b_closes))
        a_before = np.concatenate(([0], np.flatnonzero(self.a_closes) + 1))
        b_before = np.concatenate(([0], np.flatnonzero(self.b_closes) + 1))
        parts = np.empty(len(self.a) + len(self.b), object)
        for ids, closes, at, end in (
            (self.a, self.a_closes, np.arange(len(self.a)) + b_before[a_group], "|"),
            (self.b, self.b_closes, np.arange(len(self.b)) + a_before[b_group + 1], ";"),
        ):
            for marks, mark in ((~closes, ","), (closes, end)):
                parts[at[marks]] = _numerals(mark, 1 + int(ids.max(initial=0)))[ids[marks]]
        bounds = self.a_at + self.b_at
        return ["".join(parts[i:j].tolist())[:-1] for i, j in zip(bounds, bounds[1:])]


_numeral_tables: dict[str, np.ndarray] = {}


def _numerals(mark: str, n: int) -> np.ndarray:
    """At least ``n`` numbers from 0, written out with ``mark`` after them."""
    if len(_numeral_tables.get(mark, ())) < n:
        _numeral_tables[mark] = np.array([f"{i}{mark}" for i in range(n)], object)
    return _numeral_tables[mark]


class PairNumbers:
    """A minimal perfect hash: each of n known pairs has its own number from 0 to n - 1.

    Every level gives the pairs that are still without a number a random slot each. Those alone in
    their slot stay there, the others go on to the next level; a pair's number is the rank of its slot.
    """

    def __init__(self, pairs: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, given = pairs, 0
        while len(left):
            slots = self._slots(left, len(self._levels), 2 * len(left))
            held = np.bincount(slots, minlength=2 * len(left)) == 1
            self._levels.append((held, np.cumsum(held) - 1 + given))
            given += int(held.sum())
            left = left[~held[slots]]
        self.pairs = np.zeros(len(pairs), np.int64)
        self.pairs[self._numbers(pairs)] = pairs

    @staticmethod
    def _slots(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (pairs.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * level)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, pairs: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(pairs), -1), np.arange(len(pairs))
        for level, (held, ranks) in enumerate(self._levels):
            slots = self._slots(pairs[left], level, len(held))
            found = held[slots]
            numbers[left[found]] = ranks[slots[found]]
            left = left[~found]
        return numbers

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The numbers of known pairs; a pair that is not known is an error."""
        numbers = self._numbers(pairs)
        if len(pairs) and not (len(self.pairs) and (numbers >= 0).all() and (self.pairs[numbers] == pairs).all()):
            raise KeyError("a pair of tokens without a number")
        return numbers


def _slices(batches, vocabularies: tuple[np.ndarray, np.ndarray], most: int):
    """(doc ids, alignment) for consecutive rows of stored token ids."""

    def aligned(batch, start, stop):
        a, b = (
            [np.frombuffer(x, _id_type(lengths)) for x in batch.column(c)[start:stop].to_pylist()]
            for c, lengths in zip(("a_ids", "b_ids"), vocabularies)
        )
        return batch.column("doc_id")[start:stop], Alignment(a, b, *vocabularies)

    for batch in batches:
        start = tokens = 0
        for i, size in enumerate(batch.column("n").to_pylist()):
            if tokens and tokens + size > most:
                yield aligned(batch, start, i)
                start, tokens = i, 0
            tokens += size
        if start < batch.num_rows:
            yield aligned(batch, start, batch.num_rows)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _sum_vectors(vectors: DataFrame, parts: int, fan_in: int) -> DataFrame:
    """Add up (block, part, counts) with equal blocks, ``fan_in`` parts at a time."""

    def add(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, part, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "part", "counts"))):
                counts = np.frombuffer(counts, np.int64)
                sums[block, part] = sums[block, part] + counts if (block, part) in sums else counts
        columns = list(zip(*((block, part, counts.tobytes()) for (block, part), counts in sums.items()))) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["block", "part", "counts"]
        )

    while parts > 1:
        parts = -(-parts // fan_in)
        joined = vectors.select("block", (F.col("part") % parts).cast("int").alias("part"), "counts")
        vectors = joined.repartition("block", "part").mapInArrow(add, joined.schema)
    return vectors


def pair_counts(
    tokens: DataFrame, vocabularies: tuple[np.ndarray, np.ndarray], scratch: ScratchTables, slice_tokens: int, fan_in: int
) -> tuple[PairNumbers, np.ndarray]:
    """The number of every pair that is linked in stored token ids, and how often each one is."""

    def count(batches):
        pairs, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for _, alignment in _slices(batches, vocabularies, slice_tokens):
            found, n = np.unique(alignment.pairs, return_counts=True)
            pairs, counts, held = [*pairs, found], [*counts, n], held + len(found)
            if held > slice_tokens:
                pairs, counts = ([x] for x in _summed(pairs, counts))
                held = 0
        columns = _summed(pairs, counts)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pair", "n"])

    partial = scratch.store(tokens.mapInArrow(count, "pair long, n long"), "token_pair_counts")
    numbers = PairNumbers(partial.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64))
    shared = tokens.sparkSession.sparkContext.broadcast(numbers)

    def vector(batches):
        sums = np.zeros(-(-len(shared.value.pairs) // BLOCK) * BLOCK, np.int64)
        for batch in batches:
            np.add.at(sums, shared.value.of(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        blocks = [(i, row.tobytes()) for i, row in enumerate(sums.reshape(-1, BLOCK)) if row.any()]
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in blocks], pa.int32()), pa.array([part] * len(blocks), pa.int32()), pa.array([c for _, c in blocks], pa.binary())],
            ["block", "part", "counts"],
        )

    vectors = partial.mapInArrow(vector, "block int, part int, counts binary")
    total = np.zeros(-(-len(numbers.pairs) // BLOCK) * BLOCK, np.int64)
    for row in _sum_vectors(vectors, max(2, partial.rdd.getNumPartitions()), fan_in).collect():
        total[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] += np.frombuffer(row["counts"], np.int64)
    return numbers, total[: len(numbers.pairs)]


def align_tokens(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    scratch: ScratchTables | None = None,
    slice_tokens: int = SLICE_TOKENS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align the tokens of every text under a byte-level and a sentence-piece tokenizer.

    Returns doc_id, n_a and n_b (tokens of each), n_groups, n_links, n_best (links whose pair is the
    most frequent one of its sentence-piece token in all texts, ties included), count_sum (over
    links, how often their pair is linked in all texts) and groups (``a1,a2|b1;a3|b2,b3``, ids in order).

    Null and empty texts, and texts that the pieces do not spell exactly, have no tokens: zeros and an
    empty string. Repeated rows count and are returned each; null ids give a row too. Columns other
    than ``doc_id`` and ``text`` are ignored. Tables that the job stores on its way go to ``scratch``.
    """
    spark = docs.sparkSession
    scratch = scratch or ScratchTables()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    byte_json = read_tokenizer_file(spark, byte_file)
    piece_model = bytes(spark.read.format("binaryFile").load(piece_file).first()["content"])
    models = spark.sparkContext.broadcast((byte_json, piece_model))

    def tokenize(batches):
        vocabularies = _worker_vocabularies(*models.value)
        for batch in batches:
            start, size, ids = 0, 0, []
            for i, text in enumerate(batch.column("text"), 1):
                ids.append(vocabularies.ids(text.as_py()))
                size += len(ids[-1][0])
                if size > slice_tokens or i == batch.num_rows:
                    columns = [pa.array([x[k].tobytes() for x in ids], pa.binary()) for k in (0, 1)]
                    sizes = pa.array([len(a) + len(b) for a, b in ids], pa.int64())
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:i], sizes, *columns], ["doc_id", "n", "a_ids", "b_ids"])
                    start, size, ids = i, 0, []

    tokens = docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, n long, a_ids binary, b_ids binary")
    tokens = scratch.store(tokens, "aligned_token_ids")

    both = Vocabularies(byte_json, piece_model)
    vocabularies = both.byte_lengths, both.piece_lengths
    numbers, counts = pair_counts(tokens, vocabularies, scratch, slice_tokens, fan_in)
    highest = np.zeros(len(both.piece_lengths), np.int64)
    piece_of = numbers.pairs % len(both.piece_lengths)
    np.maximum.at(highest, piece_of, counts)
    known = spark.sparkContext.broadcast((numbers, counts, counts == highest[piece_of]))

    def look_up(batches):
        numbers, counts, best = known.value
        for doc_id, found in _slices(batches, vocabularies, slice_tokens):
            at = numbers.of(found.pairs)
            sums = [np.concatenate(([0], np.cumsum(x[at])))[found.pairs_at] for x in (best, counts)]
            links = np.diff(found.pairs_at)
            columns = [np.diff(found.a_at), np.diff(found.b_at), links, links, *map(np.diff, sums)]
            yield pa.RecordBatch.from_arrays(
                [doc_id, *(pa.array(c, pa.int64()) for c in columns), pa.array(found.groups(), pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    return tokens.mapInArrow(
        look_up, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )


def document_token_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignments of all documents under the 50k byte-level and the 32k piece vocabulary; a digest stands for the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))

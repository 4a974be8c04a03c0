"""How probable texts are under a recurrent language model and under plain word frequencies.

The model's vocabulary is the commonest words. Any other word is "a rare word" to it, times the
word's share among all rare words, so every text has a proper probability. Word counts come from
all training texts; counts of words that are not among the commonest ones reach the texts in a join.

Texts are turned into the network's numbers once and stored so. The network reads every training text once
and whole. Each round takes its share of the texts: tasks start from the same weights, learn from the
texts of their partition, and the weights are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.gated_network import LANES, RATE, GatedModel
from tractwise.llm.word_hash import word_hashes
from tractwise.sources.stored import stored_table
from tractwise.sources.tables import read_table

#: Words the network tells apart, and words whose counts every task holds.
VOCABULARY = 2000
COMMON = 1 << 16
#: Rounds of learning, each on other texts.
ROUNDS = 8
#: With more training words the network reads more texts side by side, up to a limit.
LANE_WORDS = 64_000
MOST_LANES = 256
END = np.uint64(0)
_END, _RARE = 0, 1
#: Weights are averaged in blocks of so many.
_BLOCK = 4096
#: What is summed up over a text's words.
_SUMS = ["n_tokens", "n_common", "n_rare", "common", "common_rare"]
_SUM_TYPES = "n_tokens long, n_common long, n_rare long, common double, common_rare double"


def count_words(docs: DataFrame) -> DataFrame:
    """Stored (word, n): how often each word hash, and the end of a text, occurs in all texts."""

    def count(batches):
        for batch in batches:
            found = [word_hashes(t.as_py()) for t in batch.column("text")]
            words, n = np.unique(np.concatenate([*found, np.full(len(found), END)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long")
    return stored_table(rows.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


class WordTable:
    """The commonest words, their number in the network and the log10 of their smoothed counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        """Words come commonest first, the end of a text not among them."""
        self.mass = total + 0.1 * (distinct + 1)
        number = np.where(np.arange(len(words)) < VOCABULARY, np.arange(len(words)) + 2, _RARE)
        self.size = 2 + int((number != _RARE).sum())
        order = np.argsort(words)
        self.words, self.number, self.counts = words[order], number[order], np.log10(counts[order] + 0.1)
        self.own_mass = float((counts[: self.size - 2] + 0.1).sum())

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands in the table, and whether it does."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def numbers(self, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The network's sequence for a text whose words have these ``places``, closed by its end."""
        return np.append(np.where(known, self.number[at] if len(self.words) else 0, _RARE), _END).astype(self.dtype)

    @property
    def dtype(self) -> np.dtype:
        """The smallest type that holds all numbers."""
        return np.min_scalar_type(self.size)


def _numbered_texts(docs: DataFrame, training: Column, table: WordTable) -> DataFrame:
    """Stored texts as the network's ``sequence``, with sums over their common words and the hashes of all others (``tail``).

    ``turn`` is the round that learns from a text, NULL where it is not a training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def number(batches):
        table = shared.value
        for batch in batches:
            rows, sequences, tails = [], [], []
            for text in batch.column("text"):
                hashes = word_hashes(text.as_py())
                at, known = table.places(hashes)
                numbers = table.numbers(at, known)
                held = table.counts[at[known]] if known.any() else np.zeros(0)
                rare = numbers[:-1][known] == _RARE
                rows.append((len(numbers), int(known.sum()), int((numbers == _RARE).sum()), float(held.sum()), float(held[rare].sum())))
                sequences.append(numbers.tobytes())
                tails.append(hashes[~known].view(np.int64))
            types = (pa.int64(),) * 3 + (pa.float64(),) * 2
            sums = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
            columns = [batch.column("doc_id"), batch.column("turn"), *sums, pa.array(sequences, pa.binary()), pa.array(tails, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "turn", *_SUMS, "sequence", "tail"])

    turn = F.when(training, F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).cast("int")).alias("turn")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, turn int, {_SUM_TYPES}, sequence binary, tail array<long>"
    rows = docs.select("doc_id", turn, "text").mapInArrow(number, schema)
    return stored_table(rows.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")


def _learned_weights(texts: DataFrame, dtype: np.dtype, network: GatedModel, lanes: int, rate: float) -> np.ndarray:
    """The network's weights after each task learned from its texts, averaged by the words they learned from."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def learn(batches):
        network = shared.value.copy()
        sequences = (np.frombuffer(s.as_py(), dtype) for batch in batches for s in batch.column("sequence"))
        if n := network.fit(sequences, lanes, rate):
            flat = network.flat()
            parts = [flat[at : at + _BLOCK].tobytes() for at in range(0, len(flat), _BLOCK)]
            columns = [pa.array(range(len(parts)), pa.int32()), pa.array([n] * len(parts), pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "n", "weights"])

    def average(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for block, n, weights in zip(*(batch.column(c).to_pylist() for c in ("block", "n", "weights"))):
                own = sums.setdefault(block, [0, 0.0])
                own[0] += n
                own[1] = own[1] + n * np.frombuffer(weights, np.float32).astype(np.float64)
        means = [(total / n).astype(np.float32).tobytes() for n, total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["block", "weights"])

    learned = texts.select("sequence").mapInArrow(learn, "block int, n long, weights binary").repartition("block")
    blocks = {r["block"]: r["weights"] for r in learned.mapInArrow(average, "block int, weights binary").collect()}
    shared.destroy()
    return np.frombuffer(b"".join(blocks[k] for k in sorted(blocks)), np.float32)


def fit_network(texts: DataFrame, table: WordTable, words: int) -> GatedModel:
    """A network that has learned from all numbered texts that have a turn; these hold so many ``words``."""
    network = GatedModel(table.size, _END)
    lanes = min(MOST_LANES, max(LANES, words // LANE_WORDS))
    for n in range(ROUNDS if words else 0):
        weights = _learned_weights(texts.where(F.col("turn") == n), table.dtype, network, lanes, RATE * min(1.0, 1.2 - n / ROUNDS))
        if len(weights):
            network = network.copy(weights)
    return network


def text_likelihoods(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every whole text; ``training`` says which rows the models learn from.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (smoothed word frequencies) and score
    (the network). The end of a text counts as a token; null and blank texts are that token alone. Without
    training rows nothing is known and both scores rest on smoothing. Repeated rows each give a
    row; other columns are ignored. ``doc_id`` is never null.
    """
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = count_words(learned)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == 0, F.col("n"))), F.lit(0))).first()
    common = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    table = WordTable(words, common["n"].to_numpy(np.int64), total[0], total[1])
    ends = int(total[2])
    end_count = float(np.log10(ends + 0.1))
    rare_mass = float(np.log10(max(0.1, table.mass - table.own_mass - (ends + 0.1 if ends else 0))))
    texts = _numbered_texts(docs, training, table)
    network, dtype = fit_network(texts, table, int(total[0])), table.dtype
    shared = spark.sparkContext.broadcast(network)

    def score(batches):
        for batch in batches:
            sequences = [np.frombuffer(s.as_py(), dtype) for s in batch.column("sequence")]
            kept = batch.drop_columns("sequence")
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(shared.value.score(sequences))], [*kept.schema.names, "network"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.select("row", "doc_id", *_SUMS, "sequence")
    scored = stored_table(scored.mapInArrow(score, f"row long, doc_id {id_type}, {_SUM_TYPES}, network double"), "network_scores")
    tail = texts.select("row", F.explode("tail").alias("word")).join(counts, "word", "left")
    found = F.coalesce("n", F.lit(0))
    tail = tail.groupBy("row").agg(F.sum(F.log10(found + 0.1)).alias("tail"), F.count("n").alias("n_tail"))
    from_tail = F.coalesce(tail["tail"], F.lit(0.0))
    return scored.join(tail, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_tail", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(total[0])).cast("long").alias("train_tokens"),
        (F.col("common") + from_tail + end_count - F.col("n_tokens") * float(np.log10(table.mass))).alias("base_score"),
        (F.col("network") + F.col("common_rare") + from_tail - F.col("n_rare") * rare_mass).alias("score"),
    )


def is_held_out(docs: DataFrame) -> Column:
    """A tenth of all documents, by a checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by models that nine tenths of them train."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scores = text_likelihoods(docs, ~is_held_out(docs))
    return scores.select("doc_id", is_held_out(scores).alias("held_out"), *scores.columns[1:])

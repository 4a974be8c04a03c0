"""Toxic spans and toxicity scores of texts by a linear-chain conditional random field.

Every word of a text is either plain or toxic. The field weighs a word's features (its letters and
its beginning, so that inflected forms are recognised too) and whether the word before it is toxic.
Forward and backward passes give each word's probability of being toxic. Words above one half are the
offending spans; the expected number of toxic words, against the text's length, makes the text's score.

Labels exist for texts only. Words to learn from are labelled by what sets toxic texts apart: a
feature counts as a mark if its share of toxic texts is too high to be chance among so many features,
and the words of toxic texts that carry a mark are the toxic ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.tables import read_table

#: Labelled texts to learn from: at most so many toxic and so many clean ones, of at most so many characters.
TOXIC_TEXTS = 2000
CLEAN_TEXTS = 6000
TEXT_CHARS = 8000
#: Steps of learning, their size and the pull of weights towards zero.
STEPS = 60
RATE = 0.3
DECAY = 1e-4
RUN_WORDS = 32
#: Bytes of text that are tagged in one go, unless one text has more.
SLICE_BYTES = 8_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_FILTER_BITS = 20


def _folded(text: str | None) -> bytes:
    """The text in lower case with as many characters as before."""
    lower = (text or "").lower()
    if len(lower) != len(text or ""):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.encode("utf-8", "surrogatepass")


class Words:
    """The words (runs of letters) of several texts, one text after the other, and their features."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + bytes(16)
        raw = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(_LETTER[raw].view(np.int8), prepend=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.texts = np.searchsorted(self.text_starts, self.starts, "right") - 1
        sizes = self.ends - self.starts
        runs = np.ndarray((len(raw) - 7,), "<u8", self.data, strides=(1,))
        first = runs[self.starts]
        second = runs[np.minimum(self.starts + 8, len(runs) - 1)] & _FIRST_BYTES[np.clip(sizes - 8, 0, 8)]
        whole = (first & _FIRST_BYTES[np.minimum(sizes, 8)]) + (second + sizes.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        beginnings = [first & _FIRST_BYTES[np.minimum(sizes, n)] for n in (4, 6)]
        self.features = np.stack([self._mixed(x, kind) for kind, x in enumerate((whole, *beginnings))])

    @staticmethod
    def _mixed(x: np.ndarray, kind: int) -> np.ndarray:
        x = (x + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def telling_features(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Features that toxic texts have more often than chance explains, ascending.

    The measure is the likelihood ratio of a shared rate against two rates; its limit grows with the
    number of features, so that hardly any passes by accident.
    """
    found, counts = [], []
    for kind in words.features:
        order = np.lexsort((words.texts, kind))
        kind, texts = kind[order], words.texts[order]
        once = np.flatnonzero((np.diff(kind, prepend=~kind[:1]) != 0) | (np.diff(texts, prepend=-1) != 0))
        features, first, n = np.unique(kind[once], return_index=True, return_counts=True)
        of_toxic = np.add.reduceat(toxic[texts[once]], first) if len(first) else first
        found.append(features)
        counts.append(np.stack([of_toxic, n - of_toxic]))
    features, counts = np.concatenate(found), np.concatenate(counts, axis=1).astype(float)
    sizes = np.array([[toxic.sum()], [len(toxic) - toxic.sum()]], float)
    if not sizes.all() or not len(features):
        return np.zeros(0, np.uint64)
    with np.errstate(divide="ignore", invalid="ignore"):
        shared = counts.sum(axis=0) / sizes.sum()
        ratio = sum(
            np.where(n > 0, n * np.log(n / (sizes * p)), 0).sum(axis=0)
            for n, p in ((counts, shared), (sizes - counts, 1 - shared))
        )
    more = counts[0] / sizes[0] > counts[1] / sizes[1]
    return np.sort(features[more & (ratio > np.log(len(features)))])


class ToxicField:
    """Weights of the field: one per telling feature, one for any toxic word, one for two in a row."""

    def __init__(self, features: np.ndarray):
        self.features, self.weights = features, np.zeros(len(features) + 2)
        self.weights[-2] = -5.0
        self.scale = np.zeros(3)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[features >> np.uint64(64 - _FILTER_BITS)] = True

    def marks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(word, feature) for every telling feature of every word, by word."""
        pairs = []
        for kind in words.features:
            at = np.flatnonzero(self._filter[kind >> np.uint64(64 - _FILTER_BITS)])
            feature = np.searchsorted(self.features, kind[at])
            held = self.features[np.minimum(feature, len(self.features) - 1)] == kind[at] if len(at) else at.astype(bool)
            pairs.append(np.stack([at[held], feature[held]]))
        word, feature = np.concatenate(pairs, axis=1)
        order = np.lexsort((feature, word))
        return word[order], feature[order]

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray) -> ToxicField:
        """Learn from whole texts and their labels (0 or 1)."""
        words = Words([_folded(t) for t in texts])
        field = cls(telling_features(words, toxic))
        if len(field.features):
            field._learn(words, toxic)
            field._learn_scale(texts, toxic)
        return field

    def _learn(self, words: Words, toxic: np.ndarray) -> None:
        """Gradient steps on the likelihood of the word labels, over runs of words side by side.

        Runs without any marked word are all alike, so one stands for them all.
        """
        word, feature = self.marks(words)
        used, run = np.unique(word // RUN_WORDS, return_inverse=True)
        times = np.append(np.ones(len(used)), -(-len(words.texts) // RUN_WORDS) - len(used))
        cell = word % RUN_WORDS, run
        grid = np.zeros((RUN_WORDS, len(times)))
        grid[cell] = toxic[words.texts[word]]
        seen = np.append(np.bincount(feature, grid[cell], len(self.features)), [grid.sum(), (grid[1:] * grid[:-1]).sum()])
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, STEPS + 1):
            stay, odds = np.exp(self.weights[-1]), np.full(grid.shape, self.weights[-2])
            np.add.at(odds, cell, self.weights[feature])
            odds = np.exp(np.minimum(odds, 30))
            before, after, pairs = odds.copy(), np.ones_like(odds), 0.0
            for t in range(1, RUN_WORDS):
                before[t] *= (1 + stay * before[t - 1]) / (1 + before[t - 1])
            for t in range(RUN_WORDS - 1, 0, -1):
                q, r = odds[t] * after[t], before[t - 1]
                after[t - 1] = (1 + stay * q) / (1 + q)
                pairs += float(times @ (r * stay * q / (1 + q + r + r * stay * q)))
            chance = before * after / (1 + before * after)
            expected = np.append(np.bincount(feature, chance[cell], len(self.features)), [chance.sum(axis=0) @ times, pairs])
            gradient = (seen - expected) / len(toxic) - DECAY * self.weights
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            self.weights += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def _learn_scale(self, texts: list[str], toxic: np.ndarray) -> None:
        """Newton steps of a logistic regression from toxic and all words of a text to its label."""
        x = np.array([self._evidence(expected, n) for expected, n, _ in self._tagged(texts)])
        for _ in range(25):
            p = 1 / (1 + np.exp(-(x @ self.scale)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3) / 10
            self.scale = self.scale + np.linalg.solve(curve, x.T @ (toxic - p) - self.scale / 10)

    @staticmethod
    def _evidence(expected: float, words: int) -> tuple[float, float, float]:
        return float(np.log(expected + 0.01)), float(np.log(words + 1)), 1.0

    def chances(self, odds: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Probability of being toxic for the marked words of one text.

        ``odds`` are the words' own odds, ``gaps`` the unmarked words before each and after the last.
        All unmarked words are alike, so a run of them is one power of a two-by-two matrix.
        """
        plain, stay = np.exp(self.weights[-2]), np.exp(self.weights[-1])
        step = np.array([[1.0, plain], [1.0, stay * plain]])
        values, vectors = np.linalg.eig(step)
        inverse, top = np.linalg.inv(vectors), np.abs(values).max()
        runs = [(vectors * (values / top) ** gap) @ inverse for gap in gaps]
        link = np.array([[1.0, 1.0], [1.0, stay]])
        forward, state = [], np.array([1.0, 0.0])
        for own, run in zip(odds, runs):
            state = (state @ run) @ link * (1.0, own)
            state /= state.sum()
            forward.append(state)
        found, state = np.empty(len(odds)), runs[-1].sum(axis=1)
        for i in range(len(odds) - 1, -1, -1):
            both = forward[i] * state
            found[i] = both[1] / both.sum()
            state = runs[i] @ (link @ (state * (1.0, odds[i])))
            state /= state.sum()
        return np.clip(found, 0, 1)

    def _tagged(self, texts: list[str | None]) -> list[tuple[float, int, list[dict]]]:
        """(expected number of toxic words, number of words, spans) of each text."""
        words = Words([_folded(t) for t in texts])
        results: list[tuple[float, int, list[dict]]] = [(0.0, n, []) for n in np.bincount(words.texts, minlength=len(texts)).tolist()]
        word, feature = self.marks(words)
        marked, first = np.unique(word, return_index=True)
        if not len(marked):
            return results
        odds = np.exp(np.minimum(np.add.reduceat(self.weights[feature], first), 30 - self.weights[-2]) + self.weights[-2])
        of_text = words.texts[marked]
        bounds = np.searchsorted(words.texts, [of_text, of_text + 1])
        for at in np.split(np.arange(len(marked)), np.flatnonzero(np.diff(of_text)) + 1):
            begin, end = bounds[0, at[0]], bounds[1, at[0]]
            chances = self.chances(odds[at], np.diff([begin - 1, *marked[at], end]) - 1)
            i = of_text[at[0]]
            results[i] = (float(chances.sum()), int(end - begin), self._spans(words, i, marked[at], chances))
        return results

    def tag(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """(score, spans) of each text."""
        if not len(self.features):
            return [(0.0, [])] * len(texts)
        return [
            (float(1 / (1 + np.exp(-np.dot(self._evidence(expected, n), self.scale)))), spans)
            for expected, n, spans in self._tagged(texts)
        ]

    @staticmethod
    def _spans(words: Words, text: int, marked: np.ndarray, chances: np.ndarray) -> list[dict]:
        """Runs of words that are rather toxic than not, in characters of the text."""
        spans: list[dict] = []
        last = None
        for word, chance in zip(marked[chances >= 0.5].tolist(), chances[chances >= 0.5].tolist()):
            if last is not None and word == last + 1:
                spans[-1] |= {"end": int(words.ends[word]), "chance": max(chance, spans[-1]["chance"])}
            else:
                spans.append({"start": int(words.starts[word]), "end": int(words.ends[word]), "chance": chance})
            last = word
        begin = at = int(words.text_starts[text])
        characters = 0
        for span in spans:
            for edge in ("start", "end"):
                characters += len(words.data[at : span[edge]].decode("utf-8", "surrogatepass"))
                at = span[edge]
                span[edge] = characters
        return spans


def labelled_texts(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """The texts to learn from with their labels; which of many are taken depends on their ids alone.

    Few enough ids are chosen among the labels to be sent to all tasks. A text with several labels
    is toxic if one of them says so; null labels, ids and texts are left out.
    """
    rated = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sizes = docs.select("doc_id", F.length("text").alias("size")).where(F.col("size").between(1, TEXT_CHARS))
    rated = rated.join(sizes.select("doc_id").distinct(), "doc_id")
    chosen = None
    for toxic, limit in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS)):
        some = rated.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        chosen = some if chosen is None else chosen.unionByName(some)
    taken = docs.where(F.length("text").between(1, TEXT_CHARS)).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = taken.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id").collect()
    return [r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64)


def tag_toxic_spans(docs: DataFrame, field: ToxicField) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start, end, chance; characters, end excluded) of every whole text.

    Null and empty texts, texts without letters and texts without any telling word have no spans and a low
    score; without toxic and clean texts to learn from every score is 0. Repeated rows and null ids each give a row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))

    def tag(batches):
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch.column("text"):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > SLICE_BYTES:
                    found, texts, size = found + shared.value.tag(texts), [], 0
            found += shared.value.tag(texts) if texts else []
            columns = [pa.array([s for s, _ in found], pa.float64()), pa.array([s for _, s in found], spans_type)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        tag, f"doc_id {id_type}, score double, spans array<struct<start: long, end: long, chance: double>>"
    )


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents by a field that learns from labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    field = ToxicField.fit(*labelled_texts(docs.where(~is_held_out(F.col("doc_id"))), read_table(spark, base_dir, "labels")))
    return tag_toxic_spans(docs, field).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )

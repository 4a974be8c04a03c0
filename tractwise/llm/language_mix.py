"""Language identification as a mixture: which languages a text holds, and in which proportions.

Each language is a distribution over byte trigrams. A text is explained by a weighted sum of a few
of them; expectation-maximisation finds the weights. Languages join the mixture one at a time, as
long as each raises the text's log-likelihood by more than a penalty that grows with its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.tables import read_table

BUCKETS = 1 << 16
SMOOTHING = 0.1
#: Log-likelihood that a further language must add for each unit of log(trigrams); trigrams overlap, hence above 1.
PENALTY = 4.0
STEPS = 25
CHUNK_BYTES = 1 << 20
UNKNOWN = "und"

_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket of byte trigrams occurs in a whole text; ASCII other than letters counts as blank."""
    data = b" " + text.encode("utf-8", "surrogatepass").translate(_LETTERS) + b" "
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, max(1, len(data) - 2), CHUNK_BYTES):
        raw = np.frombuffer(data[start : start + CHUNK_BYTES + 2], dtype=np.uint8).astype(np.uint32)
        grams = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        grams = grams[(grams & 0xFFFF) != 0x2020]  # blanks after blanks say nothing
        counts += np.bincount((grams * np.uint32(2654435761)) >> 16, minlength=BUCKETS)
    return counts


def count_by_language(labelled: DataFrame) -> DataFrame:
    """Trigram counts (lang, bucket, n) over every row with a ``lang`` and a ``text``."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                counts = trigram_counts(text.as_py())
                totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int32()), pa.array(counts[buckets])],
                ["lang", "bucket", "n"],
            )

    rows = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    return rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Smoothed trigram probabilities per language; one row of half a megabyte for each language learned."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + SMOOTHING
        self.probability = (smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy()

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Learn from all labelled rows; only sums per language and bucket reach the driver."""
        table = count_by_language(labelled).toArrow()
        languages = sorted(set(table["lang"].to_pylist()))
        counts = np.zeros((len(languages), BUCKETS))
        rows = np.array([languages.index(x) for x in table["lang"].to_pylist()], dtype=np.int64)
        counts[rows, table["bucket"].to_numpy().astype(np.int64)] = table["n"].to_numpy()
        return cls(languages, counts)

    def proportions(self, text: str) -> dict[str, float]:
        """The languages of a text with their shares, which add up to 1; empty if nothing was learned."""
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        if not self.languages or not len(seen):
            return {}
        n, chance = counts[seen].astype(float), self.probability[seen]
        total = n.sum()
        single = n @ np.log(chance)
        chosen, shares = [int(single.argmax())], np.ones(1)
        best, mix = single.max(), chance[:, chosen[0]]
        while len(chosen) < len(self.languages):
            gain = (n / mix) @ chance  # above the total where a little of a language would help
            gain[chosen] = 0
            other = int(gain.argmax())
            if gain[other] <= total:
                break
            own, weights = chance[:, [*chosen, other]], np.append(shares * 0.8, 0.2)
            for _ in range(STEPS):
                weights = weights * ((n / (own @ weights)) @ own) / total
            likelihood = n @ np.log(own @ weights)
            if likelihood - best <= PENALTY * np.log(total + 1):
                break
            chosen, shares, best, mix = [*chosen, other], weights, likelihood, own @ weights
        return {self.languages[k]: float(w) for k, w in zip(chosen, shares)}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every whole text: all columns of ``docs``, then lang_pred and score, its share.

    A text that is null or has no letter is ``und`` with score 0, and so is any text if the model has
    no language. Of languages with equal shares the one found first stays. Repeated rows each give
    a row; columns called lang_pred or score are replaced. Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        shares = [shared.value.proportions(t) or {UNKNOWN: 0.0} for t in texts]
        best = [max(s.items(), key=lambda x: x[1]) for s in shares]
        return pd.DataFrame(best, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    readable = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    found = predict(F.when(readable, F.col("text")).otherwise(""))
    return docs.select(*kept, found.alias("_found"), readable.alias("_readable")).select(
        *kept,
        F.when(F.col("_readable"), F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_readable"), F.least(F.col("_found.score"), F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def is_held_out(docs: DataFrame):
    """A quarter of all documents, by a checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of all documents, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = LanguageModel.fit(docs.where(~is_held_out(docs)))
    rows = docs.select("doc_id", "text", is_held_out(docs).alias("held_out"))
    return identify_languages(rows, model).drop("text")

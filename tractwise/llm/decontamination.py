"""Finding passages of test questions and answers inside documents.

All windows of ten words of the benchmark items go into one Aho-Corasick automaton over word
numbers. A document is read once: its words become numbers (0 for words that no item has), the
automaton reports every window that occurs, and word places lead back to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.stored import stored_table
from tractwise.sources.tables import read_table

WINDOW_WORDS = 10
#: Windows per automaton, about 100 bytes of worker memory for each word of them.
WINDOWS_PER_PASS = 50_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters ``a`` to ``z`` and all characters beyond ASCII."""
    return (text or "").encode("utf-8").translate(_FOLD).split()


def item_windows(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """Every run of ``size`` words; the whole item if it is shorter; nothing without words."""
    words = folded_words(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _passes(items: DataFrame, size: int, limit: int):
    """The benchmark in blocks of about ``limit`` windows: window to the ids of the items that have it."""
    block: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        for window in item_windows(text, size):
            block[window].add(item_id)
        if len(block) >= limit:
            yield dict(block)
            block.clear()
    yield dict(block)


def _automaton(windows: dict[tuple[bytes, ...], set[str]]):
    numbers = {word: n for n, word in enumerate(sorted({w for window in windows for w in window}), 1)}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, items in windows.items():
        automaton.add_word(tuple(numbers[w] for w in window), (len(window), sorted(i for i in items if i is not None)))
    automaton.make_automaton()
    return numbers, automaton


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges [first, end) in order, those that overlap or touch as one."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character places [start, end) in the original text of ranges of words."""
    if not ranges:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    return [(places[first][0], places[end - 1][1]) for first, end in ranges]


def benchmark_passages(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """For each document: n_words, hits (word ranges), spans (character ranges) and the ids of items found.

    Ranges are arrays of {first, end}, the end not included. The benchmark is taken block by block
    so that no automaton exceeds its bound; documents flow through the blocks in one job. Null and
    empty texts have no words and no hits; repeated documents each give a row; items without
    words, and null item ids, are never reported as found, though words of the latter count as hit.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ranges = "array<struct<first:int,end:int>>"
    arrow_ranges = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    names = ["doc_id", "text", "n_words", "hits", "spans", "items"]
    rows = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(ranges).alias("hits"),
        F.array().cast(ranges).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    structs = lambda pairs: [{"first": a, "end": b} for a, b in pairs]

    def scan(windows, last):
        def run(batches):
            numbers, automaton = _automaton(windows)
            for batch in batches:
                counts, hits, spans, found = [], [], [], []
                for text, before, known in zip(
                    batch.column("text"), batch.column("hits").to_pylist(), batch.column("items").to_pylist()
                ):
                    words = folded_words(text.as_py())
                    own, ids = [(r["first"], r["end"]) for r in before], set(known)
                    if windows and words:
                        for end, (length, having) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
                            own.append((end + 1 - length, end + 1))
                            ids.update(having)
                    own = _joined(own)
                    counts.append(len(words))
                    hits.append(structs(own))
                    spans.append(structs(_spans(text.as_py(), own)) if last and own else [])
                    found.append(sorted(ids))
                texts = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text")
                columns = [pa.array(counts, pa.int64()), pa.array(hits, arrow_ranges), pa.array(spans, arrow_ranges)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), texts, *columns, pa.array(found, pa.list_(pa.string()))], names
                )

        return run

    passes = list(_passes(items, size, windows_per_pass))
    for n, windows in enumerate(passes, 1):
        rows = rows.mapInArrow(
            scan(windows, n == len(passes)),
            f"doc_id {id_type}, text string, n_words long, hits {ranges}, spans {ranges}, items array<string>",
        )
    return rows.drop("text")


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of words, of words inside benchmark passages and of items found."""
    found = benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, in their own columns; ``doc_id`` is never null."""
    found = benchmark_passages(docs, items).where(F.size("hits") > 0).select("doc_id")
    return docs.join(stored_table(found, "contaminated_documents"), "doc_id", "left_anti").select(docs.columns)

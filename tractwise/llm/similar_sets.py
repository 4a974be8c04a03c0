"""Groups of documents whose sets of five-word shingles are similar, found by a size-aware exact join.

Two sets with a Jaccard similarity of at least t share an element among the rarest few of each: all
but the t-th part of its size. Large sets therefore enter the inverted lists of these elements. For
small sets, which have few and mostly common elements, pairs of elements are enumerated instead,
which only sets with two of them in common share. The boundary is where pairs stop being cheaper
than scanning lists. How rare an element is comes from a table of counters over all documents.

A list is not expanded into all its pairs. Its members first meet the list's most central set;
then only members of groups that are still apart meet, if a bound on their difference lets them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.components import connected_components
from tractwise.llm.word_hash import run_hashes, word_hashes
from tractwise.sources.stored import ScratchTables, stored_table
from tractwise.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Counters of how often elements occur; elements share counters, which affects speed and not results.
COUNTER_BITS = 20
_BLOCK = 1 << 15
#: Bits that tell for each part of a set whether it has an odd number of elements there.
_PARITY_BITS = 1024
#: Inverted lists much longer than that are dealt out in parts.
LIST_ROWS = 100_000
#: So many sets meet a common other one in a task.
GROUP_SETS = 1000


def _set_id(elements: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return int(run_hashes(np.array([elements.sum(), len(elements), np.bitwise_xor.reduce(elements)], np.uint64), 3)[0].view(np.int64))


def _parity(elements: np.ndarray) -> np.ndarray:
    odd = np.bincount((elements & np.uint64(_PARITY_BITS - 1)).astype(np.int64), minlength=_PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_profiles(docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Stored rows of two kinds: one per document, and blocks of counters of each task's elements."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_shingles", "set_id", "parity", "block", "counts"]

    def profile(batches):
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        id_arrow = None
        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            sizes, ids, parities = [], [], []
            for text in batch.column("text"):
                elements = run_hashes(word_hashes(text.as_py()), SHINGLE_WORDS)
                np.add.at(counters, (elements >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
                sizes.append(len(elements))
                ids.append(_set_id(elements) if len(elements) else None)
                parities.append(_parity(elements) if len(elements) else None)
            n = batch.num_rows
            columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(parities, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        if id_arrow is not None:
            blocks = [b.tobytes() for b in counters.reshape(-1, _BLOCK)]
            n = len(blocks)
            nothing = [pa.nulls(n, t) for t in (id_arrow, pa.int64(), pa.int64(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(n), pa.int32()), pa.array(blocks, pa.binary())], names)

    schema = f"doc_id {id_type}, n_shingles long, set_id long, parity array<long>, block int, counts binary"
    return scratch.store(docs.select("doc_id", "text").mapInArrow(profile, schema), "shingle_profiles")


def element_counts(profiles: DataFrame) -> np.ndarray:
    """The counters of all tasks added up; their number is fixed by ``COUNTER_BITS``."""

    def add(frames):
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, counts in zip(frame["block"], frame["counts"]):
                own = np.frombuffer(counts, dtype=np.int32).astype(np.int64)
                totals[block] = totals[block] + own if block in totals else own
        for block, counts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["block", "counts"]).to_pandas()

    blocks = profiles.where("block is not null").select("block", "counts").repartition("block")
    total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for row in blocks.mapInPandas(add, "block int, counts binary").collect():
        total[row["block"] * _BLOCK : (row["block"] + 1) * _BLOCK] = np.frombuffer(row["counts"], dtype=np.int64)
    return total


def prefix_size(n: int, percent: int = PERCENT) -> int:
    """How many of its rarest elements a set of ``n`` needs, so that a similar set has one of them in common."""
    return n - -(-n * percent // 100) + 1


def pair_boundary(counts: np.ndarray, percent: int = PERCENT) -> int:
    """The largest set for which enumerating pairs costs no more than scanning the lists of its rare elements.

    A set with p rare elements has p * (p + 1) / 2 pairs, against p lists whose length is taken from the
    elements that are as rare as a prefix's, less what other elements add to their counters.
    """
    if not counts.sum():
        return 0
    ordered = np.sort(counts)
    typical = ordered[np.searchsorted(np.cumsum(ordered), counts.sum() * (100 - percent) / 100)]
    length = max(1.0, typical - counts.mean())
    n = 1
    while prefix_size(n + 1, percent) + 1 <= 2 * length:
        n += 1
    return n


def list_keys(elements: np.ndarray, counts: np.ndarray, boundary: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The lists that a set enters: their keys, and how often their elements occur."""
    n, limit = len(elements), (1 << 20) - 1
    often = counts[(elements >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    ranked = np.minimum(often, limit).astype(np.uint64) << np.uint64(44) | elements & np.uint64((1 << 44) - 1)
    ranked = np.sort(ranked)[: prefix_size(n, percent) + 1]
    keys, heads = [], []
    if n >= -(-(boundary + 1) * percent // 100):  # large, or small enough a step below to resemble a large one
        keys.append(ranked[: prefix_size(n, percent)])
        heads.append(keys[0])
    if n <= boundary:
        first, second = np.triu_indices(len(ranked), 1)
        keys.append(ranked[first] * np.uint64(0x9E3779B97F4A7C15) ^ ranked[second])
        heads.append(ranked[first])
    return np.concatenate(keys), np.concatenate(heads) >> np.uint64(44)


def _postings(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(key, part, parts, set_id) for every list that a document's set enters."""
    shared = docs.sparkSession.sparkContext.broadcast((counts, pair_boundary(counts), 2 * counts.mean() + LIST_ROWS))

    def enter(batches):
        counts, boundary, long_list = shared.value
        for batch in batches:
            keys, sets, parts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            seen = set()
            for text in batch.column("text"):
                elements = run_hashes(word_hashes(text.as_py()), SHINGLE_WORDS)
                if not len(elements) or (name := _set_id(elements)) in seen:
                    continue
                seen.add(name)
                own, often = list_keys(elements, counts, boundary)
                keys.append(own)
                sets.append(np.full(len(own), name))
                parts.append(np.where(often > long_list, often // LIST_ROWS + 1, 1).astype(np.int32))
            columns = [np.concatenate(keys).view(np.int64), np.concatenate(sets), np.concatenate(parts)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "set_id", "parts"])

    rows = docs.select("text").mapInArrow(enter, "key long, set_id long, parts int")
    return rows.withColumn("part", F.pmod("set_id", F.col("parts")))


def _may_be_similar(a: str, b: str) -> Column:
    """False only where sizes and parities prove that two sets differ too much."""
    n = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(_PARITY_BITS // 64)), F.lit(0))
    least = F.greatest(F.abs(F.col(f"{a}.n_shingles") - F.col(f"{b}.n_shingles")), differ)
    return (100 + PERCENT) * least <= (100 - PERCENT) * n


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The pairs (a, b) of a stored table whose sets are similar, by their elements in full.

    The text of each b goes to its a. An a with many of them is copied to several tasks.
    """
    groups = scratch.store(pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("parts")), "set_groups")
    centres = groups.select("a", F.col("a").alias("set_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = pairs.join(groups, "a").select("a", F.col("b").alias("set_id"), F.pmod("b", F.col("parts")).cast("int").alias("part"))
    wanted = centres.union(others).join(sets.select("set_id", "doc_id"), "set_id")
    wanted = scratch.store(wanted, "sets_to_compare")
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").select("a", "part", "set_id", "text")
    texts = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("set_id"))

    def compare(batches):
        centre, x = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, b, text in zip(batch.column("a").to_pylist(), batch.column("set_id").to_pylist(), batch.column("text")):
                y = run_hashes(word_hashes(text.as_py()), SHINGLE_WORDS)
                own = len(y) > 0 and _set_id(y) == b  # false for another text under the same doc_id
                if own and a == b:
                    centre, x = a, y
                common = len(np.intersect1d(x, y, assume_unique=True)) if own and a != b and a == centre else -1
                keep.append(common >= 0 and 100 * common >= PERCENT * (len(x) + len(y) - common))
            found = batch.select(["a", "set_id"]).filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays(found.columns, ["a", "b"])

    return scratch.store(texts.mapInArrow(compare, "a long, b long"), "similar_sets")


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to: doc_id, n_shingles, component_id.

    Words are separated by ASCII white space, A-Z are lower-cased. A text with fewer than five words
    is one shingle; null and blank texts have none and are alone. ``component_id`` is the smallest
    doc_id that can be reached over pairs of at least 80 per cent similarity. A row without doc_id links no
    documents, but belongs to the group of those with the same text, if there are any. Repeated rows each give a row; other
    columns are ignored.
    """
    scratch = ScratchTables()
    profiles = shingle_profiles(docs, scratch)
    documents = profiles.where("block is null").select("doc_id", "n_shingles", "set_id", "parity")
    by_list = Window.partitionBy("key", "part")
    several = (F.col("parts") > 1) | (F.min("set_id").over(by_list) != F.max("set_id").over(by_list))
    entered = _postings(docs, element_counts(profiles)).withColumn("several", several).where("several")
    lists = scratch.store(entered.select("key", "part", "set_id").distinct().select("key", "set_id"), "shingle_lists")

    degree = lists.groupBy("set_id").agg(F.count("*").alias("lists"))
    first = F.min(F.struct("doc_id", "n_shingles", "parity")).alias("s")
    own = documents.where("set_id is not null and doc_id is not null").join(degree, "set_id").groupBy("set_id", "lists").agg(first)
    sets = scratch.store(own.select("set_id", "lists", "s.*"), "sets_in_lists")
    members = lists.join(sets.select("set_id", "lists"), "set_id")
    centres = scratch.store(
        members.groupBy("key").agg(F.max(F.struct("lists", "set_id")).alias("m")).select("key", F.col("m.set_id").alias("centre")),
        "list_centres",
    )
    pairs = lists.join(centres, "key").where("set_id <> centre")
    pairs = pairs.select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct()
    near = pairs.join(sets.alias("s"), F.col("a") == F.col("s.set_id")).join(
        sets.alias("t"), (F.col("b") == F.col("t.set_id")) & _may_be_similar("s", "t")
    )
    links = _similar(scratch.store(near.select("a", "b"), "set_pairs"), sets, docs, scratch)

    grouped = connected_components(links, scratch)
    label = F.coalesce("component", "set_id")
    members = lists.join(grouped, lists["set_id"] == grouped["node"], "left").select("key", "set_id", label.alias("component"))
    members = scratch.store(members, "list_members")
    central = centres.join(grouped, centres["centre"] == grouped["node"], "left")
    central = central.select("key", F.coalesce("component", "centre").alias("main"))
    apart = scratch.store(members.join(central, "key").where("component <> main").join(sets, "set_id"), "sets_apart")
    mixed = members.join(apart.select("key").distinct(), "key", "left_semi").join(sets, "set_id")
    met = apart.alias("s").join(
        mixed.alias("t"),
        (F.col("s.key") == F.col("t.key")) & (F.col("s.component") != F.col("t.component")) & _may_be_similar("s", "t"),
    )
    ends = F.array_sort(F.array(F.struct("s.lists", "s.set_id"), F.struct("t.lists", "t.set_id")))
    met = met.select(ends[1]["set_id"].alias("a"), ends[0]["set_id"].alias("b")).distinct()
    more = _similar(scratch.store(met, "set_pairs"), sets, docs, scratch)
    edges = more.union(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")))
    grouped = connected_components(edges, scratch)

    joined = documents.select("doc_id", "n_shingles", "set_id").join(grouped, F.col("set_id") == F.col("node"), "left")
    joined = stored_table(joined.select("doc_id", "n_shingles", label.alias("component")), "document_components")
    scratch.clear()
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id")).where("component is not null")
    return joined.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(read_table(spark, base_dir, "documents"))

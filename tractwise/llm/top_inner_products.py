"""Exact search for the highest inner products, block by block.

Candidates lie in blocks by ranges of their ids. A block's largest and smallest value in each
dimension bound what any of its vectors can score. For each query the blocks are taken from the
highest bound down, until no bound reaches the score of the query's k-th best vector so far.
Slabs of blocks meet groups of queries in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.sources.stored import stored_table
from tractwise.sources.tables import read_table

K = 20
BLOCK_ROWS = 256
BLOCKS_PER_SLAB = 64
QUERIES_PER_GROUP = 1024
#: Integers up to here are exact in 64-bit floating point.
_EXACT = 2**53


def quantised(vector: list[float], scale: float) -> np.ndarray:
    """floor(scale * x) of each component as 64-bit integers; beyond 2**62 they stay there."""
    return np.clip(np.floor(scale * np.asarray(vector, dtype=np.float64)), -(2.0**62), 2.0**62).astype(np.int64)


def _blocks(vectors: DataFrame, rows: int, scale: float) -> DataFrame:
    """Vectors in id order in blocks of at most ``rows``: block number, ids and quantised components as bytes."""

    def build(frames):
        for frame in frames:
            for start in range(0, len(frame), rows):
                part = frame.iloc[start : start + rows]
                own = [quantised(v, scale) for v in part["vector"]]
                matrix = np.zeros((len(own), max(map(len, own))), dtype=np.int64)
                for row, v in zip(matrix, own):
                    row[: len(v)] = v
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "n": [len(own)], "data": [matrix.tobytes()]})

    ranged = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    built = ranged.mapInPandas(build, "ids binary, n int, data binary")
    return built.withColumn("block", F.monotonically_increasing_id())


def _matrix(frame: pd.DataFrame, width: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    ids = [np.frombuffer(x, dtype=np.int64) for x in frame["ids"]]
    found = []
    for n, data in zip(frame["n"], frame["data"]):
        own = np.frombuffer(data, dtype=np.int64).reshape(n, -1)
        found.append(np.pad(own, ((0, 0), (0, width - own.shape[1]))))
    return ids, found


def best_of_blocks(query_ids, queries, block_ids, blocks, k):
    """(query row, candidate id, score) of the ``k`` best candidates per query, ties to the smaller id."""
    largest = max(1, *(int(abs(b).max(initial=0)) for b in (queries, *blocks)))
    kind = np.float64 if largest * largest * queries.shape[1] < _EXACT else np.int64
    queries, blocks = queries.astype(kind), [b.astype(kind) for b in blocks]
    high, low = np.stack([b.max(axis=0) for b in blocks]), np.stack([b.min(axis=0) for b in blocks])
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    kth = np.full(len(queries), np.iinfo(np.int64).min, dtype=kind)
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind))
    for turn in range(len(blocks)):
        taken = order[:, turn]
        active = np.flatnonzero(bound[np.arange(len(queries)), taken] >= kth)
        if not len(active):
            break
        found = [best]
        for b in np.unique(taken[active]):
            rows = active[taken[active] == b]
            scores = queries[rows] @ blocks[b].T
            own = (scores >= kth[rows, None]) & (block_ids[b][None, :] != query_ids[rows, None])
            r, c = np.nonzero(own)
            found.append((rows[r], block_ids[b][c], scores[r, c]))
        row, ids, score = map(np.concatenate, zip(*found))
        by = np.lexsort((ids, -score, row))
        row, ids, score = row[by], ids[by], score[by]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kth[row[place == k - 1]] = score[place == k - 1]
        best = row[place < k], ids[place < k], score[place < k]
    return best


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = K, scale: float = 64.0) -> DataFrame:
    """For each query the ``k`` candidates with the highest integer inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector``, an array of numbers. Components are floor(scale * x); a
    shorter vector counts as filled up with zeros. Vectors that are null, empty or hold null or
    non-finite components, and rows without an id, take no part; no query finds its own id.
    Scores beyond 64 bits wrap around. Each pair of query group and slab of blocks is one
    bounded task; what they find is merged per query.
    """
    finite = lambda v: F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = lambda df: df.select("vec_id", F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite(F.col("vector"))
    )
    spread = lambda parts: F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = stored_table(_blocks(usable(candidates), BLOCK_ROWS, scale), "vector_blocks")
    asked = stored_table(_blocks(usable(queries), QUERIES_PER_GROUP, scale), "query_blocks")
    slabs = -(-held.count() // BLOCKS_PER_SLAB)
    groups = asked.count()
    if not slabs or not groups:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    left = asked.withColumns({"group": spread(groups), "slab": every(slabs)})
    right = held.withColumns({"slab": spread(slabs), "group": every(groups)})

    def search(asked_rows: pd.DataFrame, held_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked_rows) or not len(held_rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        width = max(len(d) // (8 * n) for f in (asked_rows, held_rows) for n, d in zip(f["n"], f["data"]))
        query_ids, matrices = _matrix(asked_rows, width)
        query_ids = np.concatenate(query_ids)
        row, ids, score = best_of_blocks(query_ids, np.concatenate(matrices), *_matrix(held_rows, width), k)
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids, "score": score.astype(np.int64)})

    found = (
        left.groupBy("group", "slab")
        .cogroup(right.groupBy("group", "slab"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)

"""Packing token sequences of a fixed size with as little room left over as best fit allows.

Lengths are whole numbers up to the sequence size, so the plan needs only how many pieces there
are of each length: best fit runs over these counts, longest first, and yields a few thousand runs
of planned slots however many pieces there are. Each piece then takes the slot that has its rank
among the pieces of its length.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.byte_bpe import PIECE_PATTERN, SpecialStrings, byte_letters, read_tokenizer_file
from tractwise.sources.stored import stored_table
from tractwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of the tokenizer file, special strings inside texts included.

    The file's vocabulary must list merged tokens in the order of their merges, as byte-level
    vocabularies do: an id is then a merge rank too. Each worker process builds one.
    """
    model = json.loads(tokenizer_json)["model"]
    merged = [model["vocab"][m.replace(" ", "", 1) if isinstance(m, str) else "".join(m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary is not in merge order")
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    special = SpecialStrings(tokenizer_json).ids
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The unsigned 32-bit token ids of a whole text."""
    return encoder.encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``size`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids (little-endian 32-bit
    numbers). Only documents above ``size`` are cut; all their pieces but the first are full. A null
    text counts as empty and gives the end id alone; repeated rows each give their pieces.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(docs.sparkSession, tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        encoder = text_encoder(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(encoder, text.as_py() or "").astype("<u4").tobytes() + end
                n = len(ids) // 4
                first = (n - 1) % size + 1
                for piece, stop in enumerate(range(first, n + 1, size)):
                    start = max(0, stop - size)
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
            columns = list(zip(*rows)) or [[]] * 5
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit over a histogram of lengths, longest first.

    Each row is a run of slots for one length: (length, rank of the first piece, first sequence,
    pieces per sequence, offset of the first piece in each sequence). Sequences that are filled
    alike stay together as (first sequence, how many), so the work depends on ``size`` alone.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, space = counts[length], 0, length
        while left:
            if space == size and not room[size]:
                room[size].append((sequences, -(-left // (size // length))))
                sequences += room[size][0][1]
            if not room[space]:
                space += 1
                continue
            first, many = room[space].pop()
            each = space // length
            filled = min(many, left // each)
            for take, share in ((filled, each), (int(filled < many), min(each, left - filled * each))):
                if take and share:
                    runs.append((length, rank, first, share, size - space))
                    room[space - share * length].append((first, take))
                    first, many, rank, left = first + take, many - take, rank + take * share, left - take * share
            if many:
                room[space].append((first, many))
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces; every other column stays.

    ``pieces`` has doc_id, piece and length (1 to ``size``). Ranks are taken within random slices
    of the table and moved on by what earlier slices hold of the same length, so a length that
    most pieces share is spread over all slices. At most ``size`` counts reach the driver.
    """
    spark = pieces.sparkSession
    slices = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(slices)).cast("int"))
    counts = stored_table(sliced.groupBy("_slice", "length").agg(F.count("*").alias("_n")), "packing_counts")

    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = plan_slots(histogram, size)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    keys = runs[:, 0] * (1 << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, length.to_numpy() * (1 << 44) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame(
            {"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * run[:, 0]}
        )

    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .groupBy("_slice")
        .agg(F.map_from_entries(F.collect_list(F.struct("length", "_before"))).alias("_before"))
    )
    within = Window.partitionBy("_slice", "length").orderBy("doc_id", "piece", "start")
    # ranks come after the join, so rows wait for their slots with one number and not with their slice's whole map
    return (
        sliced.repartition("_slice")
        .join(before, "_slice")
        .withColumn("_before", F.col("_before")[F.col("length")])
        .withColumn("_rank", F.row_number().over(within) - 1)
        .withColumn("_slot", slot("length", F.col("_rank") + F.col("_before")))
        .select(*pieces.columns, "_slot.sequence_id", "_slot.offset")
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in as few 2048-token sequences as best fit finds; a checksum stands for each piece's ids."""
    docs = read_table(spark, base_dir, "documents")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return assign_sequences(stored_table(checked, "token_pieces"))

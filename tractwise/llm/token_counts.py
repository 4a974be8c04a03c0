"""Token counts by byte-pair merging, without producing the tokens.

Each word starts as one symbol per byte. A heap holds the ranks of all adjacent pairs that the
tokenizer may merge, a doubly linked list holds the symbols; the lowest-ranked pair merges first.
A word's count is its number of bytes less its merges. Words repeat, so each worker remembers
the counts of the chunks it met last (see ``ChunkMemory``).
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.byte_bpe import PIECE_PATTERN, ChunkMemory, SpecialStrings, byte_letters, chunks, read_tokenizer_file
from tractwise.sources.tables import read_table

MEMORY = 400_000
TOKEN_LIMIT = 1024

_PIECES = regex.compile(PIECE_PATTERN)


class MergeCounter:
    """Number of tokens per chunk of text; chunks not seen before are merged on first use."""

    def __init__(self, tokenizer_json: str):
        merges = json.loads(tokenizer_json)["model"]["merges"]
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self._letters = byte_letters()
        self._special = SpecialStrings(tokenizer_json)
        self._known = ChunkMemory(lambda chunk: self._pieces(" " + chunk), MEMORY)

    def merged(self, piece: str) -> int:
        """Tokens of one piece of the split pattern."""
        symbols = [self._letters[b] for b in piece.encode("utf-8")]
        count, ranks = len(symbols), self._ranks
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        end = len(symbols)
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if symbols[left] is None or right == end or ranks.get((symbols[left], symbols[right])) != rank:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left] += symbols[right]
            symbols[right] = None
            after[left] = after[right]
            count -= 1
            if after[left] != end:
                before[after[left]] = left
                if (new := ranks.get((symbols[left], symbols[after[left]]))) is not None:
                    heapq.heappush(heap, (new, left))
            if before[left] >= 0 and (new := ranks.get((symbols[before[left]], symbols[left]))) is not None:
                heapq.heappush(heap, (new, before[left]))
        return count

    def _pieces(self, text: str) -> int:
        return sum(map(self.merged, _PIECES.findall(text)))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for a null or empty one."""
        total = 0
        for i, part in enumerate(self._special.parts(text or "")):
            if i % 2:
                total += 1
            elif part:
                first, *rest = chunks(part)
                total += self._pieces(first) + sum(map(self._known.__getitem__, rest))
        return total


@lru_cache(maxsize=1)
def _worker_counter(tokenizer_json: str) -> MergeCounter:
    """One counter per worker process, so that later tasks find what earlier ones have merged."""
    return MergeCounter(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    Columns other than ``doc_id`` and ``text`` are ignored. A null or empty text has 0 bytes and 0
    tokens; repeated rows and null ids each give a row. No text is cut.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(docs.sparkSession, tokenizer_file))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))

    def count(batches):
        counter = _worker_counter(model.value)
        for batch in batches:
            counted = pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), counted], ["doc_id", "n_bytes", "n_tokens"]
            )

    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return token_counts(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes the session, the documents that its predecessor kept and the folder of the other
tables; all stages but the last return documents in their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.decontamination import without_benchmark_passages
from tractwise.llm.language_mix import UNKNOWN, LanguageModel, identify_languages
from tractwise.llm.line_templates import drop_recurring_lines
from tractwise.llm.packing import assign_sequences, token_pieces
from tractwise.llm.similar_sets import similar_documents
from tractwise.sources.stored import stored_table
from tractwise.sources.tables import read_table

#: The main language must hold at least this share of a text.
MAIN_SHARE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents mainly in one known language; texts without letters go."""
    found = identify_languages(docs, LanguageModel.fit(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_SHARE)).select(docs.columns)


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those with nothing else go."""
    kept = drop_recurring_lines(docs).where((F.col("dropped_lines") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones."""
    others = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(stored_table(others, "near_duplicates"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents with their places in 2048-token sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return assign_sequences(stored_table(token_pieces(docs, tokenizer), "token_pieces"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, base_dir), f"pipeline_{name}")
    return docs

"""Dropping lines that recur across documents, whatever their variable fields hold.

Lines go down a tree of fixed depth: number of words, then the first words, where a word with a
digit counts as variable. Within a leaf, a word is a variable field too if far fewer lines have it at
its place than share most of the line's other words; what remains is the line's template. Of a template that several documents share, the
first line stays and all others go. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.stored import ScratchTables, stored_table
from tractwise.sources.tables import read_table

LEADING_WORDS = 3
#: A template counts when at least so many words, and such a share of all words, are no variable fields.
FIXED_WORDS = 5
FIXED_SHARE = 0.7
MIN_DOCUMENTS = 2

_NUMBER = "0"


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that may count, with its place, words, leaf and variant; every number in it reads 0."""
    masked = F.regexp_replace(F.replace("text", F.lit("  "), F.lit(" ")), r"\d+", _NUMBER)
    numbers = lambda line: F.length(line) - F.length(F.replace(line, F.lit(_NUMBER), F.lit("")))
    parsed = F.transform(
        F.split(masked, "\n", -1),
        lambda line: F.struct(
            F.trim(line).alias("masked"), F.size(F.split(F.trim(line), " ")).alias("n_words"), numbers(line).alias("numbers")
        ),
    )
    fixed = F.col("line.n_words") - F.col("line.numbers")
    return (
        docs.select("doc_id", F.posexplode(parsed).alias("line_no", "line"))
        .where((fixed >= FIXED_WORDS) & (fixed >= FIXED_SHARE * F.col("line.n_words")))
        .select(
            "doc_id", "line_no", "line.n_words", "line.masked",
            F.xxhash64("line.n_words", F.substring_index("line.masked", " ", LEADING_WORDS)).alias("leaf"),
            F.xxhash64("line.masked").alias("variant"),
        )
    )


def _templates(docs: DataFrame, lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(leaf, variant, template) of every variant in leaves that hold more than one."""
    place = F.min(F.struct("doc_id", "line_no")).alias("at")
    variants = scratch.store(lines.groupBy("leaf", "variant").agg(place), "line_variants")
    mixed = variants.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1").select("leaf")
    wanted = scratch.store(variants.join(mixed, "leaf").select("at.doc_id", "at.line_no"), "lines_to_compare")
    texts = docs.join(wanted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    variants = _lines(texts).join(wanted, ["doc_id", "line_no"], "left_semi")
    variants = variants.dropDuplicates(["leaf", "variant"])
    words = variants.select("leaf", "variant", "n_words", F.posexplode(F.split("masked", " ")).alias("place", "word"))
    words = scratch.store(
        words.select("leaf", "variant", "n_words", "place", F.xxhash64("leaf", "place", "word").alias("word"),
                     F.contains("word", F.lit(_NUMBER)).alias("variable")),
        "line_words",
    )
    words = words.where("not variable")
    shared = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    found = words.join(shared, "word").groupBy("leaf", "variant", "n_words").agg(
        F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("words")
    )
    # So many lines share the least common of the words that a template must have
    needed = F.greatest(F.lit(FIXED_WORDS), F.ceil(FIXED_SHARE * F.col("n_words"))).cast("int")
    found = found.withColumn("needed", needed).where(F.size("words") >= F.col("needed"))
    found = found.withColumn("lines", F.element_at("words", F.col("needed"))["n"])
    fixed = F.filter("words", lambda w: 2 * w["n"] > F.col("lines"))
    template = F.xxhash64("leaf", F.array_sort(F.transform(fixed, lambda w: w["word"])))
    return found.select("leaf", "variant", template.alias("template"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Stored (doc_id, line_nos) of the lines to drop: all but the first of each template in several documents."""
    scratch = ScratchTables()
    lines = scratch.store(_lines(docs).select("doc_id", "line_no", "leaf", "variant"), "lines")
    found = lines.join(_templates(docs, lines, scratch), ["leaf", "variant"], "left").select(
        "doc_id", "line_no", F.coalesce("template", "variant").alias("template")
    )
    found = scratch.store(found, "line_templates")
    first = F.min(F.struct("doc_id", "line_no"))
    per_document = found.groupBy("template", "doc_id").agg(F.min("line_no").alias("line_no"))
    recurring = (
        per_document.groupBy("template")
        .agg(first.alias("first"), F.count("*").alias("n"))
        .where(F.col("n") >= MIN_DOCUMENTS)
        .select("template", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"))
    )
    other = (F.col("doc_id") != F.col("first_doc")) | (F.col("line_no") != F.col("first_line"))
    dropped = found.join(scratch.store(recurring, "recurring_templates"), "template").where(other)
    dropped = stored_table(dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos")), "dropped_lines")
    scratch.clear()
    return dropped


def _kept(text: Column, dropped: Column) -> Column:
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, n: ~F.array_contains(dropped, n)), "\n")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, ``text`` without the lines whose template recurs, and dropped_lines.

    A document keeps its row even if no line is left; its text is then empty. Lines with fewer than
    ``FIXED_WORDS`` fixed words, blank ones among them, always stay. Null texts stay null. ``doc_id`` is never
    null; rows with the same doc_id count as one document. The first line of a template is
    that of the smallest doc_id. A column called dropped_lines is replaced.
    """
    kept = [c for c in docs.columns if c != "dropped_lines"]
    gone = recurring_lines(docs).select("doc_id", F.col("line_nos").alias("_gone")).hint("merge")
    joined = docs.select(*kept).join(gone, "doc_id", "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_kept(F.col("text"), F.col("_gone")))
    counted = F.coalesce(F.when(F.col("_gone").isNotNull(), F.size("_gone")), F.lit(0)).cast("long")
    return joined.select(*(text.alias(c) if c == "text" else c for c in kept), counted.alias("dropped_lines"))


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the lines that earlier documents have already."""
    return drop_recurring_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))

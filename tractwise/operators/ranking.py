"""Dense global positions without an unpartitioned window.

A ``row_number()`` over the whole table runs in a single task. Here the rows
are range-partitioned on the sort order, numbered within their partition and checkpointed, so every
partition holds a contiguous, fixed stretch of the order, and a prefix sum over the per-partition counts (one row per partition)
turns local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.sources.storage import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: the row's place in ``order`` (which must be a total order), from ``start``.

    Rows are shuffled once: each takes its number within its sorted partition as the partition is written.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("__at", F.monotonically_increasing_id()).checkpoint(eager=True)
    # The number's upper bits name the partition, its lower 33 bits count the rows within it.
    part, within = F.shiftright("__at", 33), F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(part.alias("part")).agg((F.max(within) + 1).alias("n")).orderBy("part").collect()
    offsets, running = [], start
    for part_number, n in counts:
        offsets.append((part_number, running))
        running += n
    table = F.broadcast(spark.createDataFrame(offsets, "__part long, __off long"))
    joined = ordered.join(table, part == F.col("__part"))
    return joined.withColumn(name, (F.col("__off") + within).cast("long")).drop("__at", "__part", "__off")


def dense_codes(df: DataFrame, column: str, name: str = "code") -> DataFrame:
    """``(column, name)``: each distinct non-NULL value with its 0-based rank in the column's own type."""
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return global_positions(distinct, [F.col(column).asc()], name, start=0).withColumn(name, F.col(name).cast("int"))


def encode_column(df: DataFrame, column: str, codes: DataFrame, name: str | None = None) -> DataFrame:
    """Replace ``column`` (or add ``name``) by its code from ``codes``; NULL and unseen values get -1."""
    name = name or column
    lookup = codes.withColumnRenamed(column, "__val").withColumnRenamed(codes.columns[1], "__code")
    joined = df.join(lookup, F.col(column) == F.col("__val"), "left")
    coded = F.coalesce(F.col("__code"), F.lit(-1)).cast("int")
    if name == column:
        cols = [coded.alias(column) if c == column else F.col(c) for c in df.columns]
        return joined.select(*cols)
    return joined.select(*[F.col(c) for c in df.columns], coded.alias(name))


def declared_codes(column: Column, order: Sequence) -> Column:
    """0-based position of the value in a declared level order; NULL or unlisted values get -1."""
    expr = None
    for i, level in enumerate(order):
        expr = (F.when if expr is None else expr.when)(column == F.lit(level), F.lit(i))
    return (expr.otherwise(F.lit(-1)) if expr is not None else F.lit(-1)).cast("int")


def codes_per_group(df: DataFrame, column: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    """Replace ``column`` (or add ``name``) by its 0-based rank among the distinct values of its own group.

    Meant for categorical columns: the ranking runs over the distinct
    (group, value) pairs only. NULL gets -1.
    """
    name = name or column
    levels = df.select(*by, column).filter(F.col(column).isNotNull()).distinct()
    ranked = levels.withColumn("__code", (F.dense_rank().over(Window.partitionBy(*by).orderBy(column)) - 1).cast("int"))
    ranked = ranked.withColumnRenamed(column, "__val")
    cond = F.col(column) == F.col("__val")
    for b in by:
        ranked = ranked.withColumnRenamed(b, f"__by_{b}")
        cond = cond & df[b].eqNullSafe(F.col(f"__by_{b}"))
    joined = df.join(ranked, cond, "left")
    coded = F.coalesce(F.col("__code"), F.lit(-1)).cast("int")
    if name == column:
        return joined.select(*[coded.alias(c) if c == column else df[c] for c in df.columns])
    return joined.select(*[df[c] for c in df.columns], coded.alias(name))

"""Exact quantiles and moments of many columns at once, each row read as it is.

Doubles are turned into whole numbers that sort alike. The first pass counts the leading bits of all
columns side by side, so the ranks of the wanted quantiles name a few runs of numbers with equal leading
bits. Further passes count the next bits within those runs only, and once a run is small enough all
its remaining bits. After at most four passes every wanted value is known to the last bit. Ties are counted, never
listed.

Groups, columns and fractions must be few, as in a report: their counts per task and the ranks between the passes are
kept by group. :func:`summarise_columns` says when they are not, and callers then stack the columns
(see :mod:`quantiles`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from tractwise.operators.columns import quoted

#: Most groups that a summary keeps side by side.
MOST_GROUPS = 1000
#: Bits counted per pass, and the run length from which on all remaining bits are counted.
PASS_BITS = 16
SMALL_RUN = 200_000

_SIGN = np.uint64(1 << 63)
_COUNTS = "part int, at long, n long, mean double, squares double, low double, high double"


def sortable(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of ``x``; NaN comes last, both zeros are equal."""
    bits = (np.where(np.isnan(x), np.nan, x) + 0.0).view(np.uint64)
    return np.where(bits & _SIGN, ~bits, bits | _SIGN)


def from_sortable(number: int) -> float:
    """The double that :func:`sortable` turned into ``number``."""
    bits = number ^ int(_SIGN) if number & int(_SIGN) else ~number & (1 << 64) - 1
    return float(np.array([bits], np.uint64).view(np.float64)[0])


def _group_numbers(batch: pa.RecordBatch, by: Sequence[str], numbers: Mapping[tuple, int]) -> np.ndarray:
    """The number of each row's group."""
    codes, combined = [], np.zeros(batch.num_rows, np.int64)
    for name in by:
        coded = pc.dictionary_encode(batch.column(name), null_encoding="encode")
        codes.append(coded.dictionary.to_pylist())
        combined = combined * len(codes[-1]) + coded.indices.to_numpy(zero_copy_only=False)
    found, at = np.unique(combined, return_inverse=True)
    known = []
    for code in found.tolist():
        key = []
        for values in reversed(codes):
            code, i = divmod(code, len(values))
            key.append(values[i])
        known.append(numbers[tuple(reversed(key))])
    return np.array(known, np.int64)[at]


def _columns_by_group(batches, by, numbers, columns) -> Iterator[tuple[int, np.ndarray]]:
    """(part, values without nulls) for every group and column of every batch; a part is a column of a group."""
    for batch in batches:
        groups = _group_numbers(batch, by, numbers)
        order = np.argsort(groups, kind="stable")
        present, starts = np.unique(groups[order], return_index=True)
        for i in range(len(columns)):
            column = batch.column(f"c{i}")
            valid = column.is_valid().to_numpy(zero_copy_only=False)[order]
            values = column.to_numpy(zero_copy_only=False)[order]
            for group, own, is_value in zip(present.tolist(), np.split(values, starts[1:]), np.split(valid, starts[1:])):
                yield group * len(columns) + i, own[is_value]


def _merged(a: tuple, b: tuple) -> tuple:
    """(n, mean, squared deviations, low, high) of two sets together."""
    n, step = a[0] + b[0], b[1] - a[1]
    return n, a[1] + step * b[0] / n, a[2] + b[2] + step * step * a[0] * b[0] / n, min(a[3], b[3]), max(a[4], b[4])


def _moments(x: np.ndarray) -> tuple:
    mean = float(x.mean())
    low, high = from_sortable(int(sortable(x).min())), from_sortable(int(sortable(x).max()))
    return len(x), mean, float(((x - mean) ** 2).sum()), low, high


def _first_pass(rows: DataFrame, by, numbers, columns) -> DataFrame:
    """Counts of the leading bits (``at``) of each part; ``at`` = -1 has the part's size and each task's moments."""

    def count(batches):
        moments: dict[int, tuple] = {}
        runs: dict[int, np.ndarray] = {}
        with np.errstate(all="ignore"):
            for part, x in _columns_by_group(batches, by, numbers, columns):
                if len(x):
                    own = _moments(x)
                    moments[part] = _merged(moments[part], own) if part in moments else own
                    leading = (sortable(x) >> np.uint64(64 - PASS_BITS)).astype(np.int64)
                    runs.setdefault(part, np.zeros(1 << PASS_BITS, np.int64))
                    runs[part] += np.bincount(leading, minlength=1 << PASS_BITS)
        for part, counts in runs.items():
            at = np.flatnonzero(counts)
            n, *own = moments[part]
            lines = [[part] * (len(at) + 1), [-1, *at.tolist()], [n, *counts[at].tolist()], *([x] + [None] * len(at) for x in own)]
            yield _batch(lines)

    partial = rows.mapInArrow(count, _COUNTS)
    own = F.struct("n", "mean", "squares")
    return partial.groupBy("part", "at").agg(
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.collect_list(F.when(F.col("at") < 0, own)).alias("tasks"),
    )


def _batch(lines: list) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), *(pa.float64(),) * 4)
    lines = lines + [[None] * len(lines[0])] * (len(types) - len(lines))
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(lines, types)], ["part", "at", "n", "mean", "squares", "low", "high"]
    )


def _next_pass(rows: DataFrame, by, numbers, columns, runs: list[tuple[int, int, int, int]]) -> DataFrame:
    """Count the next bits within ``runs`` of (part, leading bits, how many are known, how many to take)."""
    of_part: dict[int, list[int]] = {}
    for i, run in enumerate(runs):
        of_part.setdefault(run[0], []).append(i)

    def count(batches):
        for part, x in _columns_by_group(batches, by, numbers, columns):
            sorted_like = sortable(x) if part in of_part else None
            for i in of_part.get(part, ()):
                _, leading, known, take = runs[i]
                own = sorted_like[sorted_like >> np.uint64(64 - known) == np.uint64(leading)]
                following = (own >> np.uint64(64 - known - take)) & np.uint64((1 << take) - 1)
                at, n = np.unique(following.astype(np.int64), return_counts=True)
                yield _batch([[i] * len(at), at.tolist(), n.tolist()])

    return rows.mapInArrow(count, _COUNTS).groupBy("part", "at").agg(F.sum("n").alias("n"))


def _with_ranks(counted: DataFrame) -> DataFrame:
    """Add the ranks that each number of a part covers: ``first`` to ``first + n - 1``."""
    until = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("first", F.sum("n").over(until) - F.col("n"))


def few_groups(df: DataFrame, by: Sequence[str]) -> list[tuple] | None:
    """The groups of ``by``, or None if they are more than a summary keeps side by side."""
    if any(isinstance(df.schema[c].dataType, (FloatType, DoubleType)) for c in by):
        return None
    if not by:
        return [()]
    found = df.select(*map(quoted, by)).distinct().limit(MOST_GROUPS + 1).collect()
    return [tuple(r) for r in found] if len(found) <= MOST_GROUPS else None


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    small_run: int = SMALL_RUN,
) -> list[dict[str, Any]] | None:
    """One record per group and column: its keys, column_name, n, mean, std, min, max and the quantiles.

    Quantiles are exact and interpolate linearly. Nulls are skipped; a column without values in a group has
    n = 0 and nulls. ``std`` is the sample deviation. Null keys form a group. Returns None if there are
    too many groups. ``df`` is read once per pass, usually twice.
    """
    by, columns = list(by), list(columns)
    groups = few_groups(df, by)
    if groups is None:
        return None
    numbers = {group: i for i, group in enumerate(groups)}
    rows = df.select(*map(quoted, by), *(quoted(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)))

    counted = _first_pass(rows, by, numbers, columns)
    until = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = F.when(F.col("at") >= 0, F.col("n")).otherwise(0)
    total = F.max(F.when(F.col("at") < 0, F.col("n"))).over(Window.partitionBy("part"))
    counted = counted.withColumns({"first": F.sum(inner).over(until) - inner, "total": total})
    positions = [(F.col("total") - 1).cast("double") * F.lit(float(p)) for p in probs.values()]
    ranks = [f(p).cast("long") for p in positions for f in (F.floor, F.ceil)]
    wanted = F.col("at") < 0
    for rank in ranks:
        wanted = wanted | ((F.col("first") <= rank) & (rank < F.col("first") + F.col("n")))
    found = counted.where(wanted).collect()

    moments: dict[int, tuple] = {}
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    for r in found:
        if r["at"] < 0:
            with np.errstate(all="ignore"):
                own = [(t["n"], np.float64(t["mean"]), np.float64(t["squares"]), r["low"], r["high"]) for t in r["tasks"]]
                merged = own[0]
                for other in own[1:]:
                    merged = _merged(merged, other)
            moments[r["part"]] = merged
        else:
            runs.setdefault(r["part"], []).append((r["at"], PASS_BITS, r["first"], r["n"]))

    values: dict[tuple[int, int], float] = {}
    open_ranks = {(part, rank) for part, (n, *_) in moments.items() for p in probs.values() for rank in _around(n, p)}
    while open_ranks:
        tasks, targets = [], []
        for part, own in runs.items():
            for leading, known, first, n in own:
                ranks_in = [r for p, r in open_ranks if p == part and first <= r < first + n]
                if ranks_in:
                    take = 64 - known if n <= small_run else min(PASS_BITS, 64 - known)
                    targets += [(len(tasks), r - first, part, r) for r in ranks_in]
                    tasks.append((part, leading, known, take, first))
        counted = _with_ranks(_next_pass(rows, by, numbers, columns, [t[:4] for t in tasks]))
        table = df.sparkSession.createDataFrame(targets, "run int, within long, of int, rank long")
        hit = (F.col("part") == F.col("run")) & F.col("within").between(F.col("first"), F.col("first") + F.col("n") - 1)
        runs = {}
        for r in counted.join(F.broadcast(table), hit).collect():
            part, leading, known, take, first = tasks[r["run"]]
            leading, known = leading << take | r["at"], known + take
            if known == 64:
                values[part, r["rank"]] = from_sortable(leading)
                open_ranks.discard((part, r["rank"]))
            elif (run := (leading, known, first + r["first"], r["n"])) not in runs.setdefault(part, []):
                runs[part].append(run)

    records = []
    for group, number in numbers.items():
        for i, column in enumerate(columns):
            part = number * len(columns) + i
            n, mean, squares, low, high = moments.get(part, (0, None, None, None, None))
            record = dict(zip(by, group)) | {"column_name": column, "n": n, "mean": None if mean is None else float(mean)}
            record |= {"std": math.sqrt(squares / (n - 1)) if n > 1 else None, "min": low, "max": high}
            for name, p in probs.items():
                lower, upper = (values.get((part, rank)) for rank in _around(n, p)) if n else (None, None)
                share = (n - 1) * p - math.floor((n - 1) * p)
                record[name] = None if lower is None else lower if lower == upper or not share else lower + share * (upper - lower)
            records.append(record)
    return records


def _around(n: int, p: float) -> tuple[int, int]:
    """The ranks next to the ``p`` quantile of ``n`` values, from 0."""
    return math.floor((n - 1) * p), math.ceil((n - 1) * p)


def summary_table(
    df: DataFrame, columns: Sequence[str], probs: Mapping[str, float], by: Sequence[str], names: Sequence[str]
) -> DataFrame | None:
    """:func:`summarise_columns` as a table of ``by``, column_name and the figures in ``names``; None if groups are many."""
    records = summarise_columns(df, columns, probs, by)
    if records is None:
        return None
    figures = [StructField(name, LongType() if name == "n" else DoubleType()) for name in names]
    keys = [StructField(c, df.schema[c].dataType) for c in by]
    rows = [tuple(r[c] for c in (*by, "column_name", *names)) for r in records]
    return df.sparkSession.createDataFrame(rows, StructType([*keys, StructField("column_name", StringType()), *figures]))

"""Correlations from blocks of co-moments that merge in any order.

A block holds, for every left and right column, the number of rows that have both, their means, squared
deviations, co-deviation and extremes. Each batch of rows gives one by a few matrix products with the masks of
present values; deviations are taken from the batch's own means, so large offsets cost no precision.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.operators.columns import quoted

#: What a block holds, in this order along its first axis.
_N, _MEAN_A, _MEAN_B, _DEV_A, _DEV_B, _CO, _LOW_A, _HIGH_A, _LOW_B, _HIGH_B = range(10)


def block_of(a: np.ndarray, b: np.ndarray, has_a: np.ndarray, has_b: np.ndarray) -> np.ndarray:
    """The block of a batch: rows by columns, and which values are present."""
    with np.errstate(all="ignore"):
        shift_a, shift_b = ((x * m).sum(axis=0) / np.maximum(m.sum(axis=0), 1) for x, m in ((np.where(has_a, a, 0), has_a), (np.where(has_b, b, 0), has_b)))
        x, y = np.where(has_a, a - shift_a, 0), np.where(has_b, b - shift_b, 0)
        m_a, m_b = has_a.astype(float), has_b.astype(float)
        n = m_a.T @ m_b
        sum_a, sum_b, count = x.T @ m_b, m_a.T @ y, np.maximum(n, 1)
        out = np.empty((10, *n.shape))
        out[_N] = n
        out[_MEAN_A], out[_MEAN_B] = shift_a[:, None] + sum_a / count, shift_b + sum_b / count
        out[_DEV_A] = (x**2).T @ m_b - sum_a**2 / count
        out[_DEV_B] = m_a.T @ y**2 - sum_b**2 / count
        out[_CO] = x.T @ y - sum_a * sum_b / count
        for j in range(n.shape[1]):
            own = has_a & has_b[:, j : j + 1]
            out[_LOW_A, :, j] = np.where(own, a, np.inf).min(axis=0, initial=np.inf)
            out[_HIGH_A, :, j] = np.where(own, a, -np.inf).max(axis=0, initial=-np.inf)
        for i in range(n.shape[0]):
            own = has_b & has_a[:, i : i + 1]
            out[_LOW_B, i] = np.where(own, b, np.inf).min(axis=0, initial=np.inf)
            out[_HIGH_B, i] = np.where(own, b, -np.inf).max(axis=0, initial=-np.inf)
    return out


def merged(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The block of two sets of rows together."""
    out = np.empty_like(p)
    n = p[_N] + q[_N]
    with np.errstate(all="ignore"):
        share = q[_N] / np.maximum(n, 1)
        step_a, step_b = (np.where((p[_N] > 0) & (q[_N] > 0), q[k] - p[k], 0) for k in (_MEAN_A, _MEAN_B))
        weight = p[_N] * share
        out[_N] = n
        for k, step in ((_MEAN_A, step_a), (_MEAN_B, step_b)):
            out[k] = np.where(p[_N] > 0, p[k] + step * share, q[k])
        out[_DEV_A] = p[_DEV_A] + q[_DEV_A] + step_a**2 * weight
        out[_DEV_B] = p[_DEV_B] + q[_DEV_B] + step_b**2 * weight
        out[_CO] = p[_CO] + q[_CO] + step_a * step_b * weight
    for k in (_LOW_A, _LOW_B):
        out[k] = np.minimum(p[k], q[k])
    for k in (_HIGH_A, _HIGH_B):
        out[k] = np.maximum(p[k], q[k])
    return out


def _correlation(cell: np.ndarray) -> float | None:
    """Pearson r; None below two rows or where a side is constant."""
    if cell[_N] < 2 or not (cell[_LOW_A] < cell[_HIGH_A] and cell[_LOW_B] < cell[_HIGH_B]):
        return None
    if cell[_DEV_A] <= 0 or cell[_DEV_B] <= 0:
        return None
    r = cell[_CO] / (np.sqrt(cell[_DEV_A]) * np.sqrt(cell[_DEV_B]))
    return float(np.clip(r, -1, 1))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``a, b, n, r``: Pearson r for each pair over rows where both are non-NULL.

    r is NULL when fewer than two rows qualify or either side is constant over them; r(a, b) equals
    r(b, a). Every task sends one line per left column, whatever the number of rows.
    """
    names = sorted({c for pair in pairs for c in pair})
    common = [c for c in names if all(c in pair for pair in pairs)]
    sides = left, right = common[:1] or names, names
    columns = sorted({*left, *right})
    rows = df.select(*(quoted(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)))
    at = [[columns.index(c) for c in side] for side in sides]

    def lines(block):
        columns = [pa.array(range(len(block[0])), pa.int32()), pa.array([block[:, i].tobytes() for i in range(len(block[0]))], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["line", "block"])

    def gather(batches):
        total = None
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float)
            has = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            own = block_of(x[:, at[0]], x[:, at[1]], has[:, at[0]], has[:, at[1]])
            total = own if total is None else merged(total, own)
        if total is not None:
            yield lines(total)

    def merge(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, block in zip(batch.column("line").to_pylist(), batch.column("block").to_pylist()):
                own = np.frombuffer(block).reshape(10, -1)
                found[line] = merged(found[line], own) if line in found else own
        columns = [pa.array(list(found), pa.int32()), pa.array([b.tobytes() for b in found.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["line", "block"])

    schema = "line int, block binary"
    blocks = rows.mapInArrow(gather, schema).repartition("line").mapInArrow(merge, schema).collect()
    found = {left[r["line"]]: np.frombuffer(r["block"]).reshape(10, -1) for r in blocks}
    report = []
    for a, b in pairs:
        i, j = sorted((a, b), key=lambda c: (c not in left, c))
        cell = found[i][:, right.index(j)] if found else np.zeros(10)
        r = _correlation(cell)
        report.append((a, b, int(cell[_N]), 1.0 if a == b and r is not None else r))
    return df.sparkSession.createDataFrame(report, "a string, b string, n long, r double")

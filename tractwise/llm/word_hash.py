"""64-bit hashes of white-space-delimited words and of word runs, computed on whole byte arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. ``A``-``Z`` are lower-cased first. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_RUN = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 19


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor & (1 << 64) - 1, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _chunks(data: bytes):
    """Consecutive pieces of ``data`` cut between words, about ``CHUNK_BYTES`` long."""
    start = 0
    while start < len(data):
        end = start + CHUNK_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """One uint64 per word of ``text``, in order; none for a null or blank text."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    found = []
    for chunk in _chunks(text.encode("utf-8", "surrogatepass").lower()):
        raw = np.frombuffer(chunk, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        up, down = _power_tables(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
        found.append(_mix((sums[ends] - sums[starts]) * down[starts]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes, ascending, of every run of ``length`` words; of the whole text when it is shorter."""
    if not len(words):
        return words
    n = max(1, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(length, len(words))):
        total = total * _RUN + words[k : k + n]
    return np.unique(_mix(total + np.uint64(min(length, len(words)))))

"""A small gated recurrent language model in NumPy.

The state follows a GRU. The next word is predicted in two steps, first its class and then the word
within the class. Words are numbered from the commonest on and each class holds as many as all before it, up to a
limit, so most predictions choose among few words. Training
runs through windows of a few words; gradients stop at a window's start, the state does not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np

HIDDEN = 32
#: Most words of a class.
CLASS_WORDS = 128
WINDOW = 16
LANES = 64
RATE = 0.01
WARM_STEPS = 10
#: Words of a text that one lane learns from at a stretch; a longer text goes on in other lanes, so none waits for it.
STRETCH = 1024
SCORED_LANES = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), which overwrites ``x``."""
    np.exp(np.negative(np.clip(x, -80, 80, out=x), out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _chosen(x: np.ndarray, target: np.ndarray, errors: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each column's target under a softmax over ``x``, which is overwritten; also the error at ``x``."""
    columns = np.arange(x.shape[1])
    x -= x.max(axis=0)
    found = x[target, columns]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    found -= np.log(total)
    if not errors:
        return found, None
    x *= -1 / total
    x[target, columns] += 1
    return found, x


def _add_rows(sums: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` (parts by rows by units) to the row of ``sums`` that ``at`` names."""
    order = np.argsort(at.astype(np.min_scalar_type(sums.shape[1])), kind="stable")
    at = at[order]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    # Units are added in pairs, as complex numbers, which takes half the steps.
    pairs = np.complex64 if rows.dtype == np.float32 else np.complex128
    for own, part in zip(sums, rows):
        own[at[first]] += np.add.reduceat(part.view(pairs).take(order, axis=0), first).view(part.dtype)


class GatedModel:
    """Scores sequences of word numbers below ``size``; every sequence starts after the word ``start``."""

    def __init__(self, size: int, start: int = 0, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
        self.start = start
        edges = [0, 2]
        while edges[-1] < size:
            edges.append(edges[-1] + min(edges[-1], CLASS_WORDS))
        self.edges = np.unique(np.minimum(edges, size))
        self.group = np.repeat(np.arange(len(self.edges) - 1, dtype=np.int16), np.diff(self.edges))
        by_gate = lambda w: np.ascontiguousarray(w.reshape(len(w), 3, HIDDEN).swapaxes(0, 1))
        self.weights = {
            "word": by_gate(normal(size, 3 * HIDDEN)), "state": by_gate(normal(HIDDEN, 3 * HIDDEN)),
            "class": normal(HIDDEN, len(self.edges) - 1), "class_bias": np.zeros(len(self.edges) - 1, np.float32),
            "member": normal(size, HIDDEN), "member_bias": np.zeros(size, np.float32),
        }

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.reshape(-1) for w in self.weights.values()])

    def copy(self, flat: np.ndarray | None = None) -> GatedModel:
        """A model of its own with the same weights, or with those of ``flat``."""
        other = copy(self)
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(self.flat() if flat is None else flat, ends[:-1])
        other.weights = {k: part.reshape(w.shape).copy() for (k, w), part in zip(self.weights.items(), parts)}
        return other

    def _step(self, word: np.ndarray, h: np.ndarray):
        return self._advance(self.weights["word"].take(word, axis=1), h)

    def _advance(self, gates: np.ndarray, h: np.ndarray):
        """The next state and what led to it; ``gates`` has the words' part of update, reset and new, and is overwritten."""
        own = h @ self.weights["state"]
        gates[:2] += own[:2]
        update, reset = _sigmoid(gates[:2])
        new = gates[2]
        new += reset * own[2]
        # tanh(x) by way of the logistic function, which is faster
        new *= 2
        _sigmoid(new)
        new *= 2
        new -= 1
        later = new - h
        later *= update
        later += h
        return later, (update, reset, new, own[2])

    def _predict(self, states: np.ndarray, target: np.ndarray, grads: dict | None = None):
        """Natural log probability of each target; with ``grads``, also the gradient at the states."""
        w, group = self.weights, self.group[target]
        order = np.argsort(group, kind="stable")
        states, target, group = states.take(order, axis=0), target[order], group[order]
        x = w["class"].T @ states.T
        x += w["class_bias"][:, None]
        found, error = _chosen(x, group, grads is not None)
        back = None
        if grads is not None:
            grads["class"] += (error @ states).T
            grads["class_bias"] += error.sum(axis=1)
            back = error.T @ w["class"].T
        bounds = np.searchsorted(group, np.arange(len(self.edges)))
        for low, high, i, j in zip(self.edges, self.edges[1:], bounds, bounds[1:]):
            if i == j:
                continue
            own, members = states[i:j], w["member"][low:high]
            x = members @ own.T
            x += w["member_bias"][low:high, None]
            inside, error = _chosen(x, target[i:j] - low, grads is not None)
            found[i:j] += inside
            if grads is not None:
                grads["member"][low:high] += error @ own
                grads["member_bias"][low:high] += error.sum(axis=1)
                back[i:j] += error.T @ members
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return found[places], None if back is None else back.take(places, axis=0)

    def gradients(
        self, words: np.ndarray, targets: np.ndarray, h: np.ndarray, inside: np.ndarray | None = None, grads: dict | None = None
    ):
        """Of the summed log probability of one window (steps by lanes); also that sum and the last state.

        They are added to ``grads`` where given. Only places ``inside`` count; in each lane they come first.
        """
        inside = np.ones(words.shape, bool) if inside is None else inside
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()} if grads is None else grads
        states, kept = np.empty((len(words) + 1, *h.shape), h.dtype), []
        states[0] = h
        for t, word in enumerate(words):
            states[t + 1], parts = self._step(word, states[t])
            kept.append(parts)
        at = np.flatnonzero(inside)
        found, back = self._predict(states[1:].reshape(-1, HIDDEN).take(at, axis=0), targets[inside], grads)
        if len(at) < words.size:
            back, part = np.zeros((words.size, HIDDEN), h.dtype), back
            back[at] = part
        back = back.reshape(*words.shape, HIDDEN)
        later = np.zeros_like(h)
        at_word, at_state = (np.empty((3, *words.shape, HIDDEN), h.dtype) for _ in range(2))
        to_earlier = self.weights["state"].swapaxes(1, 2)
        for t in range(len(words) - 1, -1, -1):
            update, reset, new, inner = kept[t]
            total = back[t]
            total += later
            rest = 1 - update
            changed = total * update
            later = total * rest
            rest *= changed
            np.multiply(rest, new - states[t], out=at_word[0, t])
            new *= new
            np.subtract(1, new, out=new)
            to_new = np.multiply(changed, new, out=at_word[2, t])
            through = np.multiply(to_new, reset, out=at_state[2, t])
            inner *= through
            np.subtract(1, reset, out=reset)
            np.multiply(inner, reset, out=at_word[1, t])
            at_state[:2, t] = at_word[:2, t]
            for part, weights in zip(at_state[:, t], to_earlier):
                later += part @ weights
        grads["state"] += states[:-1].reshape(-1, HIDDEN).T @ at_state.reshape(3, -1, HIDDEN)
        _add_rows(grads["word"], words.reshape(-1), at_word.reshape(3, -1, HIDDEN))
        return grads, float(found.sum()), states[-1]

    def _windows(self, sequences: Iterable[np.ndarray], lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(lanes, words, inside) of each window; a lane reads whole sequences, one after another."""
        sequences = iter(sequences)
        rest = [np.array([self.start])] * lanes
        active = np.arange(lanes)
        while len(active):
            block, kept, sizes = np.full((len(active), WINDOW + 1), self.start), [], []
            for i in active:
                own = rest[i]
                if len(own) <= WINDOW:
                    parts, n = [own], len(own)
                    while n <= WINDOW and (more := next(sequences, None)) is not None:
                        parts.append(more)
                        n += len(more)
                    own = np.concatenate(parts)
                size = min(len(own) - 1, WINDOW)
                if size:
                    block[len(kept), : size + 1] = own[: size + 1]
                    rest[i] = own[size:]
                    kept.append(i)
                    sizes.append(size)
            active = np.array(kept, np.int64)
            if kept:
                yield active, block[: len(kept)].T, np.arange(WINDOW)[:, None] < np.array(sizes)

    def fit(self, sequences: Iterable[np.ndarray], lanes: int = LANES, rate: float = RATE) -> int:
        """One pass over whole sequences in parallel lanes, with an Adam step per ``lanes`` full windows; returns the words learned."""
        stretches = (part for s in sequences for part in np.split(s, range(STRETCH, len(s), STRETCH)))
        h = np.zeros((lanes, HIDDEN), np.float32)
        mean, square, total = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(3))
        learned = waiting = steps = 0

        def improve():
            # ``mean`` and ``square`` hold 10 and 100 times the running means, which saves scaling each gradient.
            scale = np.sqrt(0.01 / (1 - 0.99**steps))
            pace = 0.1 * rate * min(1.0, steps / WARM_STEPS) / (1 - 0.9**steps) / scale
            for k, w in self.weights.items():
                g = total[k]
                g *= 1 / waiting
                mean[k] *= 0.9
                mean[k] += g
                g *= g
                square[k] *= 0.99
                square[k] += g
                size = np.sqrt(square[k], out=g)
                size += 1e-6 / scale
                change = np.divide(mean[k], size, out=size)
                change *= pace
                w += change
                g[...] = 0

        for active, words, inside in self._windows(stretches, lanes):
            _, _, h[active] = self.gradients(words[:-1], words[1:], h[active], inside, total)
            waiting += int(inside.sum())
            if waiting >= lanes * WINDOW:
                steps += 1
                improve()
                learned, waiting = learned + waiting, 0
        if waiting:
            steps += 1
            improve()
        return learned + waiting

    def score(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each whole sequence; its state is carried from window to window."""
        scores = np.zeros(len(sequences))
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        for first in range(0, len(order), SCORED_LANES):
            lanes = order[first : first + SCORED_LANES]
            sizes = np.array([len(sequences[i]) for i in lanes])
            h, last = np.zeros((len(lanes), HIDDEN), np.float32), np.full(len(lanes), self.start)
            for t in range(0, sizes[0], WINDOW):
                active = int((sizes > t).sum())
                block = np.full((active, WINDOW + 1), self.start)
                block[:, 0] = last[:active]
                for row, i in enumerate(lanes[:active]):
                    part = sequences[i][t : t + WINDOW]
                    block[row, 1 : len(part) + 1] = part
                h, states = h[:active], []
                for step in range(min(WINDOW, sizes[0] - t)):
                    h, _ = self._step(block[:, step], h)
                    states.append(h)
                inside = np.arange(t, t + len(states))[:, None] < sizes[:active]
                states = np.stack(states).reshape(-1, HIDDEN).take(np.flatnonzero(inside), axis=0)
                found, _ = self._predict(states, block[:, 1 : inside.shape[0] + 1].T[inside])
                scores[lanes[:active]] += np.bincount(np.nonzero(inside)[1], found, minlength=active)
                last = block[:, -1]
        return scores / np.log(10)

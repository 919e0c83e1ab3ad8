"""The losses that a text classifier can learn by.

Each loss holds one vector per unit and learns from a batch of texts at a time. For
``softmax``, ``ova`` and ``ns`` the units are labels; for ``hs`` they are the forks of
a Huffman tree over the labels, where every label's chance is the product of the turns
on the way to it. ``units`` may be a part of all units: the others are taught elsewhere,
and the steps of all parts add up. ``own`` is each text's label, and ``also`` has the other
labels of the texts that have several.
"""

from __future__ import annotations

import heapq

import numpy as np

LOSSES = ["softmax", "ns", "hs", "ova"]
LONGEST = 5  # vectors start with length one


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -80, 80)))


def places(units: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the sorted ``units``; -1 where they aren't."""
    at = np.searchsorted(units, wanted)
    return np.where(np.append(units, 0)[at] == wanted, at, -1) if len(units) else np.full(len(wanted), -1)


def add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """``table[at] += rows``, also where positions repeat."""
    width = table.shape[1]
    np.add.at(table.reshape(-1), (at[:, None] * width + np.arange(width)).ravel(),
              rows.ravel().astype(table.dtype, copy=False))  # other types take ten times as long


def shortened(rows: np.ndarray) -> np.ndarray:
    """Rows longer than ``LONGEST``, cut to that length: no step runs away, however great the learning rate."""
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)) / LONGEST, 1)[:, None]


class Frequencies:
    """Draws labels by their number of lines, each in constant time (alias method)."""

    def __init__(self, labels: np.ndarray, lines: np.ndarray):
        order = np.argsort(labels)
        self.labels, share = labels[order], lines[order] / lines.mean()
        self.keep, self.other = share.copy(), np.arange(len(share))
        poor, rich = list(np.flatnonzero(share < 1)), list(np.flatnonzero(share >= 1))
        while poor and rich:  # fill each poor label's slot up with a rich one's surplus
            low, high = poor.pop(), rich[-1]
            self.other[low] = high
            self.keep[high] -= 1 - self.keep[low]
            if self.keep[high] < 1:
                poor.append(rich.pop())

    def draw(self, random: np.random.Generator, count: int) -> np.ndarray:
        slot = random.integers(len(self.labels), size=count)
        return self.labels[np.where(random.random(count) < self.keep[slot], slot, self.other[slot])]

    def draw_others(self, random: np.random.Generator, own: np.ndarray) -> np.ndarray:
        """A label for each of ``own`` that differs from it."""
        found = self.draw(random, len(own))
        while len(self.labels) > 1 and (same := np.flatnonzero(found == own)).size:
            found[same] = self.draw(random, len(same))
        return found


class Tree:
    """Huffman tree over labels: frequent ones are few turns away from the root.

    Nodes below the number of labels are leaves, the others forks; the root comes last.
    """

    def __init__(self, labels: np.ndarray, lines: np.ndarray):
        order = np.argsort(labels)
        self.labels, n = labels[order], len(labels)
        self.parent, self.right = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, bool)
        self.children = np.zeros((n - 1, 2), np.int64)
        heap = list(zip(lines[order].tolist(), range(n)))
        heapq.heapify(heap)
        for fork in range(n, 2 * n - 1):
            (few, a), (more, b) = heapq.heappop(heap), heapq.heappop(heap)
            self.parent[[a, b]], self.right[b], self.children[fork - n] = fork, True, (a, b)
            heapq.heappush(heap, (few + more, fork))

    def ways(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All forks on the ways to ``labels``: the number of the label, the fork, and whether the way turns right."""
        who, node, found = np.arange(len(labels)), places(self.labels, labels), []
        who, node = who[node >= 0], node[node >= 0]
        while (up := self.parent[node] >= 0).any():
            who, node = who[up], node[up]
            found.append((who, self.parent[node], self.right[node]))
            node = self.parent[node]
        return tuple(map(np.concatenate, zip(*found))) if found else (who[:0], node[:0], np.zeros(0, bool))

    def log_chance(self, texts: np.ndarray, labels: np.ndarray, forks: np.ndarray) -> np.ndarray:
        """Logarithm of each text's chance for its label; NaN for labels that aren't in the tree."""
        who, fork, right = self.ways(labels)
        turn = np.einsum("ij,ij->i", forks[fork - len(self.labels)], texts[who])
        found = np.where(places(self.labels, labels) < 0, np.nan, 0.0)
        np.subtract.at(found, who, np.logaddexp(0, np.where(right, -turn, turn)))
        return found

    def best(self, text: np.ndarray, forks: np.ndarray) -> tuple[int, float]:
        """The likeliest label of a text and its chance, looking only where a likelier one may still be."""
        n, heap = len(self.labels), [(0.0, len(self.parent) - 1)]
        while True:
            cost, node = heapq.heappop(heap)  # costs only grow on the way down, so the first leaf wins
            if node < n:
                return self.labels[node], float(np.exp(-cost))
            left, right = self.children[node - n].tolist()
            turn = float(forks[node - n] @ text)
            heapq.heappush(heap, (cost + float(np.logaddexp(0, turn)), left))
            heapq.heappush(heap, (cost + float(np.logaddexp(0, -turn)), right))


class Softmax:
    """Chances of all labels add up to one. ``rest`` is the logarithm of the weight of labels taught elsewhere."""

    def __init__(self, units, vectors, own, also, rest=None, **_):
        self.vectors, self.own = vectors, places(units, own)
        self.rest = np.full(len(own), -np.inf) if rest is None else rest

    def off(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        top = np.maximum(scores.max(axis=1), self.rest[rows])[:, None]
        weight = np.exp(scores - top)
        weight /= weight.sum(axis=1, keepdims=True) + np.exp(self.rest[rows][:, None] - top)
        here = np.flatnonzero(self.own[rows] >= 0)
        weight[here, self.own[rows][here]] -= 1
        return weight

    def learn(self, rows: np.ndarray, text: np.ndarray, step: float) -> np.ndarray:
        """Teach the vectors the texts of ``rows``; returns the slope for each text."""
        off = self.off(rows, text @ self.vectors.T).astype(text.dtype, copy=False)
        slope = off @ self.vectors
        self.vectors -= step * (off.T @ shortened(text))
        return shortened(slope)


class OneVersusAll(Softmax):
    """A yes-or-no question per label. A line with several labels doesn't count against any of them."""

    def __init__(self, units, vectors, own, also, **_):
        super().__init__(units, vectors, own, also)
        self.also = {row: at[at >= 0] for row, labels in also.items() if (at := places(units, labels)).size}

    def off(self, rows, scores):
        weight = sigmoid(scores)
        for i in np.flatnonzero([row in self.also for row in rows]) if self.also else ():
            weight[i, self.also[rows[i]]] = 0
        here = np.flatnonzero(self.own[rows] >= 0)
        weight[here, self.own[rows][here]] -= 1
        return weight


class _Questions:
    """Yes-or-no questions about few units per text: ``who`` asks ``unit`` and should get ``answer``."""

    def __init__(self, units, vectors, who, unit, answer):
        at = places(units, unit)
        order = np.argsort(who[at >= 0], kind="stable")
        self.vectors = vectors
        self.unit, self.answer = at[at >= 0][order], answer[at >= 0][order]
        self.who = who[at >= 0][order]

    def learn(self, rows: np.ndarray, text: np.ndarray, step: float) -> np.ndarray:
        first, last = np.searchsorted(self.who, rows), np.searchsorted(self.who, rows, "right")
        owner = np.repeat(np.arange(len(rows)), last - first)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(last - first) - last, last - first)
        unit, slope = self.unit[at], np.zeros_like(text)
        off = (sigmoid(np.einsum("ij,ij->i", self.vectors[unit], text[owner])) - self.answer[at])[:, None]
        add_rows(slope, owner, off * self.vectors[unit])
        add_rows(self.vectors, unit, -step * off * shortened(text)[owner])
        return shortened(slope)


class NegativeSampling(_Questions):
    """As one versus all, but a line teaches only its own label and ``neg`` others, drawn by frequency."""

    def __init__(self, units, vectors, own, also, shared: Frequencies, neg: int, random, **_):
        who = np.repeat(np.arange(len(own)), neg)
        others = shared.draw_others(random, own[who])
        fresh = others != own[who]  # only false if there is a single label
        for row, labels in also.items():
            fresh[row * neg:(row + 1) * neg] &= ~np.isin(others[row * neg:(row + 1) * neg], labels)
        who, others = who[fresh], others[fresh]
        super().__init__(units, vectors, np.append(np.arange(len(own)), who), np.append(own, others),
                         np.append(np.ones(len(own)), np.zeros(len(who))))


class Hierarchical(_Questions):
    """Every fork on the way to a line's label learns where to turn."""

    def __init__(self, units, vectors, own, also, shared: Tree, **_):
        who, fork, right = shared.ways(own)
        super().__init__(units, vectors, who, fork, right.astype(float))


LEARNERS = {"softmax": Softmax, "ova": OneVersusAll, "ns": NegativeSampling, "hs": Hierarchical}
SHARED = {"ns": Frequencies, "hs": Tree}  # what these know of all labels: some 40 bytes each


def met(loss: str, units: np.ndarray, own: np.ndarray, shared) -> np.ndarray:
    """How many texts with the labels ``own`` belong to each unit, or pass it on their way."""
    at = places(units, shared.ways(own)[1] if loss == "hs" else own)
    return np.bincount(at[at >= 0], minlength=len(units))

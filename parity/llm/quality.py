"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a table of scores by bin, and so have the most useful pairs of
features. The tables are learned by boosting shallow trees in turn over the features, so
each stays readable on its own; scoring looks up bins and adds.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame

from parity.llm.labelled import labelled_sample, score_texts
from parity.llm.words import _BYTE_VALUES, cut_words, row_sums, run_hashes

#: At most so many labelled documents train the model.
TRAINING_DOCUMENTS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, RATE = 60, 0.2

FEATURES = ["words", "word length", "upper case", "digits", "symbols", "stops", "lines", "beyond ASCII", "repeated neighbours", "distinct words", "repeated lines"]
_CLASSES = np.zeros((6, 256), dtype=bool)
_CLASSES[0, 65:91] = _CLASSES[1, 48:58] = _CLASSES[5, 128:] = True
_CLASSES[2, list(b"#$%&*|!~^=<>{}[]\\/@_+")] = True
_CLASSES[3, list(b".,;:?")] = True
_CLASSES[4, 10] = True


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, row))
    new = np.ones(len(hashes), dtype=np.int64)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    return row_sums(new, first)


def features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text, in the order of FEATURES; all zero for an empty text."""
    size = np.maximum(np.diff(offsets), 1)
    classes = [row_sums(c[raw], offsets) / size for c in _CLASSES]
    words = cut_words(raw, offsets, "black")
    count, hashes = np.diff(words.first), words.hashes()
    some = np.maximum(count, 1)
    again = np.zeros(len(hashes), dtype=np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    inner = words.first[:-1]
    again[inner[inner < len(again)]] = 0
    breaks = np.union1d(np.flatnonzero(raw == 10) + 1, offsets[:-1])
    starts = breaks[breaks < len(raw)]
    lines = run_hashes(_BYTE_VALUES[raw], starts, np.maximum(np.append(starts[1:], len(raw))[: len(starts)] - 1, starts))
    first = np.searchsorted(starts, offsets)
    n_lines = np.maximum(np.diff(first), 1)
    return np.column_stack([np.log1p(count), row_sums(words.end - words.start, words.first) / some, *classes, row_sums(again, words.first) / some, _distinct(hashes, words.first) / some, 1 - _distinct(lines, first) / n_lines * (np.diff(first) > 0)])


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value per bin of a shallow regression tree over ordered bins."""
    total = gradient.sum() / (weight.sum() + 1.0)
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > gradient.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total)


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value per cell of a tree that splits one feature, then the other on each side."""
    best, found = -1.0, np.zeros_like(gradient)
    for flip in (False, True):
        g, w = (gradient.T, weight.T) if flip else (gradient, weight)
        rows = _tree(g.sum(axis=1), w.sum(axis=1), 1)
        cut = int(np.argmax(rows != rows[0])) or len(rows)
        out = np.vstack([np.tile(_tree(g[a:b].sum(axis=0), w[a:b].sum(axis=0), 1), (b - a, 1)) for a, b in ((0, cut), (cut, len(rows))) if b > a])
        if (gain := float((g * out).sum())) > best:
            best, found = gain, out.T if flip else out
    return found


@dataclass
class AdditiveModel:
    """Score tables by feature bin and by pairs of coarse bins."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        if self.edges:
            bins = self.bins(x)
            coarse = bins * PAIR_BINS // BINS
            for i, table in enumerate(self.tables):
                total += table[bins[:, i]]
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Fit the tables; with one kind of label only, every score is its smoothed share."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(label)) < 2:
        return model
    model.edges = [np.unique(np.quantile(x[:, i], np.arange(1, BINS) / BINS)) for i in range(x.shape[1])]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(x)
    coarse = bins * PAIR_BINS // BINS
    total = np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return label - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*(np.bincount(bins[:, i], s, BINS) for s in slopes()), 2)
            table += step
            total += step[bins[:, i]]

    def grid(i: int, j: int) -> list[np.ndarray]:
        cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return [np.bincount(cell, s, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for s in slopes()]

    gains = {p: float((g * _pair_tree(g, w)).sum()) for p in combinations(range(x.shape[1]), 2) for g, w in [grid(*p)]}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 2):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * _pair_tree(*grid(i, j))
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def _describe(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return list(features(raw, offsets))


def _score(model: AdditiveModel, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return model.score(features(raw, offsets))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Train on at most ``rows`` labels (doc_id, quality) for which ``usable`` holds."""
    x, label = labelled_sample(docs, labels, "quality", usable, rows, _describe, "double")
    return train(np.array(x).reshape(len(x), len(FEATURES)), label)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``row`` and ``score``, the probability that a whole text is good.

    NULL and empty texts are scored alike, as texts without words. Only the text counts.
    """
    return score_texts(docs, _score, model)

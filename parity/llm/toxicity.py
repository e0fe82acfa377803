"""Toxicity by a factorization machine over hashed terms.

Terms are the words of a text and their beginnings, so inflected forms share a weight.
Besides a weight, each term has a short vector; products of these score pairs of terms, such
as an insult together with the mention of a group, that single weights miss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from parity.llm.labelled import labelled_sample, score_texts
from parity.llm.words import _BYTE_VALUES, cut_words, run_hashes

#: At most so many labelled documents train the model.
TRAINING_DOCUMENTS = 12_000
TERM_BITS = 20
#: Terms whose presence goes with the label most clearly; the others weigh nothing.
TERMS = 2048
#: So many terms, those that split the texts most evenly, are also tried in pairs.
PAIRED_TERMS = 2048
#: A pair counts if it goes with the label beyond this many standard deviations; chance stays below it.
PAIR_STRENGTH = 7
FACTORS = 4
BEGINNINGS = (4, 5, 6)


def document_terms(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed term) of every term in each text, each once."""
    words = cut_words(raw, offsets, "alnum")
    values, row, size = _BYTE_VALUES[words.data], words.row, words.end - words.start
    found = [(row << TERM_BITS) | (run_hashes(values, words.start, words.end) >> np.uint64(64 - TERM_BITS)).astype(np.int64)]
    for length in BEGINNINGS:
        own = size > length
        start = words.start[own]
        hashes = run_hashes(values, start, start + length) ^ np.uint64(length << 60)
        found.append((row[own] << TERM_BITS) | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass
class FactorizationMachine:
    base: float
    place: np.ndarray  #: for each hashed term its row in the arrays below, or -1
    weight: np.ndarray
    vectors: np.ndarray  #: [terms, FACTORS]

    def raw_scores(self, text: np.ndarray, term: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of texts given by (text, row of a term), and the sums of their vectors."""
        total = self.base + np.bincount(text, self.weight[term], texts)
        sums = np.column_stack([np.bincount(text, self.vectors[term, f], texts) for f in range(FACTORS)])
        squares = np.bincount(text, (self.vectors[term] ** 2).sum(axis=1), texts)
        return total + ((sums**2).sum(axis=1) - squares) / 2, sums

    def score(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, term = document_terms(raw, offsets)
        term = self.place[term]
        known = term >= 0
        total, _ = self.raw_scores(text[known], term[known], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling_pairs(text: np.ndarray, term: np.ndarray, label: np.ndarray, error: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Terms that in pairs explain the ``error`` of a model of single terms; the clearest TERMS of them.

    A pair's strength is the sum of the errors times the presence of both terms, each less its
    mean, in standard deviations of the label.
    """
    texts = len(label)
    share = seen / texts
    spread = share * (1 - share)
    tried = np.argsort(-spread, kind="stable")[:PAIRED_TERMS]
    tried = tried[texts * spread[tried] > PAIR_STRENGTH]
    place = np.full(len(seen), -1, dtype=np.int32)
    place[tried] = np.arange(len(tried))
    column = place[term]
    text, column = text[column >= 0], column[column >= 0]
    mean, scale = share[tried].astype(np.float32), np.sqrt(spread[tried]).astype(np.float32)
    off = (error - error.mean()).astype(np.float32)
    strength = np.zeros((len(tried), len(tried)), dtype=np.float32)
    for start in range(0, texts, 2000):
        lo, hi = np.searchsorted(text, [start, start + 2000])
        present = np.zeros((min(2000, texts - start), len(tried)), dtype=np.float32)
        present[text[lo:hi] - start, column[lo:hi]] = 1
        present = (present - mean) / scale
        strength += present.T @ (present * off[start : start + 2000, None])
    strength = np.abs(strength) / np.sqrt(texts * label.mean() * (1 - label.mean()))
    np.fill_diagonal(strength, 0)
    best = strength.max(axis=1, initial=0)
    order = np.argsort(-best, kind="stable")[:TERMS]
    return tried[order[best[order] > PAIR_STRENGTH]]


def train(terms: list[np.ndarray], label: np.ndarray, steps: int = 250, seed: int = 3) -> FactorizationMachine:
    """Fit to the terms of each text: first those that tell by themselves, then also those that tell in pairs."""
    texts, positive = len(label), int(label.sum())
    share = (positive + 0.5) / (texts + 1)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.full(1 << TERM_BITS, -1, dtype=np.int32), np.zeros(0), np.zeros((0, FACTORS)))
    if not 0 < positive < texts:
        return model
    text, term = np.repeat(np.arange(texts), [len(t) for t in terms]), np.concatenate(terms)
    seen = np.bincount(term, minlength=1 << TERM_BITS)
    with_label = np.bincount(term, label[text], 1 << TERM_BITS)
    spread = np.sqrt(seen * share * (1 - share)) + 1
    strength = np.abs(with_label - seen * share) / spread
    chosen = np.argsort(-strength, kind="stable")[:TERMS]
    chosen = chosen[strength[chosen] > 2]
    error = fit(model, text, term, chosen, label, steps, seed)
    more = np.setdiff1d(telling_pairs(text, term, label, error, seen), chosen)
    if len(more):
        model.base = float(np.log(share / (1 - share)))
        fit(model, text, term, np.concatenate([chosen, more]), label, steps, seed)
    return model


def fit(model: FactorizationMachine, text: np.ndarray, term: np.ndarray, chosen: np.ndarray, label: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """Fit ``model`` to the ``chosen`` terms by gradient steps over all texts; the last errors of its scores."""
    texts = len(label)
    model.place[chosen] = np.arange(len(chosen))
    rng = np.random.default_rng(seed)
    model.weight, model.vectors = np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), FACTORS))
    term = model.place[term]
    text, term = text[term >= 0], term[term >= 0]
    mean = [np.zeros_like(x) for x in (model.weight, model.vectors)]
    square = [np.zeros_like(x) for x in (model.weight, model.vectors)]
    for step in range(1, steps + 1):
        total, sums = model.raw_scores(text, term, texts)
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - label
        model.base -= 0.5 * float(error.mean())
        own = error[text]
        d_weight = np.bincount(term, own, len(chosen)) / texts + 1e-5 * model.weight
        d_vectors = np.column_stack([np.bincount(term, own * (sums[text, f] - model.vectors[term, f]), len(chosen)) for f in range(FACTORS)]) / texts + 1e-4 * model.vectors
        for x, g, m, s in zip((model.weight, model.vectors), (d_weight, d_vectors), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return error


def _describe(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    text, term = document_terms(raw, offsets)
    return np.split(term.astype(np.int32), np.searchsorted(text, np.arange(1, len(offsets) - 1)))


def _score(model: FactorizationMachine, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return model.score(raw, offsets)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Train on at most ``rows`` labels (doc_id, toxic) for which ``usable`` holds."""
    terms, label = labelled_sample(docs, labels, "toxic", usable, rows, _describe, "int")
    return train(terms, label)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``row`` and ``score``, the probability that a whole text is toxic.

    A text without known terms, and a NULL or empty one, gets the model's base rate.
    """
    return score_texts(docs, _score, model)

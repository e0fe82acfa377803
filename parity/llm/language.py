"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads lower-cased bytes in segments, forwards and backwards, and gives every
position a distribution over languages; a document's probabilities are the mean over the
letters of its whole text. It is trained in numpy by backpropagation through time. Gates
use a clipped linear ramp instead of the logistic curve: it costs a fraction of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.llm.words import LOWER, text_chunks

SEGMENT = 64
HIDDEN = 8
#: At most so many labelled documents train the network.
TRAINING_DOCUMENTS = 3000
#: A long text gives so many pieces of so many characters to training.
EXCERPTS, EXCERPT_LENGTH = 64, 300
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def _segments(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as [SEGMENT, n], texts cut every SEGMENT bytes and padded with zeros; the text of each column."""
    size = np.diff(offsets)
    count = -(-size // SEGMENT)
    text = np.repeat(np.arange(len(size)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[text] + within * SEGMENT
    at = start + np.arange(SEGMENT)[:, None]
    padded = np.concatenate([LOWER[raw], np.zeros(SEGMENT, dtype=np.uint8)])
    data = padded[at]
    data[at >= offsets[text + 1]] = 0
    return data, text


@dataclass
class ByteGru:
    """Two recurrent networks, one per direction, and the layer that reads both."""

    classes: list[str]
    inputs: list[np.ndarray]  #: per direction [3 * HIDDEN, 256]: what each byte adds to update gate, reset gate and candidate
    recurrent: list[np.ndarray]  #: per direction [3 * HIDDEN, HIDDEN]
    out: np.ndarray  #: [classes, 2 * HIDDEN + 1]

    @staticmethod
    def fresh(classes: list[str], rng: np.random.Generator) -> ByteGru:
        h = HIDDEN
        inputs = [rng.normal(0, 0.3, (3 * h, 256)).astype(np.float32) for _ in range(2)]
        for x in inputs:
            x[: 2 * h] = x[: 2 * h] * 0.3 + 0.5
        recurrent = [rng.normal(0, 0.3, (3 * h, h)).astype(np.float32) for _ in range(2)]
        return ByteGru(classes, inputs, recurrent, rng.normal(0, 0.1, (len(classes), 2 * h + 1)).astype(np.float32))

    def states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states [SEGMENT, 2 * HIDDEN + 1, n], the last row being 1; ``keep`` gets what training needs."""
        h, (steps, n) = HIDDEN, data.shape
        states = np.empty((steps, 2 * h + 1, n), dtype=np.float32)
        states[:, 2 * h] = 1
        index = data.astype(np.intp)
        for d, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            now = np.zeros((h, n), dtype=np.float32)
            given = np.empty((3 * h, n), dtype=np.float32)
            past = np.empty((3 * h, n), dtype=np.float32)
            for t in order:
                np.take(self.inputs[d], index[t], axis=1, out=given, mode="clip")
                np.dot(self.recurrent[d], now, out=past)
                gates = given[: 2 * h]
                gates += past[: 2 * h]
                np.clip(gates, 0, 1, out=gates)
                candidate = past[2 * h :] * gates[h:]
                candidate += given[2 * h :]
                np.tanh(candidate, out=candidate)
                if keep is not None:
                    keep.append((d, t, now.copy(), gates.copy(), candidate.copy(), past[2 * h :].copy()))
                step = candidate - now
                step *= gates[:h]
                now = now + step
                states[t, d * h : (d + 1) * h] = now
        return states

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Probability of each class at each position, [SEGMENT, classes, n]."""
        scores = np.matmul(self.out, self.states(data))
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def documents(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each class over the letters of each text, [texts, classes]."""
        texts, letters = len(offsets) - 1, np.zeros(len(offsets) - 1)
        total = np.zeros((texts, len(self.classes)))
        data, text = _segments(raw, offsets)
        for lo in range(0, data.shape[1], 4096):
            part, own = data[:, lo : lo + 4096], text[lo : lo + 4096]
            is_letter = _LETTER[part]
            chances = self.positions(part)
            pooled = np.einsum("tcn,tn->cn", chances, is_letter.astype(np.float32))
            for c in range(len(self.classes)):
                total[:, c] += np.bincount(own, pooled[c], texts)
            letters += np.bincount(own, is_letter.sum(axis=0), texts)
        return total / np.maximum(letters, 1)[:, None]

    def gradients(self, data: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss over all letters, and its gradients by backpropagation through time."""
        h, keep = HIDDEN, []
        states = self.states(data, keep)
        scores = np.matmul(self.out, states)
        scores -= scores.max(axis=1, keepdims=True)
        chances = np.exp(scores)
        chances /= chances.sum(axis=1, keepdims=True)
        weight = _LETTER[data].astype(np.float32)
        weight /= max(1.0, float(weight.sum()))
        column = np.arange(data.shape[1])
        loss = -float((np.log(chances[:, label, column] + 1e-9) * weight).sum())
        chances[:, label, column] -= 1
        error = chances * weight[:, None, :]
        d_out = np.einsum("tcn,tkn->ck", error, states)
        back = np.einsum("ck,tcn->tkn", self.out, error)
        d_inputs = [np.zeros_like(x) for x in self.inputs]
        d_recurrent = [np.zeros_like(x) for x in self.recurrent]
        flow = [np.zeros((h, data.shape[1]), dtype=np.float32) for _ in range(2)]
        for d, t, before, gates, candidate, past in reversed(keep):
            g = flow[d] + back[t, d * h : (d + 1) * h]
            update, reset = gates[:h], gates[h:]
            d_candidate = g * update * (1 - candidate**2)
            d_gates = np.concatenate([g * (candidate - before), d_candidate * past]) * ((gates > 0) & (gates < 1))
            d_past = np.concatenate([d_gates, d_candidate * reset])
            given = np.concatenate([d_gates, d_candidate])
            for k in range(3 * h):
                d_inputs[d][k] += np.bincount(data[t], given[k], 256)
            d_recurrent[d] += d_past @ before.T
            flow[d] = g * (1 - update) + self.recurrent[d].T @ d_past
        return loss, [*d_inputs, *d_recurrent, d_out]


def train(texts: list[str], labels: list[str], steps: int = 320, batch: int = 384, seed: int = 1) -> ByteGru:
    """Fit a network to whole labelled texts, drawing segments evenly over languages."""
    rng = np.random.default_rng(seed)
    model = ByteGru.fresh(sorted(set(labels)), rng)
    encoded = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64)
    data, text = _segments(np.frombuffer(b"".join(encoded), dtype=np.uint8), offsets)
    label = np.searchsorted(model.classes, labels)[text]
    groups = [g for c in range(len(model.classes)) if len(g := np.flatnonzero(label == c))]
    weights = [*model.inputs, *model.recurrent, model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(groups) > 1 else 1):
        chosen = np.concatenate([rng.choice(g, batch // len(groups) + 1) for g in groups])
        _, grads = model.gradients(data[:, chosen], label[chosen])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def _excerpt(text: Column) -> Column:
    """EXCERPTS evenly spaced pieces of a text that is longer than they are together, else the text."""
    length = F.length(text)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(text, (i * (length / EXCERPTS)).cast("int") + 1, F.lit(EXCERPT_LENGTH)))
    return F.when(length <= EXCERPTS * EXCERPT_LENGTH, text).otherwise(F.array_join(pieces, " "))


def fit_languages(docs: DataFrame, usable: Column, documents: int = TRAINING_DOCUMENTS) -> ByteGru | None:
    """Train on at most ``documents`` rows of (text, lang) for which ``usable`` holds.

    The sample is the rows with the least hash, so it does not depend on the order or the
    partitions of ``docs``. Of a long text the executors take evenly spaced pieces, some 19,000
    characters in all, so what the driver holds is bounded. Rows that repeat an id and a language count
    once. None if no row has both a text and a language.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    order = F.xxhash64(F.col("doc_id"), F.col("lang"))
    chosen = labelled.select(order.alias("h")).distinct().orderBy("h").limit(documents)
    edge = chosen.agg(F.max("h")).first()[0]
    if edge is None:
        return None
    rows = labelled.where(order <= edge).groupBy(order.alias("h"), "lang").agg(F.min(_excerpt(F.col("text"))).alias("text")).collect()
    rows.sort(key=lambda r: r.h)
    return train([r.text for r in rows], [r.lang for r in rows])


def _has_letter(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any alphabet; only texts without a-z are decoded."""
    sums = np.concatenate([[0], np.cumsum((raw | 32) - 97 < 26)])
    found = sums[offsets[1:]] > sums[offsets[:-1]]
    for i in np.flatnonzero(~found):
        text = raw[offsets[i] : offsets[i + 1]].tobytes()
        found[i] = not text.isascii() and any(c.isalpha() for c in text.decode("utf-8", "replace"))
    return found


def identify_languages(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """``row`` (the document as it came), ``lang_pred`` and its ``score`` from 0 to 1.

    Every byte of every text counts. A NULL text or one without a letter is ``und`` with
    score 0, and so is every text when there is no model. Other columns play no part.
    """
    position = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for lo, hi, raw, offsets in text_chunks(pa.compute.struct_field(batch.column(0), position)):
                names = np.full(hi - lo, UNKNOWN, dtype=object)
                score = np.zeros(hi - lo)
                if model:
                    chances = model.documents(raw, offsets)
                    known = np.flatnonzero(_has_letter(raw, offsets))
                    best = chances[known].argmax(axis=1)
                    names[known] = np.array(model.classes, dtype=object)[best]
                    score[known] = np.clip(chances[known, best], 0, 1)
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(names, pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(label, schema)

"""Benchmark contamination: documents that repeat passages of test items.

The normalised n-grams of the test items are broadcast as a hash set; windows of every
whole text are looked up in it, hits are compared word by word with the item, and then
whole documents or just the repeated spans are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.llm.words import Words, cut_words, mix, powers, text_chunks

WINDOW = 13
#: A document is contaminated when at least this share of its words repeats test items.
SHARE = 0.05
#: Bytes of benchmark text per broadcast set; a larger benchmark is matched set by set.
SET_BYTES = 16 << 20

FINDINGS = "n_words long, n_hit long, item_ids array<string>, contaminated boolean, hits array<int>"
_FILTER_BITS = 20


def _window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, inverse = powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    out = mix((sums[size:] - sums[:-size]) * inverse[:n])
    fits = np.ones(n, dtype=bool)
    for back in range(1, size):  # windows that begin in the last words of a text
        at = words.first[1:-1] - back
        fits[at[(at >= words.first[:-2]) & (at < n)]] = False
    at = np.flatnonzero(fits)
    return at, out[at]


@dataclass
class NgramSet:
    """Windows of test items: sorted hashes and first words by length, over the items' words.

    Everything is kept in arrays, so a set takes about seven times the bytes of its texts.
    """

    item_ids: list[str]
    words: Words
    sizes: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def build(items: list[Row], window: int) -> NgramSet:
        items = [(str(item_id), (text or "").encode()) for item_id, text in items if item_id is not None]
        raw = np.frombuffer(b"".join(text for _, text in items), dtype=np.uint8)
        words = cut_words(raw, np.cumsum([0, *[len(text) for _, text in items]]), "alnum")
        hashes, count, sizes = words.hashes(), np.diff(words.first), {}
        for size in np.unique(np.minimum(count[count > 0], window)).tolist():
            at, found = _window_hashes(words, hashes, size)
            item = np.searchsorted(words.first, at, side="right") - 1
            own = np.flatnonzero(np.minimum(count[item], window) == size)
            own = own[np.lexsort((item[own], found[own]))]
            again = (found[own][1:] == found[own][:-1]) & (item[own][1:] == item[own][:-1])
            own = own[np.concatenate([[True], ~again])]
            sizes[size] = found[own], at[own]
        return NgramSet([item_id for item_id, _ in items], words, sizes)

    def filters(self) -> dict[int, np.ndarray]:
        """For each length, which leading bits of a hash occur: most windows end here."""
        out = {}
        for size, (hashes, _) in self.sizes.items():
            out[size] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            out[size][hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return out

    def matches(self, words: Words, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, length, item ids) of each window of ``words`` that an item has."""
        hashes = words.hashes()
        for size, (known, first_words) in self.sizes.items():
            at, window = _window_hashes(words, hashes, size)
            maybe = np.flatnonzero(filters[size][window >> np.uint64(64 - _FILTER_BITS)])
            begin, end = (np.searchsorted(known, window[maybe], side=side) for side in ("left", "right"))
            for i in np.flatnonzero(begin < end).tolist():
                first = int(at[maybe[i]])
                text = words.text(first, size)
                same = [w for w in first_words[begin[i] : end[i]].tolist() if self.words.text(w, size) == text]
                if same:
                    yield first, size, [self.item_ids[k] for k in np.searchsorted(self.words.first, same, side="right") - 1]


def _merge(runs: list[int], more: list[tuple[int, int]]) -> list[int]:
    """Disjoint sorted [begin, end) word ranges, flat, that cover both inputs."""
    out: list[int] = []
    for lo, hi in sorted([*zip(runs[::2], runs[1::2], strict=True), *more]):
        if out and lo <= out[-1]:
            out[-1] = max(out[-1], hi)
        else:
            out += [lo, hi]
    return out


def _ngram_sets(benchmark: DataFrame, window: int, set_bytes: int) -> Iterator[NgramSet]:
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // set_bytes + 1
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield NgramSet.build(own.collect(), window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE, set_bytes: int = SET_BYTES) -> DataFrame:
    """``row`` (the document as it came) and what its text repeats of ``benchmark``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A
    window is ``window`` consecutive words of an item (item_id, text), or all words of a
    shorter one. Every document word inside an occurrence of a window counts in ``n_hit``;
    ``hits`` holds the ranges of such words. A NULL or empty text has no words and is
    clean; items without words or id match nothing; repeated rows are judged alike; an
    empty benchmark leaves every document clean. The benchmark is broadcast in sets of
    ``set_bytes`` of text, one after another, so its size is not limited by memory.
    """
    position = docs.columns.index("text")
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = found.select("row", *[F.lit(None).cast(t.dataType).alias(t.name) for t in T._parse_datatype_string(FINDINGS).fields])
    for grams in _ngram_sets(benchmark, window, set_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(grams)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            grams = shared.value
            filters = grams.filters()
            for batch in batches:
                for lo, hi, raw, offsets in text_chunks(pa.compute.struct_field(batch.column(0), position)):
                    part = batch.slice(lo, hi - lo)
                    words = cut_words(raw, offsets, "alnum")
                    count = np.diff(words.first)
                    items = [set(x or ()) for x in part.column(3).to_pylist()]
                    hits = [x or [] for x in part.column(5).to_pylist()]
                    more: dict[int, list[tuple[int, int]]] = {}
                    for first, size, names in grams.matches(words, filters):
                        row = int(np.searchsorted(words.first, first, side="right")) - 1
                        items[row].update(names)
                        at = first - int(words.first[row])
                        more.setdefault(row, []).append((at, at + size))
                    for row, runs in more.items():
                        hits[row] = _merge(hits[row], runs)
                    n_hit = np.array([sum(x[1::2]) - sum(x[::2]) for x in hits], dtype=np.int64)
                    bad = (n_hit > 0) & (n_hit >= share * count)
                    columns = [part.column(0), pa.array(count, pa.int64()), pa.array(n_hit), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(bad), pa.array(hits, pa.list_(pa.int32()))]
                    yield pa.record_batch(columns, names=batch.schema.names)

        found = found.mapInArrow(scan, found.schema)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """``docs`` without the contaminated documents; the rest is unchanged."""
    return find_contamination(docs, benchmark, window, share).where("NOT contaminated").select("row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every passage of test items cut out of the texts, from its first word to its last."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, hits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if hits:
                    raw = np.frombuffer(text.encode(), dtype=np.uint8)
                    words = cut_words(raw, np.array([0, len(raw)]), "alnum")
                    keep = np.ones(len(raw), dtype=bool)
                    for lo, hi in zip(hits[::2], hits[1::2], strict=True):
                        keep[words.start[lo] : words.end[hi - 1]] = False
                    text = raw[keep].tobytes().decode()
                texts.append(text)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    found = find_contamination(docs, benchmark, window).select("row", F.col("row.text").cast("string").alias("text"), "hits")
    done = found.mapInArrow(cut, T.StructType([found.schema["row"], T.StructField("text", T.StringType())]))
    return done.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])

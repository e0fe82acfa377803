"""Words that occur together far more often than apart.

Texts are gathered into shards of one language, and each shard becomes a small full-text
index: its words as numbers, sorted by what follows them up to four words deep, of which only
the word before each place is kept (the Burrows-Wheeler transform). From there every phrase is
an interval of places. Extending it by a word to the left maps the interval, extending it to
the right narrows it, so one pass over the index lists all phrases with their counts. Counts
are summed over the shards.

A phrase is only as frequent as its parts. Word pairs are therefore counted first, by hash, and
longer phrases are listed only where all their pairs may be frequent; the pairs are shared as a
bit map of limited size, in which a chance hit costs time but changes no result. Both passes build
their shards from the texts: an index lives only as long as its task needs it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.storage import stored
from parity.llm.words import _BYTE_VALUES, BREAKS, cut_words, mix, run_hashes, text_chunks

LONGEST = 4
#: Texts gathered before the shards of a task are built.
SHARD_BYTES = 8 << 20
#: The bit map has 16 bits for each frequent pair, within these bounds (2**28 bits are 32 MB).
FILTER_BITS = (16, 28)
UNKNOWN = "und"


def phrase_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts in order, and which of them begin a new stretch of words."""
    words = cut_words(raw, offsets, "phrase")
    breaks = np.cumsum(BREAKS[words.data])[words.start]
    begins = np.diff(breaks, prepend=-1) > 0
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    return words.texts(), begins


def build_index(words: pa.ChunkedArray, begins: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words and, for each place in sorted order, the number of the word before it.

    Words are numbered from 1; 0 stands between stretches.
    """
    coded = words.combine_chunks().dictionary_encode()
    place = np.arange(len(begins)) + np.cumsum(begins)
    text = np.zeros(len(begins) + int(begins.sum()), dtype=np.int64)
    text[place] = coded.indices.to_numpy() + 1
    following = np.where(text > 0, np.roll(text, -1), 0)
    _, pairs = np.unique(text * (len(coded.dictionary) + 1) + following, return_inverse=True)
    order = np.argsort(pairs * (len(text) + 1) + np.where(following > 0, np.roll(pairs, -2), 0), kind="stable")
    return coded.dictionary, text[order - 1].astype(np.int32)


def _changes(*keys: np.ndarray) -> np.ndarray:
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def phrases(before: np.ndarray, keep=None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: each phrase's first word, the phrase of its other words, and its count.

    ``keep`` gets the two words of every pair and says which pairs may go on. A longer phrase
    needs both phrases that are one word shorter.
    """
    source = np.argsort(before, kind="stable")  # where the place's text without its first word is sorted
    first = before[source]
    inside = first > 0
    new = _changes(first) & inside
    at, rest = np.where(inside, np.cumsum(new) - 1, -1), None  # phrase at each place, -1 for none
    for length in range(1, LONGEST + 1):
        if length > 1:
            shorter, prefix = at[source], at
            inside = (first > 0) & (shorter >= 0) & (prefix >= 0)
            new = _changes(first, np.where(inside, shorter, -1)) & inside
            at = np.where(inside, np.cumsum(new) - 1, -1)
            rest = shorter[new]
        count = np.bincount(at[inside], minlength=int(new.sum()))
        if length == 2 and keep is not None:
            good = keep(first[new] - 1, rest)
            at = np.append(np.where(good, np.cumsum(good) - 1, -1), -1)[at]
            yield first[new][good] - 1, rest[good], count[good]
        else:
            yield first[new] - 1, rest, count


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """An index (lang, words, word before each place) for each language of about SHARD_BYTES of texts (lang, text)."""
    held: dict[str, list] = {}
    size = 0

    def build() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        while held:
            lang, parts = held.popitem()
            yield lang, *build_index(pa.chunked_array([w for w, _ in parts], pa.string()), np.concatenate([b for _, b in parts]))

    for batch in batches:
        for lang in pc.unique(batch.column(0)):
            for _, _, raw, offsets in text_chunks(batch.filter(pc.equal(batch.column(0), lang)).column(1)):
                words, begins = phrase_words(raw, offsets)
                if len(words):
                    held.setdefault(lang.as_py(), []).append((words, begins))
                size += len(raw)
                if size >= SHARD_BYTES:
                    yield from build()
                    size = 0
    yield from build()


def _pair_hash(lang: str, words: pa.Array):
    """A hash of the pair of word ``a`` and word ``b``, the same in every shard of a language."""
    texts = pa.concat_arrays([pa.array([lang]), words])
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, dtype=np.int32)[: len(texts) + 1].astype(np.int64)
    values = run_hashes(_BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)], offsets[:-1], offsets[1:])
    return lambda a, b: mix(mix(values[0] + values[a + 1]) * np.uint64(3) + values[b + 1])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, before in _shards(batches):
        levels = phrases(before)
        next(levels)
        a, b, count = next(levels)
        yield pa.record_batch([pa.array(_pair_hash(lang, words)(a, b).view(np.int64)), pa.array(count)], names=["pair", "n"])


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit map in which the hash of every pair that occurs ``least`` times is set."""
    pairs = stored(texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair"), "collocations")
    bits = min(max(FILTER_BITS[0], (16 * pairs.count()).bit_length()), FILTER_BITS[1])
    slot = F.shiftrightunsigned("pair", 64 - bits)
    bytes_ = pairs.groupBy(F.shiftrightunsigned(slot, 3).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(pair, {64 - bits}) & 7 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 3), dtype=np.uint8)
    out[bytes_.column("at").to_numpy()] = bytes_.column("bits").to_numpy()
    return out


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, phrase, n) for the phrases that occur ``least`` times, and all words as one row with phrase NULL."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        drop = np.uint64(64 - (len(frequent) * 8).bit_length() + 1)
        for lang, words, before in _shards(batches):
            pair = _pair_hash(lang, words)

            def keep(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                slot = pair(a, b) >> drop
                return ((frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1) == 1

            texts = None
            for length, (first, rest, count) in enumerate(phrases(before, keep), 1):
                own = words.take(pa.array(first))
                texts = own if texts is None else pc.binary_join_element_wise(own, texts.take(pa.array(rest)), " ")
                if length == 1:
                    yield pa.record_batch([pa.array([lang]), pa.array([0], pa.int32()), pa.array([None], pa.string()), pa.array([int(count.sum())])], names=["lang", "words", "phrase", "n"])
                if len(texts):
                    same = [pa.repeat(lang, len(texts)), pa.repeat(pa.scalar(length, pa.int32()), len(texts))]
                    yield pa.record_batch([*same, texts, pa.array(count)], names=["lang", "words", "phrase", "n"])

    listed = texts.mapInArrow(run, "lang string, words int, phrase string, n long")
    counted = listed.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where((F.col("n") >= least) | F.col("phrase").isNull()), "collocations")


def _part(phrase: str, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of 2 to 4 words for each ``lang``.

    Texts are lower-cased (A-Z) and cut at . , ; : ! ? and line ends; words are what spaces and
    tabs separate. ``a`` counts a phrase, ``l`` and ``r`` its two parts where cutting it gives the lowest
    score, 2,000,000 a / (l + r) rounded down, and ``n`` all words of the language. Phrases that occur
    fewer than ``least`` times are left out, as are those that lie within a longer one at four fifths of
    their occurrences. Rows without lang form the language ``und``. NULL and empty texts have no
    words, repeated rows count each time, and an empty table gives an empty result.
    """
    counted = count_phrases(docs, least)
    known = counted.where("phrase IS NOT NULL")
    found = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    # A phrase two words longer is no more frequent than the one between, so one more word is enough.
    inner = F.explode(F.array(_part("phrase", 1, F.col("words") - 1), _part("phrase", 2, F.col("words") - 1)))
    longer = found.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = found.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")

    cut = found.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cut = cut.select("*", _part("phrase", 1, F.col("k")).alias("left"), _part("phrase", F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    score = F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) div (CAST(l AS DECIMAL(20,0)) + r)")
    best = scored.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counted.where("phrase IS NULL").select("lang", "n")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

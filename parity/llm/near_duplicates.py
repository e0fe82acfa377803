"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Each shingle offers one value to each register of a signature: its rank in a random
order of the registers plus a random fraction. A register keeps the least. Ranks are
correlated (a shingle has each rank once), so registers fill evenly, the estimate varies
less than with independent hashes, and a text is done once all its registers are filled:
later ranks cannot lower them. Documents that share a band of registers are candidates;
they are linked only if their full shingle sets are as similar as asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.components import connected_components, own_exchange
from parity.llm.storage import stored
from parity.llm.words import cut_words, mix, run_hashes, text_chunks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: A prime, so that an affine step through the registers is a permutation of them.
REGISTERS = 127
BANDS, BAND_ROWS = 25, 5
#: Most documents and shingles in one block of a family whose groups are compared.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 128, 200_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.random.default_rng(7).integers(1 << 62, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one set after another, and where sets begin.

    A text with fewer words has all of them as its one shingle, a text without words none.
    """
    cut = cut_words(raw, offsets, "black")
    hashes, sets = cut.hashes(), []
    count = np.diff(cut.first)
    start = cut.first[:-1]
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = np.repeat(start - np.cumsum(shingles) + shingles, shingles) + np.arange(int(shingles.sum()))
    grams = run_hashes(hashes, at, at + np.repeat(np.minimum(count, words), shingles))
    first = np.concatenate([[0], np.cumsum(shingles)])
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = np.sort(grams[lo:hi])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return np.concatenate(sets) if sets else grams, np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SuperMinHash registers of each set, [sets, REGISTERS]; those of an empty set stay empty."""
    sets = len(first) - 1
    registers = np.full((sets, REGISTERS), _EMPTY, dtype=np.uint64)
    flat = registers.reshape(-1)
    row = np.repeat(np.arange(sets), np.diff(first))
    spread = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    stride = ((spread >> np.uint64(40)) % np.uint64(REGISTERS - 1) + np.uint64(1)).astype(np.int64)
    place = ((spread & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
    for rank in range(REGISTERS):
        if not len(row):
            break
        value = (spread * _STEP[rank] >> np.uint64(32)) | np.uint64(rank << 32)
        np.minimum.at(flat, row * REGISTERS + place, value)
        place += stride
        place[place >= REGISTERS] -= REGISTERS
        open_sets = (registers == _EMPTY).any(axis=1)[row]
        if not open_sets.all():
            spread, stride, place, row = (x[open_sets] for x in (spread, stride, place, row))
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature, [sets, BANDS]."""
    used = registers[:, : BANDS * BAND_ROWS].reshape(len(registers), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), used.shape[:2]).copy()
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + used[:, :, i])
    return keys


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): set size, a 128-bit digest of the set, band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, raw, offsets in text_chunks(batch.column(1)):
                shingles, first = shingle_sets(raw, offsets, words)
                bands = band_keys(signatures(shingles, first)).view(np.int64).reshape(-1)
                lists = pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands)
                digests = [_digest(shingles, first, salt) for salt in (1, 2)]
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(np.diff(first)), *digests, lists], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _digest(shingles: np.ndarray, first: np.ndarray, salt: int) -> pa.Array:
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles + np.uint64(salt)), out=sums[1:])
    return pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64))


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the documents in ``ids``; rows that share an id give one set each."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, raw, offsets in text_chunks(batch.column(1)):
                shingles, first = shingle_sets(raw, offsets, words)
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(first.astype(np.int32), shingles.view(np.int64))], names=["id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    return rows.join(ids.hint("shuffle_hash"), "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets are similar enough."""
    left = pairs.join(sets.toDF("a", "set_a"), "a")
    both = left.join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    sizes = F.size("set_a") + F.size("set_b")
    return both.where(shared * 100 >= (sizes - shared) * percent).select("a", "b")


def _links_between_groups(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join groups which share bands but have not met.

    ``placed`` has (band, id, n, component). Groups that share bands form a family, say the
    pages of one template: most of them are too different, which only a comparison shows.
    A family is dealt out in blocks and every two blocks meet in one task, which counts the
    shared shingles of all its documents by matrix products and returns only what joins
    groups, at most one row per document.
    """
    ends = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("z")).where("a < z").select(own_exchange("band").alias("key"), "a")
    met = placed.join(ends, F.col("band") == F.col("key")).select("a", F.col("component").alias("b")).distinct()
    families = connected_components(met).select(F.col("node").alias("component"), F.col("component").alias("family"))
    members = placed.select("id", "n", "component").distinct().join(families, "component").select("id", "n", "component", "family")
    members = stored(members, "near-duplicates")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("family").agg(blocks.alias("blocks")).select(own_exchange("family").alias("key"), "blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, F.col("family") == F.col("key")).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("id", "component", "family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def link(rows: pa.Table) -> pa.Table:
        lists = rows.column("shingles").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        _, column, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row, common = np.repeat(np.arange(len(size)), size), count > 1
        row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(size), len(size)))
        for lo in range(0, int(common.sum()), 4096):
            part = slice(*np.searchsorted(column, (lo, lo + 4096)))
            has = np.zeros((len(size), 4096), dtype=np.float32)
            has[row[part], column[part] - lo] = 1
            shared += has @ has.T
        ids, group = rows.column("id").to_numpy(), rows.column("component").to_numpy().copy()
        close = shared * 100 >= (size[:, None] + size[None] - shared) * percent
        found = []
        for i, j in zip(*np.nonzero(np.triu(close, 1)), strict=True):
            if group[i] != group[j]:
                found.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
        return pa.table({k: pa.array([f[i] for f in found], pa.int64()) for i, k in enumerate("ab")})

    whole = dealt.join(sets, "id").select("id", "component", "family", "x", "y", "shingles")
    return whole.groupBy("family", "x", "y").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two documents are linked if 100 times the shingles they share are at least ``percent``
    times the shingles of both. ``component_id`` is the least doc_id reachable over links.
    Texts with equal shingle sets are grouped first and compared as one. Of the others,
    those sharing a band are compared with the band's most typical member; then the groups
    that share bands but were not joined are compared with each other in blocks.
    A NULL or empty text has no shingles and no links. Rows with the same doc_id are one
    document; a NULL doc_id is in no group and kept.
    """
    sketches = stored(_sketches(docs, words), "near-duplicates")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    texts = filled.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"))
    banded = texts.select(F.col("one.doc_id").alias("id"), F.col("one.n_shingles").alias("n"), F.explode("one.bands").alias("band"))
    banded = stored(banded, "near-duplicates")
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select(own_exchange("band").alias("key"), "members")
    members = stored(banded.join(shared, F.col("band") == F.col("key")).select("band", "id", "n", "members"), "near-duplicates")
    ids = members.select("id").distinct()
    sets = stored(_full_sets(docs, ids, words), "near-duplicates")

    typical = members.groupBy("id").agg(F.sum("members").alias("weight"))
    weighted = stored(members.join(typical, "id").select("band", "id", "n", "weight"), "near-duplicates")
    hubs = weighted.groupBy("band").agg(F.max(F.struct("weight", -F.col("id"))).alias("hub"))
    hubs = hubs.select(own_exchange("band").alias("key"), (-F.col("hub.col2")).alias("b"))
    pairs = weighted.join(hubs, F.col("band") == F.col("key")).where("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(_linked(stored(pairs, "near-duplicates"), sets, percent), "near-duplicates")
    groups = connected_components(links)

    placed = weighted.join(groups, F.col("id") == F.col("node"), "left").select("band", "id", "n", F.coalesce("component", "id").alias("component"))
    more = _links_between_groups(stored(placed, "near-duplicates"), sets, percent)
    groups = connected_components(links.union(more))

    same = texts.select("set_a", "set_b", F.col("one.doc_id").alias("id")).join(groups, F.col("id") == F.col("node"), "left")
    same = stored(same.select("set_a", "set_b", F.coalesce("component", "id").alias("component")), "near-duplicates")
    out = sketches.drop("bands").join(same, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least doc_id."""
    dropped = near_duplicate_groups(docs, words, percent).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    dropped = stored(dropped, "near-duplicates")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")

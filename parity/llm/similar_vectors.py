"""Near-duplicate embeddings by a subspace join.

Vectors of length 1 are turned by random rotations and split into low-dimensional blocks.
Of a close pair's squared distance each block gets about its proportional share, and one
of them less, so the pair is near in some block. Every block is cut into cells as wide as
that share allows, vectors in one cell are compared, and a pair counts if its cosine, in
double precision, is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.components import connected_components, own_exchange
from parity.llm.storage import stored
from parity.llm.words import mix

COSINE = 0.9
#: Blocks have about eight dimensions; short vectors are rotated more often to fill as many blocks.
BLOCK_DIMENSIONS = 8
BLOCKS = 32
#: Cell width, in root mean square differences of one coordinate of a pair at the threshold.
#: Such a pair shares a cell in one of 32 blocks with probability 0.997 or more at any length.
CELL_WIDTH = 4.5
#: Vectors of one cell that are compared in one task; a larger cell takes several tasks.
CELL_VECTORS = 1024


@lru_cache(maxsize=4)
def _rotations(dimensions: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Orthogonal maps side by side, scaled so that cells have width 1, the cells' offsets, and where blocks begin."""
    rng = np.random.default_rng(11)
    in_each = -(-dimensions // BLOCK_DIMENSIONS)
    rotations = -(-BLOCKS // in_each)
    maps = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(rotations)]
    width = CELL_WIDTH * np.sqrt((2 - 2 * cosine) / dimensions)
    edges = np.arange(in_each) * dimensions // in_each
    starts = (np.arange(rotations)[:, None] * dimensions + edges).ravel()
    return np.hstack(maps) / width, rng.random(dimensions * rotations), np.append(starts, dimensions * rotations)


def cells(unit: np.ndarray, cosine: float) -> np.ndarray:
    """Hash of the cell of each vector in each block, [vectors, blocks]."""
    turn, offset, edges = _rotations(unit.shape[1], cosine)
    places = np.floor(unit @ turn + offset).astype(np.int64).view(np.uint64)
    starts, ends = edges[:-1], edges[1:]
    keys = np.broadcast_to(starts.astype(np.uint64), (len(unit), len(starts))).copy()
    for i in range(BLOCK_DIMENSIONS):
        use = starts + i < ends
        keys[:, use] = mix(keys[:, use] * np.uint64(0x9E3779B97F4A7C15) + places[:, starts[use] + i])
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix, scaled to length 1."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(values), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Vectors are linked if their cosine is at least ``cosine``. ``n_links`` counts the rows linked
    to a vector, ``component_id`` is the least vec_id reachable. Equal vectors are compared
    as one. Vectors that are NULL, empty, zero or hold NULL or non-finite parts have no
    links, nor has a row without vec_id; vectors of different lengths are not compared.
    """
    part = F.col("embedding")
    usable = F.exists(part, lambda x: x != 0) & ~F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    digests = [F.xxhash64(F.lit(i), part).alias(k) for i, k in enumerate(("key_a", "key_b"))]
    rows = vectors.select(F.col("vec_id").cast("long"), part, F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy(*digests).agg(F.min(F.struct("vec_id", "embedding")).alias("one"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("key_a", "key_b", F.col("one.vec_id").alias("id"), "one.embedding", "copies"), "similar-vectors")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.compute.list_value_length(batch.column(1)).to_numpy()
            for dimensions in np.unique(size):
                own = batch.take(pa.array(np.flatnonzero(size == dimensions)))
                keys = cells(_matrix(own.column(1)), cosine) ^ mix(np.array([dimensions], dtype=np.uint64))
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.reshape(-1).view(np.int64))
                yield pa.record_batch([*own.columns, lists], names=["id", "embedding", "copies", "cells"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.select("id", "embedding", "copies").mapInArrow(place, f"id long, embedding {kind}, copies long, cells array<long>")
    placed = stored(placed, "similar-vectors")
    each = placed.select("id", F.posexplode("cells").alias("block", "cell"))
    parts = F.ceil(F.count("*") / CELL_VECTORS).cast("int")
    sizes = each.groupBy("cell").agg(parts.alias("parts"), F.count("*").alias("n")).where("n > 1").select(own_exchange("cell").alias("key"), "parts")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = placed.select("id", "embedding", "copies", F.posexplode("cells").alias("block", "cell")).join(sizes, F.col("cell") == F.col("key"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.select("id", "embedding", "copies", "block", "cell", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    nothing = pa.table({k: pa.array([], pa.int64()) for k in ("id", "links", "hub")})

    def compare(rows: pa.Table) -> pa.Table:
        unit = _matrix(rows.column("embedding"))
        close = unit @ unit.T >= cosine
        if rows.column("x")[0] != rows.column("y")[0]:
            own = rows.column("own").to_numpy()
            close &= own[:, None] != own[None]  # pairs within one part have a task of their own
        np.fill_diagonal(close, False)
        some = np.flatnonzero(close.any(axis=1))
        if not len(some):
            return nothing
        close, ids, copies = close[np.ix_(some, some)], rows.column("id").to_numpy()[some], rows.column("copies").to_numpy()[some]
        hub, before = ids.copy(), None
        while before is None or (hub != before).any():
            before = hub
            hub = np.minimum(hub, np.where(close, hub[None], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        for earlier in cells(unit[some], cosine)[:, : rows.column("block")[0].as_py()].T:  # each pair counts in the first block it shares
            close &= earlier[:, None] != earlier[None]
        return pa.table({"id": ids, "links": close.astype(np.int64) @ copies, "hub": hub})

    found = stored(dealt.groupBy("cell", "x", "y").applyInArrow(compare, "id long, links long, hub long"), "similar-vectors")
    groups = connected_components(found, "id", "hub")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("key_a", "key_b", "id", "copies").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = known.select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    known = stored(known, "similar-vectors")
    keyed = rows.select("vec_id", *[F.when(F.col("usable"), d).alias(k) for d, k in zip(digests, ("key_a", "key_b"), strict=True)])
    out = keyed.join(known, ["key_a", "key_b"], "left")
    out = out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

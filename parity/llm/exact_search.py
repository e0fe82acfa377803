"""The k best matches of every query vector among all vectors, exactly.

Vectors are scored by the inner product of their components in whole steps of 1/64. Blocks
of queries meet blocks of vectors; a block answers with a histogram of its scores, not with
the scores. The sums of the histograms show in which score range a query's kth best value
lies, and each pass cuts that range to one bin, down to a single value. A last pass keeps the
scores from there on and breaks ties by the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.storage import stored

STEPS = 64
BINS = 256
#: Vectors in one block, of queries and of those searched.
BLOCK = 4096
#: Queries of a block that are scored at once.
SLICE = 512
#: Whole numbers up to here are exact as doubles.
EXACT = 1 << 53


def _whole(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Components in whole steps, rounded down, one row per vector."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).reshape(-1, size)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; computed as doubles where these are exact."""
    if np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0) < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _slices(queries: pa.Table, vectors: pa.Table):
    """(first query, ids of the vectors, scores, which of them are the query's own) by slices of queries."""
    size = len(queries.column("embedding")[0])
    ids = vectors.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, all_vectors = ids[order], _whole(vectors.column("embedding"), size)[order]
    asked, own = _whole(queries.column("embedding"), size), queries.column("query_id").to_numpy()
    for lo in range(0, len(asked), SLICE):
        yield lo, ids, _scores(asked[lo : lo + SLICE], all_vectors), own[lo : lo + SLICE, None] == ids[None]


def _histogram(k: int):
    """Counts of scores per bin from the top down; bins below the block's own kth score are left out."""

    def run(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            query, low, span = (queries.column(c).to_numpy() for c in ("query_id", "low", "span"))
            width = -(-span // BINS)
            for lo, _, scores, own in _slices(queries, vectors):
                rows = slice(lo, lo + len(scores))
                beyond = scores - low[rows, None]
                use = ~own & (beyond >= 0) & (beyond < span[rows, None])
                place = beyond // width[rows, None]
                row = np.arange(len(scores))[:, None]
                counts = np.bincount((row * BINS + place)[use], minlength=len(scores) * BINS).reshape(-1, BINS)
                higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                r, b = np.nonzero((counts > 0) & (higher < k))
                found.append((query[rows][r], b, counts[r, b]))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x.astype(np.int64)) for x in parts], names=["query_id", "bin", "n"])

    return run


def _best(k: int):
    """The block's k best scores that reach the query's kth value."""

    def run(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            query, low = queries.column("query_id").to_numpy(), queries.column("low").to_numpy()
            for lo, ids, scores, own in _slices(queries, vectors):
                r, c = np.nonzero(~own & (scores >= low[lo : lo + len(scores), None]))  # ids ascend within a query
                score = scores[r, c]
                order = np.lexsort((-score, r))
                r, c, score = r[order], c[order], score[order]
                top = np.arange(len(r)) - np.searchsorted(r, r) < k
                found.append((query[lo : lo + len(scores)][r[top]], ids[c[top]], score[top]))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x.astype(np.int64)) for x in parts], names=["query_id", "vec_id", "score"])

    return run


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest scores for each query.

    Both tables have (vec_id, embedding). A query is compared with every vector of its
    length but those with its own id; with fewer than ``k`` of them all are returned. Ties go to the
    smaller vec_id. Rows without vec_id and vectors that are NULL or hold NULL or non-finite parts
    take no part. A query id given twice counts once, with its least vector; vectors that repeat
    an id are matches of their own. Scores must fit 64 bits. Empty tables give an empty result.
    """
    part = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & part.isNotNull() & ~F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate(part, F.lit(0.0), lambda s, x: s + (F.abs(x.cast("double")) * STEPS + 1) ** 2)
    chosen = [F.col("vec_id").cast("long").alias("vec_id"), part, F.size(part).alias("size"), F.sqrt(length).alias("length")]
    vectors = stored(vectors.where(usable).select(*chosen), "search-vectors")
    total, longest = vectors.agg(F.count("*"), F.max("length")).first()
    asked = queries.where(usable).select(*chosen).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("embedding", "size", "length")).alias("q"))
    # No score is beyond the product of the two lengths.
    bound = F.floor(F.col("q.length") * F.lit(float(longest or 0))) + 1
    ranges = [(-bound).alias("low"), (2 * bound + 1).alias("span"), F.lit(0).cast("long").alias("above")]
    asked = stored(asked.select("query_id", "q.embedding", "q.size", *ranges), "search-queries")
    questions, widest = asked.agg(F.count("*"), F.max("span")).first()

    blocks, query_blocks = (max(1, math.ceil(n / BLOCK)) for n in (total, questions))
    placed = vectors.select("vec_id", "embedding", "size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    placed = placed.withColumn("of", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")))

    def meet(state: DataFrame, compare, schema: str) -> DataFrame:
        dealt = state.withColumn("of", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
        dealt = dealt.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        return dealt.groupBy("size", "of", "block").cogroup(placed.groupBy("size", "of", "block")).applyInArrow(compare, schema)

    while (widest or 1) > 1:
        counts = meet(asked.where("span > 1"), _histogram(k), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        reached = counts.withColumn("higher", F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin"))) - F.col("n"))
        # The kth value lies in the last bin that still has fewer than k scores above it.
        found = reached.join(asked.select("query_id", "above"), "query_id").where(F.col("above") + F.col("higher") < k)
        found = found.groupBy(F.col("query_id").alias("q")).agg(F.min(F.struct("bin", "higher")).alias("f"))
        narrowed = asked.join(found, F.col("query_id") == F.col("q"), "left").selectExpr(
            "query_id",
            "embedding",
            "size",
            f"low + coalesce(f.bin, 0) * ((span + {BINS - 1}) div {BINS}) AS low",
            f"(span + {BINS - 1}) div {BINS} AS span",
            "above + coalesce(f.higher, 0) AS above",
        )
        asked = stored(narrowed, "search-queries")
        widest = asked.agg(F.max("span")).first()[0]

    best = meet(asked, _best(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a fixed shuffled order. A document's virtual finish
time is what its source has sent by then, in words, divided by the source's target, so
all sources reach their targets at time 1. Sorting by that time interleaves the sources
at their weights; cutting there spends exactly the total budget. A source whose target
exceeds its size sends its documents again, up to ``MAX_COPIES`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_COPIES = 3
#: Each source's shuffled documents are summed in so many slices, so no task holds a source.
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weight(source: str = "source") -> Column:
    """1, 2, 3, 1, ... over the sources by code point, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return ((rank - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    All sizes together are shared by weight. A share stops at ``max_copies`` times its
    source's size and the others take the excess by weight: every target is the smaller of
    that limit and one common level times the weight. With sources sorted by the level at
    which they stop, the level is the largest that any cut of the list gives.
    """
    cap = F.col("source_size") * max_copies
    ordered = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / weights
    shares = sizes.withColumn("weight", weight).withColumn("level", level)
    target = F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return shares.withColumn("target", target).drop("level", "weight")


def mix_sources(docs: DataFrame, weight: Column | None = None, max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """``row`` (the document as it came), size, source_size, target, copies, taken, finish.

    ``copies`` says how often the mix has the whole document, ``taken`` how many words that
    is, and ``finish`` its first virtual finish time. ``weight`` is computed over one row per source
    (source, source_size) and defaults to 1, 2, 3 in turn. The last document of a source is
    taken if most of it lies before the target. The order depends on doc_id and size only, so
    reruns agree; rows equal in both are interchangeable. NULL sources form one source. A
    NULL or empty text has size 0 and no copies; an empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select(row.alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), place.alias("place"))
    sized = sized.withColumn("slice", F.shiftrightunsigned("place", 64 - SLICE_BITS))
    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("sent", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weight if weight is not None else rotating_weight(), max_copies)
    plan = sums.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source")).select(F.col("a.source").alias("of"), F.col("slice").alias("part"), "sent", "source_size", "target")

    queue = Window.partitionBy("source", "slice").orderBy("place", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = sized.withColumn("within", F.sum("size").over(queue))
    joined = queued.join(plan, F.expr("source <=> of AND slice = part"))
    end = F.col("sent") + F.col("within")
    rounds = F.floor((F.col("target") - end + F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_copies), rounds))).otherwise(0).cast("int")
    out = joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    finish = F.when(F.col("target") > 0, end / F.col("target"))
    return out.select("row", "size", "source_size", "target", "copies", "taken", finish.alias("finish"))


def mixed_documents(docs: DataFrame, weight: Column | None = None, max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` in training order, each as often as it is taken."""
    mixed = mix_sources(docs, weight, max_copies, seed).where("copies > 0")
    each = mixed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return each.orderBy(F.col("finish") + F.col("copy") * F.col("source_size") / F.col("target")).select("row.*")

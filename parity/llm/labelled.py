"""Bounded samples of labelled documents, and scoring of whole tables in chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.llm.words import text_chunks

#: (bytes, offsets) of some texts to one row of numbers per text
Describe = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, describe: Describe, item: str) -> tuple[list[np.ndarray], np.ndarray]:
    """What ``describe`` makes of at most ``rows`` labelled texts, and their labels.

    ``labels`` (doc_id, ``label``) are taken in the order of a hash of the id, where ``usable``
    holds and neither is NULL; the texts stay on the executors. ``item`` is the SQL type of
    a description's parts. Rows that repeat an id and a label count once. The chosen ids are
    broadcast: there are at most ``rows`` of them.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = known.orderBy(order, "label").limit(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, raw, offsets in text_chunks(batch.column(0)):
                yield pa.record_batch([pa.array(describe(raw, offsets)), *[c.slice(lo, hi - lo) for c in batch.columns[1:]]], names=["x", "place", "label"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", order.alias("place"), "label")
    each = texts.mapInArrow(read, f"x array<{item}>, place long, label int").groupBy("place", "label").agg(F.min("x").alias("x"))
    found = each.toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    lists = found.column("x").combine_chunks()
    flat, at = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(at[:-1] - at[0], at[1:] - at[0], strict=True)], found.column("label").to_numpy()


def score_texts(docs: DataFrame, score: Callable[[object, np.ndarray, np.ndarray], np.ndarray], model: object) -> DataFrame:
    """``row`` (the document as it came) and its ``score``; a NULL text counts as an empty one."""
    position = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, raw, offsets in text_chunks(pa.compute.struct_field(batch.column(0), position)):
                scores = np.asarray(score(shared.value, raw, offsets), dtype=np.float64)
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(scores)], names=["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))

"""Restartable upsert of landed extract files into a typed table keyed by id.

Landed files are read as a stream: the file source's checkpoint logs every file
already merged, so a restart after a stop skips committed files. Each micro-batch is
typed under the mapping, rows without an id go to a quarantine folder, and the batch's
winner per id (the latest ingest time, ties to the larger file name, then the larger
row) is written as that batch's change set. The winner rule is a ``max`` over a struct,
so the table does not depend on the order in which files arrive or on how they are
split into runs.

Table layout (merge on read):

    <table>/changes/epoch=<batch id>/   one change set per micro-batch
    <table>/base/epoch=<batch id>/      a compacted table, valid once it holds _COMMITTED

A micro-batch writes only its own rows, so ingest cost follows the batch, not the
table; a replayed batch overwrites its own change set. Reading takes the newest
committed base plus the change sets after it and keeps the winner per id (one
pre-combined aggregate). ``compact`` folds the change sets into a new base; it runs
every ``compact_every`` batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.columns import col
from parity.operators.mapping import Mapping
from parity.streaming.monitors import read_stream, typed_listing_batch, winners

COMMITTED = "_COMMITTED"
#: Reduces rows of several change sets to one row per key.
Merge = Callable[[DataFrame], DataFrame]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _epochs(spark: SparkSession, folder: str, committed: bool) -> list[int]:
    fs, jvm = _fs(spark, folder)
    root = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("epoch="):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED if committed else "_SUCCESS")
        if fs.exists(marker):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_table(spark: SparkSession, table_path: str, upto: int | None = None, merge: Merge = winners) -> DataFrame | None:
    """The table: the newest committed base plus later change sets, which ``merge`` reduces to a row per key."""
    bases = [e for e in _epochs(spark, f"{table_path}/base", committed=True) if upto is None or e <= upto]
    base_epoch = bases[-1] if bases else -1
    changes = [e for e in _epochs(spark, f"{table_path}/changes", committed=False) if e > base_epoch and (upto is None or e <= upto)]
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{table_path}/base/epoch={base_epoch}"))
    if changes:
        parts.append(spark.read.parquet(f"{table_path}/changes").where(F.col("epoch").isin(changes)).drop("epoch"))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return merge(rows) if changes else rows


def compact(spark: SparkSession, table_path: str, upto: int, merge: Merge = winners) -> None:
    """Write the table as of change set ``upto`` as a new committed base.

    A replayed batch finds its base committed and leaves it alone.
    """
    if upto in _epochs(spark, f"{table_path}/base", committed=True):
        return
    current = read_table(spark, table_path, upto, merge)
    if current is None:
        return
    target = f"{table_path}/base/epoch={upto}"
    current.write.mode("overwrite").parquet(target)
    fs, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, COMMITTED), True).close()


def _merge_batch(spark: SparkSession, mapping: Mapping, table_path: str, quarantine_path: str, compact_every: int):
    def merge(batch: DataFrame, epoch: int) -> None:
        typed = typed_listing_batch(batch, mapping).persist()
        try:
            typed.where(col("id").isNull()).write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
            winners(typed.where(col("id").isNotNull())).write.mode("overwrite").parquet(f"{table_path}/changes/epoch={epoch}")
        finally:
            typed.unpersist()
        if compact_every and (epoch + 1) % compact_every == 0:
            compact(spark, table_path, epoch)

    return merge


def upsert_landed(
    spark: SparkSession,
    landed_path: str,
    mapping: Mapping,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Merge every landed file not yet merged, then return the current table."""
    schema = spark.read.parquet(landed_path).schema
    stream = read_stream(spark, landed_path, schema, files_per_batch)
    _run(stream, _merge_batch(spark, mapping, table_path, quarantine_path, compact_every), checkpoint)
    current = read_table(spark, table_path)
    if current is None:
        raise RuntimeError("no landed rows were merged")
    return current.drop("_file_name")


def _run(stream: DataFrame, merge_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Take in everything that has landed since the last run."""
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def upsert_aggregates(stream: DataFrame, summarise: Merge, merge: Merge, table_path: str, checkpoint: str) -> DataFrame:
    """Keep a table of one row per key up to date as rows stream in, and return it.

    ``summarise`` reduces a micro-batch to a row per key, ``merge`` such rows of several batches. Each run
    ends with the changes folded into the table's base.
    """
    spark = stream.sparkSession

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{table_path}/changes/epoch={epoch}")

    _run(stream, merge_batch, checkpoint)
    epochs = _epochs(spark, f"{table_path}/changes", committed=False)
    if not epochs:
        raise RuntimeError("no rows have landed")
    compact(spark, table_path, epochs[-1], merge)
    return read_table(spark, table_path, merge=merge)

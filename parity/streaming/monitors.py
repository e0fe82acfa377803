"""Structured Streaming intake and monitors.

Every stream here reads a table's files with the file source, whose checkpoint logs
the files already taken: a restart with the same checkpoint neither loses nor repeats
a file. ``foreachBatch`` writes each micro-batch's output under a folder named by its
batch id with overwrite, so a batch replayed after a failure rewrites the same folder
instead of adding to it. Aggregating streams either keep per-key state in the state
store and emit changed keys in update mode (the current result is then the latest row
per key across the folders, see :func:`latest_per_key`), or stay stateless and write
per-batch partial aggregates that merge exactly on read (the landing intake).

``run_stream`` drives a stream to the end of the available data
(``trigger(availableNow=True)``) and returns when it is done, which is how scheduled
intake jobs run; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col
from parity.functions.equality import cells_equal
from parity.functions.hashing import row_hash
from parity.operators.mapping import Mapping, typed_landing, unparseable_flags
from parity.session import path_exists


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder, or a single file).

    The file source needs a folder or a glob; a single file is named by a glob that
    matches only itself. ``files_per_batch`` caps the files taken per micro-batch.
    """
    source = path
    if not _is_directory(spark, path):
        head, last = path.rstrip("/").rsplit("/", 1)
        source = f"{head}/{last[:-1]}[{last[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    return write


def run_stream(stream: DataFrame, output: str, checkpoint: str, mode: str = "update", name: str | None = None) -> None:
    """Run ``stream`` over all available input, writing each batch under ``output/epoch=<id>``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_epoch_writer(output))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_per_key(spark: SparkSession, output: str, keys: list[str], schema: str) -> DataFrame:
    """The latest emitted row per key across the epoch folders of an update-mode stream.

    Before the first batch there is no folder and no row; a folder that cannot be read is an error.
    """
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(output)
    names = [c for c in changes.columns if c != "epoch" and c not in keys]
    best = changes.groupBy(*[col(k) for k in keys]).agg(F.max_by(F.struct(*[col(c) for c in names]), F.col("epoch")).alias("_r"))
    return best.select(*[col(k) for k in keys], *[F.col("_r")[c].alias(c) for c in names])


# ----------------------------------------------------------------- landed files
def landing_file_counts_stream(landed: DataFrame, mapping: Mapping) -> DataFrame:
    """Per landed file: rows, missing ids, rows with unparseable values, first and last ingest.

    Works on a whole table, a micro-batch or a stream alike.
    """
    trimmed_id = F.trim(col("id"))
    null_id = trimmed_id.isNull() | (trimmed_id == "")
    flags = [f for _, f in unparseable_flags(landed, mapping)]
    bad = F.lit(False)
    for f in flags:
        bad = bad | f
    return landed.groupBy("_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_id).alias("null_id_rows"),
        F.count_if(bad).alias("unparseable_rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def run_landing_intake(landed: DataFrame, mapping: Mapping, output: str, quarantine: str, checkpoint: str) -> None:
    """One stateless stream over landed files: per-batch file counts and rejected rows.

    Each micro-batch writes its per-file partial counts under ``output/epoch=<id>`` and
    its rejected rows under ``quarantine/epoch=<id>`` (overwrite, so a replay rewrites
    them). No state is kept between batches; :func:`landing_file_counts` merges the
    partial counts, which sum and take extremes exactly however the files were batched.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            landing_file_counts_stream(batch, mapping).write.mode("overwrite").parquet(f"{output}/epoch={epoch}")
            rejected_rows(batch, mapping).write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch}")
        finally:
            batch.unpersist()

    query = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_partial_stream(stream: DataFrame, partial, output: str, checkpoint: str) -> None:
    """Run a stateless stream that writes ``partial(batch)`` under ``output/epoch=<id>``.

    ``partial`` turns one micro-batch into per-key partial aggregates that merge exactly
    (sums, counts, extremes); a replayed batch overwrites its own folder.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def records_latest(spark: SparkSession, output: str) -> DataFrame:
    """Merge the per-batch partials of :func:`records_latest_stream`."""
    return merge_latest(spark.read.parquet(output))


def merge_latest(parts: DataFrame) -> DataFrame:
    """One row per patient from rows that each cover some of its records."""
    latest = F.max(F.struct("received_at", "record_id")).alias("_latest")
    return parts.groupBy("patient_id").agg(latest, F.sum("records").cast("bigint").alias("records")).select(
        "patient_id", F.col("_latest.record_id").alias("record_id"), F.col("_latest.received_at").alias("received_at"), "records"
    )


def batch_reconcile(spark: SparkSession, output: str) -> DataFrame:
    """Merge the per-batch partials of :func:`batch_reconcile_stream`."""
    parts = spark.read.parquet(output)
    return parts.groupBy("batch_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "matched", "mismatched", "no_source")],
        F.min("first_load_ts").alias("first_load_ts"),
    )


def landing_file_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per landed file, the partial counts of all batches merged."""
    partials = spark.read.parquet(output)
    return partials.groupBy("_file_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("null_id_rows").cast("bigint").alias("null_id_rows"),
        F.sum("unparseable_rows").cast("bigint").alias("unparseable_rows"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def rejected_rows(landed: DataFrame, mapping: Mapping) -> DataFrame:
    """Landed rows with a missing id or a value that fails its declared type, as they came.

    ``reasons`` lists 'missing id', then 'unparseable <column>' in the table's column order.
    """
    trimmed_id = F.trim(col("id"))
    missing = trimmed_id.isNull() | (trimmed_id == "")
    place = {c.lower(): i for i, c in enumerate(landed.columns)}
    flags = sorted(unparseable_flags(landed, mapping), key=lambda f: place.get(f[0].lower(), len(place)))
    reasons = [F.when(missing, F.lit("missing id")), *[F.when(f, F.lit(f"unparseable {name}")) for name, f in flags]]
    return landed.withColumn("reasons", F.array_compact(F.array(*reasons))).where(F.size("reasons") > 0)


# ----------------------------------------------------------------- nested records
def records_latest_stream(records: DataFrame) -> DataFrame:
    """Per patient: the latest record (largest received_at, ties by larger record_id) and the count.

    Works on a stream with state, or on one micro-batch as a partial that
    :func:`records_latest` merges.
    """
    return records.groupBy("patient_id").agg(
        F.max(F.struct("received_at", "record_id")).alias("_latest"), F.count(F.lit(1)).alias("records")
    ).select("patient_id", F.col("_latest.record_id").alias("record_id"), F.col("_latest.received_at").alias("received_at"), "records")


# ----------------------------------------------------------------- run history
LATENESS = "INTERVAL 7 DAYS"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def history_daily_stream(history: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """What the daily monitor needs of each distinct row: its day, digest, run and verdict.

    A row is late when stored_at is more than the lateness limit after protocol_end. Each
    micro-batch writes these few columns; :func:`history_daily` merges them, so no state is kept.
    """
    return history.select(
        utc_day(F.col("protocol_start")).alias("day"),
        F.unhex(row_hash(history)).alias("row"),
        "run_id",
        F.coalesce(F.col("stored_at") > F.col("protocol_end") + F.expr(lateness), F.lit(False)).alias("late"),
        (~F.col("test_result").eqNullSafe(F.lit("Passed"))).alias("failed"),
    ).distinct()


def history_daily(spark: SparkSession, output: str) -> DataFrame:
    """Per UTC day of protocol_start: runs, cases and failures among on-time rows, and late rows.

    Rows identical in every column count once, in whichever batches they came.
    """
    rows = spark.read.parquet(output).drop("epoch").distinct()
    on_time = ~F.col("late")
    return rows.groupBy("day").agg(
        F.count_distinct(F.when(on_time, F.col("run_id"))).alias("runs"),
        F.count_if(on_time).alias("cases"),
        F.count_if(on_time & F.col("failed")).alias("failed"),
        F.count_if("late").alias("late_cases"),
    )


# ----------------------------------------------------------------- loaded batches
def first_expected_rows(expected: DataFrame, key: str = "id") -> DataFrame:
    """One expected row per key: the first ordered by all columns ascending, NULLs first."""
    rest = [c for c in expected.columns if c != key]
    best = expected.groupBy(col(key)).agg(F.min(F.struct(*[col(c) for c in rest])).alias("_r"))
    return best.select(col(key), *[F.col("_r")[c].alias(c) for c in rest])


def batch_reconcile_stream(loaded: DataFrame, expected: DataFrame, compared: list[str], key: str = "id") -> DataFrame:
    """Per loaded batch: rows, matched, mismatched and no_source against the expected rows.

    ``expected`` holds one row per key. Each micro-batch is joined to it (Spark
    broadcasts or shuffles the static side by its measured size), each row's compared
    columns are tested with cell equality, and the counts per batch_id are written as
    partials that :func:`batch_reconcile` merges.
    """
    e = expected.select(col(key).alias("_ek"), *[col(c).alias(f"_e_{c}") for c in compared], F.lit(True).alias("_has"))
    joined = loaded.join(e, col(key) == F.col("_ek"), "left")
    types_l = {f.name: f.dataType for f in loaded.schema.fields}
    types_e = {f.name: f.dataType for f in expected.schema.fields}
    equal = F.lit(True)
    for c in compared:
        equal = equal & cells_equal(col(c), types_l[c], F.col(f"_e_{c}"), types_e[c])
    has = F.col("_has").isNotNull()
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has & equal).alias("matched"),
        F.count_if(has & ~equal).alias("mismatched"),
        F.count_if(~has).alias("no_source"),
        F.min("load_ts").alias("first_load_ts"),
    )


# ----------------------------------------------------------------- upsert
def typed_listing_batch(batch: DataFrame, mapping: Mapping) -> DataFrame:
    """Landed rows typed and cleaned under the mapping (trim, cast, case), ingest time kept."""
    return typed_landing(batch, mapping, keep=["_file_name", "_ingested_at"], convert_case=True)


def winners(rows: DataFrame, key: str = "id") -> DataFrame:
    """Per key the row with the latest _ingested_at, ties to the larger _file_name, then the larger row."""
    rest = [c for c in rows.columns if c not in (key, "_ingested_at", "_file_name")]
    rank = F.struct(F.col("_ingested_at"), F.col("_file_name"), *[col(c) for c in rest])
    best = rows.groupBy(col(key)).agg(F.max(rank).alias("_r"))
    return best.select(col(key), *[F.col("_r")[c].alias(c) for c in rest], F.col("_r._ingested_at").alias("_ingested_at"), F.col("_r._file_name").alias("_file_name"))

"""Run-history analytics: trends, buckets, flaky cases, runtime quantiles and forecasts.

The history has one row per case per suite run. A run stored twice leaves identical
rows, so every analysis first drops rows identical in every column. Runtimes are text
(``H:MM:SS``, possibly with fractional seconds, '' or NULL) and are parsed to seconds.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parity.functions.runtime import runtime_seconds
from parity.session import cut_lineage

PASSED = "Passed"
# Runtime buckets: label and lower bound in seconds; each bucket runs to the next bound.
DURATION_BUCKETS = [("0-45", 0.0), ("45-120", 45.0), ("120-300", 120.0), ("300+", 300.0)]


def distinct_history(history: DataFrame) -> DataFrame:
    """History rows identical in every column counted once."""
    return history.dropDuplicates()


def suite_summary(history: DataFrame) -> DataFrame:
    """Per run_id: total cases, passed (exactly 'Passed') and failed (all others)."""
    h = distinct_history(history)
    return (
        h.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("test_result") == PASSED).alias("passed"))
        .select("run_id", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"))
    )


def history_duration_buckets(history: DataFrame) -> DataFrame:
    """Cases per runtime bucket with their distinct names (sorted); all four buckets always present.

    Exactly 45, 120 and 300 seconds fall in the higher bucket; unparseable runtimes are
    skipped. ``collect_set`` combines per map task, so a bucket's state is bounded by
    the number of distinct case names, not rows.
    """
    h = distinct_history(history).select("case_name", runtime_seconds(F.col("runtime")).alias("s")).where(F.col("s").isNotNull())
    label = F.lit(DURATION_BUCKETS[0][0])
    for name, lower in DURATION_BUCKETS[1:]:
        label = F.when(F.col("s") >= lower, F.lit(name)).otherwise(label)
    counts = h.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("cases"), F.collect_set("case_name").alias("names"))
    spark = history.sparkSession
    buckets = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(DURATION_BUCKETS)], "bucket string, ord int")
    return (
        buckets.join(counts, "bucket", "left")
        .orderBy("ord")
        .select(
            "bucket",
            F.coalesce(F.col("cases"), F.lit(0)).cast("bigint").alias("cases"),
            F.sort_array(F.coalesce(F.col("names"), F.array().cast("array<string>"))).alias("case_names"),
        )
    )


def history_trend(history: DataFrame, runs: int = 40) -> DataFrame:
    """Total, failed and passed cases of the latest ``runs`` runs (by start, then run id, descending)."""
    h = distinct_history(history)
    per_run = h.groupBy("run_id").agg(
        F.max("protocol_start").alias("protocol_start"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("test_result") == PASSED).alias("passed"),
    )
    return (
        per_run.orderBy(F.col("protocol_start").desc_nulls_last(), F.col("run_id").desc())
        .limit(runs)
        .select("run_id", "protocol_start", "total", (F.col("total") - F.col("passed")).alias("failed"), "passed")
    )


def history_by_check_type(history: DataFrame) -> DataFrame:
    """All-time case counts per (check_type, test_result); a NULL check type is its own group."""
    return distinct_history(history).groupBy("check_type", "test_result").agg(F.count(F.lit(1)).alias("cases"))


def history_flaky_cases(history: DataFrame, ranges: int | None = None) -> DataFrame:
    """Cases whose verdict changes between consecutive runs, with the number of changes.

    Rows of a case are ordered by protocol_start then run_id. Columns: case_name, runs,
    flips, last_result; one row per case with flips > 0.

    Plan shape: rows are range-partitioned on (case, start, run), so one case's runs may
    be spread over several ranges and no task holds a whole case however many runs it
    has. Flips inside a range come from ``lag`` within (case, range); flips across
    neighbouring ranges are added from each range's first and last verdict, a table
    with one row per (case, range).
    """
    spark = history.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    h = distinct_history(history).select("case_name", "protocol_start", "run_id", "test_result")
    ranged = h.repartitionByRange(ranges, "case_name", "protocol_start", "run_id").withColumn("pid", F.spark_partition_id())
    order = [F.col("protocol_start").asc_nulls_first(), F.col("run_id").asc()]
    w = Window.partitionBy("case_name", "pid").orderBy(*order)
    inner = ranged.withColumn("prev", F.lag("test_result").over(w))
    first_key = F.struct(F.col("protocol_start"), F.col("run_id"), F.col("test_result"))
    blocks = inner.groupBy("case_name", "pid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("test_result"))).alias("flips"),
        F.min(first_key).alias("first"),
        F.max(first_key).alias("last"),
    )
    wb = Window.partitionBy("case_name").orderBy(F.col("first"))
    blocks = blocks.withColumn("prev_last", F.lag(F.col("last.test_result")).over(wb))
    boundary = F.col("prev_last").isNotNull() & ~F.col("prev_last").eqNullSafe(F.col("first.test_result"))
    per_case = blocks.groupBy("case_name").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        (F.sum("flips") + F.count_if(boundary)).cast("bigint").alias("flips"),
        F.max("last").alias("last"),
    )
    return per_case.where(F.col("flips") > 0).select("case_name", "runs", "flips", F.col("last.test_result").alias("last_result"))


def history_case_runtime_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per case: parsed runtimes (exact count) and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded summary per case and merges partial summaries,
    so a case with a huge number of runs costs no more memory than a small one.
    """
    h = distinct_history(history).select("case_name", runtime_seconds(F.col("runtime")).alias("s")).where(F.col("s").isNotNull())
    return h.groupBy("case_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("s", [0.5, 0.95], accuracy).alias("q"),
    ).select("case_name", "runs", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))


def with_next(df: DataFrame, key: str, order: list[str], value: str, running: tuple[str, ...] = (), ranges: int | None = None) -> DataFrame:
    """Add ``next_<value>``: the value of the key's next row in ``order`` (NULL for its last row).

    Each column in ``running`` gets ``<column>_so_far``, its sum over the key's rows up to this one.

    Rows are range-partitioned on (key, order) and checkpointed, so one key may span
    several ranges and no task holds a whole key. ``lead`` works inside each (key, range); the last row of
    a range takes the first value of the key's next range from a table with one row
    per (key, range).
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranged rows feed both the in-range lookups and the per-range table; a reliable
    # checkpoint fixes each row's range once, so both read the same assignment, also
    # after an executor is lost.
    ranged = cut_lineage(df.repartitionByRange(ranges, key, *order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy(key, "_pid").orderBy(*order)
    inner = ranged.withColumn("_next", F.lead(value).over(w)).withColumn("_has_next", F.lead(F.lit(1)).over(w).isNotNull())
    for c in running:
        inner = inner.withColumn(f"_own_{c}", F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))
    blocks = ranged.groupBy(key, "_pid").agg(F.min(first).alias("_first"), *[F.sum(c).alias(c) for c in running])
    wb = Window.partitionBy(key).orderBy("_first")
    before = [F.coalesce(F.sum(c).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_before_{c}") for c in running]
    blocks = blocks.select(key, "_pid", F.lead(F.col("_first._v")).over(wb).alias("_block_next"), *before)
    out = inner.join(blocks, [key, "_pid"], "left")
    nxt = F.when(F.col("_has_next"), F.col("_next")).otherwise(F.col("_block_next"))
    for c in running:
        out = out.withColumn(f"{c}_so_far", F.col(f"_own_{c}") + F.col(f"_before_{c}")).drop(f"_own_{c}", f"_before_{c}")
    return out.withColumn(f"next_{value}", nxt).drop("_pid", "_next", "_has_next", "_block_next")


#: Most steps of the forecast's fit.
FIT_STEPS = 200


def history_failure_forecast(history: DataFrame) -> DataFrame:
    """Per case, the chance that its next run fails, from a model of past transitions.

    Every run that has a next run is a training example: features are whether the run
    failed or errored, its runtime (log seconds; 0 when unparsed) and the case's share
    of failed runs up to then; the label is whether the next run did not pass. A logistic
    regression is fitted on all examples (distributed L-BFGS) and applied to each
    case's latest run. Columns: case_name, runs, failure_rate, last_result,
    next_failure_probability.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    h = distinct_history(history).select(
        "case_name", "protocol_start", "run_id", "test_result", runtime_seconds(F.col("runtime")).alias("seconds")
    )
    h = h.withColumn("run", F.lit(1)).withColumn("bad", (~F.col("test_result").eqNullSafe(PASSED)).cast("int"))
    rows = with_next(h, "case_name", ["protocol_start", "run_id"], "test_result", ("run", "bad"))
    rows = rows.withColumnRenamed("run_so_far", "runs").withColumn("failure_rate", F.col("bad_so_far") / F.col("runs"))
    rows = rows.select(
        "*",
        (F.col("test_result") == "Failed").cast("double").alias("f_failed"),
        (~F.col("test_result").isin(PASSED, "Failed")).cast("double").alias("f_error"),
        F.log1p(F.coalesce(F.col("seconds"), F.lit(0.0))).alias("f_runtime"),
    )
    names = ["f_failed", "f_error", "f_runtime", "failure_rate"]
    train = rows.where(F.col("next_test_result").isNotNull()).withColumn("label", (F.col("next_test_result") != PASSED).cast("double"))
    fit = LogisticRegression(maxIter=FIT_STEPS, regParam=0.01).fit(VectorAssembler(inputCols=names, outputCol="features").transform(train))
    if fit.summary.totalIterations >= FIT_STEPS:
        warnings.warn(f"the forecast's fit stopped after {FIT_STEPS} steps without converging", stacklevel=2)
    latest_key = F.struct("protocol_start", "run_id")
    last = rows.groupBy("case_name").agg(F.max(F.struct(latest_key.alias("k"), F.struct("*").alias("r"))).alias("_l")).select("_l.r.*")
    score = F.lit(float(fit.intercept))
    for name, weight in zip(names, fit.coefficients, strict=True):
        score = score + F.col(name) * float(weight)
    chance = 1 / (1 + F.exp(-score))
    return last.select("case_name", "runs", "failure_rate", F.col("test_result").alias("last_result"), chance.alias("next_failure_probability"))

"""Checks that explain and discover: causes of failures, references, dependencies, formats and shifts.

Like :mod:`parity.plans.catalog`, each function takes a Spark session and the folder of a
migration project's tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.runtime import runtime_seconds
from parity.operators import as_of, causes, change_points, dependencies, drift, frequent, located, patterns, references
from parity.operators.compare import KeyedDiff
from parity.operators.history import distinct_history
from parity.operators.mapping import load_mapping, map_target_projection, typed_landing
from parity.plans.catalog import INDICATOR_KEY, LISTING_MAPPING, PATIENT_KEY, PATIENT_MAPPING, patient_expected, table
from parity.sources.sinks import PASSED, RunContext, write_evidence, written_evidence
from parity.streaming.monitors import utc_day

CODED_COLUMNS = ["PREFIX", "SUFFIX", "MARITAL", "RACE", "ETHNICITY", "GENDER", "CITY", "STATE", "STATE_NAME", "COUNTY"]
ORDER_TABLES = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def difference_causes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Why patients_loaded differs from what its mapping expects: differing cells by column and likely cause."""
    mapping = load_mapping(table(spark, folder, "mapping_rules"), table(spark, folder, "mapping_columns"), PATIENT_MAPPING)
    diff = KeyedDiff(patient_expected(spark, folder), map_target_projection(table(spark, folder, "patients_loaded"), mapping), PATIENT_KEY)
    return written_evidence(causes.difference_causes(diff, "id"), RunContext.for_session(spark), "difference_causes", "difference_causes_job")


def located_differences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Content check of indicators that compares in full only key ranges whose digests differ.

    The ranges, which show where in the table the faults lie, and the differing cells are kept as evidence.
    """
    found, ctx = located.locate_differences(table(spark, folder, "indicators"), table(spark, folder, "indicators_loaded"), INDICATOR_KEY), RunContext.for_session(spark)
    write_evidence(found.ranges, ctx, "key_ranges", "located_differences_job")
    write_evidence(found.diff.differing_cells(), ctx, "differing_cells", "located_differences_job")
    return found.summary


def frequent_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """The values that fill at least a hundredth of any listing column, such as placeholders and defaults."""
    return frequent.frequent_values(table(spark, folder, "listings"))


def reference_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the order tables refer to which keys; rows without a parent are kept as evidence."""
    tables = {name: table(spark, folder, name) for name in ORDER_TABLES}
    found = references.discover_references(tables)
    orphans = references.orphan_rows(tables, found.collect())
    if orphans is not None:
        write_evidence(orphans, RunContext.for_session(spark), "orphan_rows", "reference_discovery_job")
    return found


def dependency_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which coded columns of patients_loaded determine others, and how many rows break that."""
    return dependencies.discover_dependencies(table(spark, folder, "patients_loaded"), CODED_COLUMNS)


def pattern_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The formats of every landed listing column; one rule per column is written for checking later files."""
    landed, ctx = table(spark, folder, "listings_landed"), RunContext.for_session(spark)
    found = written_evidence(patterns.value_patterns(landed), ctx, "value_patterns", "pattern_rules_job")
    failing = patterns.failing_values(landed, found).count()
    if failing:
        raise RuntimeError(f"{failing} values match no pattern of their column")
    write_evidence(patterns.pattern_rules(found, "listings_landed"), ctx, "pattern_rules", "pattern_rules_job")
    return found


def intake_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric listing column has moved from month to month as files landed."""
    mapping = load_mapping(table(spark, folder, "mapping_rules"), table(spark, folder, "mapping_columns"), LISTING_MAPPING)
    typed = typed_landing(table(spark, folder, "listings_landed"), mapping, keep=["_ingested_at"])
    numeric = [f.name for f in typed.schema.fields if isinstance(f.dataType, (T.IntegerType, T.DoubleType))]
    month = F.trunc(utc_day(F.col("_ingested_at")), "month")
    sketches = written_evidence(drift.period_sketches(typed, numeric, month), RunContext.for_session(spark), "column_sketches", "intake_drift_job")
    return drift.drift(sketches).withColumnsRenamed({"period": "month", "previous_period": "previous_month"})


def map_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient record with the loaded patient row that was current when it arrived."""
    records = table(spark, folder, "patient_records").select("record_id", "patient_id", "received_at")
    ties = [-F.col("batch_id"), F.col("FULLNAME"), F.col("STATE")]
    returned = ["load_ts", "batch_id", "FULLNAME", "STATE"]
    return as_of.lookup_as_of(records, table(spark, folder, "patients_loaded"), ("patient_id", "id"), "received_at", "load_ts", returned, ties)


def history_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each check case runs at its present speed and fails as often as it does."""
    runs = distinct_history(table(spark, folder, "run_history")).select(
        "case_name", utc_day(F.col("protocol_start")).alias("day"), runtime_seconds(F.col("runtime")).alias("seconds"), (F.col("test_result") != PASSED).cast("double").alias("failed")
    )
    speed = runs.where("seconds IS NOT NULL").select("case_name", F.lit("runtime").alias("measure"), "day", F.col("seconds").alias("value"), F.log1p("seconds").alias("level"))
    failures = runs.select("case_name", F.lit("failed").alias("measure"), "day", F.col("failed").alias("value"), F.col("failed").alias("level"))
    return change_points.change_points(speed.unionByName(failures), ["case_name", "measure"])

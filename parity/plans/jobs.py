"""Check jobs: run one check, keep its evidence, record it in the run history.

Each job returns its (small) result as a DataFrame and, as side outputs, appends
evidence tables and one history row per case under the run's work folder. A job is
the only eager part of a check: the operator plans stay lazy, the job collects the
small summary and writes the evidence.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parity.functions.columns import resolve
from parity.operators import balance, compare, fingerprint, profile, quality, schema
from parity.operators.compare import CONTENT_SCHEMA, SOURCE_ONLY, TARGET_ONLY, KeyedDiff
from parity.operators.mapping import Mapping, expected_definition, expected_target, map_target_projection
from parity.sources.readers import read
from parity.sources.spec import DatasetSpec
from parity.sources.sinks import ERROR, FAILED, PASSED, RunContext, append_history, history_row, write_evidence, written_evidence

COUNT_SCHEMA = "source_rows bigint, target_rows bigint, passed boolean"
DUPLICATE_SCHEMA = "side string, row_count bigint, distinct_keys bigint, duplicate_rows bigint, passed boolean"
NULL_SCHEMA = "column_name string, source_nulls bigint, target_nulls bigint, matched boolean"
ROW_SCHEMA = "source_rows bigint, target_rows bigint, rows_matched bigint, rows_source_only bigint, rows_target_only bigint, passed boolean"
FINGERPRINT_SCHEMA = "kpi int, kpi_name string, source_value bigint, target_value bigint, passed boolean"
# The last layer of each hop a mapping can validate.
HOPS = {"source_to_target": "target", "source_to_stage": "stage", "stage_to_target": "target"}
SCHEMA_SUMMARY = (
    "declared_columns bigint, actual_columns bigint, matched bigint, type_mismatch bigint, "
    "declared_only bigint, actual_only bigint, passed boolean"
)
# Counters of good and of bad keys or columns, for checks that return them in one row.
TALLIES = [
    ("rows_matched", ("rows_mismatched", "rows_source_only", "rows_target_only")),
    ("matched", ("type_mismatch", "declared_only", "actual_only")),
]


@dataclass
class CheckResult:
    """What a job hands back: the verdict and its result rows as a small DataFrame."""

    case_name: str
    check_type: str
    passed: bool
    seconds: float
    result: DataFrame
    evidence: dict

    def tally(self) -> tuple[int, int]:
        """How many keys, columns, rules or other things the check looked at, and how many failed."""
        return count_verdicts(self.result.collect())


def count_verdicts(rows: list) -> tuple[int, int]:
    """How many things the result ``rows`` of a check cover, and how many of them failed."""
    rows = [r.asDict() for r in rows]
    for good, bad in TALLIES:
        if rows and bad[0] in rows[0]:
            failed = sum(rows[0][c] for c in bad)
            return rows[0][good] + failed, failed
    verdicts = [r["matched"] if "matched" in r else r["passed"] for r in rows]
    return len(verdicts), verdicts.count(False)


def _verdict(passed: bool) -> str:
    return PASSED if passed else FAILED


def _record(spark, ctx: RunContext, case_name: str, check_type: str, passed: bool | None, t0: float, history: bool, rows: list | None = None) -> float:
    """Append the case's verdict and totals to the history; ``passed`` is None if it could not run."""
    seconds = time.monotonic() - t0
    if history:
        result = ERROR if passed is None else _verdict(passed)
        tally = (None, None) if rows is None else count_verdicts(rows)
        append_history(spark, ctx, [history_row(ctx, case_name, result, seconds, check_type, tally=tally)])
    return seconds


def _ctx(spark: SparkSession, ctx: RunContext | None) -> RunContext:
    return ctx or RunContext.for_session(spark)


def content_check(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    keys,
    case_name: str = "content_check",
    ctx: RunContext | None = None,
    column_pairs=None,
    check_type: str = "content",
    evidence: bool = True,
    history: bool = True,
) -> CheckResult:
    """Keyed content reconciliation with counters, verdict, evidence tables and a history row.

    Evidence: the keys that differ with both sides' first rows, written in the pass that
    counts; from that table, the mismatched rows as one row per differing cell (key,
    column, both values), source-only keys, target-only keys and the per-column summary.
    """
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    diff = KeyedDiff(source, target, keys, column_pairs)
    paths = {}
    if evidence:
        paths["differences"] = ctx.evidence_path("differences")
        diff.store_differences(ctx.partition_path("differences", case_name))
        paths["mismatched_cells"] = write_evidence(diff.differing_cells(), ctx, "mismatched_cells", case_name)
        paths["source_only_keys"] = write_evidence(diff.one_sided_keys(SOURCE_ONLY), ctx, "source_only_keys", case_name)
        paths["target_only_keys"] = write_evidence(diff.one_sided_keys(TARGET_ONLY), ctx, "target_only_keys", case_name)
        paths["column_summary"] = write_evidence(diff.column_summary(), ctx, "column_summary", case_name)
    rows = diff.summary().collect()
    passed = bool(rows[0]["passed"])
    seconds = _record(spark, ctx, case_name, check_type, passed, t0, history, rows)
    return CheckResult(case_name, check_type, passed, seconds, spark.createDataFrame(rows, CONTENT_SCHEMA), paths)


def count_check(
    spark: SparkSession, source: DataFrame, target: DataFrame, case_name: str = "count_check", ctx=None, history: bool = True
) -> CheckResult:
    """Row counts of both sides; passes when equal. No key and no values are read."""
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    rows = compare.recon_count(source, target).collect()
    passed = bool(rows[0]["passed"])
    seconds = _record(spark, ctx, case_name, "count", passed, t0, history, rows)
    return CheckResult(case_name, "count", passed, seconds, spark.createDataFrame(rows, COUNT_SCHEMA), {})


def duplicate_check(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    case_name: str = "duplicate_check",
    ctx=None,
    history: bool = True,
    evidence: bool = True,
    limit: int = 10,
) -> CheckResult:
    """Rows, distinct keys and surplus rows per side, each side judged by itself.

    Evidence: up to ``limit`` repeated keys per side with counts, most repeated first.
    """
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    rows = compare.recon_duplicates(source, target, keys).collect()
    paths = {}
    if evidence:
        repeated = fingerprint.fp_duplicate_keys(source, keys, limit).withColumn("side", F.lit("source")).unionByName(
            fingerprint.fp_duplicate_keys(target, [k if isinstance(k, str) else k[1] for k in keys], limit)
            .toDF(*[k if isinstance(k, str) else k[0] for k in keys], "occurrences")
            .withColumn("side", F.lit("target"))
        )
        paths["repeated_keys"] = write_evidence(repeated, ctx, "repeated_keys", case_name)
    passed = all(r["passed"] for r in rows)
    seconds = _record(spark, ctx, case_name, "duplicate", passed, t0, history, rows)
    return CheckResult(case_name, "duplicate", passed, seconds, spark.createDataFrame(rows, DUPLICATE_SCHEMA), paths)


def null_check(
    spark: SparkSession, source: DataFrame | DatasetSpec, target: DataFrame | DatasetSpec, case_name: str = "null_check", ctx=None, history: bool = True
) -> CheckResult:
    """NULL counts per shared column; passes when every listed pair matches.

    The verdict is recorded in the history also when the check errors, or when a side that is given by
    its spec cannot be opened.
    """
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    try:
        sides = [read(spark, side) if isinstance(side, DatasetSpec) else side for side in (source, target)]
        rows = compare.recon_nulls(*sides).collect()
    except Exception:
        _record(spark, ctx, case_name, "null", None, t0, history)
        raise
    passed = all(r["matched"] for r in rows)
    result = spark.createDataFrame(rows, NULL_SCHEMA)
    write_evidence(result, ctx, "null_counts", case_name)
    seconds = _record(spark, ctx, case_name, "null", passed, t0, history, rows)
    return CheckResult(case_name, "null", passed, seconds, result, {})


def fingerprint_check(
    spark: SparkSession, source: DataFrame, target: DataFrame, keys: list[str], case_name: str = "fingerprint_check", ctx=None, history: bool = True
) -> CheckResult:
    """The eight-KPI scorecard; passes when all eight KPIs pass."""
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    rows = fingerprint.fp_scorecard(source, target, keys).collect()
    passed = all(r["passed"] for r in rows)
    seconds = _record(spark, ctx, case_name, "fingerprint", passed, t0, history, rows)
    return CheckResult(case_name, "fingerprint", passed, seconds, spark.createDataFrame(rows, FINGERPRINT_SCHEMA), {})


def mapping_check(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    mapping: Mapping,
    keys: list[str] | None = None,
    lookups: dict[str, DataFrame] | None = None,
    case_name: str = "mapping_check",
    ctx=None,
    text_source: bool = False,
    history: bool = True,
    hop: str = "source_to_target",
) -> CheckResult:
    """Validate that ``target`` is ``source`` transformed by ``mapping``.

    ``hop`` names the layers compared: source_to_target, source_to_stage or
    stage_to_target; the expected rows take the declared types of the hop's last
    layer. The mapping is validated first (undeclared target columns are rejected).
    The expected-row definition is written for audit, then expected and actual rows
    are compared exactly as the content check does. Keys default to the key declared
    for the hop's last layer.
    """
    ctx = _ctx(spark, ctx)
    if hop not in HOPS:
        raise ValueError(f"hop must be one of {sorted(HOPS)}")
    layer = HOPS[hop]
    mapping.validate(layer)
    keys = keys or mapping.primary_keys(layer)
    if not keys:
        raise ValueError(f"mapping {mapping.mapping_id} declares no key; pass keys")
    if text_source and mapping.layers.get("stage"):
        undeclared = [c.name for c in mapping.layers["stage"] if resolve(source.columns, c.name) is None]
        if undeclared:
            raise ValueError(f"landed data lacks declared stage column(s) {undeclared}")
    expected = expected_target(source, mapping, lookups, target_layer=layer, text_source=text_source)
    actual = map_target_projection(target, mapping)
    definition = spark.createDataFrame([json.dumps(d) for d in expected_definition(mapping, layer)], "string").toDF("definition")
    write_evidence(definition, ctx, "expected_definition", case_name)
    return content_check(spark, expected, actual, keys, case_name, ctx, check_type="mapping", history=history)


HOP_SCHEMA = (
    "hop string, source_rows bigint, target_rows bigint, rows_matched bigint, rows_mismatched bigint, "
    "rows_source_only bigint, rows_target_only bigint, passed boolean"
)


def hop_checks(
    spark: SparkSession,
    layers: dict[str, DataFrame],
    mappings: dict[str, Mapping],
    keys: list[str],
    lookups: dict[str, DataFrame] | None = None,
    case_name: str = "hop_checks",
    ctx=None,
) -> DataFrame:
    """Validate a load through several layers hop by hop, each hop under its own mapping.

    ``layers`` holds source, stage and target, ``mappings`` the rules and declared schema of each hop to
    check. Every hop writes its own evidence and history row; the result has one row per hop.
    """
    ctx = _ctx(spark, ctx)
    out = []
    for hop, mapping in mappings.items():
        first, last = hop.split("_to_")
        done = mapping_check(spark, layers[first], layers[last], mapping, keys, lookups, f"{case_name}_{hop}", ctx, hop=hop)
        counts = done.result.first().asDict()
        out.append((hop, *[counts[c.split()[0]] for c in HOP_SCHEMA.split(", ")[1:]]))
    return spark.createDataFrame(out, HOP_SCHEMA)


def totals_check(
    spark: SparkSession, source: DataFrame, target: DataFrame, levels: list[str], amount: str, case_name: str = "totals_check", ctx=None, history: bool = True
) -> CheckResult:
    """Control totals per group with subtotals; passes when both sides balance in every group."""
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    totals = written_evidence(balance.control_totals(source, target, levels, amount), ctx, "control_totals", case_name)
    passed = totals.where("NOT matched").isEmpty()
    seconds = _record(spark, ctx, case_name, "totals", passed, t0, history)
    return CheckResult(case_name, "totals", passed, seconds, totals, {"control_totals": ctx.evidence_path("control_totals")})


def row_check(
    spark: SparkSession, source: DataFrame, target: DataFrame, case_name: str = "row_check", ctx=None, history: bool = True, gather: list[str] | None = None
) -> CheckResult:
    """Whole rows with their repeats, without any key; unmatched rows are evidence.

    A row found m times on one side and n times on the other matches min(m, n) times.
    ``gather`` is that of :func:`parity.operators.balance.row_balance`.
    """
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    seen, s, t = Observation(), F.col("source_count"), F.col("target_count")
    counts = [F.sum(c) for c in (s, t, F.least(s, t))]
    rows = balance.row_balance(source, target, gather).observe(seen, *[c.alias(n) for c, n in zip(counts, ("source_rows", "target_rows", "rows_matched"), strict=True)])
    write_evidence(rows.where(s != t), ctx, "unmatched_rows", case_name)
    n = {k: v or 0 for k, v in seen.get.items()}
    only = n["source_rows"] - n["rows_matched"], n["target_rows"] - n["rows_matched"]
    passed = only == (0, 0)
    seconds = _record(spark, ctx, case_name, "rows", passed, t0, history)
    result = spark.createDataFrame([(n["source_rows"], n["target_rows"], n["rows_matched"], *only, passed)], ROW_SCHEMA)
    return CheckResult(case_name, "rows", passed, seconds, result, {"unmatched_rows": ctx.evidence_path("unmatched_rows")})


def schema_check(
    spark: SparkSession, declared: DataFrame, actual: DataFrame, case_name: str = "schema_check", ctx=None, history: bool = True
) -> CheckResult:
    """Declared against actual schema: six counters and a verdict; the per-column diff is evidence.

    ``declared`` holds (column_name, declared_type); ``actual`` is the dataset itself.
    """
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    diff = schema.schema_diff(declared, schema.actual_types(actual)).cache()
    rows = schema.schema_summary(diff).collect()
    write_evidence(diff, ctx, "schema_diff", case_name)
    diff.unpersist()
    passed = bool(rows[0]["passed"])
    seconds = _record(spark, ctx, case_name, "schema", passed, t0, history, rows)
    return CheckResult(case_name, "schema", passed, seconds, spark.createDataFrame(rows, SCHEMA_SUMMARY), {})


def quality_suite(
    spark: SparkSession, tables: dict[str, DataFrame], rules: DataFrame, case_name: str = "quality_suite", ctx=None, history: bool = True
) -> CheckResult:
    """Every rule against its named table, one verdict per rule.

    Rule arguments are validated and typed before any evaluation. Results are written
    with the run id and time; the suite's verdict (all rules pass) goes to history.
    """
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    parsed = quality.load_rules(rules)
    rows = quality.evaluate_suite(tables, parsed).collect()
    result = spark.createDataFrame(rows, quality.RESULT_SCHEMA)
    write_evidence(result.withColumn("evaluated_at", F.lit(dt.datetime.now(dt.timezone.utc))), ctx, "quality_results", case_name)
    passed = all(r["passed"] for r in rows)
    totals = [(len(rows), sum(1 for r in rows if r["passed"]), sum(1 for r in rows if not r["passed"]))]
    write_evidence(spark.createDataFrame(totals, "rules bigint, passed bigint, failed bigint"), ctx, "quality_totals", case_name)
    seconds = _record(spark, ctx, case_name, "quality", passed, t0, history, rows)
    return CheckResult(case_name, "quality", passed, seconds, result, {})


def profile_job(spark: SparkSession, df: DataFrame, case_name: str = "profile", ctx=None, exact: bool = True) -> CheckResult:
    """The whole-table column profile, written as this run's profile table."""
    ctx = _ctx(spark, ctx)
    t0 = time.monotonic()
    rows = profile.profile_columns(df, exact=exact).collect()
    result = spark.createDataFrame(rows, profile.PROFILE_SCHEMA)
    write_evidence(result, ctx, "profile", case_name)
    return CheckResult(case_name, "profile", True, time.monotonic() - t0, result, {})

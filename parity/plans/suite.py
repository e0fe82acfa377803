"""Suites: run a list of check cases with one verdict per case.

A suite is a dict (or a JSON / YAML file holding one)::

    name: nightly
    cases:
      - name: indicators_content
        check_type: content          # or count, duplicate, null, fingerprint, mapping, schema, quality
        execute: true                # cases with execute false are skipped
        source: {format: parquet, path: /data/indicators.parquet}
        target: {format: parquet, path: /data/indicators_loaded.parquet}
        keys: [CountryCode, IndicatorCode]           # or [source, target] pairs of names
        column_pairs: [[Y2020, y2020]]               # compares only these, if given
      - name: patients_mapping
        check_type: mapping
        source: {...}
        target: {...}
        keys: [id]
        mapping:
          mapping_id: PAT_S2T
          rules: {format: parquet, path: /specs/mapping_rules.parquet}
          columns: {format: parquet, path: /specs/mapping_columns.parquet}
          lookups: {state_codes: {format: parquet, path: /data/state_codes.parquet}}
          text_source: false
          hop: source_to_target      # or source_to_stage, stage_to_target
      - name: patients_schema        # the target against its declared schema
        check_type: schema
        target: {...}
        schema: {mapping_id: PAT_S2T, columns: {...}, layer: target}
      - name: patients_quality       # the target's rules in a rule table
        check_type: quality
        target: {...}
        quality: {table_name: patients, rules: {...}}

Columns that the specs of a mapping case exclude are compared on neither side; expressions
may still use them.

Each case runs on its own, several at a time: an error fails that case as 'Execution
Error' (with the error text) and the rest go on. Every finished case is appended to the run history
at once, so a stopped run resumes with the same run id and skips the cases already
recorded. A finished run also appends its start, end, duration and totals to the
suite table. The case summaries are the only data that reach the driver.

Command line (``python -m parity.plans.suite``, or this file given to ``spark-submit``)::

    --suite PATH [--check-type TYPE] [--cases a,b] [--run-id N]
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.mapping import load_mapping
from parity.operators.schema import declared_spark_types
from parity.plans import jobs
from parity.sources.readers import read
from parity.session import path_exists
from parity.sources.sinks import ERROR, FAILED, PASSED, RunContext, append_history, append_suite_record, history_row, read_history
from parity.sources.spec import DatasetSpec

CHECK_TYPES = ("content", "count", "duplicate", "null", "fingerprint", "mapping", "schema", "quality")
NEEDS_KEYS = ("content", "duplicate", "fingerprint")
RESULT_SCHEMA = "case_name string, check_type string, status string, reason string, seconds double, checked bigint, failed bigint"
#: What the section named like its check type must hold.
SECTIONS = {"mapping": ("mapping_id", "rules", "columns"), "schema": ("mapping_id", "columns"), "quality": ("table_name", "rules")}
ONE_SIDED = ("schema", "quality")


def load_suite(suite) -> dict:
    """A suite from a dict, a JSON or YAML text, or a path to a .json / .yaml / .yml file."""
    if isinstance(suite, dict):
        data = suite
    else:
        text = str(suite)
        path = Path(text)
        if path.suffix.lower() in (".json", ".yaml", ".yml") and path.exists():
            text = path.read_text()
            is_yaml = path.suffix.lower() != ".json"
        else:
            is_yaml = not text.lstrip().startswith("{")
        if is_yaml:
            import yaml

            data = yaml.safe_load(text)
        else:
            data = json.loads(text)
    validate_suite(data)
    return data


def validate_suite(data: dict) -> None:
    """Reject a malformed suite before anything runs."""
    if not isinstance(data, dict) or not isinstance(data.get("cases"), list) or not data["cases"]:
        raise ValueError("a suite needs a non-empty list of cases")
    seen = set()
    for i, case in enumerate(data["cases"]):
        name = case.get("name")
        if not name:
            raise ValueError(f"case {i} has no name")
        if name in seen:
            raise ValueError(f"case name {name!r} is used twice")
        seen.add(name)
        kind = case.get("check_type")
        if kind not in CHECK_TYPES:
            raise ValueError(f"case {name!r}: check_type must be one of {CHECK_TYPES}, not {kind!r}")
        for side in ("target",) if kind in ONE_SIDED else ("source", "target"):
            if not isinstance(case.get(side), dict):
                raise ValueError(f"case {name!r} needs a {side} spec")
        if kind in NEEDS_KEYS and not case.get("keys"):
            raise ValueError(f"case {name!r}: a {kind} check needs keys")
        for field in SECTIONS.get(kind, ()):
            if field not in (case.get(kind) or {}):
                raise ValueError(f"case {name!r}: its {kind} section needs {field!r}")


def select_cases(data: dict, check_type: str | None = None, names: list[str] | None = None) -> list[dict]:
    """Cases to run: the named ones if names are given, else those whose execute flag is on."""
    cases = data["cases"]
    if names:
        unknown = set(names) - {c["name"] for c in cases}
        if unknown:
            raise ValueError(f"unknown case name(s) {sorted(unknown)}")
        chosen = [c for c in cases if c["name"] in names]
    else:
        chosen = [c for c in cases if c.get("execute", True) not in (False, "N", "n", "no", 0)]
    if check_type:
        chosen = [c for c in chosen if c["check_type"] == check_type]
    return chosen


def _spec(d: dict) -> DatasetSpec:
    return DatasetSpec.from_dict(d)


def run_case(spark: SparkSession, case: dict, ctx: RunContext) -> jobs.CheckResult:
    """Run one case's check with evidence; history is written by the suite."""
    kind, name = case["check_type"], case["name"]
    section = case.get(kind) or {}
    if kind == "schema":
        declared = declared_spark_types(read(spark, _spec(section["columns"])), section["mapping_id"], section.get("layer", "target"))
        return jobs.schema_check(spark, declared, read(spark, _spec(case["target"])), name, ctx, history=False)
    if kind == "quality":
        rules = read(spark, _spec(section["rules"])).where(F.col("table_name") == section["table_name"])
        return jobs.quality_suite(spark, {section["table_name"]: read(spark, _spec(case["target"]))}, rules, name, ctx, history=False)
    keys = [k if isinstance(k, str) else tuple(k) for k in case.get("keys") or []]
    if kind == "mapping":
        return _run_mapping(spark, case, keys, ctx)
    source, target = read(spark, _spec(case["source"])), read(spark, _spec(case["target"]))
    if kind == "content":
        pairs = [tuple(p) for p in case.get("column_pairs") or []]
        return jobs.content_check(spark, source, target, keys, name, ctx, pairs or None, history=False)
    if kind == "count":
        return jobs.count_check(spark, source, target, name, ctx, history=False)
    if kind == "duplicate":
        return jobs.duplicate_check(spark, source, target, keys, name, ctx, history=False)
    if kind == "null":
        return jobs.null_check(spark, source, target, name, ctx, history=False)
    return jobs.fingerprint_check(spark, source, target, keys, name, ctx, history=False)


def _run_mapping(spark: SparkSession, case: dict, keys: list, ctx: RunContext) -> jobs.CheckResult:
    m, sides = case["mapping"], [_spec(case["source"]), _spec(case["target"])]
    mapping = load_mapping(read(spark, _spec(m["rules"])), read(spark, _spec(m["columns"])), m["mapping_id"])
    mapping = mapping.without(*[side.exclude for side in sides])
    source, target = [read(spark, replace(side, exclude=())) for side in sides]
    lookups = {k: read(spark, _spec(v)) for k, v in (m.get("lookups") or {}).items()}
    return jobs.mapping_check(
        spark,
        source,
        target,
        mapping,
        keys or None,
        lookups,
        case["name"],
        ctx,
        text_source=bool(m.get("text_source")),
        history=False,
        hop=m.get("hop", "source_to_target"),
    )


def _recorded(spark: SparkSession, ctx: RunContext) -> dict[str, tuple]:
    """Cases of this run already in the history: name -> (result, runtime, check type)."""
    if not path_exists(spark, ctx.history_path):
        return {}
    rows = read_history(spark, ctx).where(F.col("run_id") == ctx.run_id).collect()
    return {r["case_name"]: (r["test_result"], r["runtime"], r["check_type"]) for r in rows}


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with views of its own and the settings that ``spark`` has now."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _seconds(runtime: str | None) -> float | None:
    try:
        h, m, s = (runtime or "").split(":")
        return int(h) * 3600 + int(m) * 60 + float(s)
    except ValueError:
        return None


def run_suite(
    spark: SparkSession,
    suite,
    check_type: str | None = None,
    names: list[str] | None = None,
    run_id: int | None = None,
    ctx: RunContext | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Run a suite; one row per selected case (RESULT_SCHEMA).

    ``checked`` and ``failed`` count keys, columns or rules, whatever the check looks at.

    Cases are independent, so up to ``parallel`` of them run at once, each in its own
    session (shared cluster, separate temporary views), and Spark schedules their jobs
    side by side. With the ``run_id`` of a stopped run, cases already recorded for it
    are not run again; their recorded verdict is reported.
    """
    data = load_suite(suite)
    ctx = ctx or RunContext.for_session(spark, run_id)
    if run_id is not None:
        ctx.run_id = run_id
    done = _recorded(spark, ctx) if run_id is not None else {}
    started = dt.datetime.now(dt.timezone.utc)

    def one(case: dict) -> tuple:
        name, kind = case["name"], case["check_type"]
        if name in done:
            result, runtime, _ = done[name]
            return (name, kind, result, "recorded earlier in this run", _seconds(runtime), None, None)
        t0 = time.monotonic()
        tally = (None, None)
        try:
            r = run_case(_own_session(spark), case, ctx)
            status, reason, tally = (PASSED if r.passed else FAILED), None, r.tally()
        except Exception as e:
            status, reason = ERROR, str(e).strip() or type(e).__name__
        seconds = time.monotonic() - t0
        append_history(spark, ctx, [history_row(ctx, name, status, seconds, kind, protocol_start=started, tally=tally)])
        return (name, kind, status, reason, seconds, *tally)

    cases = select_cases(data, check_type, names)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        out = list(pool.map(one, cases))
    append_suite_record(spark, ctx, data.get("name", "suite"), started, [row[2] for row in out])
    return spark.createDataFrame(out, RESULT_SCHEMA)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run a suite of data checks.")
    parser.add_argument("--suite", required=True, help="suite file (.json, .yaml or .yml)")
    parser.add_argument("--check-type", choices=CHECK_TYPES)
    parser.add_argument("--cases", help="comma-separated case names to run")
    parser.add_argument("--run-id", type=int, help="resume this run, skipping recorded cases")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("parity-suite").getOrCreate()
    names = [n.strip() for n in args.cases.split(",")] if args.cases else None
    result = run_suite(spark, args.suite, args.check_type, names, args.run_id)
    for row in result.collect():
        print(json.dumps(row.asDict()))


if __name__ == "__main__":
    main()

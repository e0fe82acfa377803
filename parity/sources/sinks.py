"""Sinks: evidence tables, the run history and sample extracts.

Evidence and history are Parquet tables partitioned for trend analysis: evidence by
run and case, history by run date. Each case writes its own evidence partition, so
concurrent runs and cases never collide.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parity.functions.columns import col
from parity.functions.runtime import format_runtime
from parity.session import new_run_id, work_dir

HISTORY_SCHEMA = (
    "run_id bigint, case_name string, test_result string, runtime string, check_type string, "
    "run_created string, protocol_start timestamp, protocol_end timestamp, protocol_runtime string, "
    "stored_at timestamp, checked bigint, failed bigint, run_date date"
)

PASSED, FAILED, ERROR = "Passed", "Failed", "Execution Error"


def run_created_text(t: dt.datetime) -> str:
    """A run's creation time as ``DD_Mon_YYYY_HH_MM_SS_UTC``."""
    return t.astimezone(dt.timezone.utc).strftime("%d_%b_%Y_%H_%M_%S_UTC")


@dataclass
class RunContext:
    """One run of one or more checks: its id, start time and output folder."""

    root: str
    run_id: int = field(default_factory=new_run_id)
    started: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @staticmethod
    def for_session(spark: SparkSession, run_id: int | None = None) -> "RunContext":
        ctx = RunContext(root=work_dir(spark))
        if run_id is not None:
            ctx.run_id = run_id
        return ctx

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def evidence_path(self, kind: str) -> str:
        return f"{self.root}/evidence/{kind}"

    def partition_path(self, kind: str, case_name: str) -> str:
        """This run's and case's own folder of an evidence table."""
        return f"{self.evidence_path(kind)}/run_id={self.run_id}/case_name={partition_value(case_name)}"


def partition_value(value) -> str:
    """A value escaped for a ``name=value`` partition folder (as Spark's partition discovery reads it)."""
    return "".join(ch if ch.isalnum() or ch in "_-." else f"%{ord(ch):02X}" for ch in str(value))


def write_evidence(df: DataFrame, ctx: RunContext, kind: str, case_name: str) -> str:
    """Write ``df`` as this run's and case's partition of the ``kind`` evidence table.

    The rows go straight into their own ``run_id=/case_name=`` folder, overwriting it:
    a retried case replaces its evidence instead of adding to it, and cases of one run
    may write at the same time without sharing a folder.
    """
    df.write.mode("overwrite").parquet(ctx.partition_path(kind, case_name))
    return ctx.evidence_path(kind)


def written_evidence(df: DataFrame, ctx: RunContext, kind: str, case_name: str) -> DataFrame:
    """Write ``df`` as evidence and return the rows as written."""
    write_evidence(df, ctx, kind, case_name)
    return df.sparkSession.read.schema(df.schema).parquet(ctx.partition_path(kind, case_name))


def history_row(
    ctx: RunContext,
    case_name: str,
    test_result: str,
    seconds: float,
    check_type: str | None,
    protocol_start: dt.datetime | None = None,
    protocol_end: dt.datetime | None = None,
    tally: tuple[int | None, int | None] = (None, None),
) -> dict:
    """One case of a run. ``tally`` says how many keys, columns or rules it checked, and how many failed."""
    now = dt.datetime.now(dt.timezone.utc)
    start = protocol_start or ctx.started
    end = protocol_end or now
    return {
        "run_id": ctx.run_id,
        "case_name": case_name,
        "test_result": test_result,
        "runtime": format_runtime(seconds),
        "check_type": check_type,
        "run_created": run_created_text(ctx.started),
        "protocol_start": start,
        "protocol_end": end,
        "protocol_runtime": format_runtime((end - start).total_seconds()),
        "stored_at": now,
        "checked": tally[0],
        "failed": tally[1],
        "run_date": start.date(),
    }


def _append(spark: SparkSession, path: str, rows: list, schema: str, day: dt.date) -> None:
    """Write ``rows`` to a folder of their own under their day.

    Spark stages a write inside its target folder, so applications that share one can lose
    each other's rows; a folder per append cannot be shared.
    """
    out = spark.createDataFrame(rows, schema).drop("run_date").coalesce(1)
    out.write.parquet(f"{path}/run_date={day}/entry={uuid.uuid4().hex}")


def append_history(spark: SparkSession, ctx: RunContext, rows: list[dict]) -> None:
    """Append case rows to the run history, partitioned by run date."""
    for day in sorted({r["run_date"] for r in rows}):
        _append(spark, ctx.history_path, [r for r in rows if r["run_date"] == day], HISTORY_SCHEMA, day)


SUITE_SCHEMA = (
    "run_id bigint, suite_name string, protocol_start timestamp, protocol_end timestamp, protocol_runtime string, "
    "total bigint, passed bigint, failed bigint, run_date date"
)


def append_suite_record(spark: SparkSession, ctx: RunContext, suite_name: str, start: dt.datetime, statuses: list[str]) -> None:
    """Append one row per finished suite run: its start, end, duration and case totals."""
    end = dt.datetime.now(dt.timezone.utc)
    passed = sum(1 for s in statuses if s == PASSED)
    row = (ctx.run_id, suite_name, start, end, format_runtime((end - start).total_seconds()), len(statuses), passed, len(statuses) - passed, start.date())
    _append(spark, f"{ctx.root}/suites", [row], SUITE_SCHEMA, start.date())


def read_history(spark: SparkSession, ctx: RunContext) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(ctx.history_path).drop("entry")


def first_rows(df: DataFrame, keys: list[str], limit: int = 10) -> DataFrame:
    """The first ``limit`` rows ordered by the keys, then by every other column, NULLs first.

    Columns: position (1-based) and the row's columns. ``orderBy().limit()`` plans as a
    top-k, so only ``limit`` rows per partition reach the final sort.
    """
    rest = [c for c in df.columns if c not in keys]
    order = [col(c).asc_nulls_first() for c in keys + rest]
    top = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *[col(c) for c in df.columns])


def sample_extract(df: DataFrame, keys: list[str], side: str, limit: int = 10) -> DataFrame:
    """A side's first rows as (side, position, key, row_json) for inspection."""
    top = first_rows(df, keys, limit)
    row = F.to_json(F.struct(*[col(c) for c in df.columns]))
    return top.select(F.lit(side).alias("side"), "position", *[col(k) for k in keys], row.alias("row_json"))


def write_sample(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(path)

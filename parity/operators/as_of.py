"""Lookup valid at a date: the version of a keyed row that was current at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.functions.columns import col


def lookup_as_of(
    records: DataFrame,
    versions: DataFrame,
    key: tuple[str, str],
    at: str,
    valid_from: str,
    returned: list[str],
    ties: list[Column] | None = None,
    grain: str = "DAY",
) -> DataFrame:
    """Every row of ``records`` with the ``returned`` columns of the version current at its time ``at``.

    ``key`` names the matching columns of records and versions. Current is the version with the latest
    ``valid_from`` not after ``at``; among equal times the least by ``ties`` (default: the returned
    columns, NULLs first). Without one the returned columns are NULL, as they are for a NULL key or time.

    Records and versions are put in one order of time and the latest version is carried
    forward. A key's history is cut at every ``grain`` (day, month, ...), each part with what was current
    when it began, so a key that holds much of the data is spread over many tasks.
    """
    rows = F.struct(*[col(c) for c in records.columns])
    part = F.date_trunc(grain, F.col("_at"))
    asked = records.select(rows.alias("_row"), col(key[0]).alias("_key"), col(at).alias("_at"))
    usable = F.col("_key").isNotNull() & F.col("_at").isNotNull()

    found = F.struct(*[col(c) for c in returned])
    known = versions.select(col(key[1]).alias("_key"), col(valid_from).alias("_at"), F.struct(*[t.alias(f"t{i}") for i, t in enumerate(ties or [])], found.alias("found")).alias("_best"))
    known = known.where(usable).groupBy("_key", "_at").agg(F.min("_best").alias("_best")).select("_key", "_at", F.struct("_at", F.col("_best.found").alias("found")).alias("_version"))

    # What is current when each part of a key's history begins: the last version of earlier parts.
    last = known.groupBy("_key", part.alias("_part")).agg(F.max_by("_version", "_at").alias("_version"))
    wanted = asked.where(usable).select("_key", part.alias("_part")).distinct()
    parts = wanted.join(last, ["_key", "_part"], "full")
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.select("_key", "_part", F.last("_version", ignorenulls=True).over(earlier).alias("_version")).where("_version IS NOT NULL")

    line = ["_key", "_part", "_at", "_version", "_row"]
    nothing = F.lit(None).cast(records.select(rows.alias("r")).schema["r"].dataType).alias("_row")
    events = asked.where(usable).select("_key", part.alias("_part"), "_at", F.lit(None).cast(known.schema["_version"].dataType).alias("_version"), "_row")
    events = events.unionByName(known.select("_key", part.alias("_part"), "_at", "_version", nothing).select(*line))
    events = events.unionByName(begun.select("_key", "_part", F.col("_version._at").alias("_at"), "_version", nothing).select(*line))
    order = Window.partitionBy("_key", "_part").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    current = events.select("_row", F.last("_version", ignorenulls=True).over(order).alias("_version")).where("_row IS NOT NULL")
    without = asked.where(~usable).select("_row", F.lit(None).cast(known.schema["_version"].dataType).alias("_version"))
    return current.unionByName(without).select("_row.*", *[F.col("_version.found")[c].alias(c) for c in returned])

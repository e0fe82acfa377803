"""Since when a series has a new level: splitting it where the mean shifts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this share of the whole count as equal.
TIE = 1e-9
SEGMENTS = "segment int, first_day date, last_day date, runs bigint, mean_value double"


def split_series(runs: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> list[int]:
    """First positions of the segments of a series given by day: runs, sums and sums of squares.

    Minimises squared deviations from the segments' means plus 3 * variance * ln(runs) per split. Of
    equal costs the fewest splits win, then the earliest. The best division of every tail of the
    series is found from those of the shorter tails.
    """
    days, n = len(runs), runs.sum()
    mean = sums.sum() / n
    squares, sums = squares - 2 * mean * sums + mean**2 * runs, sums - mean * runs  # about the mean: small numbers
    total = squares.sum()
    if total <= 1e-12 * mean**2 * n:  # all values are equal
        return [0]
    penalty = 3 * total / n * np.log(n)
    count, first, second = (np.concatenate([[0.0], np.cumsum(x)]) for x in (runs, sums, squares))
    cost, splits, following = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.full(days + 1, days)
    for i in range(days - 1, -1, -1):
        ends = np.arange(i + 1, days + 1)
        own = second[ends] - second[i] - (first[ends] - first[i]) ** 2 / (count[ends] - count[i])
        more = ends < days
        whole = own + np.where(more, penalty + cost[ends], 0)
        equal = np.flatnonzero(whole <= whole.min() + TIE * total)
        needed = (splits[ends] + more)[equal]
        best = equal[needed == needed.min()][0]
        cost[i], splits[i], following[i] = whole[best], needed.min(), ends[best]
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def change_points(values: DataFrame, series: list[str]) -> DataFrame:
    """One row per segment of each series: segment, first_day, last_day, runs, mean_value.

    ``values`` has the ``series`` columns, ``day``, ``value`` (reported) and ``level`` (what is compared: the value or
    its logarithm). Runs are summed by day first, so a task holds the days of one series, however
    many runs there were.
    """
    level = F.col("level")
    daily = values.groupBy(*series, "day").agg(
        F.count("*").alias("runs"), F.sum("value").alias("total"), F.sum(level).alias("sums"), F.sum(level * level).alias("squares")
    )

    def split(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("day")
        runs, total, sums, squares = (rows.column(c).to_numpy().astype(float) for c in ("runs", "total", "sums", "squares"))
        starts = split_series(runs, sums, squares)
        ends = [*starts[1:], rows.num_rows]
        same = {c: pa.repeat(rows.column(c)[0], len(starts)) for c in series}
        n = np.add.reduceat(runs, starts)
        day = rows.column("day")
        return pa.table(same | {
            "segment": pa.array(range(1, len(starts) + 1), pa.int32()),
            "first_day": day.take(pa.array(starts)),
            "last_day": day.take(pa.array([e - 1 for e in ends])),
            "runs": pa.array(n.astype(np.int64)),
            "mean_value": pa.array(np.add.reduceat(total, starts) / n),
        })

    kinds = ", ".join(f"`{c}` {values.schema[c].dataType.simpleString()}" for c in series)
    return daily.groupBy(*series).applyInArrow(split, f"{kinds}, {SEGMENTS}")

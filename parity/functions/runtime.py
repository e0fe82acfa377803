"""Run-time text such as ``H:MM:SS`` or ``0:01:02.5`` as seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUNTIME_PATTERN = r"^\s*(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$"


def runtime_seconds(text: Column) -> Column:
    """3600*H + 60*M + S as a double; NULL for '', NULL or text that does not parse."""
    ok = text.rlike(RUNTIME_PATTERN)
    h = F.regexp_extract(text, RUNTIME_PATTERN, 1).try_cast("double")
    m = F.regexp_extract(text, RUNTIME_PATTERN, 2).try_cast("double")
    s = F.regexp_extract(text, RUNTIME_PATTERN, 3).try_cast("double")
    return F.when(ok, h * 3600 + m * 60 + s)


def format_runtime(seconds: float) -> str:
    """Seconds as ``H:MM:SS`` (whole seconds), the form kept in run history."""
    total = int(round(seconds))
    return f"{total // 3600}:{total % 3600 // 60:02d}:{total % 60:02d}"

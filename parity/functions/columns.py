"""Column names: quoting, case-insensitive resolution and pairing of two schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote a column name so dots, spaces and keywords are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def _escapes_processed() -> bool:
    """Whether the active session reads backslashes in SQL string literals as escapes."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return True
    return spark.conf.get("spark.sql.parser.escapedStringLiterals", "false").lower() != "true"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text``, under the session's literal rules."""
    if "\\" in text and _escapes_processed():
        text = text.replace("\\", "\\\\")
    return "'" + text.replace("'", "\\'") + "'"


def col(name: str) -> Column:
    """A column reference that never interprets dots in the name as struct access."""
    return F.col(quote(name))


def resolve(columns: list[str], name: str) -> str | None:
    """Return the spelling of ``name`` in ``columns``: exact match first, else ignoring case."""
    if name in columns:
        return name
    lowered = name.lower()
    for c in columns:
        if c.lower() == lowered:
            return c
    return None


def require(columns: list[str], names: list[str], side: str) -> list[str]:
    """Resolve every name or raise a ValueError naming the missing ones."""
    out, missing = [], []
    for n in names:
        r = resolve(columns, n)
        (missing.append(n) if r is None else out.append(r))
    if missing:
        raise ValueError(f"{side} lacks column(s) {missing}; it has {columns}")
    return out


@dataclass
class Pairing:
    """How the columns of a source and a target line up for a comparison.

    ``keys`` and ``compared`` hold (source name, target name) pairs in source order;
    ``source_only`` and ``target_only`` hold the names left unpaired.
    """

    keys: list[tuple[str, str]]
    compared: list[tuple[str, str]]
    source_only: list[str] = field(default_factory=list)
    target_only: list[str] = field(default_factory=list)

    @property
    def shared(self) -> int:
        return len(self.keys) + len(self.compared)


def pair_columns(
    source: DataFrame,
    target: DataFrame,
    keys: list[str] | list[tuple[str, str]] = (),
    column_pairs: list[tuple[str, str]] | None = None,
) -> Pairing:
    """Pair the columns of two DataFrames.

    By default columns pair by name ignoring case, in source order, and the compared
    columns are the shared non-key ones. With ``column_pairs`` only the listed
    (source, target) pairs are compared, which lets differently named columns meet.
    Keys may be names present on both sides or explicit (source, target) pairs.
    """
    s_cols, t_cols = source.columns, target.columns
    key_pairs: list[tuple[str, str]] = []
    for k in keys:
        s_name, t_name = (k, k) if isinstance(k, str) else k
        s_res, t_res = resolve(s_cols, s_name), resolve(t_cols, t_name)
        if s_res is None or t_res is None:
            side = "source" if s_res is None else "target"
            raise ValueError(f"key column {s_name if s_res is None else t_name!r} is missing from the {side}")
        key_pairs.append((s_res, t_res))
    if column_pairs is None:
        compared = []
        for s in s_cols:
            t = resolve(t_cols, s)
            if t is not None and (s, t) not in key_pairs:
                compared.append((s, t))
    else:
        compared = [tuple(require(s_cols, [s], "source") + require(t_cols, [t], "target")) for s, t in column_pairs]
    used_s = {s for s, _ in key_pairs + compared}
    used_t = {t for _, t in key_pairs + compared}
    return Pairing(
        keys=key_pairs,
        compared=compared,
        source_only=[c for c in s_cols if c not in used_s],
        target_only=[c for c in t_cols if c not in used_t],
    )

"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.storage import stored


def own_exchange(key: str) -> F.Column:
    """``key``, unchanged, in a form whose partitioning the planner does not derive.

    The join then shuffles this side for itself, and adaptive execution may split a hot
    key of the other side; a side that keeps an aggregate's partitioning forbids that.
    """
    return F.col(key).bitwiseXOR(F.lit(0).cast("long"))


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each long id in ``links``; component is the least id reachable.

    Alternates two star steps: larger neighbours of each node are linked to the least one
    around it, then smaller ones. Both keep components, and end with each node linked to
    its component's least id. Minima are combined before the shuffle and the hub of a
    large group is only ever joined, never gathered. Links with a NULL end are ignored.
    """
    a, b = F.col(a).cast("long"), F.col(b).cast("long")
    links = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = stored(links, "components")
    state, before = _state(links), None
    while state[0] and state != before:
        both = links.union(links.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(own_exchange("u").alias("k"), F.least("u", "m").alias("m"))
        large = both.join(least, F.col("u") == F.col("k")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        keyed = least.select(own_exchange("u").alias("k"), "m")
        moved = large.join(keyed, F.col("u") == F.col("k")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(moved.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        before, state = state, _state(links)
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(links.select("v", "v").distinct())

"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parity.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder, and read from there.

    Later jobs read the files instead of computing the rows again, also after the loss
    of the executors that wrote them.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

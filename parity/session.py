"""Where a run keeps its durable output, derived from the Spark session.

Evidence tables, run history, streaming checkpoints and lineage cuts all live under
one work folder. It is taken from ``spark.parity.workDir`` when set, else from the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local session
with neither setting gets a private folder of its own (as in tests); on a cluster
a missing setting is an error, never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.parity.workDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for an unset local session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="parity-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession) -> str:
    """The root folder for evidence, history and stream state."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/parity"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def new_run_id() -> int:
    """A run id unique across concurrent runs: microseconds since the epoch."""
    return time.time_ns() // 1000


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work folder, used by one run only."""
    return f"{work_dir(spark)}/{purpose}/{new_run_id()}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

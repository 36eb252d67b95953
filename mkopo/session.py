"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage on a cluster.  Only in local mode, when nothing is configured,
do we create a private temporary folder (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: scratch folders that this process named
_own: set[str] = set()

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage so that "
            "intermediate tables survive the loss of an executor"
        )
    local = tempfile.mkdtemp(prefix="mkopo-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the work folder."""
    path = f"{work_dir(spark)}/mkopo/{name}-{uuid.uuid4().hex[:12]}"
    _own.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a finished intermediate table: a folder that :func:`scratch_path` named in this process.

    Only do so once nothing reads it any more, also not to recover lost tasks:
    what was derived from it must have been written.
    """
    if path not in _own:
        raise ValueError(f"{path} is no scratch folder of this process")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _own.remove(path)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage: later jobs read the written columns (with pruning
    and pushdown) instead of recomputing shuffles, and a lost executor costs
    a re-read, not a recomputation of the whole plan.  ``path`` may come from
    :func:`scratch_path`, to discard the table later.  These tables are read a
    few times at most, so they are packed tightly.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)

"""Session settings and shared working folders."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# So many prices a task can group, with all links of their zones, in a few hundred MB.
ROWS_PER_TASK = 250_000

# To so many tasks at most, a shuffle writes rows as they come; for more, it first holds all rows of the task that reads them.
DIRECT_TASKS = 200

# Settings the jobs are tuned for: naive UTC wall time, adaptive execution
# (runtime broadcast of small aggregates, skew splitting, partition coalescing)
# and a disk-backed state store for streams.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (seen documents, aligned pairs) on local disk, not heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def tasks_for(rows: DataFrame | int, spark: SparkSession | None = None, each: int | None = None) -> int:
    """Number of tasks to deal ``rows`` (a stored table or its number of rows) to, ``each`` to a task.

    Spark sizes tasks by compressed bytes, of which small rows need few: a task may get
    tens of millions.  With this number its memory does not grow with the table.
    """
    spark, count = (spark, rows) if isinstance(rows, int) else (rows.sparkSession, rows.count())
    return max(spark.sparkContext.defaultParallelism, math.ceil(count / (each or ROWS_PER_TASK)))


def in_small_parts(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` of a stored table, ready to be dealt out to ``tasks`` tasks.

    A task that reads a stored table may get tens of millions of rows, which it would have to hold
    to deal them out to more than ``DIRECT_TASKS`` tasks.  For that many, rows are first
    spread by ``keys`` over ``DIRECT_TASKS`` tasks.
    """
    return rows.repartition(DIRECT_TASKS, *keys) if tasks > DIRECT_TASKS else rows


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set through
    ``SparkContext.setCheckpointDir``).  Jobs keep their state, stores and
    stream checkpoints below it so that they survive the loss of an executor.
    When neither is set, a session with a local master (a single machine, as in
    tests) gets a fresh folder of its own; on a cluster the job refuses to run,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spotgrid-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root, unique to one job run."""
    return f"{checkpoint_root(spark)}/spotgrid/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str):
    """Write ``df`` to ``path`` (Parquet) and return it read back.

    Cuts the lineage with one computation of ``df`` (an RDD checkpoint would
    compute it twice) and leaves a table that survives the loss of executors.
    ``path`` must be new and should lie below :func:`checkpoint_root`.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers and the shared working folder.

Jobs that write tables (sinks, lineage cuts, streaming checkpoints) put them in
the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``.  The library never invents a machine-local folder;
callers that run locally set the setting themselves (see ``build_session``).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "wellspring", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, local_memory: str = "4g") -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    ``checkpoint_dir`` is used only when the session names no shared folder.
    ``local_memory`` is the heap of a session with a local ``master``; the token
    lists of a 5 MB uploaded file alone take over 2 GB.

    AQE stays on so that joins against the roster switch to broadcast when the
    roster is small at run time and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", local_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Uploaded files are megabyte rows: bound Arrow batches by bytes.
               .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
               # Streams remember ids: keep that state on disk, not on the heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    # A folder named by the cluster or the session always wins.
    if checkpoint_dir and not shared_dir_or_none(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir_or_none(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the session must name one: outputs in a folder that only one
    machine can see would be lost with that machine.  A local-mode session
    (one machine by definition) without the setting gets a fresh temporary
    folder, which is then recorded on the session.  The folder is also made
    the context's checkpoint folder when that is unset, so ``checkpoint()``
    works whichever way the setting was given.
    """
    value = shared_dir_or_none(spark)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every "
                "executor can reach before running jobs that write tables")
        value = tempfile.mkdtemp(prefix="wellspring-")
        spark.conf.set("spark.checkpoint.dir", value)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)

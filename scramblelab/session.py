"""Session settings and shared work folders.

Jobs that cut lineage or store tables for reuse write them under the folder
the cluster names in ``spark.checkpoint.dir``, so every executor can read
them and a lost executor never loses the only copy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "scramblelab",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join handling splits a hot key's partition.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``), since every
    executor has to reach it.  A local session with none configured gets a
    fresh scratch folder of its own, as in tests.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors "
                "(for example an HDFS or object-store path)"
            )
        root = tempfile.mkdtemp(prefix="scramblelab-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/scramblelab/{name}-{uuid.uuid4().hex[:12]}"


def store_dir(spark: SparkSession) -> str:
    """Folder for tables built once and reused, such as distance tables."""
    return f"{checkpoint_root(spark)}/scramblelab/store"


_SHIPPED_KEY = "spark.scramblelab.pyfiles"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Jobs that run Python on executors (``mapInPandas``) call this first.  The
    package is zipped once per session on the driver and added with
    ``addPyFile``, which Spark copies to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "") == "1":
        return
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="scramblelab-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(path)
    spark.conf.set(_SHIPPED_KEY, "1")

"""Session helpers: building a session and finding a shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spendlens.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "spendlens") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on so that skewed joins are split and small shuffles coalesced at
    run time; the web UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "16g")
        # Python workers run NumPy side by side; one BLAS thread each avoids oversubscription.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session.  Only a local-mode session without one gets a
    fresh folder of its own, as tests do; a cluster without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the outputs of one job run.

    It lies under the ``spendlens.work.dir`` setting when that is set, otherwise
    under the shared checkpoint folder, so every executor can reach it.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_CONF = "spendlens.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers, once per session.

    Jobs that run Python code inside tasks call it.  Where the package is
    installed on every executor it is harmless; elsewhere it zips the package
    and adds it with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import os
    import zipfile

    import spendlens

    root = os.path.dirname(os.path.abspath(spendlens.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="spendlens-pkg-"), "spendlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")


def checkpointed(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder (see
    :func:`checkpoint_dir`): materialises the data once and cuts the lineage, so
    later stages neither recompute it nor depend on lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files go as soon as the query that made them ends.

    Otherwise they stay until the driver collects its garbage, so a job of many steps
    holds those of all its steps on disk.
    """
    before = spark.conf.get(_CLEANUP_CONF)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_CONF, before)

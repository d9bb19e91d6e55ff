"""Session settings and the shared working folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job in the package relies on: adaptive execution (runtime
# re-planning, skew-join splitting, partition coalescing), UTC days, no web
# UI, Arrow transfer to pandas functions and a disk-backed state store.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication keys) lives in RocksDB on local disk,
    # so large state does not sit on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cohortlearn", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python on executors (Arrow-batched pandas functions)
    pickle references to this package's functions. When the package is not
    installed on the executors, a zip of it is added to the session's Python
    files once per Spark context.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cohortlearn-py-"), "cohortlearn.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job tables.

    Jobs that write intermediate or result tables place them below this folder,
    so that every executor can read them back after a failure. The folder is
    read from the session; only a local-mode session without one gets a
    folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task in local mode, so a folder of its own
        # is reachable by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlearn-shared-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """``df`` materialised in the shared folder (a reliable checkpoint).

    Used by iterative jobs so that plans stay short and a lost executor's
    work is recomputed from the last checkpoint rather than from the start.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def write_checked(checked, name: str, out_dir: str | None = None):
    """Write accepted and rejected rows side by side; returns the accepted ones read back.

    ``checked`` has the frames ``rows`` and ``quarantine``, written to the
    folders of these names below ``out_dir``. Without ``out_dir`` a fresh
    folder below the shared root is used.
    """
    out_dir = out_dir or job_dir(checked.rows.sparkSession, name)
    checked.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    checked.rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    return checked.rows.sparkSession.read.parquet(f"{out_dir}/rows")


def materialise(df, name: str):
    """``df`` written once as Parquet below the shared folder and read back.

    For a result that several later steps read: it is computed once, its
    lineage is cut, and the planner sees its real size.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

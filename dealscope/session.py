"""Session settings the jobs are tuned for, and where they keep their work files."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution for runtime skew and partition
# sizing, UTC timestamps, and small Arrow batches because saved pages can be
# several hundred KB each.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
}

# Local runs only: the driver is the whole cluster.
LOCAL_CONF = {"spark.driver.memory": "8g"}


def build_session(master: str = "local[*]", app: str = "dealscope", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    local = LOCAL_CONF if master.startswith("local") else {}
    for key, value in {**RECOMMENDED_CONF, **local, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's own outputs and stream checkpoints.

    Taken from ``dealscope.work.dir``, else under ``spark.checkpoint.dir`` (the
    shared folder a cluster names).  Only a local session without either gets a
    fresh temporary folder.
    """
    base = spark.conf.get("dealscope.work.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir or dealscope.work.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="dealscope-")
        spark.conf.set("dealscope.work.dir", base)
    path = os.path.join(base, name)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work folder for one run of a job."""
    import uuid

    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; a local session without one gets a fresh
    temporary folder, a cluster session without one gets none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealscope-checkpoints-"))
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Keep a result that several branches of a plan read, and cut its lineage.

    The result is written as a Parquet table in a fresh folder under the
    session's checkpoint folder (the shared folder a cluster names in
    ``spark.checkpoint.dir``) and read back: a lost executor recomputes nothing
    before it, the plans built on it stay small, and the planner sees its real
    size.  Without such a folder on a cluster it is persisted to memory and disk.
    """
    import uuid

    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = os.path.join(folder, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Clusters normally install it or pass it with ``--py-files``; when the package
    is not installed, this zips the source once per application and adds it with
    ``addPyFile`` so the workers that parse pages can import it.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="dealscope-code-")
    archive = os.path.join(out_dir, "dealscope.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)

"""Spark session helpers.

Every job in the library runs on whatever session it is handed. These helpers
build a session with the settings the jobs assume (UTC session time zone,
adaptive execution) and find the shared folder for checkpoints and written
tables.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "fleetscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the telemetry jobs.

    Times are interpreted in UTC, adaptive query execution coalesces small
    shuffle partitions and splits skewed ones, and the Spark UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster the folder comes from ``spark.checkpoint.dir``; it is only set
    here when nothing configured it, as in local runs and tests. Elsewhere a
    folder on the driver's machine would be out of reach of the executors.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines of {master} share")
        current = tempfile.mkdtemp(prefix="fleetscope-ckpt-")
        spark.sparkContext.setCheckpointDir(current)
        spark.conf.set(CHECKPOINT_CONF, current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    base = ensure_checkpoint_dir(spark)
    path = f"{base}/fleetscope/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has files or partitions yet; errors of the file system are raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return False
    return any(not f.getPath().getName().startswith(("_", ".")) for f in files.listStatus(folder))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs that run Python on executors (pandas functions) reference library
    code; the package is zipped into the shared work folder and added with
    ``addPyFile``, the same way an application ships its own modules.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        local = tempfile.mkdtemp(prefix="fleetscope-pyfiles-")
    archive = shutil.make_archive(os.path.join(local, "fleetscope"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="fleetscope")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: UTC session time and a checkpoint folder."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)

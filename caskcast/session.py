"""Spark session defaults and the shared work folder.

Jobs that write tables put them under a *work root*.  On a cluster this is
the shared folder named by ``spark.checkpoint.dir``; the library never picks
a machine-local folder there.  Only a local-mode session without that
setting (tests, a laptop) gets a fresh folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "caskcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    AQE re-plans joins and skewed partitions at run time, the session time
    zone is UTC so dates of instants never depend on the machine, and the
    web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session runs in local mode, a new folder is created and registered
    as the checkpoint folder; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="caskcast-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_root(spark: SparkSession, label: str) -> str:
    """A folder, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make ``caskcast`` importable by the Python workers of this application.

    Grouped-map functions are pickled by reference to their module, so the
    workers must be able to import the package.  The package is zipped once
    on the driver and added with ``addPyFile``, which Spark distributes to
    every executor, so no installation on the cluster is needed.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="caskcast-pyfiles-"), "caskcast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED[app] = target

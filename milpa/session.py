"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows handed to Python per Arrow batch; archive and photo rows carry whole files.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "milpa",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the library expects.

    Times are UTC instants, so the session zone is pinned to UTC; the
    bucketing functions do not depend on it, but displayed values do.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them here, because on a cluster it is the one location every executor
    and a restarted driver can reach. When the session names no checkpoint
    folder, a ``_milpa_work`` folder inside the warehouse directory is used
    instead, if all workers reach it: on a cluster it must not be a local path.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        local = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
        if not warehouse or not local and (warehouse.startswith("file:") or "://" not in warehouse):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = f"{warehouse.rstrip('/')}/_milpa_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Operators with Python steps (unzipping, photo checks, streaming state)
    run functions defined in this package on the executors, which need to
    import it. The package's sources are zipped once per application and
    distributed with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="milpa-pyfiles-"), "milpa.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    rel = os.path.relpath(path, os.path.dirname(package_dir))
                    zf.write(path, rel)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)

"""Session settings the library is tuned for, and where jobs keep their working files."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (runtime coalescing,
# skew-join splitting, broadcast promotion from measured sizes), Arrow for Python
# handlers and RocksDB for streaming state, whose counts never expire.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "lading",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


WORK_DIR_KEY = "lading.workDir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset (a laptop or a
    test) is another folder used: ``lading.workDir`` if the session names one, else a
    private temporary folder made once per session.  Reliable checkpoints go under it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = tempfile.mkdtemp(prefix="lading-")
        spark.conf.set(WORK_DIR_KEY, root)
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder where ``job`` keeps its outputs and checkpoints for input ``source``.

    Outputs of the same job over different inputs never share a folder, and a rerun over
    the same input finds the outputs and checkpoints of the earlier run.
    """
    path = f"{work_root(spark)}/lading/{job}"
    if source is not None:
        path += "/" + hashlib.sha1(str(source).rstrip("/").encode()).hexdigest()[:12]
    return path


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A fresh folder for one run of ``job`` (outputs that must not mix with other runs)."""
    import uuid
    return job_dir(spark, job, source) + f"/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (handlers, stateful functions).

    Where the package is installed on every executor this is harmless; otherwise the
    package is zipped once per application and shipped with ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lading-pkg-"), "lading.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)

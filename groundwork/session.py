"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from measured
# shuffle sizes (so broadcasts happen only for sides proven small at run time),
# splits skewed join partitions and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
    # Streaming state (latest version per key) can exceed memory; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "groundwork",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be a location every executor can reach (HDFS, an
    object store). Only when the setting is absent, as in local tests, a fresh
    local folder is made and recorded in the session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="groundwork-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run's output."""
    base = shared_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid
        return f"{base}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in executors' Python workers.

    The equivalent of ``spark-submit --py-files``: once per Spark context the
    package folder is zipped on the driver, and Spark hands the archive to the
    executors. Jobs whose tasks run Python (``mapInPandas``, ``applyInPandas``) call this first.
    """
    import zipfile

    root = os.path.dirname(os.path.abspath(package.__file__))
    name = package.__name__.split(".")[0]
    key = (id(spark.sparkContext), name)
    if key in _SHIPPED:
        return
    top = root
    while os.path.basename(top) != name:
        top = os.path.dirname(top)
    target_dir = tempfile.mkdtemp(prefix="pyfiles-")
    archive = os.path.join(target_dir, f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(top):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(folder, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(top)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)

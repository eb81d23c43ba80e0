"""Spark session settings the engine relies on, and the shared work folder.

The decoder needs JSON objects with a repeated key to keep the last value, and
the article table stores the year-1 "zero time" of messages that carry no
scrape time, which Parquet only accepts without calendar rebasing. Both are
runtime SQL settings, applied by :func:`ensure_settings` before a job builds
its plan. So is the size of the batches that Python workers get, as pages and
texts may be long.

Jobs that must cut lineage or leave files behind (snapshots, quarantine,
outcomes, streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``; :func:`work_dir` reads it from the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Runtime settings every job of the engine assumes.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# Settings for a session built by this package (tests, local runs, the CLI).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the backlog join keeps every task seq) lives in RocksDB
    # on local disk, checkpointed as changelogs, rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    **REQUIRED_SETTINGS,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "newsflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


_SHIPPED: set[str] = set()


def ensure_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the engine depends on to ``spark``.

    Also makes the package importable in Python workers: unless the workers'
    PYTHONPATH already holds it, the package is zipped once per application and
    added with ``addPyFile``, as ``--py-files`` would.
    """
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    on_path = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root in on_path:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="newsflow-code-"), "newsflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    return root


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint root, choosing a local one only for a local-mode session.

    On a cluster the folder must be shared by every executor, so an unset
    ``spark.checkpoint.dir`` is an error there.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the engine writes snapshots and "
            "checkpoints below it, so it must name a folder every executor sees")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newsflow-checkpoints-"))
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint root."""
    root = ensure_checkpoint_root(spark)
    return f"{root.rstrip('/')}/newsflow/{name}-{uuid.uuid4().hex[:12]}"

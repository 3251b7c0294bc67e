"""Session and work-folder helpers.

Jobs that persist state (lakes, views, model folders, streaming checkpoints) take their folders as
arguments. When a caller has none, :func:`work_dir` derives one below the cluster's shared
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a private temporary
folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cinerank", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has no handle to it."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def session_key(spark: SparkSession) -> str:
    """An identifier of the running application, for caches that must not outlive it."""
    sc = _context(spark)
    if sc is not None:
        return sc.applicationId
    return spark.conf.get("spark.app.id", str(id(spark)))


def default_parallelism(spark: SparkSession) -> int:
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", "8"))


# Folders of local sessions by application; the setting itself cannot change in a running session.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Uses ``spark.checkpoint.dir`` when the cluster names one. A local session without it gets a
    fresh private folder, the same one on every later call.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = _context(spark)
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        key = session_key(spark)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cinerank-")
        root = _LOCAL_ROOTS[key]
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` below :func:`shared_root`."""
    return os.path.join(shared_root(spark), "cinerank", name, uuid.uuid4().hex)

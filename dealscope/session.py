"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock for timestamp arithmetic, adaptive query
# execution for runtime coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep small shuffle outputs split across cores: several steps (JSON parsing, genre
    # tagging) are CPU-bound per row. Large inputs are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dealscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir`` (shared storage named by the cluster),
    or the checkpoint folder already registered with the SparkContext. Only when neither
    exists, as in a local test session, a fresh folder is made and registered.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="dealscope-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


_LOCAL_DIRS: dict[str, str] = {}


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder unique to one run under the shared working folder."""
    base = work_dir(spark)
    return os.path.join(base, kind, uuid.uuid4().hex)

"""Session settings the jobs rely on.

All calendar logic is defined in UTC, so every job pins the session time
zone.  Shuffle and broadcast settings are left to the caller's cluster
configuration; :func:`build_session` gives sane defaults for local runs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings a local session starts with.  On a cluster the same keys are set
# in the cluster configuration instead; shuffle partitions should then be
# sized so that one partition holds roughly 128-256 MB of shuffle data.
LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "waitlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(LOCAL_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: dates, hours and weekdays are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, which is then
    recorded in the session so that later calls agree.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="waitlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return os.path.join(base, name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that its readers do not recompute it."""
    shared_dir(df.sparkSession, "")
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system its scheme names (local, HDFS, object store).

    Shared folders on a cluster are usually not local paths, so existence is
    asked of Hadoop's file system for the path rather than of ``os.path``.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return os.path.exists(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def file_stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of a file, or of the files directly in a folder.

    Asked of Hadoop's file system, so a change is seen in any store that Spark reads.
    """
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found)

"""Spark session settings and the shared work folder.

All time arithmetic in the library is done on epoch seconds or on UTC dates
derived from them, so results do not depend on the session time zone; the
builder still pins the zone to UTC so that displayed timestamps read as UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "visitflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master`` is left to the launcher when None, as on a cluster.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session
    runs in local mode, a private folder is created and registered; on a
    cluster an unset setting is an error, because a machine-local folder is
    not visible to other executors.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="visitflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this run has written removed when its session ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)

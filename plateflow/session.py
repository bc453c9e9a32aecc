"""Session settings and the shared work folder that jobs write checkpoints and tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every plateflow job assumes: UTC wall clock (order days, five-minute windows and
# hourly periods are all UTC), adaptive execution with skew-join splitting and partitions
# coalesced towards 128 MB, Arrow for the few pandas UDFs, checkpoints removed once unused,
# and no web UI. On a large cluster
# also set spark.sql.shuffle.partitions high (input size / 128 MB, thousands at 100 TB) and
# let adaptive execution coalesce what turns out small.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "plateflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def separate_session(spark: SparkSession) -> SparkSession:
    """A session of the same application and settings, with temporary views of its own."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def work_root(spark: SparkSession) -> str:
    """The folder jobs use for checkpoints, stream state and intermediate tables.

    This is ``spark.checkpoint.dir``, which on a cluster must name a folder every executor
    can reach (HDFS, S3, ABFS...). Only a local-mode session without the setting falls back
    to a fresh temporary folder, which then also becomes the RDD checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: give it a folder all executors can reach")
        root = tempfile.mkdtemp(prefix="plateflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

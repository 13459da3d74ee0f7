"""Session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed join
# partitions (a foreman can be on a fifth of all jobs).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app: str = "crewbooks", **conf) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    # A session that already existed keeps its own settings unless given here.
    for k, v in {**DEFAULT_CONF, **conf}.items():
        if spark.conf.isModifiable(k):
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage visible to every executor, so
    it is taken from the session. Only a local session with no setting gets
    a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="crewbooks-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "crewbooks", f"{name}-{uuid.uuid4().hex[:12]}")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared checkpoint
    folder and read it back. Later steps read only the columns they need,
    and nothing is computed again if an executor is lost. The shuffle files
    of the write have no further use, so Spark is told to free them."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

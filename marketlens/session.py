"""Spark session settings for the analytics jobs.

The jobs are declarative DataFrame plans, so the settings that matter are the ones
that let Catalyst and adaptive execution pick good physical plans at any scale:
adaptive query execution with partition coalescing and skew-join splitting, and a
broadcast threshold that keeps only genuinely small dimension tables broadcast.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the defaults above; ``conf`` entries win."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Falls back to a folder in the session's warehouse when the setting is absent. On a
    cluster that only works if the warehouse is shared, so a machine-local one is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if d.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, then return it."""
    d = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_tag(source_root: str) -> str:
    """A short stable name for a source folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(source_root)) or "data"
    digest = hashlib.sha1(os.path.abspath(source_root).encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


#: Rows up to which a written table of days, channels or settings is broadcast.
BROADCAST_ROWS = 200_000


class ScratchTables:
    """Intermediate results written as Parquet under the shared checkpoint folder.

    Writing a result once and reading it back cuts its lineage (later plans start
    from the files), costs one pass (unlike an eager RDD checkpoint, which computes
    its input twice), and survives the loss of the executors that computed it. The
    folders are made by this object in this run, and ``drop`` removes exactly those.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.base = checkpoint_root(spark).rstrip("/") + "/marketlens-scratch"
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_small(self, df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
        """``keep`` a table that should be small, and broadcast it in joins if it has at most ``most`` rows.

        A fact joined to it then stays where it is instead of being shuffled on a few hot
        keys. A larger table is joined as Spark sees fit.
        """
        kept = self.keep(df)
        return F.broadcast(kept) if kept.count() <= most else kept

    def drop(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.paths.clear()

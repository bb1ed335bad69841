"""Session defaults and scratch locations.

Every job pins the session time zone to UTC: day boundaries, ISO-8601 text
without an offset and CSV timestamps are all read as UTC.

Jobs that stage tables or keep streaming checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  On a local
master with no such setting a fresh temporary folder is configured, which is
what tests rely on; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables by symbol take their time by the folder, not by the byte: all cores write even a small one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Static overwrite: replacing a table removes partitions missing from the new data.
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "tickbars", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (all feeds are UTC) and accept JSON objects that repeat a key.

    Tables by symbol have thousands of small folders.  Spark would list each in a task of its
    own; a few tasks per core list them many times faster.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, DEFAULTS[size])
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Session settings for the jobs started inside the ``with`` block; the earlier values return after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


#: Options for writes of very many small files.  On a local or mounted file system Hadoop starts a process for every
#: folder, file and checksum file to set its permissions, and the write takes nearly all its time there.  These
#: writes do without checksum files (Parquet pages carry checksums of their own).  Other stores are not affected.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session's setting.  Only when it is unset on a local master is a
    private temporary folder configured in its place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickbars-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tickbars/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Like a checkpoint this cuts the lineage, so lost executors cost no recomputation.  The files
    are compressed, and Spark knows their size when it plans joins.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

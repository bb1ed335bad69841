"""The tick message log: a topic of unkeyed JSON tick messages.

Two transports share one column layout (``topic, partition, offset, timestamp,
key, value``):

* ``files``: a folder of Parquet files holding landed messages (also the
  archive a log connector dumps).  Streams read it with the file source and
  track progress in their checkpoint, so a restart resumes where it stopped.
* ``kafka``: a live topic through Spark's Kafka connector.  Connection and
  security options (``kafka.*``) come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas


def read_tick_log(spark: SparkSession, path: str | None = None, *, topic: str | None = schemas.TICK_TOPIC,
                  streaming: bool = False, transport: str = "files", file_glob: str | None = None,
                  max_files_per_trigger: int | None = None,
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Messages of ``topic`` from the earliest position, as a table or a stream.

    ``file_glob`` limits a ``files`` log to matching file names.  With
    ``topic=None`` every topic is returned.
    """
    options = dict(options or {})
    if transport == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("startingOffsets", "earliest")
        if topic:
            reader = reader.option("subscribe", topic)
        for key, value in options.items():
            reader = reader.option(key, value)
        df = reader.load().withColumn("msg_id", F.lit(None).cast("bigint"))
        return df.select("msg_id", "topic", "partition", "offset", "timestamp", "key", "value")
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    reader = (spark.readStream if streaming else spark.read).schema(schemas.TICK_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def as_log_messages(values: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Shape a column of payload bytes as unkeyed log messages of ``topic``.

    The log stamps each message with the time it accepts it.  Partition is the
    writing task; a batch write numbers messages uniquely within the write,
    while a stream leaves positions to the log (NULL in the file transport).
    """
    offset = F.lit(None).cast("bigint") if values.isStreaming else F.monotonically_increasing_id()
    return values.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"))


def write_tick_log(messages: DataFrame, path: str | None, *, transport: str = "files",
                   options: Mapping[str, str] | None = None) -> None:
    """Publish a batch of messages (see :func:`as_log_messages`) to the log.

    Returns once every message is durable: the batch write commits (``files``)
    or the producer has flushed (``kafka``).
    """
    if transport == "kafka":
        writer = messages.select("topic", "key", "value").write.format("kafka")
        for key, value in dict(options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    messages.write.mode("append").parquet(path)


def start_tick_log_stream(messages: DataFrame, path: str | None, checkpoint: str, *, transport: str = "files",
                          trigger: Mapping | None = None, options: Mapping[str, str] | None = None,
                          query_name: str | None = None):
    """Publish a streaming DataFrame of messages to the log; returns the running query.

    The file transport commits each micro-batch once (exactly-once with the
    checkpoint); the Kafka sink delivers at least once.
    """
    if transport == "kafka":
        writer = messages.select("topic", "key", "value").writeStream.format("kafka")
        for key, value in dict(options or {}).items():
            writer = writer.option(key, value)
    else:
        writer = messages.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(dict(trigger) if trigger else {"availableNow": True}))
    return writer.start()

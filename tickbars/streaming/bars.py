"""Streaming loads of bar files as they land.

* Bronze: CSV bar files are appended to the symbol-partitioned bronze table,
  each file exactly once; the file sink and the checkpoint survive restarts.
* Silver: JSON bar files feed a running (symbol, day) aggregate under a
  declared schema (a stream never infers one); every trigger emits the
  updated days to a changelog, whose latest rows are the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.plans.bronze import bronze_rows, read_bronze
from tickbars.plans.silver import SILVER_COLUMNS, land_json_files, silver_rows
from tickbars.session import scratch_dir
from tickbars.sources.bar_files import read_bars_csv, read_bars_json
from tickbars.sources.tables import by_folder
from tickbars.streaming.runner import changelog_writer, current_table, drain


def bronze_stream_writer(spark: SparkSession, src: str, dst: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    """A stream that loads each CSV file landing under ``src`` into bronze at ``dst``.

    ``ingestion_timestamp`` is the micro-batch's start time.
    """
    bars = read_bars_csv(spark, src, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return (by_folder(bronze_rows(bars)).writeStream.format("parquet").outputMode("append").partitionBy("symbol")
            .option("path", dst).option("checkpointLocation", checkpoint))


def run_bronze_stream(spark: SparkSession, src: str, dst: str, checkpoint: str, **kw) -> DataFrame:
    """Load whatever has landed since the last run, then stop; returns the bronze table.

    The table belongs to this stream.  Spark reads only the files that the stream committed
    there, so batch loads and compactions need a table of their own.
    """
    drain(bronze_stream_writer(spark, src, dst, checkpoint, **kw))
    return read_bronze(spark, dst)


def silver_stream_writer(spark: SparkSession, src: str, changes: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    bars = read_bars_json(spark, src, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return changelog_writer(silver_rows(bars), changes, checkpoint)


def run_silver_stream(spark: SparkSession, src: str, work: str, **kw) -> DataFrame:
    """Fold newly landed JSON bar files into the running silver table; returns it."""
    drain(silver_stream_writer(spark, src, f"{work}/changes", f"{work}/checkpoint", **kw))
    return current_silver(spark, work)


def current_silver(spark: SparkSession, work: str) -> DataFrame:
    keys = ["symbol", "date"]
    return current_table(spark, f"{work}/changes", keys, [c for c in SILVER_COLUMNS if c not in keys]) \
        .select(*SILVER_COLUMNS)


def silver_stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep silver current from JSON bar files arriving as a stream."""
    src = land_json_files(spark, data_dir)
    return run_silver_stream(spark, src, scratch_dir(spark, "silver_stream"))

"""Streaming jobs over the tick log.

The log is read from its earliest message; non-tick payloads are routed to a
side table; ticks need a string symbol, a numeric price and an event time.
The moving-average stream uses a 2-minute event-time watermark and emits each
window once, when the watermark passes its end.  The watermark is global, so one far-future stamp
closes every symbol's windows: such clocks are reported by the skew report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions import ticks as T
from tickbars.operators.rollups import tick_daily_rollup
from tickbars.operators.windows import LENGTH, SLIDE, sliding_mean
from tickbars.plans import landed
from tickbars.plans.ticks import quarantine
from tickbars.session import scratch_dir, settings
from tickbars.sources.tables import CSV_RESULT_OPTIONS, by_folder, read_results_csv, read_table
from tickbars.streaming.runner import changelog_writer, current_table, drain

LATENESS = "2 minutes"

#: A stream's watermark starts at 1970, and all earlier rows would count as late.  Event times
#: reach back 10^12 seconds; they are moved by this many whole days while windows are open.
_SHIFT = "INTERVAL 11574075 DAYS"


def moving_average_stream(ticks: DataFrame, *, lateness: str = LATENESS, length: str = LENGTH,
                          slide: str = SLIDE) -> DataFrame:
    """Sliding-window mean price per symbol on a tick stream, closed by a watermark.

    Spark's own semantics: a window is emitted once, when the watermark passes
    its end; a late tick is dropped from windows that already closed.
    """
    later = ticks.withColumn("event_time", F.col("event_time") + F.expr(_SHIFT)).withWatermark("event_time", lateness)
    windows = sliding_mean(later, "event_time", "price", length=length, slide=slide)
    return windows.withColumns({c: F.col(c) - F.expr(_SHIFT) for c in ("window_start", "window_end")})


def moving_average_csv_writer(windows: DataFrame, out: str, checkpoint: str):
    """Append each closed window once to CSV files (window flattened to two columns)."""
    return (windows.writeStream.format("csv").outputMode("append").option("path", out)
            .options(**CSV_RESULT_OPTIONS).option("checkpointLocation", checkpoint))


def raw_payload_writer(decoded: DataFrame, out: str, checkpoint: str):
    """Route every message that is not a usable tick to a side table, with its reason."""
    return (quarantine(decoded).writeStream.format("parquet").outputMode("append").option("path", out)
            .option("checkpointLocation", checkpoint))


def usable_stream(decoded: DataFrame) -> DataFrame:
    return landed.usable(decoded)


#: Late rows are told by the watermark at the start of their micro-batch.  By default Spark takes that of
#: the micro-batch before, for streams of several stateful steps, and so counts rows in closed windows.
_LATE_BY_OWN_BATCH = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def run_moving_average_stream(log: DataFrame, out: str, checkpoints: str, raw_out: str | None = None,
                              trigger=None, skip_fast_clocks: bool = False, **window_args):
    """Drain a tick-log stream into moving-average CSV (and non-ticks into ``raw_out``).

    A late tick is dropped from the windows that earlier micro-batches closed, in this run or
    an earlier one, and counts in the others.  ``skip_fast_clocks`` leaves out ticks stamped later than the
    log accepted them: one such clock would close the windows of the days to come.
    """
    if raw_out:
        drain(raw_payload_writer(T.decode_unusual(log), raw_out, f"{checkpoints}/raw"), trigger)
    ticks = usable_stream(T.decode_ticks(log))
    if skip_fast_clocks:
        ticks = ticks.where("event_time <= log_time")
    windows = moving_average_stream(ticks, **window_args)
    with settings(log.sparkSession, _LATE_BY_OWN_BATCH):
        return drain(moving_average_csv_writer(windows, out, f"{checkpoints}/windows"), trigger)


def read_moving_average_csv(spark: SparkSession, out: str) -> DataFrame:
    return read_results_csv(spark, out, schemas.MOVING_AVERAGE)


def tick_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the tick log as a stream; write closed 5-minute moving averages to CSV."""
    work = scratch_dir(spark, "tick_average_stream")
    run_moving_average_stream(landed.tick_log_stream(spark, data_dir), f"{work}/windows",
                              f"{work}/checkpoints", raw_out=f"{work}/raw")
    return read_moving_average_csv(spark, f"{work}/windows")


TICK_TABLE_COLUMNS = ("partition", "offset", "symbol", "price", "event_time", "log_time")


def tick_table_writers(log: DataFrame, table: str, quarantine_table: str, checkpoints: str):
    """Writers for the typed tick table (by symbol) and the quarantine of raw messages."""
    ticks = by_folder(landed.usable(T.decode_ticks(log)).select(*TICK_TABLE_COLUMNS))
    tick_writer = (ticks.writeStream.format("parquet").outputMode("append").partitionBy("symbol")
                   .option("path", table).option("checkpointLocation", f"{checkpoints}/ticks"))
    flagged = T.decode_unusual(log).withColumn("reason", T.quarantine_reason()).where(F.col("reason").isNotNull())
    raw = flagged.select("msg_id", "partition", "offset", "timestamp", "value", "reason")
    raw_writer = (raw.writeStream.format("parquet").outputMode("append").option("path", quarantine_table)
                  .option("checkpointLocation", f"{checkpoints}/quarantine"))
    return tick_writer, raw_writer


def read_tick_table(spark: SparkSession, table: str) -> DataFrame:
    schema = ("partition INT, offset BIGINT, price DOUBLE, event_time TIMESTAMP, log_time TIMESTAMP, "
              "symbol STRING")
    return read_table(spark, table, schema).select(*TICK_TABLE_COLUMNS)


def tick_decode_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a symbol-partitioned tick table and a quarantine, exactly once.

    The stream is stopped after draining and restarted from its checkpoint;
    the restart delivers nothing twice.
    """
    work = scratch_dir(spark, "tick_table")
    for _ in range(2):
        for writer in tick_table_writers(landed.tick_log_stream(spark, data_dir), f"{work}/ticks",
                                         f"{work}/quarantine", f"{work}/checkpoints"):
            drain(writer)
    return read_tick_table(spark, f"{work}/ticks")


DAILY_KEYS = ["symbol", "date"]
DAILY_VALUES = ["avg_price", "high_price", "low_price", "n_ticks"]


def tick_daily_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-symbol daily tick summary current from the tick stream.

    Each trigger emits the updated (symbol, day) rows; the current table is the
    latest row of each key in the changelog.  No tick is dropped as late.
    """
    work = scratch_dir(spark, "tick_daily_stream")
    ticks = landed.usable(T.decode_ticks(landed.tick_log_stream(spark, data_dir)))
    drain(changelog_writer(tick_daily_rollup(ticks), f"{work}/changes", f"{work}/checkpoint"))
    return current_table(spark, f"{work}/changes", DAILY_KEYS, DAILY_VALUES)


def latest_price_updates(ticks: DataFrame) -> DataFrame:
    """Per symbol, the tick with the greatest (event_time, msg_id) seen so far."""
    latest = ticks.groupBy("symbol").agg(
        F.max_by(F.struct("event_time", "price", "msg_id"), F.struct("event_time", "msg_id")).alias("_t"))
    return latest.select("symbol", "_t.event_time", "_t.price", "_t.msg_id")


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest tick price kept current from the tick stream.

    A tick arriving later with an older event time never replaces a newer one.
    """
    work = scratch_dir(spark, "latest_price_stream")
    ticks = landed.usable(T.decode_ticks(landed.tick_log_stream(spark, data_dir)))
    drain(changelog_writer(latest_price_updates(ticks), f"{work}/changes", f"{work}/checkpoint"))
    return current_table(spark, f"{work}/changes", ["symbol"], ["event_time", "price", "msg_id"])



LOG_COLUMNS = ("partition", "offset", "timestamp", "value")


def log_drain_writer(log: DataFrame, sink: str, checkpoint: str):
    """Copy messages to a table, exactly once, keeping the reader's position in ``checkpoint``.

    The first run starts from the earliest message; later runs resume after the
    last committed micro-batch.  Values are copied untouched (NULL, empty and
    invalid UTF-8 included).
    """
    return (log.select(*LOG_COLUMNS).writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint))


def read_drained(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY").parquet(sink)

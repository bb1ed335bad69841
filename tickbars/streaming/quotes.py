"""Streaming publication of landed quotes to the tick log, and the whole tick flow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions import quotes as Q
from tickbars.functions import ticks as T
from tickbars.functions.timeparse import epoch_seconds_to_timestamp
from tickbars.plans import landed
from tickbars.plans.quotes import QUOTES_SQL, decode_published, publish_quotes, tick_messages_from_quotes
from tickbars.plans.ticks import USABLE_TICKS_SQL
from tickbars.session import scratch_dir
from tickbars.sources.quotes import read_quote_responses
from tickbars.sources.tick_log import read_tick_log, start_tick_log_stream
from tickbars.streaming.runner import drain, observed_counts
from tickbars.streaming.ticks import read_moving_average_csv, run_moving_average_stream


def publish_quote_stream(responses: DataFrame, log_dir: str | None, checkpoint: str, trigger=None, *,
                         topic: str = schemas.TICK_TOPIC, transport: str = "files", options: Mapping[str, str] | None = None):
    """Publish every quote arriving on a response stream; returns the finished query.

    The log is a folder or a Kafka topic, as for :func:`tickbars.plans.quotes.publish_quotes`.

    Failed quotes are counted per trigger (``observedMetrics["quotes"]`` in
    each progress report) and not sent.  A folder commits each micro-batch
    once, so a restart resends nothing; Kafka may get a batch again after a failure.
    """
    classified = Q.with_quote_fields(responses).observe(
        "quotes", F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("is_quote")).alias("failed"))
    messages = tick_messages_from_quotes(classified.where("is_quote"), topic)
    query = start_tick_log_stream(messages, log_dir, checkpoint, trigger=trigger, transport=transport, options=options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def failed_per_trigger(query) -> list[int]:
    return [int(m.get("failed", 0)) for m in observed_counts(query, "quotes")]


def quote_response_stream(spark: SparkSession, landing: str, file_glob: str | None = None) -> DataFrame:
    return read_quote_responses(spark, landing, streaming=True, file_glob=file_glob)


def run_tick_flow(spark: SparkSession, responses: DataFrame, work: str, **window_args) -> DataFrame:
    """Quotes -> JSON ticks on the log -> streamed 5-minute moving averages in CSV.

    Returns the closed windows read back from the CSV output.
    """
    log_dir = f"{work}/tick_log"
    failed = publish_quotes(responses, log_dir)
    log = read_tick_log(spark, log_dir, streaming=True)
    run_moving_average_stream(log, f"{work}/windows", f"{work}/checkpoints", **window_args)
    spark.sparkContext.setJobDescription(f"tick flow: {failed} failed quotes skipped")
    return read_moving_average_csv(spark, f"{work}/windows")


def tick_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole tick flow over the landed quotes."""
    return run_tick_flow(spark, landed.quote_responses(spark, data_dir), scratch_dir(spark, "tick_flow"))


def read_published(spark: SparkSession, log_dir: str) -> DataFrame:
    return decode_published(spark, log_dir, schemas.TICK_TOPIC).select("symbol", "price", "timestamp")


#: A quote's tick must reach the log within this time of the poll.
DELIVERY_WAIT = "INTERVAL 3 DAYS"


def undelivered_quotes(responses: DataFrame, log: DataFrame, ends: DataFrame, *, lateness: str = "1 hour") -> DataFrame:
    """Quotes on one stream whose tick never appears on the other.

    A quote waits for a usable tick with its symbol, price and time that the log accepted
    between the poll and 3 days later.  It comes out once both streams have moved past that
    time.  ``ends`` is a stream of times (``at``) that both streams have certainly passed:
    when the feeds stop for good, one late time there ends every wait.
    """
    quotes = Q.with_quote_fields(responses).where("is_quote").select(
        "response_id", "ticker", "requested_at", F.col("c").alias("price"), F.col("t").alias("timestamp"))
    ticks = landed.usable(T.decode_ticks(log)).select("symbol", F.col("price").alias("tick_price"), "event_time", "log_time")

    def ended(stream: DataFrame, time: str) -> DataFrame:
        # Not NULL: Spark drops rows that cannot join before it looks at their time.  The marks
        # of both streams join each other, so none comes out.
        blank = {"string": F.lit(""), "timestamp": F.timestamp_seconds(F.lit(0))}
        marks = ends.select(*[(F.col("at") if f.name == time else blank.get(f.dataType.typeName(), F.lit(0)).cast(f.dataType)).alias(f.name)
                              for f in stream.schema])
        return stream.union(marks).withWatermark(time, lateness)

    delivered = (F.col("ticker") == F.col("symbol")) & (F.col("price") == F.col("tick_price")) \
        & (epoch_seconds_to_timestamp(F.col("timestamp").cast("decimal(38,6)")) == F.col("event_time")) \
        & (F.col("log_time") >= F.col("requested_at")) & (F.col("log_time") <= F.col("requested_at") + F.expr(DELIVERY_WAIT))
    joined = ended(quotes, "requested_at").join(ended(ticks, "log_time"), delivered, "left_outer")
    return joined.where("symbol IS NULL").select(*quotes.columns)


def run_delivery_watch(responses: DataFrame, log: DataFrame, work: str, *, last: bool = False) -> DataFrame:
    """Process what has arrived on both streams since the last run; returns all undelivered quotes found so far.

    ``last`` declares both streams ended.  State and results are under ``work``.
    """
    spark = responses.sparkSession
    end = spark.range(1).select(F.lit("9999-01-01").cast("timestamp").alias("at"))
    end.where(F.lit(last)).write.mode("append").parquet(f"{work}/ends")
    ends = spark.readStream.schema("at TIMESTAMP").parquet(f"{work}/ends")
    drain(undelivered_quotes(responses, log, ends).writeStream.format("parquet").outputMode("append")
          .option("path", f"{work}/undelivered").option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/undelivered")


def quote_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose tick never reached the log: a first run over both streams, then a resumed one that ends them."""
    work = scratch_dir(spark, "quote_delivery")
    # A pattern, because the file stream does not take the path of one file.
    responses = quote_response_stream(spark, f"{data_dir.rstrip('/')}/{landed.QUOTES}.parque[t]")
    log = landed.tick_log_stream(spark, data_dir)
    run_delivery_watch(responses, log, work)
    return run_delivery_watch(responses, log, work, last=True)


# Reference SQL (DuckDB dialect, tables as views named after them).
UNDELIVERED_SQL = f"""
SELECT response_id, ticker, requested_at, c AS price, t AS "timestamp"
FROM ({QUOTES_SQL}) q
WHERE NOT EXISTS (
    FROM ({USABLE_TICKS_SQL}) k
    WHERE symbol = ticker AND price = c AND event_time = make_timestamp(t * 1000000)
      AND log_time BETWEEN requested_at AND requested_at + INTERVAL 3 DAY)
"""

"""Where the landed feeds live inside a data folder, and how to load them.

A data folder holds one Parquet table per feed:

* ``tick_messages``   -- the tick message log, as dumped by a log reader;
* ``quote_responses`` -- vendor quote responses, one row per poll;
* ``csv_bar_lines``   -- lines of the raw CSV bar files (``source_file, line_no, line``);
* ``json_bar_lines``  -- lines of the raw JSON Lines bar files (``source_file, line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.functions import ticks as T
from tickbars.session import use_utc
from tickbars.sources.quotes import read_quote_responses
from tickbars.sources.tick_log import read_tick_log

TICK_LOG = "tick_messages"
QUOTES = "quote_responses"
CSV_LINES = "csv_bar_lines"
JSON_LINES = "json_bar_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def tick_log(spark: SparkSession, data_dir: str, topic: str | None = schemas.TICK_TOPIC) -> DataFrame:
    """The landed log's messages of ``topic`` (all topics for None)."""
    use_utc(spark)
    return read_tick_log(spark, table_path(data_dir, TICK_LOG), topic=topic)


def tick_log_stream(spark: SparkSession, data_dir: str, topic: str | None = schemas.TICK_TOPIC,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log read as a stream from its earliest message.

    The file stream takes a folder or a pattern, but not the path of one file.  A pattern
    serves both a log stored as one file and one stored as a folder of part files.
    """
    use_utc(spark)
    return read_tick_log(spark, f"{data_dir.rstrip('/')}/{TICK_LOG}.parque[t]", topic=topic, streaming=True,
                         max_files_per_trigger=max_files_per_trigger)


def decoded_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``price_ticks`` message with its decoded tick fields and flags."""
    return T.decode_messages(tick_log(spark, data_dir))


def usable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that can feed an average: string symbol, numeric price, event time.

    Columns: msg_id, partition, offset, log_time, symbol, price, event_time, ts_seconds.
    """
    return usable(T.decode_ticks(tick_log(spark, data_dir)))


def usable(decoded: DataFrame) -> DataFrame:
    return decoded.where("usable").select(
        "msg_id", "partition", "offset", decoded["timestamp"].alias("log_time"),
        "symbol", "price", "event_time", "ts_seconds")


def quote_responses(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    use_utc(spark)
    return read_quote_responses(spark, table_path(data_dir, QUOTES), tickers=tickers)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, CSV_LINES))


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, JSON_LINES))

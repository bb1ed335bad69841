"""Reports that reconcile the three price feeds (ticks, CSV bars, JSON bars)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.operators.ordered import latest_by
from tickbars.operators.rollups import minute_bars
from tickbars.plans import landed
from tickbars.plans.bronze import BRONZE_ROWS_SQL, csv_bars
from tickbars.plans.silver import DAILY_CANDLES_SQL, SILVER_RECORDS_SQL, daily_candles, json_records
from tickbars.plans.ticks import TICK_MINUTE_BARS_SQL, USABLE_TICKS_SQL


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, symbol, date) for every tick, CSV bar and JSON bar record."""
    ticks = landed.usable_ticks(spark, data_dir).select(
        F.lit("tick").alias("feed"), "symbol", F.to_date("event_time").alias("date"))
    bars = csv_bars(spark, data_dir).select(
        F.lit("csv").alias("feed"), "symbol", F.to_date("event_timestamp").alias("date"))
    records = json_records(landed.json_lines(spark, data_dir)).select(F.lit("json").alias("feed"), "symbol", "date")
    return ticks.unionByName(bars).unionByName(records)


def symbol_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, UTC day) found in any feed: ticks, CSV bars and JSON bars (0 when absent).

    One aggregation over the union of the feeds replaces a chain of outer joins.
    """
    rows = _feed_rows(spark, data_dir).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("symbol", "date").agg(
        F.count_if(F.col("feed") == "tick").alias("n_ticks"),
        F.count_if(F.col("feed") == "csv").alias("n_csv_bars"),
        F.count_if(F.col("feed") == "json").alias("n_json_bars"))


def canonical_symbol(symbol) -> F.Column:
    """Surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def symbol_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols spelled several ways across the feeds (case, padding), with rows per spelling."""
    rows = _feed_rows(spark, data_dir).where(F.col("symbol").isNotNull())
    spellings = rows.groupBy(canonical_symbol(F.col("symbol")).alias("canonical"),
                             F.col("symbol").alias("spelling"), "feed").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per (canonical, spelling, feed) from here on: small enough for a window.
    distinct = F.size(F.collect_set("spelling").over(Window.partitionBy("canonical")))
    return spellings.withColumn("_n", distinct).where(F.col("_n") >= 2).drop("_n")


def feed_close_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, UTC day) present in both bar feeds: mean close of each feed and the drift.

    The CSV and JSON bar feeds should describe the same market; a day whose
    mean closes disagree points at a broken file or a shifted time column.
    Both feeds go through one aggregation (no join): sums per feed, then
    ``drift = json - csv`` and ``rel_drift = drift / csv`` (NULL when csv is 0).
    """

    bars = csv_bars(spark, data_dir).select(
        "symbol", F.to_date("event_timestamp").alias("date"), F.lit("csv").alias("feed"), "close")
    recs = json_close_records(landed.json_lines(spark, data_dir)).select(
        "symbol", "date", F.lit("json").alias("feed"), "close")
    both = bars.unionByName(recs).where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull())
    sums = both.groupBy("symbol", "date").agg(
        F.sum(F.when(F.col("feed") == "csv", F.col("close"))).alias("_s_csv"),
        F.count_if(F.col("feed") == "csv").alias("n_csv"),
        F.sum(F.when(F.col("feed") == "json", F.col("close"))).alias("_s_json"),
        F.count_if(F.col("feed") == "json").alias("n_json"))
    out = sums.where((F.col("n_csv") > 0) & (F.col("n_json") > 0)).select(
        "symbol", "date",
        (F.col("_s_csv").cast("double") / F.col("n_csv")).alias("csv_close"),
        (F.col("_s_json").cast("double") / F.col("n_json")).alias("json_close"),
        "n_csv", "n_json")
    drift = F.col("json_close") - F.col("csv_close")
    return out.withColumn("drift", drift).withColumn(
        "rel_drift", F.when(F.col("csv_close") != 0, drift / F.col("csv_close")))


def json_close_records(lines: DataFrame) -> DataFrame:
    """``symbol, date, close`` of every JSON bar record (close NULL unless a JSON number)."""
    from tickbars.functions import jsonvalues as J
    from tickbars.functions.bars import is_blank
    from tickbars.functions.timeparse import trade_date

    recs = J.evaluate_once(lines.where(~is_blank(F.col("line"))), "_doc", J.parse(F.col("line")))
    obj = J.is_object(F.col("_doc"))
    return recs.select(
        F.when(obj, F.try_variant_get(F.col("_doc"), "$.symbol", "string")).alias("symbol"),
        trade_date(F.when(obj, F.try_variant_get(F.col("_doc"), "$.timestamp", "string"))).alias("date"),
        F.when(obj, J.as_double(J.field(F.col("_doc"), "close"))).alias("close"))


def tick_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, minute) with both ticks and a CSV bar: tick-built OHLC against the bar.

    The CSV bar of a minute is its last line (files in name order, lines in
    order), as an upsert keeps it.  ``close_diff`` is the tick close minus the
    bar close; large differences point at a shifted clock or a wrong file.
    Both sides are reduced to one row per (symbol, minute) before they meet.
    """
    ticks = minute_bars(landed.usable_ticks(spark, data_dir)).select(
        "symbol", "minute", "n_ticks", *[F.col(c).alias(f"tick_{c}") for c in ("open", "high", "low", "close")])
    keyed = csv_bars(spark, data_dir).where(F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull()) \
        .withColumn("minute", F.date_trunc("minute", "event_timestamp"))
    bars = latest_by(keyed, group=["symbol", "minute"], order=["source_file", "line_no"],
                     values=["open", "high", "low", "close"])
    bars = bars.select("symbol", "minute",
                       *[F.col(c).alias(f"bar_{c}") for c in ("open", "high", "low", "close")])
    joined = ticks.join(bars, on=["symbol", "minute"], how="inner")
    return joined.withColumn("close_diff", F.col("tick_close") - F.col("bar_close"))


def minute_bar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of both feeds: the last complete CSV bar of a minute, else the bar built from its ticks."""
    prices = ("open", "high", "low", "close")
    complete = csv_bars(spark, data_dir).dropna(subset=["symbol", "event_timestamp", *prices]) \
        .withColumn("minute", F.date_trunc("minute", "event_timestamp"))
    filed = latest_by(complete, group=["symbol", "minute"], order=["source_file", "line_no"], values=prices) \
        .select("symbol", "minute", F.struct(*prices, F.lit("csv").alias("source")).alias("filed"))
    built = minute_bars(landed.usable_ticks(spark, data_dir)) \
        .select("symbol", "minute", F.struct(*prices, F.lit("tick").alias("source")).alias("built"))
    return filed.join(built, ["symbol", "minute"], "full") \
        .select("symbol", "minute", F.coalesce("filed", "built").alias("bar")).select("symbol", "minute", "bar.*")


def price_change_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest tick price against its last close of an earlier day.

    Ticks stamped after their log time are left out: a bad clock would freeze the board.
    """
    timely = landed.usable_ticks(spark, data_dir).where("event_time <= log_time")
    latest = latest_by(timely, group=["symbol"], order=["event_time", "msg_id"], values=["event_time", "price"])
    closes = daily_candles(landed.json_lines(spark, data_dir)).where("close IS NOT NULL").select("symbol", "date", "close")
    earlier = latest.join(closes, (latest["symbol"] == closes["symbol"]) & (closes["date"] < F.to_date("event_time")), "left")
    return earlier.groupBy(latest["symbol"], "event_time", "price").agg(
        F.max("date").alias("prev_date"), F.max_by("close", "date").alias("prev_close")) \
        .withColumn("change_ratio", F.when(F.col("prev_close") != 0, F.col("price") / F.col("prev_close")))


# Reference SQL (DuckDB dialect, tables as views named after them).
def _feed_rows_sql() -> str:
    return f"""
SELECT 'tick' AS feed, symbol, CAST(event_time AS DATE) AS date FROM ({USABLE_TICKS_SQL})
UNION ALL
SELECT 'csv', symbol, CAST(event_timestamp AS DATE) FROM ({BRONZE_ROWS_SQL})
UNION ALL
SELECT 'json', symbol, date FROM ({SILVER_RECORDS_SQL})
"""


COVERAGE_SQL = f"""
SELECT symbol, date,
       count(*) FILTER (WHERE feed = 'tick') AS n_ticks,
       count(*) FILTER (WHERE feed = 'csv') AS n_csv_bars,
       count(*) FILTER (WHERE feed = 'json') AS n_json_bars
FROM ({_feed_rows_sql()})
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
"""

SPELLINGS_SQL = f"""
WITH spellings AS (
    SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS canonical, symbol AS spelling, feed,
           count(*) AS n_rows
    FROM ({_feed_rows_sql()})
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT canonical, spelling, feed, n_rows
FROM spellings
QUALIFY count(DISTINCT spelling) OVER (PARTITION BY canonical) >= 2
"""

COMPLETED_BARS_SQL = f"""
WITH filed AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS minute, open, high, low, close
    FROM ({BRONZE_ROWS_SQL})
    WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY CAST(source_file AS BLOB) DESC, line_no DESC) = 1
)
SELECT *, 'csv' AS source FROM filed
UNION ALL
SELECT symbol, minute, open, high, low, close, 'tick'
FROM ({TICK_MINUTE_BARS_SQL}) AS t
WHERE NOT EXISTS (FROM filed AS f WHERE f.symbol = t.symbol AND f.minute = t.minute)
"""

PRICE_BOARD_SQL = f"""
WITH latest AS (
    SELECT symbol, event_time, price
    FROM ({USABLE_TICKS_SQL})
    WHERE event_time <= CAST(log_time AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, msg_id DESC) = 1
)
SELECT l.symbol, l.event_time, l.price, c.date AS prev_date, c.close AS prev_close, l.price / nullif(c.close, 0) AS change_ratio
FROM latest AS l LEFT JOIN ({DAILY_CANDLES_SQL}) AS c
  ON c.symbol = l.symbol AND c.date < CAST(l.event_time AS DATE) AND c.close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.symbol ORDER BY c.date DESC NULLS LAST) = 1
"""

"""Holes in the feeds during trading sessions.

A session runs from 14:30 to 21:00 UTC on every weekday on which the feed has any data.
Every symbol of the feed is checked in every session, also in those it is missing from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.plans import landed
from tickbars.plans.bronze import BRONZE_ROWS_SQL, csv_bars
from tickbars.plans.ticks import USABLE_TICKS_SQL
from tickbars.session import checkpoint_root

#: Start and end of a session, in microseconds after midnight UTC.
OPEN, CLOSE = (14 * 60 + 30) * 60_000_000, 21 * 60 * 60_000_000
MINUTE = 60_000_000


def _midnight(date: Column) -> Column:
    return F.unix_micros(date.cast("timestamp"))


def session_offset(time: Column) -> Column:
    """Microseconds from the start of the session to ``time``; NULL outside the session."""
    offset = F.unix_micros(time) - _midnight(F.to_date(time)) - OPEN
    return F.when((offset >= 0) & (offset < CLOSE - OPEN), offset)


def uncovered(spans: DataFrame, *, longer_than: int = 0) -> DataFrame:
    """(symbol, date, start, end, micros) of the stretches of every session that no span covers.

    ``spans`` has symbol, date, begin and end (microseconds into the session, NULL for a row
    outside any session) and ``opens``, whether the row makes its date a trading day.  Spans of
    a symbol must not overlap and their number per session must be bounded.  Only stretches
    longer than ``longer_than`` microseconds count.
    """
    spark = spans.sparkSession
    checkpoint_root(spark)
    daily = spans.groupBy("symbol", "date").agg(
        F.collect_list(F.when(F.col("begin").isNotNull(), F.struct("begin", "end"))).alias("spans"),
        F.max("opens").alias("opens")).checkpoint()
    # One element for each calendar day of the feed.
    days = daily.where(F.col("opens") & (F.weekday("date") < 5)).agg(F.collect_set("date")).scalar()
    sessions = daily.select("symbol").distinct().select("symbol", F.explode(days).alias("date"))
    edge = {at: F.struct(F.lit(at).cast("long").alias("begin"), F.lit(at).cast("long").alias("end")) for at in (0, CLOSE - OPEN)}
    points = F.array_sort(F.concat(F.array(edge[0]), F.coalesce("spans", F.array().cast("array<struct<begin:long,end:long>>")),
                                   F.array(edge[CLOSE - OPEN])))
    between = F.transform(F.slice("points", 2, F.size("points") - 1),
                          lambda p, i: F.struct(F.get("points", i)["end"].alias("start"), p["begin"].alias("stop")))
    holes = sessions.join(daily, ["symbol", "date"], "left").withColumn("points", points) \
        .select("symbol", "date", F.explode(F.filter(between, lambda g: g["stop"] - g["start"] > longer_than)).alias("hole"))
    first = _midnight(F.col("date")) + OPEN
    return holes.select("symbol", "date", F.timestamp_micros(first + F.col("hole.start")).alias("start"),
                        F.timestamp_micros(first + F.col("hole.stop")).alias("end"),
                        (F.col("hole.stop") - F.col("hole.start")).alias("micros"))


def bar_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and trading day: runs of one-minute session slots without a CSV bar."""
    bars = csv_bars(spark, data_dir).where(F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull())
    offset = session_offset(F.col("event_timestamp"))
    slots = bars.select("symbol", F.to_date("event_timestamp").alias("date"), (offset - offset % MINUTE).alias("begin")).distinct()
    holes = uncovered(slots.withColumns({"end": F.col("begin") + MINUTE, "opens": F.col("begin").isNotNull()}))
    return holes.select("symbol", "date", F.col("start").alias("gap_start"), F.col("end").alias("gap_end"),
                        (F.col("micros") / MINUTE).cast("int").alias("n_slots"))


def tick_feed_outages(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Per symbol: stretches of a session of more than ``minutes`` minutes without a usable tick.

    Ticks stamped after their log time fill their session but make no day a trading day.  Each
    symbol's ticks are first reduced to the earliest and latest of every block of ``minutes``
    minutes: no longer stretch fits into one block.
    """
    limit = minutes * MINUTE
    ticks = landed.usable_ticks(spark, data_dir).select(
        "symbol", F.to_date("event_time").alias("date"), session_offset(F.col("event_time")).alias("at"),
        (F.col("event_time") <= F.col("log_time")).alias("timely"))
    blocks = ticks.groupBy("symbol", "date", F.floor(F.col("at") / limit).alias("block")).agg(
        F.min("at").alias("begin"), F.max("at").alias("end"), F.max(F.col("timely") & F.col("at").isNotNull()).alias("opens"))
    holes = uncovered(blocks, longer_than=limit)
    return holes.select("symbol", "date", F.col("start").alias("outage_start"), F.col("end").alias("outage_end"),
                        (F.col("micros") / MINUTE).alias("minutes"))


# Reference SQL (DuckDB dialect, tables as views named after them).
BAR_GAPS_SQL = f"""
WITH bars AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS minute
    FROM ({BRONZE_ROWS_SQL})
    WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL
), filled AS (
    SELECT DISTINCT symbol, minute FROM bars
    WHERE CAST(minute AS TIME) >= TIME '14:30:00' AND CAST(minute AS TIME) < TIME '21:00:00'
), days AS (
    SELECT DISTINCT CAST(minute AS DATE) AS date FROM filled WHERE isodow(minute) <= 5
), missing AS (
    SELECT s.symbol, d.date, m.slot, d.date + TIME '14:30:00' + INTERVAL 1 MINUTE * m.slot AS minute
    FROM (SELECT DISTINCT symbol FROM bars) AS s, days AS d, range(390) AS m(slot)
    WHERE NOT EXISTS (FROM filled AS f WHERE f.symbol = s.symbol AND f.minute = d.date + TIME '14:30:00' + INTERVAL 1 MINUTE * m.slot)
), runs AS (
    SELECT *, slot - row_number() OVER (PARTITION BY symbol, date ORDER BY slot) AS run FROM missing
)
SELECT symbol, date, min(minute) AS gap_start, max(minute) + INTERVAL 1 MINUTE AS gap_end, CAST(count(*) AS INTEGER) AS n_slots
FROM runs
GROUP BY symbol, date, run
"""

TICK_OUTAGES_SQL = f"""
WITH ticks AS ({USABLE_TICKS_SQL}),
inside AS (
    SELECT symbol, event_time, CAST(event_time AS DATE) AS date, event_time <= CAST(log_time AS TIMESTAMP) AS timely
    FROM ticks
    WHERE CAST(event_time AS TIME) >= TIME '14:30:00' AND CAST(event_time AS TIME) < TIME '21:00:00'
), days AS (
    SELECT DISTINCT date FROM inside WHERE timely AND isodow(date) <= 5
), points AS (
    SELECT symbol, date, event_time AS moment FROM inside SEMI JOIN days USING (date)
    UNION ALL
    SELECT symbol, date, date + unnest([TIME '14:30:00', TIME '21:00:00'])
    FROM (SELECT DISTINCT symbol FROM ticks), days
), pairs AS (
    SELECT symbol, date, moment, lead(moment) OVER (PARTITION BY symbol, date ORDER BY moment) AS following FROM points
)
SELECT symbol, date, moment AS outage_start, following AS outage_end, (epoch_us(following) - epoch_us(moment)) / 60000000.0 AS minutes
FROM pairs
WHERE following > moment + INTERVAL 5 MINUTE
"""

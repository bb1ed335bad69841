"""Reports over the landed tick log.

Every report starts from the ``price_ticks`` messages of the log.  A usable
tick is a valid UTF-8 JSON object with a string ``symbol``, a numeric
``price`` and a numeric ``timestamp`` (epoch seconds, absolute value below
10^12); repeats, retried copies, zero prices and future times all count.
Symbols compare exactly: ``QZNT``, ``qznt`` and `` QZNT`` are different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions import ticks as T
from tickbars.functions.timeparse import seconds_between, timestamp_to_epoch_text
from tickbars.operators.ordered import latest_by, prefix_max_before
from tickbars.operators.rollups import minute_bars, tick_daily_rollup as _tick_daily_rollup
from tickbars.operators.windows import closed_windows, moving_average as _moving_average, spread
from tickbars.plans import landed
from tickbars.session import checkpoint_root, scratch_dir
from tickbars.sources.tick_log import as_log_messages, read_tick_log, write_tick_log

LATENESS_SECONDS = 120


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute moving average price per symbol, sliding by 1 minute, over the whole log.

    No lateness cut: every usable tick counts in its five windows.
    """
    return _moving_average(landed.usable_ticks(spark, data_dir))


def tick_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: mean, highest and lowest price and the tick count."""
    return _tick_daily_rollup(landed.usable_ticks(spark, data_dir))


def latest_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent closed moving-average window (what a dashboard plots).

    A window is closed when its end is at most the greatest event time minus
    the 2-minute lateness allowance.
    """
    ticks = spread(landed.usable_ticks(spark, data_dir).select("symbol", "price", "event_time"))
    grouped = ticks.groupBy("symbol", F.window("event_time", "5 minutes", "1 minute").alias("w"))
    windows = grouped.agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_ticks"),
                          F.max("event_time").alias("_newest")).select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "avg_price", "n_ticks", "_newest")
    # Materialise the window table once (a reliable checkpoint in the shared
    # folder): both the newest event time and the answer come from it, so the
    # log is decoded once.
    checkpoint_root(spark)
    windows = windows.checkpoint(eager=True)
    newest = windows.agg(F.max("_newest")).scalar()
    closed = closed_windows(windows, newest, LATENESS_SECONDS)
    return latest_by(closed, group=["symbol"], order=["window_start"],
                     values=["window_start", "window_end", "avg_price", "n_ticks"])


def tick_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute open/high/low/close bars per symbol built from ticks."""
    return minute_bars(landed.usable_ticks(spark, data_dir))


def tick_landing_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of log time: how late ticks land (median, 95th, 99th percentile).

    Ticks stamped after their log time are left out.  Quantiles come from a
    mergeable sketch (relative rank error 1/accuracy), so a hot day is reduced
    in every task before the shuffle.
    """
    ticks = landed.usable_ticks(spark, data_dir).where(F.col("event_time") <= F.col("log_time"))
    lag = seconds_between(F.col("log_time"), F.col("event_time"))
    out = ticks.groupBy(F.to_date("log_time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return out.select("date", "n_ticks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def clock_skew_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks stamped later than the log accepted them (bad producer clocks)."""
    ticks = landed.usable_ticks(spark, data_dir).where(F.col("event_time") > F.col("log_time"))
    return ticks.select("msg_id", "symbol", "event_time", "log_time",
                        seconds_between(F.col("event_time"), F.col("log_time")).alias("skew_seconds"))


def with_watermark(ticks: DataFrame, bucket: str = "minute") -> DataFrame:
    """Add ``watermark``, how far event time had advanced when each tick landed.

    That is the greatest event time among earlier ticks (by log time, then
    ``msg_id``) that were not stamped after their own log time, minus 2 minutes;
    NULL if there is none.  The scan is split into log-time buckets so no task
    holds the whole log.
    """
    eligible = F.when(F.col("event_time") <= F.col("log_time"), F.col("event_time"))
    scanned = prefix_max_before(ticks.withColumn("_eligible", eligible), group=[],
                                order=["log_time", "msg_id"], bucket=F.date_trunc(bucket, "log_time"),
                                value="_eligible", out="_newest_before")
    return scanned.withColumn("watermark", F.col("_newest_before") - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks a 2-minute watermark drops as late when the log is read in log-time order."""
    late = with_watermark(landed.usable_ticks(spark, data_dir)).where(F.col("event_time") < F.col("watermark"))
    return late.select("msg_id", "symbol", "event_time", "log_time", "watermark",
                       seconds_between(F.col("watermark"), F.col("event_time")).alias("behind_seconds"))


def moving_average_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that closed before all their ticks had landed: the mean as published and the full mean."""
    ticks = spread(with_watermark(landed.usable_ticks(spark, data_dir)).select("symbol", "event_time", "price", "watermark"))
    window = F.window("event_time", "5 minutes", "1 minute")
    missed = F.coalesce(F.col("watermark") >= F.col("window.end"), F.lit(False))
    grouped = ticks.select("symbol", "price", "watermark", window.alias("window")).groupBy("symbol", "window").agg(
        F.avg(F.when(~missed, F.col("price"))).alias("avg_published"), F.count_if(~missed).alias("n_published"),
        F.avg("price").alias("avg_corrected"), F.count(F.lit(1)).alias("n_corrected"))
    return grouped.where("n_published < n_corrected").select(
        "symbol", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "avg_published", "n_published", "avg_corrected", "n_corrected")


def with_mean_before(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Add ``avg_before`` and ``n_before``: mean and count of the symbol's prices in the minutes before each tick.

    The range reaches from ``minutes`` before the tick (inclusive) to the tick's event time
    (exclusive).  Time is cut into blocks of that length, and each tick is also sent to the
    next block as a guest.  The range then consists of the home ticks before the tick and of
    the latest guests: two running totals, so no tick's range is summed anew.
    """
    length = minutes * 60_000_000
    time = F.unix_micros("event_time")
    block = F.floor(time / length)
    dealt = ticks.withColumn("_place", F.explode(F.array(
        F.struct(block.alias("block"), F.lit(False).alias("guest")), F.struct((block + 1).alias("block"), F.lit(True).alias("guest"))))) \
        .withColumn("_from", F.when(F.col("_place.guest"), time).otherwise(time - length)).withColumn("_time", time)
    guest = F.col("_place.guest")
    home = Window.partitionBy("symbol", "_place.block")
    before = home.orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    since = home.orderBy(F.desc("_from")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, visiting = F.when(~guest, F.col("price")), F.when(guest, F.col("price"))
    summed = dealt.withColumns({"_sum": F.sum(own).over(before), "_n": F.count(own).over(before),
                                "_guest_sum": F.sum(visiting).over(since), "_guest_n": F.count(visiting).over(since)}).where(~guest)
    n = F.col("_n") + F.col("_guest_n")
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_guest_sum", F.lit(0.0))
    return summed.select(*ticks.columns, F.when(n > 0, total / n).alias("avg_before"), n.alias("n_before"))


def tick_spike_alerts(spark: SparkSession, data_dir: str, limit: float = 0.05) -> DataFrame:
    """Ticks whose price differs by at least ``limit`` from the symbol's mean of the 5 minutes before."""
    ticks = landed.usable_ticks(spark, data_dir).select("msg_id", "symbol", "event_time", "price")
    jump = F.abs(F.col("price") - F.col("avg_before"))
    # The tolerance takes up rounding of the mean.
    return with_mean_before(ticks).where((jump > 0) & (jump >= limit * (1 - 1e-9) * F.abs("avg_before")))


def latest_tick_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent price: greatest event time, ties to the greatest msg_id."""
    return latest_by(landed.usable_ticks(spark, data_dir), group=["symbol"],
                     order=["event_time", "msg_id"], values=["event_time", "price", "msg_id"])


def tick_log_range_read(spark: SparkSession, data_dir: str, start: str = "2025-03-10 00:00:00",
                        end: str = "2025-03-11 00:00:00") -> DataFrame:
    """Raw messages whose log time lies in [start, end) (UTC), as a replay batch reads them.

    The range filter reaches the Parquet scan; payloads are returned untouched.
    """
    log = landed.tick_log(spark, data_dir)
    in_range = (F.col("timestamp") >= F.lit(start).cast("timestamp")) & \
               (F.col("timestamp") < F.lit(end).cast("timestamp"))
    return log.where(in_range).select("partition", "offset", "timestamp", "value")


def tick_log_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: message count, offset range and gaps, log-time range, NULL values."""
    log = landed.tick_log(spark, data_dir)
    out = log.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"), F.count_if(F.col("value").isNull()).alias("n_null_values"))
    gaps = F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("n_messages")
    return out.select("partition", "n_messages", "min_offset", "max_offset",
                      gaps.alias("n_missing_offsets"), "first_time", "last_time", "n_null_values")


def tick_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into tick fields, anything else kept as raw text."""
    decoded = landed.decoded_ticks(spark, data_dir)
    return decoded.select("msg_id", "is_tick", "symbol", "price", "event_time",
                          F.col("_text").alias("raw"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that cannot feed the moving average, with the first reason that applies."""
    flagged = decoded.withColumn("reason", T.quarantine_reason()).where(F.col("reason").isNotNull())
    return flagged.select("msg_id", "partition", "offset", "reason", F.col("_text").alias("raw"))


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined messages as their own table and return it."""
    path = scratch_dir(spark, "tick_quarantine")
    quarantine(T.decode_unusual(landed.tick_log(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct (symbol, event_time, price) with its first msg_id and copies."""
    return ticks.groupBy("symbol", "event_time", "price").agg(
        F.min("msg_id").alias("first_msg_id"), F.count(F.lit(1)).alias("copies"))


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse unchanged vendor quotes and producer retries to one row each."""
    return dedup_ticks(landed.usable_ticks(spark, data_dir))


def tick_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: ticks, distinct (event_time, price) pairs, repeats and byte-identical copies.

    Aggregates shrink step by step: identical payloads first, then distinct
    ticks, then symbols.
    """
    decoded = landed.decoded_ticks(spark, data_dir).where("usable")
    # Payloads are compared by their SHA-256 digest: a 32-byte key crosses the
    # shuffle instead of the payload itself (notes make some payloads kilobytes).
    same_bytes = decoded.groupBy("symbol", "event_time", "price", F.sha2("value", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"))
    distinct = same_bytes.groupBy("symbol", "event_time", "price").agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_copies"))
    out = distinct.groupBy("symbol").agg(
        F.sum("_n").alias("n_ticks"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum("_copies").alias("n_same_bytes"))
    return out.select("symbol", F.col("n_ticks").cast("bigint"), "n_distinct",
                      (F.col("n_ticks") - F.col("n_distinct")).cast("bigint").alias("n_repeats"),
                      F.col("n_same_bytes").cast("bigint"))


def clean_tick_messages(ticks: DataFrame) -> DataFrame:
    """Distinct usable ticks re-encoded as canonical JSON messages of the clean topic."""
    distinct = ticks.select("symbol", "event_time", "price").distinct()
    value = T.encode_tick_text_time(F.col("symbol"), F.col("price"),
                                    timestamp_to_epoch_text(F.col("event_time")))
    return as_log_messages(distinct.select(value.alias("value")), schemas.CLEAN_TICK_TOPIC)


def tick_republish_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish usable, de-duplicated ticks to a separate clean topic and read it back."""
    log_dir = scratch_dir(spark, "clean_tick_log")
    write_tick_log(clean_tick_messages(landed.usable_ticks(spark, data_dir)), log_dir)
    back = T.decode_messages(read_tick_log(spark, log_dir, topic=schemas.CLEAN_TICK_TOPIC))
    return back.select("symbol", "price", "event_time")


def tick_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display line per message: a formatted tick, or the raw text of anything else."""
    decoded = landed.decoded_ticks(spark, data_dir)
    route = F.when(F.col("is_tick"), F.lit("tick")).otherwise(F.lit("raw"))
    return decoded.select("msg_id", route.alias("route"), T.display_line().alias("line"))


# Reference SQL (DuckDB dialect, tables as views named after them) for reports whose
# result plain SQL states exactly.
PARTITION_REPORT_SQL = """
SELECT partition,
       count(*) AS n_messages,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_missing_offsets,
       min("timestamp") AS first_time,
       max("timestamp") AS last_time,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM tick_messages
WHERE topic = 'price_ticks'
GROUP BY partition
"""

LOG_RANGE_SQL = """
SELECT partition, "offset", "timestamp", value
FROM tick_messages
WHERE topic = 'price_ticks'
  AND "timestamp" >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-03-11 00:00:00+00'
"""

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

# Usable ticks: UTF-8 JSON objects with a string symbol, a numeric price and a
# numeric timestamp below 10^12 (epoch seconds, kept to the microsecond).
USABLE_TICKS_SQL = f"""
WITH messages AS (
    SELECT msg_id, partition, "offset", "timestamp" AS log_time, value, try(decode(value)) AS text
    FROM tick_messages
    WHERE topic = 'price_ticks'
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM messages
), objects AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM documents
), typed AS (
    SELECT msg_id, partition, "offset", log_time, value,
           CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol') END AS symbol,
           CASE WHEN json_type(obj, '$.price') IN {_NUMBER_TYPES}
                THEN TRY_CAST(json_extract(obj, '$.price') AS DOUBLE) END AS price,
           CASE WHEN json_type(obj, '$.timestamp') IN {_NUMBER_TYPES}
                THEN TRY_CAST(json_extract(obj, '$.timestamp') AS DECIMAL(38, 6)) END AS seconds
    FROM objects
)
SELECT msg_id, partition, "offset", log_time, value, symbol, price,
       make_timestamp(CAST(seconds * 1000000 AS BIGINT)) AS event_time
FROM typed
WHERE symbol IS NOT NULL AND price IS NOT NULL AND seconds IS NOT NULL AND abs(seconds) < 1000000000000
"""

TICK_DEDUP_SQL = f"""
SELECT symbol, event_time, price, min(msg_id) AS first_msg_id, count(*) AS copies
FROM ({USABLE_TICKS_SQL})
GROUP BY symbol, event_time, price
"""

LATEST_TICK_PRICE_SQL = f"""
SELECT symbol, event_time, price, msg_id
FROM ({USABLE_TICKS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, msg_id DESC) = 1
"""

CLOCK_SKEW_SQL = f"""
SELECT msg_id, symbol, event_time, CAST(log_time AS TIMESTAMP) AS log_time,
       (epoch_us(event_time) - epoch_us(log_time)) / 1000000.0 AS skew_seconds
FROM ({USABLE_TICKS_SQL})
WHERE event_time > CAST(log_time AS TIMESTAMP)
"""

TICK_DAILY_ROLLUP_SQL = f"""
SELECT symbol, CAST(event_time AS DATE) AS date,
       CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) / count(price) AS avg_price,
       max(price) AS high_price, min(price) AS low_price, count(*) AS n_ticks
FROM ({USABLE_TICKS_SQL})
GROUP BY ALL
"""

MOVING_AVERAGE_SQL = f"""
WITH ticks AS ({USABLE_TICKS_SQL}),
windows AS (
    SELECT symbol, price,
           time_bucket(INTERVAL 1 MINUTE, event_time) - INTERVAL 1 MINUTE * unnest(range(5)) AS window_start
    FROM ticks
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) / count(price) AS avg_price,
       count(*) AS n_ticks
FROM windows
GROUP BY symbol, window_start
"""

TICK_MINUTE_BARS_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute,
       first(price ORDER BY event_time, msg_id) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY event_time DESC, msg_id DESC) AS close,
       count(*) AS n_ticks
FROM ({USABLE_TICKS_SQL})
GROUP BY ALL
"""

WATERMARKS_SQL = f"""
SELECT *, max(CASE WHEN event_time <= CAST(log_time AS TIMESTAMP) THEN event_time END)
              OVER (ORDER BY log_time, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 120 SECOND AS watermark
FROM ({USABLE_TICKS_SQL})
"""

LATE_TICKS_SQL = f"""
SELECT msg_id, symbol, event_time, CAST(log_time AS TIMESTAMP) AS log_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1000000.0 AS behind_seconds
FROM ({WATERMARKS_SQL})
WHERE event_time < watermark
"""

CORRECTED_WINDOWS_SQL = f"""
WITH placed AS (
    SELECT symbol, price, watermark,
           time_bucket(INTERVAL 1 MINUTE, event_time) - INTERVAL 1 MINUTE * unnest(range(5)) AS window_start
    FROM ({WATERMARKS_SQL})
), judged AS (
    SELECT *, coalesce(watermark >= window_start + INTERVAL 5 MINUTE, false) AS missed FROM placed
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       avg(price) FILTER (WHERE NOT missed) AS avg_published, count(*) FILTER (WHERE NOT missed) AS n_published,
       avg(price) AS avg_corrected, count(*) AS n_corrected
FROM judged
GROUP BY symbol, window_start
HAVING bool_or(missed)
"""

SPIKES_SQL = f"""
WITH scanned AS (
    SELECT msg_id, symbol, event_time, price, avg(price) OVER before AS avg_before, count(*) OVER before AS n_before
    FROM ({USABLE_TICKS_SQL})
    WINDOW before AS (PARTITION BY symbol ORDER BY event_time
                      RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM scanned
WHERE price <> avg_before AND abs(price - avg_before) >= 0.05 * (1 - 1e-9) * abs(avg_before)
"""

# Every price_ticks message, decoded: the tick keys, their JSON types and the text.
_DECODED_SQL = f"""
WITH messages AS (
    SELECT msg_id, partition, "offset", value, try(decode(value)) AS text
    FROM tick_messages
    WHERE topic = 'price_ticks'
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS obj FROM messages
), typed AS (
    SELECT *,
           obj IS NOT NULL AND json_exists(obj, '$.symbol') AND json_exists(obj, '$.price')
               AND json_exists(obj, '$.timestamp') AS is_tick,
           json_type(obj, '$.symbol') AS symbol_type,
           json_type(obj, '$.price') AS price_type,
           json_type(obj, '$.timestamp') AS ts_type,
           CASE WHEN json_type(obj, '$.timestamp') IN {_NUMBER_TYPES}
                THEN TRY_CAST(json_extract(obj, '$.timestamp') AS DECIMAL(38, 6)) END AS seconds
    FROM objects
)
SELECT *, coalesce(is_tick, false) AS tick FROM typed
"""

TICK_LOG_DECODE_SQL = f"""
SELECT msg_id, tick AS is_tick,
       CASE WHEN tick AND symbol_type = 'VARCHAR' THEN json_extract_string(obj, '$.symbol') END AS symbol,
       CASE WHEN tick AND price_type IN {_NUMBER_TYPES} THEN TRY_CAST(json_extract(obj, '$.price') AS DOUBLE) END
           AS price,
       CASE WHEN tick AND abs(seconds) < 1000000000000 THEN make_timestamp(CAST(seconds * 1000000 AS BIGINT)) END
           AS event_time,
       text AS raw
FROM ({_DECODED_SQL})
"""

QUARANTINE_SQL = f"""
SELECT msg_id, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN obj IS NULL THEN 'not_object'
            WHEN NOT tick THEN 'missing_key'
            WHEN symbol_type IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
            WHEN price_type NOT IN {_NUMBER_TYPES} THEN 'bad_price'
            ELSE 'bad_time' END AS reason,
       text AS raw
FROM ({_DECODED_SQL})
WHERE NOT (tick AND symbol_type = 'VARCHAR' AND price_type IN {_NUMBER_TYPES}
           AND coalesce(abs(seconds) < 1000000000000, false))
"""

TICK_REPEATS_SQL = f"""
WITH per_payload AS (
    SELECT symbol, event_time, price, value, count(*) AS n
    FROM ({USABLE_TICKS_SQL})
    GROUP BY ALL
), per_tick AS (
    SELECT symbol, event_time, price, sum(n) AS n, sum(n - 1) AS copies
    FROM per_payload
    GROUP BY ALL
)
SELECT symbol, CAST(sum(n) AS BIGINT) AS n_ticks, count(*) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats, CAST(sum(copies) AS BIGINT) AS n_same_bytes
FROM per_tick
GROUP BY symbol
"""

CLOSED_WINDOWS_SQL = f"""
SELECT *
FROM ({MOVING_AVERAGE_SQL})
WHERE window_end <= (SELECT max(event_time) FROM ({USABLE_TICKS_SQL})) - INTERVAL 120 SECOND
"""

LATEST_CLOSED_WINDOW_SQL = f"""
SELECT symbol, window_start, window_end, avg_price, n_ticks
FROM ({CLOSED_WINDOWS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
"""

TICK_TABLE_SQL = f"""
SELECT partition, "offset", symbol, price, event_time, CAST(log_time AS TIMESTAMP) AS log_time
FROM ({USABLE_TICKS_SQL})
"""

LOG_MESSAGES_SQL = """
SELECT partition, "offset", "timestamp", value
FROM tick_messages
WHERE topic = 'price_ticks'
"""

CLEAN_TICKS_SQL = f"""
SELECT DISTINCT symbol, price, event_time
FROM ({USABLE_TICKS_SQL})
"""

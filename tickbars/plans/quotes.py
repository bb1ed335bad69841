"""Quote reports and the quote -> tick publishing jobs.

A quote is a response whose body is a JSON object with numeric, non-null
``c`` and ``t``.  Failed fetches (no response, HTML or other non-JSON text,
error objects, missing fields) are counted and skipped; unknown-ticker bodies
with every number 0 are quotes.  Tickers compare exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions import quotes as Q
from tickbars.functions import ticks as T
from tickbars.operators.ordered import first_n, with_previous
from tickbars.plans import landed
from tickbars.session import scratch_dir
from tickbars.sources.tick_log import as_log_messages, read_tick_log, write_tick_log

log = logging.getLogger(__name__)

# The hot tickers a dashboard follows.
DASHBOARD_TICKERS = ("QZNT", "BLYX", "KORV", "MDRA", "TESQ", "ZNTH", "PLRB", "OXMI", "GRDN", "HAVK")

# The producer's bound on successful ticks per ticker.
TICKS_PER_TICKER = 5


def classified(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    return Q.with_quote_fields(landed.quote_responses(spark, data_dir, tickers=tickers))


def quote_ticks(spark: SparkSession, data_dir: str, tickers=DASHBOARD_TICKERS) -> DataFrame:
    """Successful quotes of the chosen tickers shaped as ticks (repeats and zero prices kept)."""
    quotes = classified(spark, data_dir, tickers=tickers).where("is_quote")
    return Q.quotes_to_ticks(quotes)


def quote_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed fetch with the first reason that applies."""
    failed = classified(spark, data_dir).where("NOT is_quote")
    return failed.select("response_id", "ticker", "requested_at", "http_status", "reason")


def quote_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: polls, quotes, zero-price quotes and failures by reason."""
    q = classified(spark, data_dir)
    counts = [F.count(F.lit(1)).alias("n_polls"), F.count_if(F.col("is_quote")).alias("n_quotes"),
              F.count_if(F.col("is_quote") & (F.col("c") == 0)).alias("n_zero")]
    counts += [F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in Q.FAILURE_REASONS]
    return q.groupBy("ticker").agg(*counts)


def quote_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: quotes, stale polls (same t and c as the previous quote), distinct t.

    The previous quote is found per ticker in request order; each ticker is
    scanned in daily buckets so a hot ticker is not held by one task.
    """
    quotes = classified(spark, data_dir).where("is_quote").select("ticker", "requested_at",
                                                                  "response_id", "c", "t")
    prev = with_previous(quotes, group=["ticker"], order=["requested_at", "response_id"],
                         bucket=F.to_date("requested_at"), values=["t", "c"])
    stale = F.col("has_previous") & (F.col("t") == F.col("prev_t")) & (F.col("c") == F.col("prev_c"))
    return prev.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count_if(F.coalesce(stale, F.lit(False))).alias("n_stale"),
        F.countDistinct("t").alias("n_distinct_t"))


def tick_messages_from_quotes(quotes: DataFrame, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """One unkeyed JSON tick message per quote: symbol = ticker, price = c, timestamp = t."""
    value = T.encode_tick(F.col("ticker"), F.col("c"), F.col("t"))
    return as_log_messages(quotes.select(value.alias("value")), topic)


def publish_quotes(responses: DataFrame, log_dir: str | None = None, topic: str = schemas.TICK_TOPIC, *,
                   transport: str = "files", options: Mapping[str, str] | None = None) -> int:
    """Publish every quote among ``responses`` to the log; returns the failed-quote count.

    The log is the folder ``log_dir``, or with ``transport="kafka"`` the topic of the broker that
    ``options`` name.  The write returns once the batch is committed (the flush before exit).
    Failures are counted on the way, without a second pass.
    """
    counts = Observation("quotes")
    q = Q.with_quote_fields(responses).observe(counts, F.count_if(~F.col("is_quote")).alias("failed"))
    write_tick_log(tick_messages_from_quotes(q.where("is_quote"), topic), log_dir, transport=transport, options=options)
    failed = counts.get["failed"]
    log.info("published quotes to %s; %d failed quotes skipped", log_dir or topic, failed)
    return failed


def decode_published(spark: SparkSession, log_dir: str, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """Read back published tick messages: symbol, price, timestamp and the value text."""
    back = read_tick_log(spark, log_dir, topic=topic)
    fields = F.from_json(F.col("value").cast("string"), schemas.TICK)
    return back.select(fields["symbol"].alias("symbol"), fields["price"].alias("price"),
                       fields["timestamp"].alias("timestamp"), F.col("value").cast("string").alias("value"))


def tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn landed quotes into tick messages on the log, skipping failures; read them back."""
    log_dir = scratch_dir(spark, "tick_log")
    publish_quotes(landed.quote_responses(spark, data_dir), log_dir)
    return decode_published(spark, log_dir)


def bounded_quotes(quotes: DataFrame, n: int) -> DataFrame:
    """The first ``n`` quotes of each ticker in request order; failures never count."""
    return first_n(quotes.where("is_quote"), group=["ticker"], order=["requested_at", "response_id"], n=n)


def tick_publish_bounded(spark: SparkSession, data_dir: str, n: int = TICKS_PER_TICKER) -> DataFrame:
    """Publish at most ``n`` ticks per ticker, as the producer's iteration bound does."""
    table = scratch_dir(spark, "bounded_ticks")
    bounded = bounded_quotes(classified(spark, data_dir), n)
    bounded.select("ticker", F.col("rank").cast("int").alias("rank"), "response_id",
                   F.col("c").alias("price"), F.col("t").alias("timestamp")).write.parquet(table)
    picked = spark.read.parquet(table)
    log_dir = scratch_dir(spark, "tick_log")
    value = T.encode_tick(F.col("ticker"), F.col("price"), F.col("timestamp"))
    write_tick_log(as_log_messages(picked.select(value.alias("value")), schemas.TICK_TOPIC), log_dir)
    return picked


# Reference SQL (DuckDB dialect, tables as views named after them).
_CLASSIFIED_QUOTES_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
    FROM quote_responses
), objects AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object
    FROM parsed
), classified AS (
    SELECT *,
           coalesce(json_type(CASE WHEN is_object THEN doc END, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                    AND json_type(CASE WHEN is_object THEN doc END, '$.t') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'),
                    false) AS is_quote
    FROM objects
)
SELECT *,
       CASE WHEN is_quote THEN NULL
            WHEN body IS NULL THEN 'no_response'
            WHEN NOT is_object THEN 'not_json'
            WHEN json_exists(CASE WHEN is_object THEN doc END, '$.error') THEN 'error'
            ELSE 'missing_field' END AS reason
FROM classified
"""

FAILED_QUOTES_SQL = f"""
SELECT response_id, ticker, requested_at, http_status, reason
FROM ({_CLASSIFIED_QUOTES_SQL})
WHERE NOT is_quote
"""

QUOTE_OUTCOMES_PER_TICKER_SQL = f"""
SELECT ticker,
       count(*) AS n_polls,
       count(*) FILTER (WHERE is_quote) AS n_quotes,
       count(*) FILTER (WHERE is_quote AND CAST(json_extract(CASE WHEN is_quote THEN doc END, '$.c') AS DOUBLE) = 0)
           AS n_zero,
       count(*) FILTER (WHERE reason = 'no_response') AS n_no_response,
       count(*) FILTER (WHERE reason = 'not_json') AS n_not_json,
       count(*) FILTER (WHERE reason = 'error') AS n_error,
       count(*) FILTER (WHERE reason = 'missing_field') AS n_missing_field
FROM ({_CLASSIFIED_QUOTES_SQL})
GROUP BY ticker
"""


def quote_staleness_report(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per ticker and UTC day of the poll: how old the quoted last trade is.

    ``age_seconds = requested_at - t`` over quotes with a real trade time
    (``t > 0``; unknown-ticker quotes carry 0).  Outside the session the same
    trade is returned for hours, so a high median flags polls that only
    re-read a stale quote.  Quantiles come from a mergeable sketch.
    """
    q = classified(spark, data_dir).where(F.col("is_quote") & (F.col("t") > 0))
    age = (F.unix_micros("requested_at") - F.col("t") * F.lit(1_000_000)) / F.lit(1_000_000.0)
    out = q.groupBy("ticker", F.to_date("requested_at").alias("date")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx(age, [0.5, 0.95], accuracy).alias("_q"),
        F.max(age).alias("max_age_seconds"))
    return out.select("ticker", "date", "n_quotes", F.col("_q")[0].alias("p50_age_seconds"),
                      F.col("_q")[1].alias("p95_age_seconds"), "max_age_seconds")

QUOTES_SQL = f"""
SELECT response_id, ticker, requested_at,
       CAST(json_extract(doc, '$.c') AS DOUBLE) AS c,
       CAST(CAST(json_extract(doc, '$.t') AS DECIMAL(38, 6)) AS BIGINT) AS t
FROM ({_CLASSIFIED_QUOTES_SQL})
WHERE is_quote
"""

DASHBOARD_QUOTE_TICKS_SQL = f"""
SELECT response_id, requested_at, ticker AS symbol, c AS price, t AS "timestamp"
FROM ({QUOTES_SQL})
WHERE ticker IN ('QZNT', 'BLYX', 'KORV', 'MDRA', 'TESQ', 'ZNTH', 'PLRB', 'OXMI', 'GRDN', 'HAVK')
"""

FIRST_FIVE_QUOTES_SQL = f"""
SELECT ticker, CAST(rank AS INTEGER) AS rank, response_id, price, "timestamp"
FROM (
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY requested_at, response_id) AS rank,
           response_id, c AS price, t AS "timestamp"
    FROM ({QUOTES_SQL})
)
WHERE rank <= 5
"""

STALE_QUOTES_SQL = f"""
WITH ordered AS (
    SELECT ticker, t, c,
           lag(t) OVER (PARTITION BY ticker ORDER BY requested_at, response_id) AS prev_t,
           lag(c) OVER (PARTITION BY ticker ORDER BY requested_at, response_id) AS prev_c
    FROM ({QUOTES_SQL})
)
SELECT ticker, count(*) AS n_quotes,
       count(*) FILTER (WHERE t = prev_t AND c = prev_c) AS n_stale,
       count(DISTINCT t) AS n_distinct_t
FROM ordered
GROUP BY ticker
"""

PUBLISHED_QUOTES_SQL = f"""
SELECT ticker AS symbol, c AS price, t AS "timestamp"
FROM ({QUOTES_SQL})
"""

# Quotes as ticks (event time t), 5-minute windows sliding by 1 minute, kept when
# closed by the greatest t minus 2 minutes.
QUOTE_WINDOWS_SQL = f"""
WITH ticks AS (
    SELECT ticker AS symbol, c AS price, make_timestamp(t * 1000000) AS event_time FROM ({QUOTES_SQL})
), windows AS (
    SELECT symbol, price,
           time_bucket(INTERVAL 1 MINUTE, event_time) - INTERVAL 1 MINUTE * unnest(range(5)) AS window_start
    FROM ticks
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) / count(price) AS avg_price,
       count(*) AS n_ticks
FROM windows
GROUP BY symbol, window_start
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM ticks) - INTERVAL 120 SECOND
"""

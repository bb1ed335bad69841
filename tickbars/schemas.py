"""Schemas of the feeds and tables, as Spark DDL.

Reading with a declared schema skips inference passes and keeps partition
values such as symbol ``0417`` as text.
"""

# Raw CSV bar files: fields bind by position; a sixth-plus field is ignored.  Prices are read
# as text, because Spark's number parser also takes NaN, Infinity, 1d and hexadecimal digits.
CSV_BAR = "symbol STRING, timestamp STRING, open STRING, high STRING, low STRING, close STRING"

# Raw JSON bar lines.  The timestamp mixes text and numbers, so it is read as text.
JSON_BAR = ("symbol STRING, timestamp STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
            "close DOUBLE, volume DOUBLE")

# Bronze: typed bars with parsed event time and load stamp, partitioned by symbol.
BRONZE = ("symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
          "event_timestamp TIMESTAMP, ingestion_timestamp TIMESTAMP")

# Silver: one row per symbol and day.
SILVER = ("symbol STRING, date DATE, daily_close DOUBLE, daily_high DOUBLE, daily_low DOUBLE, "
          "daily_volume DOUBLE")

# The landed message log, in the column layout of a message-log reader.
TICK_LOG = ("msg_id BIGINT, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
            "key BINARY, value BINARY")

# Landed vendor quote responses, one row per poll.
QUOTE_RESPONSES = ("response_id BIGINT, ticker STRING, requested_at TIMESTAMP, "
                   "http_status INT, body STRING")

# A decoded tick.
TICK = "symbol STRING, price DOUBLE, timestamp BIGINT"

# Moving-average output.
MOVING_AVERAGE = ("symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                  "avg_price DOUBLE, n_ticks BIGINT")

# Topics of the tick log.
TICK_TOPIC = "price_ticks"
CLEAN_TICK_TOPIC = "price_ticks_clean"

"""Tick payloads: decoding, usability, encoding and display.

A tick message's value is UTF-8 JSON ``{"symbol": s, "price": p, "timestamp": t}``
with ``t`` in epoch seconds.  The log also carries other payloads (heartbeats,
arrays, truncated text, invalid UTF-8, NULL values), and tick fields of the
wrong JSON type.  The helpers here classify every message without raising.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import jsonvalues as J
from tickbars.functions.jsonvalues import evaluate_once
from tickbars.functions.timeparse import MAX_EPOCH_SECONDS, epoch_seconds_to_timestamp


def with_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the payload text, its UTF-8 validity and its parsed JSON document.

    ``_text`` is NULL for a NULL or non-UTF-8 value; ``_doc`` is NULL when the
    text is not one JSON document.  The parse is done once per row.
    """
    text = F.col(value).cast("string")
    valid = F.is_valid_utf8(text)
    out = (df.withColumn("_valid_utf8", F.coalesce(valid, F.lit(False)))
             .withColumn("_text", F.when(valid, text)))
    return evaluate_once(out, "_doc", J.parse(F.col("_text")))


def with_tick_fields(df: DataFrame) -> DataFrame:
    """Decode tick fields from ``_doc`` (added by :func:`with_payload`).

    Adds ``is_tick`` (object with all three keys), ``symbol`` (JSON string),
    ``price`` (JSON number as DOUBLE), ``ts_seconds`` (JSON number as DECIMAL),
    ``event_time`` (TIMESTAMP, NULL at 10^12 seconds or more) and ``usable``
    (a non-null string symbol, a numeric price and an event time).
    """
    doc = F.col("_doc")
    symbol_v, price_v, ts_v = J.field(doc, "symbol"), J.field(doc, "price"), J.field(doc, "timestamp")
    members = evaluate_once(df, "_m", F.struct(
        J.is_object(doc).alias("is_object"), symbol_v.alias("symbol_v"), price_v.alias("price_v"),
        ts_v.alias("ts_v")))
    m = F.col("_m")
    has_keys = (m["is_object"] & m["symbol_v"].isNotNull() & m["price_v"].isNotNull()
                & m["ts_v"].isNotNull())
    is_tick = F.coalesce(has_keys, F.lit(False))
    # Each member is typed once here; the columns below only compare the results.
    typed = evaluate_once(members, "_f", F.struct(
        F.when(is_tick, J.as_string(m["symbol_v"])).alias("symbol"), F.when(is_tick, J.as_double(m["price_v"])).alias("price"),
        F.when(is_tick, J.as_decimal(m["ts_v"])).alias("ts_seconds")))
    f = F.col("_f")
    event_time = epoch_seconds_to_timestamp(f["ts_seconds"])
    usable = is_tick & f["symbol"].isNotNull() & f["price"].isNotNull() & event_time.isNotNull()
    return typed.select(
        *[c for c in df.columns if c not in ("is_tick", "symbol", "price", "ts_seconds", "event_time", "usable")],
        m["is_object"].alias("_is_object"), m["symbol_v"].alias("_symbol_v"), m["price_v"].alias("_price_v"),
        m["ts_v"].alias("_ts_v"), is_tick.alias("is_tick"), f["symbol"].alias("symbol"), f["price"].alias("price"),
        f["ts_seconds"].alias("ts_seconds"), event_time.alias("event_time"), usable.alias("usable"))


def decode_messages(log: DataFrame, value: str = "value") -> DataFrame:
    """Every message with its decoded tick fields and routing flags."""
    return with_tick_fields(with_payload(log, value))


_NUMBER = r"(?:0|[1-9][0-9]{0,9})(?:\.[0-9]{1,6})?"
_MEMBERS = (r'"symbol": *"[ !#-\[\]-~]*"', f'"price": *{_NUMBER}', f'"timestamp": *{_NUMBER}')

#: A usable tick that needs no JSON parser: just the three fields, in any order, with printable ASCII
#: without escapes as symbol and plain decimal numbers below 10^10.
_PLAIN_TICK = r"^\{ *(?:" + "|".join(" *, *".join(order) for order in permutations(_MEMBERS)) + r") *\}\z"


def _is_plain_tick() -> Column:
    return F.coalesce(F.col("value").cast("string").rlike(_PLAIN_TICK), F.lit(False))


def decode_ticks(log: DataFrame) -> DataFrame:
    """Every message with ``usable`` and the fields of a usable tick: ``symbol, price, ts_seconds, event_time``.

    The values are those of :func:`decode_messages`.  Plain ticks are read from their text, which
    takes a fraction of the time; only the other messages go through the JSON parser.
    """
    def after(key: str) -> Column:  # a symbol holds no quote, so this finds the key and nothing else
        return F.substring_index(F.col("value").cast("string"), f'"{key}":', -1)

    def number(key: str) -> Column:
        return F.trim(F.substring_index(F.substring_index(after(key), ",", 1), "}", 1))

    symbol = F.substring_index(F.substring_index(after("symbol"), '"', 2), '"', -1)
    seconds = number("timestamp").cast("decimal(16,6)")
    read = evaluate_once(log, "_plain", F.when(_is_plain_tick(), F.struct(
        symbol.alias("symbol"), number("price").cast("double").alias("price"),
        seconds.cast("decimal(38,6)").alias("ts_seconds"), epoch_seconds_to_timestamp(seconds).alias("event_time"))))
    plain = F.col("_plain")
    decoded = decode_messages(read.withColumn("_unread", F.when(plain.isNull(), F.col("value"))), "_unread")
    return decoded.select(*log.columns, (plain.isNotNull() | F.col("usable")).alias("usable"),
                          *(F.coalesce(plain[c], F.col(c)).alias(c) for c in ("symbol", "price", "ts_seconds", "event_time")))


def decode_unusual(log: DataFrame) -> DataFrame:
    """:func:`decode_messages` without the plain ticks: every message that is not a usable tick is among them."""
    return decode_messages(log.where(~_is_plain_tick()))


def quarantine_reason() -> Column:
    """Why a message cannot feed the moving average (NULL for a usable tick).

    The first reason that applies: null_value, bad_utf8, not_object, missing_key,
    bad_symbol, bad_price, bad_time.
    """
    ts_ok = J.is_number(F.col("_ts_v")) & (F.abs(F.col("ts_seconds")) < F.lit(MAX_EPOCH_SECONDS))
    return (F.when(F.col("value").isNull(), "null_value")
             .when(~F.col("_valid_utf8"), "bad_utf8")
             .when(~F.col("_is_object"), "not_object")
             .when(~F.col("is_tick"), "missing_key")
             .when(~J.is_string(F.col("_symbol_v")), "bad_symbol")
             .when(~J.is_number(F.col("_price_v")), "bad_price")
             .when(~F.coalesce(ts_ok, F.lit(False)), "bad_time"))


def encode_tick(symbol: Column, price: Column, timestamp: Column) -> Column:
    """UTF-8 JSON bytes with exactly the keys symbol, price and timestamp (nulls written)."""
    body = F.struct(symbol.alias("symbol"), price.alias("price"), timestamp.alias("timestamp"))
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def encode_tick_text_time(symbol: Column, price: Column, epoch_text: Column) -> Column:
    """As :func:`encode_tick`, with the timestamp given as JSON number text.

    Keeps a fractional epoch exact (``1741012345.25``) and a whole one integral.
    """
    head = F.to_json(F.struct(symbol.alias("symbol"), price.alias("price")),
                     {"ignoreNullFields": "false"})
    body = F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"timestamp":'),
                    F.coalesce(epoch_text, F.lit("null")), F.lit("}"))
    return body.cast("binary")


def python_float_text(d: Column) -> Column:
    """A DOUBLE as Python prints it: shortest round-trip digits, at least one fraction digit.

    Spark renders doubles with Java's shortest digits but in scientific notation
    outside [1e-3, 1e7), where Python switches only outside [1e-4, 1e16).  Those
    forms are rewritten here; other values are already identical.
    """
    s = d.cast("string")
    neg = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mant = F.regexp_extract(body, r"^([0-9.]+)E", 1)
    exp = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"(?<=.)0+$", "")
    n = F.length(digits)
    int_len = exp + F.lit(1)
    big = F.when(int_len >= n, F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0"))) \
        .otherwise(F.concat(digits.substr(F.lit(1), int_len), F.lit("."),
                            digits.substr(int_len + F.lit(1), F.lit(400))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    tiny_mant = F.when(n > 1, F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."),
                                       digits.substr(F.lit(2), F.lit(400)))).otherwise(digits)
    tiny = F.concat(tiny_mant, F.lit("e-"), F.lpad((-exp).cast("string"), 2, "0"))
    huge = F.concat(tiny_mant, F.lit("e+"), F.lpad(exp.cast("string"), 2, "0"))
    plain = (F.when(exp < -4, tiny).when(exp < 0, small).when(exp >= 16, huge).otherwise(big))
    rewritten = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain)
    return F.when(body.contains("E"), rewritten).otherwise(s)


def display_line() -> Column:
    """One display line per decoded message (see :func:`with_tick_fields`).

    A tick renders as ``RECEIVED: S | $P | TS: T``; anything else as
    ``Received: <payload text>``.  Absent or mistyped fields print ``None``.
    """
    symbol_text = (F.when(J.is_string(F.col("_symbol_v")), J.as_string(F.col("_symbol_v")))
                    .when(J.is_null(F.col("_symbol_v")), F.lit("None"))
                    .otherwise(F.coalesce(F.col("_symbol_v").cast("string"), F.lit("None"))))
    price_text = F.coalesce(python_float_text(F.col("price")), F.lit("None"))
    ts_text = F.coalesce(J.number_text(F.col("_ts_v")), F.lit("None"))
    tick = F.concat(F.lit("RECEIVED: "), symbol_text, F.lit(" | $"), price_text,
                    F.lit(" | TS: "), ts_text)
    raw_text = F.coalesce(F.col("_text"),
                          F.when(F.col("value").isNotNull(),
                                 F.make_valid_utf8(F.col("value").cast("string"))),
                          F.lit("None"))
    return F.when(F.col("is_tick"), tick).otherwise(F.concat(F.lit("Received: "), raw_text))

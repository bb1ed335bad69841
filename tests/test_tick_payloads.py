"""Tick payload decoding, routing, quarantine reasons, encoding and display lines."""

import datetime as dt

from pyspark.sql import functions as F

from tickbars.functions import ticks as T
from tickbars.plans.ticks import quarantine

UTC = dt.timezone.utc

# Payloads made up for the test, including deliberately broken ones.
PAYLOADS = [
    (1, b'{"symbol":"A","price":150.0,"timestamp":1600000000}'),
    (2, b'{"symbol":"A","price":150.25,"timestamp":1600000000.25}'),
    (3, b'{"symbol":"A","price":1,"timestamp":1600000000,"x":1}'),
    (4, b'{"symbol":"A","price":null,"timestamp":1600000000}'),
    (5, b'{"symbol":"A","price":"x","timestamp":1600000000}'),
    (6, b'{"symbol":"A","price":1,"timestamp":1600000000000}'),
    (7, b'{"symbol":"A"}'),
    (8, b'[1]'),
    (9, b'nope'),
    (10, b'\xff\x41'),
    (11, None),
    (12, b''),
    (13, b'{"timestamp": 0, "symbol": " qznt", "price": 0}'),
    (14, b'{"symbol": null, "price": 2.5, "timestamp": 1741012345}'),
    (15, b'{"symbol": "B", "price": "59.49", "timestamp": 1741012345}'),
    (16, b'{"symbol": "B", "price": 5, "timestamp": "1741012345"}'),
    (17, b'{"symbol": "C"'),
    (18, b'null'),
]


def decoded(spark):
    df = spark.createDataFrame(PAYLOADS, "msg_id bigint, value binary").withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.col("msg_id"))
    return T.decode_messages(df)


def by_id(df, *cols):
    return {r["msg_id"]: tuple(r[c] for c in cols) for r in df.select("msg_id", *cols).collect()}


def test_routes_and_fields(spark):
    got = by_id(decoded(spark), "is_tick", "symbol", "price", "event_time", "usable")
    assert got[1] == (True, "A", 150.0, dt.datetime(2020, 9, 13, 12, 26, 40), True)
    assert got[2][3] == dt.datetime(2020, 9, 13, 12, 26, 40, 250000)
    assert got[3][:3] == (True, "A", 1.0)
    assert got[4] == (True, "A", None, dt.datetime(2020, 9, 13, 12, 26, 40), False)
    assert got[5][2] is None and got[5][0]
    assert got[6][3] is None and got[6][0]          # milliseconds overflow the epoch range
    for raw in (7, 8, 9, 10, 11, 12, 17, 18):
        assert got[raw][0] is False, raw
    assert got[13] == (True, " qznt", 0.0, dt.datetime(1970, 1, 1), True)   # zero prices and time 0 count
    assert got[14][4] is False
    assert got[15][2] is None                        # a numeric string is not a number
    assert got[16][3] is None                        # a text timestamp is not a time


def test_raw_text(spark):
    got = by_id(decoded(spark), "_text")
    assert got[9] == ("nope",)
    assert got[10] == (None,) and got[11] == (None,)
    assert got[12] == ("",)


def test_quarantine_reasons(spark):
    got = by_id(quarantine(decoded(spark)), "reason")
    assert got == {4: ("bad_price",), 5: ("bad_price",), 6: ("bad_time",), 7: ("missing_key",),
                   8: ("not_object",), 9: ("not_object",), 10: ("bad_utf8",), 11: ("null_value",),
                   12: ("not_object",), 14: ("bad_symbol",), 15: ("bad_price",), 16: ("bad_time",),
                   17: ("not_object",), 18: ("not_object",)}


def test_display_lines(spark):
    got = by_id(decoded(spark).withColumn("line", T.display_line()), "line")
    assert got[1] == ("RECEIVED: A | $150.0 | TS: 1600000000",)
    assert got[2] == ("RECEIVED: A | $150.25 | TS: 1600000000.25",)
    assert got[4] == ("RECEIVED: A | $None | TS: 1600000000",)
    assert got[5] == ("RECEIVED: A | $None | TS: 1600000000",)
    assert got[14] == ("RECEIVED: None | $2.5 | TS: 1741012345",)
    assert got[16] == ("RECEIVED: B | $5.0 | TS: None",)
    assert got[9] == ("Received: nope",)
    assert got[10][0].startswith("Received: ") and got[11][0].startswith("Received: ")


def test_python_float_text(spark):
    values = [150.0, 0.0596, 12345678.0, 1.2345678912e7, 0.0005, 1.5e-05, 1e16, 2.5e-3, -0.00012, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(T.python_float_text(F.col("d"))).collect()]
    assert got == [repr(v) for v in values]


def test_encode_round_trip(spark):
    df = spark.createDataFrame([("A", 1.5, 1741012345), ("B", None, 1741012346), (" c", 0.0, 0)],
                               "symbol string, price double, timestamp bigint")
    enc = df.select(T.encode_tick(F.col("symbol"), F.col("price"), F.col("timestamp")).alias("value"))
    back = T.decode_messages(enc).select("symbol", "price", "ts_seconds").collect()
    got = sorted((r[0], r[1], int(r[2])) for r in back)
    assert got == sorted([("A", 1.5, 1741012345), ("B", None, 1741012346), (" c", 0.0, 0)])
    text = enc.select(F.col("value").cast("string")).collect()
    assert any('"price":null' in r[0] for r in text)


def test_plain_ticks_need_no_json_parser(spark):
    """Ticks read from their text have the values that the JSON parser gives; only the others are parsed."""
    # Payloads made up for the test.
    plain = ['{"symbol": "A", "price": 229.42, "timestamp": 1740992415}', '{"symbol":"a, }:b","price":0,"timestamp":1740992435.354596}',
             '{"timestamp": 0.5, "price": 1234567890.123456, "symbol": ""}', '{ "price": 7, "symbol": "price", "timestamp": 9999999999 }',
             '{"symbol": " timestamp ", "timestamp": 5,"price": 0.000001}']
    others = ['{"symbol": "A", "price": 1, "price": 2}', '{"symbol": "A", "symbol": "B", "timestamp": 1}', '{"symbol": "A", "price": 01, "timestamp": 1}',
              '{"symbol": "A", "price": "1", "timestamp": 1}', '{"symbol": "A", "price": 1., "timestamp": 1}', '{"symbol": "A", "price": 1, "timestamp": 1} x',
              '{"symbol": "A", "price": 1, "timestamp": 1}\u2028', '{"symbol": "A", "price": 1, "timestamp": 1}\n', '{"symbol": "\\u0041", "price": 1, "timestamp": 1}',
              '{"symbol": "\u00c4", "price": -1.5e3, "timestamp": -1}', '{"symbol": "A", "price": 1, "timestamp": 1741012345000}',
              '{"symbol": "A", "price": 1, "timestamp": 1.1234567}', '{"symbol": "A", "price": 1, "timestamp": 1, "seq": 4}', '{"symbol": null, "price": 1, "timestamp": 1}',
              '{"symbol": "A", "price": 1, "timestamp": 2, "timestamp": 3}', "[]", "", None]
    values = [v if v is None else v.encode() for v in plain + others] + [b'{"symbol": "\xff", "price": 1, "timestamp": 1}']
    log = spark.createDataFrame(list(enumerate(values)), "msg_id int, value binary")
    fields = ("msg_id", "symbol", "price", "ts_seconds", "event_time")
    read = {r.msg_id: r for r in T.decode_ticks(log).where("usable").select(*fields).collect()}
    assert read == {r.msg_id: r for r in T.decode_messages(log).where("usable").select(*fields).collect()}
    assert read.keys() >= set(range(len(plain)))
    assert {r.msg_id for r in T.decode_unusual(log).collect()} == set(range(len(plain), len(values)))

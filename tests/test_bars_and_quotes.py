"""CSV bar lines, JSON bar files, silver roll-up and quote classification."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions import quotes as Q
from tickbars.functions.bars import field_count
from tickbars.session import scratch_dir

from pyref import rows

# Raw CSV lines made up for the test, with a header and odd rows.
CSV_LINES = [
    "symbol,timestamp,open,high,low,close",
    "AAA,2024-01-02 09:30:00,10,12,9,11",
    "AAA,2024-01-02T23:30:00-05:00,10,12,9,11",
    "AAA,junk,10,12,9,11",
    "AAA,1600000000,10,12,9,11",
    "BBB,2024-01-02,x,12,9,11",
    "BBB,2024-01-02,10",
    "BBB,2024-01-02,10,12,9,11,500",
    ",2024-01-02,10,12,9,11",
    "0700,2024-01-02,10,12,9,11",
    '" PAD ","2024-01-02T10:00:00Z","1","2","0.5","1.5"',
]


def csv_table(spark):
    data = [("raw/bars_000_00001.csv", i + 1, line) for i, line in enumerate(CSV_LINES)]
    return spark.createDataFrame(data, "source_file string, line_no int, line string")


def test_field_counts(spark):
    got = [r[0] for r in csv_table(spark).orderBy("line_no").select(field_count(F.col("line"))).collect()]
    assert got == [6, 6, 6, 6, 6, 6, 3, 7, 6, 6, 6]


# JSON bar lines made up for the test.
JSON_LINES = [
    '{"symbol":"AAA","timestamp":"2024-01-02 09:30:00","high":12.0,"low":9.0,"close":10.0,"volume":100}',
    '{"symbol":"AAA","timestamp":"2024-01-02 16:00:00","high":15.0,"low":11.0,"close":14.0,"volume":300}',
    '{"symbol":"AAA","timestamp":"2024-01-03 00:00:00","high":8.0,"low":7.0,"close":7.5}',
    '{"symbol":"BBB","timestamp":"junk","high":2.0,"low":1.0,"close":1.5,"volume":10}',
    "not json",
    "   ",
    "",
    '{"symbol":"CCC","timestamp":1704187800,"high":3,"low":2,"close":2.5,"volume":null}',
]


def json_table(spark, lines=JSON_LINES, name="raw/bars_000_00001.json"):
    return spark.createDataFrame([(name, line) for line in lines], "source_file string, line string")


# Quote bodies made up for the test.
QUOTES = [
    (1, "AAA", "2024-01-02 10:00:00", 200, '{"c": 150.0, "t": 1704189600, "d": 1.0, "dp": null}'),
    (2, "AAA", "2024-01-02 10:01:00", 429, '{"error": "API limit reached"}'),
    (3, "AAA", "2024-01-02 10:02:00", 200, '{"c": 150.0, "t": 1704189600.0}'),
    (4, "BBB", "2024-01-02 10:03:00", 200, '{"c": 0, "d": null, "dp": null, "t": 0}'),
    (5, "BBB", "2024-01-02 10:04:00", 200, '{"c": 12.5}'),
    (6, "aaa", "2024-01-02 10:05:00", None, None),
    (7, "BBB", "2024-01-02 10:06:00", 502, "<html>Bad gateway</html>"),
    (8, "BBB", "2024-01-02 10:07:00", 200, '{"c": null, "t": 1704189600}'),
    (9, "BBB", "2024-01-02 10:08:00", 200, '{"c": "12.5", "t": 1704189600}'),
]


def quotes(spark):
    return spark.createDataFrame(QUOTES, "response_id bigint, ticker string, requested_at string, "
                                         "http_status int, body string") \
        .withColumn("requested_at", F.col("requested_at").cast("timestamp"))


def test_quote_classification(spark):
    got = {r[0]: (r[1], r[2], r[3]) for r in
           Q.with_quote_fields(quotes(spark)).select("response_id", "is_quote", "t", "reason").collect()}
    assert got[1] == (True, 1704189600, None)
    assert got[3] == (True, 1704189600, None)
    assert got[4] == (True, 0, None)
    assert got[2][2] == "error" and got[5][2] == "missing_field" and got[6][2] == "no_response"
    assert got[7][2] == "not_json" and got[8][2] == "missing_field" and got[9][2] == "missing_field"


def test_bounded_ticks(spark):
    from tickbars.plans.quotes import bounded_quotes
    q = Q.with_quote_fields(quotes(spark))
    got = rows(bounded_quotes(q, 2).select("ticker", "rank", "response_id"))
    assert got == [("AAA", 1, 1), ("AAA", 2, 3), ("BBB", 1, 4)]
    assert bounded_quotes(q, 0).count() == 0
    assert bounded_quotes(q, 10).count() == 3


def test_split_quotes_is_complementary(spark):
    ok, failed = Q.split_quotes(quotes(spark))
    assert sorted(r[0] for r in ok.select("response_id").collect()) == [1, 3, 4]
    assert ok.count() + failed.count() == len(QUOTES)


def test_result_csv_round_trip_keeps_text_exact(spark):
    from tickbars.sources.tables import read_results_csv, write_results_csv
    data = [(" QZNT", dt.datetime(2025, 3, 3, 14, 30), dt.datetime(2025, 3, 3, 14, 35), 1.25, 2),
            ("0417", dt.datetime(1969, 12, 31, 23, 56), dt.datetime(1970, 1, 1, 0, 1), 0.0, 1),
            ("a,b", dt.datetime(2025, 3, 3, 14, 30, 0, 250000), dt.datetime(2025, 3, 3, 14, 35), 1e-05, 3)]
    df = spark.createDataFrame(data, schemas.MOVING_AVERAGE)
    out = scratch_dir(spark, "test_csv_out")
    write_results_csv(df, out)
    assert rows(read_results_csv(spark, out, schemas.MOVING_AVERAGE)) == rows(df)

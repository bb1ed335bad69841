"""Parsers at the edges of what they accept, and logs stored as one file or as many."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from pyref import rows
from tickbars.functions import jsonvalues as J
from tickbars.functions.timeparse import iso_timestamp
from tickbars.operators.rollups import daily_rollup
from tickbars.session import use_utc
from tickbars.streaming import ticks as tick_streams


def texts(spark, values):
    return use_utc(spark).createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")


def test_only_one_whole_json_object_counts(spark):
    good = ['{"a":1}', ' {"a": 1} ', '{"a":1,"a":2}', "{}"]
    bad = ['{"a":1} tail', '{"a":1}{"b":1}', '{"a":1},{"b":2}', '{"a":1}],[1', "[1]", "{'a':1}", "null", '"x"', '{"a":1', "", None]
    df = J.evaluate_once(texts(spark, good + bad), "doc", J.parse(F.col("t")))
    assert [r.ok for r in df.orderBy("i").select(J.is_object(F.col("doc")).alias("ok")).collect()] == [True] * 4 + [False] * 11


def test_only_iso_times_parse(spark):
    expected = {"2025-03-03": "2025-03-03 00:00:00", "2025-03-03 10:00:01": "2025-03-03 10:00:01", "2025-03-03T10:00": "2025-03-03 10:00:00",
                "2025-03-03T10:00+02:00": "2025-03-03 08:00:00", "2025-03-03T09:31:00-05:00": "2025-03-03 14:31:00",
                "2025-03-03T10:00:01.5Z": "2025-03-03 10:00:01.5",
                **dict.fromkeys(["86400", "12:30:00", "2025", "03/03/2025 10:00", "N/A", "null", "", "2025-13-03"])}
    got = texts(spark, list(expected)).select("t", iso_timestamp(F.col("t")).cast("string").alias("at")).collect()
    assert {r["t"]: r["at"] for r in got} == expected


def test_means_keep_small_and_large_values(spark):
    day = dt.date(2025, 3, 3)
    df = spark.createDataFrame([("A", day, 0.00000123), ("A", day, 0.0000004), ("B", day, 1e23)], "symbol string, date date, close double") \
        .withColumns({"high": F.col("close"), "low": F.col("close"), "volume": F.col("close")})
    got = {r.symbol: r.daily_close for r in daily_rollup(df).collect()}
    assert got == {"A": pytest.approx(0.000000815), "B": pytest.approx(1e23)}


@pytest.mark.parametrize("query", [tick_streams.tick_average_stream, tick_streams.tick_decode_stream_sink,
                                   tick_streams.tick_daily_rollup_stream, tick_streams.latest_price_stream])
def test_streams_read_a_log_of_many_files(spark, small_dir, tmp_path, query):
    one, many = tmp_path / "one", tmp_path / "many"
    for folder in (one, many):
        folder.mkdir()
    log = spark.read.parquet(f"{small_dir}/tick_messages.parquet").where("msg_id < 1500")
    log.coalesce(1).write.parquet(str(tmp_path / "single"))
    shutil.copy(next((tmp_path / "single").glob("part-*.parquet")), one / "tick_messages.parquet")
    log.repartition(5).write.parquet(str(many / "tick_messages.parquet"))
    as_one, as_many = rows(query(spark, str(one))), rows(query(spark, str(many)))
    assert len(as_one) > 0
    assert [[pytest.approx(v) if isinstance(v, float) else v for v in r] for r in as_one] == [list(r) for r in as_many]

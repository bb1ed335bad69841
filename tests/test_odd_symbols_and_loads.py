"""Empty symbols, old ticks, loads after a compaction and numbers that are none; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions import jsonvalues as J
from tickbars.plans import bronze
from tickbars.session import scratch_dir
from tickbars.sources.tick_log import read_tick_log
from tickbars.streaming.ticks import read_moving_average_csv, run_moving_average_stream


def write_text(spark, folder, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(folder)


def bar(symbol, close, day="2025-03-03"):
    return f'{{"symbol": {symbol}, "timestamp": "{day} 15:00:00", "open": 1, "high": 9, "low": 1, "close": {close}, "volume": 5}}'


def test_loads_after_a_compaction_are_kept(spark):
    raw, table = scratch_dir(spark, "csv"), scratch_dir(spark, "bronze")
    write_text(spark, raw, ["symbol,timestamp,open,high,low,close", "A,2025-03-03 15:00:00,1,2,1,2"])
    for rows in (1, 2, 3):
        bronze.run_bronze(spark, raw, table)
        assert bronze.read_bronze(spark, table).count() == rows
        assert bronze.compact_bronze(spark, table).count() == rows


def test_stream_counts_ticks_before_1970(spark):
    log, work = scratch_dir(spark, "log"), scratch_dir(spark, "old")
    payload = b'{"symbol": "A", "price": 7, "timestamp": %d}'
    spark.createDataFrame([(i, "price_ticks", 0, i, dt.datetime(2025, 3, 3), None, payload % t) for i, t in enumerate((-3600, 0, 9000))],
                          schemas.TICK_LOG).write.parquet(log)
    run_moving_average_stream(read_tick_log(spark, log, streaming=True), f"{work}/windows", f"{work}/checkpoints")
    got = sorted(r.window_start.replace(tzinfo=None) for r in read_moving_average_csv(spark, f"{work}/windows").collect())
    epoch = dt.datetime(1970, 1, 1)
    assert got == [epoch + dt.timedelta(minutes=m) for m in (*range(-64, -59), *range(-4, 1))]


def test_numbers_print_in_full(spark):
    want = {"1e27": "1" + "0" * 27, "-2.5E-9": "-0.0000000025", "1741012345.250": "1741012345.25", "0.1234567890123456789": "0.1234567890123456789", "3.0": "3", '"3"': None}
    rows = J.evaluate_once(spark.createDataFrame([(t,) for t in want], "t string"), "doc", J.parse(F.col("t")))
    assert {r.t: r.n for r in rows.select("t", J.number_text(F.col("doc")).alias("n")).collect()} == want


def test_text_around_an_object_is_never_ignored(spark):
    texts = ['{"a": 1},"~end~"] tail', '{"a": 1} x', '{"a": 1}]', '{"a": 1}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.is_object(J.parse(F.col("t"))).alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == texts[-1:]


def test_small_tables_by_symbol_are_written_by_several_tasks(spark):
    from tickbars.session import use_utc
    from tickbars.sources.tables import by_folder
    rows = use_utc(spark).range(20_000).selectExpr("concat('S', id % 2000) AS symbol", "rand(1) AS price")
    path = scratch_dir(spark, "test_write_tasks")
    by_folder(rows).write.parquet(path)
    assert len(spark.read.parquet(path).inputFiles()) > 1

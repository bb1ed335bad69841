"""Streams: late data under the watermark, restart without duplicates."""

import datetime as dt
import os

from tickbars import schemas
from tickbars.session import scratch_dir
from tickbars.sources.tick_log import read_tick_log
from tickbars.streaming.ticks import read_moving_average_csv, run_moving_average_stream

EPOCH = 1704067200  # 2024-01-01 00:00:00 UTC

# One file per trigger: (offset in seconds, price), made up for the test.
FILES = [[(0, 10), (30, 20), (30, 20), (300, 30)], [(1200, 40)], [(1260, 50)], [(10, 999), (1170, 60)]]


def land(spark, landing, i, ticks, accepted=dt.datetime(2024, 1, 1)):
    msgs = [(i * 10 + j, "price_ticks", 0, i * 10 + j, accepted, None,
             f'{{"symbol": "A", "price": {p}, "timestamp": {EPOCH + s}}}'.encode())
            for j, (s, p) in enumerate(ticks)]
    df = spark.createDataFrame(msgs, schemas.TICK_LOG)
    path = f"{landing}/part-{i}"
    df.coalesce(1).write.parquet(path)
    folder = path[len("file:"):] if path.startswith("file:") else path
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (1_700_000_000 + i * 60,) * 2)


def test_late_ticks_are_dropped_and_windows_emitted_once(spark):
    landing, work = scratch_dir(spark, "test_late"), scratch_dir(spark, "test_late_out")
    for i, ticks in enumerate(FILES):
        land(spark, landing, i, ticks)
    log = read_tick_log(spark, landing, streaming=True, max_files_per_trigger=1,
                        options={"recursiveFileLookup": "true"})
    run_moving_average_stream(log, f"{work}/windows", f"{work}/cp")
    got = {(r["window_start"] - dt.datetime(2024, 1, 1)).total_seconds() // 60: (r["avg_price"], r["n_ticks"])
           for r in read_moving_average_csv(spark, f"{work}/windows").collect()}
    assert len(got) == 10
    for minute in range(-4, 1):
        assert got[minute][1] == 3 and abs(got[minute][0] - 50 / 3) < 1e-9
    for minute in range(1, 6):
        assert got[minute] == (30.0, 1)
    # Restarting with the same checkpoint re-emits nothing.
    run_moving_average_stream(read_tick_log(spark, landing, streaming=True,
                                            options={"recursiveFileLookup": "true"}),
                              f"{work}/windows", f"{work}/cp")
    assert read_moving_average_csv(spark, f"{work}/windows").count() == 10


def test_daily_runs_drop_late_ticks_from_closed_windows_only(spark):
    landing, work = scratch_dir(spark, "test_daily"), scratch_dir(spark, "test_daily_out")
    # The tick at 1000 s lands when the watermark is 1290 - 120 = 1170 s: of its windows, those
    # that end at 1200 and 1260 s still count it.  The clock of the tick at 10^9 s is ahead of the log.
    for i, ticks in enumerate(FILES + [[(1290, 70), (10**9, 1)], [(1000, 5)], [(5000, 80)]]):
        land(spark, landing, i, ticks, accepted=dt.datetime(2024, 1, 2))
        run_moving_average_stream(read_tick_log(spark, landing, streaming=True, options={"recursiveFileLookup": "true"}),
                                  f"{work}/windows", f"{work}/cp", skip_fast_clocks=True)
    rows = read_moving_average_csv(spark, f"{work}/windows").collect()
    got = {(r["window_start"] - dt.datetime(2024, 1, 1)).total_seconds() // 60: (r["avg_price"], r["n_ticks"]) for r in rows}
    assert len(rows) == len(got)
    assert got[0][1] == 3 and got[5] == (30.0, 1)
    assert not {12, 13, 14} & got.keys()
    assert got[15] == (32.5, 2) and got[16] == (35.0, 3) and got[17] == (55.0, 4)


def test_one_run_of_several_batches_drops_late_ticks_from_closed_windows(spark):
    """A window closed by earlier micro-batches takes no more ticks, though the run that closed it goes on."""
    landing, work = scratch_dir(spark, "test_batches"), scratch_dir(spark, "test_batches_out")
    # After the tick at 1290 s the windows that end by 1170 s are closed: that at 1000 s comes too late for them.
    for i, ticks in enumerate([[(900, 10), (1290, 70)], [(1000, 5)], [(5000, 80)]]):
        land(spark, landing, i, ticks)
    log = read_tick_log(spark, landing, streaming=True, max_files_per_trigger=1, options={"recursiveFileLookup": "true"})
    run_moving_average_stream(log, f"{work}/windows", f"{work}/cp")
    got = {(r["window_start"] - dt.datetime(2024, 1, 1)).total_seconds() // 60: (r["avg_price"], r["n_ticks"])
           for r in read_moving_average_csv(spark, f"{work}/windows").collect()}
    assert [got[m] for m in (12, 13, 14)] == [(10.0, 1)] * 3
    assert got[15] == (7.5, 2) and got[16] == (5.0, 1)

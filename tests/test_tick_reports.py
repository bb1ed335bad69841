"""Tick-log reports over the landed tables against pure-Python brute force."""

import datetime as dt
from collections import defaultdict

import pytest

from tickbars.plans import landed, ticks as P

import pyref


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request):
    return request.getfixturevalue("small_dir" if request.param == "small" else "odd_dir")


@pytest.fixture(scope="module")
def log_rows(spark, data):
    return [r.asDict() for r in landed.tick_log(spark, data, topic=None).collect()]


@pytest.fixture(scope="module")
def ticks(log_rows):
    return pyref.usable_ticks(log_rows)


def windows_of(t):
    minute = t.replace(second=0, microsecond=0)
    return [minute - dt.timedelta(minutes=k) for k in range(5)]


def test_moving_average(spark, data, ticks):
    groups = defaultdict(list)
    for t in ticks:
        for start in windows_of(t["event_time"]):
            groups[(t["symbol"], start)].append(t["price"])
    expect = [(s, w, w + dt.timedelta(minutes=5), sum(p) / len(p), len(p)) for (s, w), p in groups.items()]
    pyref.assert_same_rows([tuple(r) for r in P.moving_average(spark, data).collect()], expect, 2)


def test_tick_daily_rollup(spark, data, ticks):
    groups = defaultdict(list)
    for t in ticks:
        groups[(t["symbol"], t["event_time"].date())].append(t["price"])
    expect = [(s, d, sum(p) / len(p), max(p), min(p), len(p)) for (s, d), p in groups.items()]
    pyref.assert_same_rows([tuple(r) for r in P.tick_daily_rollup(spark, data).collect()], expect, 2)


def test_latest_tick_price_and_dedup(spark, data, ticks):
    latest = {}
    for t in ticks:
        k = (t["event_time"], t["msg_id"])
        if t["symbol"] not in latest or k > latest[t["symbol"]][0]:
            latest[t["symbol"]] = (k, t)
    expect = [(s, t["event_time"], t["price"], t["msg_id"]) for s, (_, t) in latest.items()]
    pyref.assert_same_rows([tuple(r) for r in P.latest_tick_price(spark, data).collect()], expect, 1)
    groups = defaultdict(list)
    for t in ticks:
        groups[(t["symbol"], t["event_time"], t["price"])].append(t["msg_id"])
    expect = [(*k, min(v), len(v)) for k, v in groups.items()]
    pyref.assert_same_rows([tuple(r) for r in P.tick_dedup(spark, data).collect()], expect, 3)


def test_minute_bars(spark, data, ticks):
    groups = defaultdict(list)
    for t in ticks:
        groups[(t["symbol"], t["event_time"].replace(second=0, microsecond=0))].append(t)
    expect = []
    for (s, m), ts in groups.items():
        first = min(ts, key=lambda t: (t["event_time"], t["msg_id"]))
        last = max(ts, key=lambda t: (t["event_time"], t["msg_id"]))
        prices = [t["price"] for t in ts]
        expect.append((s, m, first["price"], max(prices), min(prices), last["price"], len(ts)))
    pyref.assert_same_rows([tuple(r) for r in P.tick_minute_bars(spark, data).collect()], expect, 2)


def test_late_tick_audit(spark, data, ticks):
    ordered = sorted(ticks, key=lambda t: (t["log_time"].replace(tzinfo=None), t["msg_id"]))
    newest, expect = None, []
    for t in ordered:
        log_time = t["log_time"].replace(tzinfo=None)
        if newest is not None:
            watermark = newest - dt.timedelta(minutes=2)
            if t["event_time"] < watermark:
                expect.append((t["msg_id"], t["symbol"], t["event_time"], log_time, watermark,
                               (watermark - t["event_time"]).total_seconds()))
        if t["event_time"] <= log_time:
            newest = t["event_time"] if newest is None else max(newest, t["event_time"])
    got = [tuple(r) for r in P.late_tick_audit(spark, data).collect()]
    pyref.assert_same_rows(got, expect, 1)


def test_clock_skew_and_repeats(spark, data, ticks):
    expect = [(t["msg_id"], t["symbol"]) for t in ticks if t["event_time"] > t["log_time"].replace(tzinfo=None)]
    got = [tuple(r)[:2] for r in P.clock_skew_ticks(spark, data).collect()]
    assert sorted(got) == sorted(expect)
    by_symbol = defaultdict(list)
    for t in ticks:
        by_symbol[t["symbol"]].append(t)
    expect = []
    for s, ts in by_symbol.items():
        distinct = {(t["event_time"], t["price"]) for t in ts}
        seen, same = set(), 0
        for t in sorted(ts, key=lambda t: t["msg_id"]):
            same += t["value"] in seen
            seen.add(t["value"])
        expect.append((s, len(ts), len(distinct), len(ts) - len(distinct), same))
    pyref.assert_same_rows([tuple(r) for r in P.tick_repeat_report(spark, data).collect()], expect, 1)


def test_decode_and_quarantine_partition_the_log(spark, data, log_rows, ticks):
    decoded = {r["msg_id"]: r for r in P.tick_log_decode(spark, data).collect()}
    price_ticks = [r for r in log_rows if r["topic"] == "price_ticks"]
    assert len(decoded) == len(price_ticks)
    for r in price_ticks:
        text, _ = pyref.decode(r["value"])
        is_tick, symbol, price, event = pyref.tick(r["value"])
        d = decoded[r["msg_id"]]
        assert (d["is_tick"], d["raw"]) == (is_tick, text), r["msg_id"]
        if is_tick:
            assert (d["symbol"], d["event_time"]) == (symbol, event) and pyref.close(d["price"], price)
    quarantined = {r["msg_id"] for r in P.tick_quarantine(spark, data).collect()}
    usable = {t["msg_id"] for t in ticks}
    assert not quarantined & usable
    assert quarantined | usable == {r["msg_id"] for r in price_ticks}


def test_partition_report_and_range_read(spark, data, log_rows):
    msgs = [r for r in log_rows if r["topic"] == "price_ticks"]
    by_part = defaultdict(list)
    for r in msgs:
        by_part[r["partition"]].append(r)
    expect = []
    for p, rs in by_part.items():
        offs = [r["offset"] for r in rs]
        expect.append((p, len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(rs),
                       min(r["timestamp"] for r in rs).replace(tzinfo=None),
                       max(r["timestamp"] for r in rs).replace(tzinfo=None),
                       sum(r["value"] is None for r in rs)))
    pyref.assert_same_rows([tuple(r) for r in P.tick_log_partition_report(spark, data).collect()], expect, 1)
    lo, hi = dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11)
    expect = sorted((r["partition"], r["offset"]) for r in msgs if lo <= r["timestamp"].replace(tzinfo=None) < hi)
    got = sorted((r[0], r[1]) for r in P.tick_log_range_read(spark, data).collect())
    assert got == expect

"""More reports against brute force, and streams against their batch equivalents."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tickbars.plans import bronze, feeds, landed, quotes, ticks as P
from tickbars.streaming import quotes as SQ

import pyref
from test_bar_quote_reports import csv_rows, json_records


@pytest.fixture(scope="module")
def log_ticks(spark, small_dir):
    return pyref.usable_ticks([r.asDict() for r in landed.tick_log(spark, small_dir, topic=None).collect()])


def same_df(a, b):
    a, b = a.cache(), b.cache()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_coverage_and_variants(spark, small_dir, log_ticks):
    feeds_rows = [("tick", t["symbol"], t["event_time"].date()) for t in log_ticks]
    feeds_rows += [("csv", r["symbol"], r["event_timestamp"].date() if r["event_timestamp"] else None)
                   for r in csv_rows(spark, small_dir) if r["line_no"] > 1]
    feeds_rows += [("json", r["symbol"], r["date"]) for r in json_records(spark, small_dir)]
    counts = defaultdict(Counter)
    for feed, s, d in feeds_rows:
        if s is not None and d is not None:
            counts[(s, d)][feed] += 1
    expect = [(s, d, c["tick"], c["csv"], c["json"]) for (s, d), c in counts.items()]
    pyref.assert_same_rows([tuple(r) for r in feeds.symbol_day_coverage(spark, small_dir).collect()], expect, 2)
    spell = Counter((s.strip().upper(), s, f) for f, s, _ in feeds_rows if s is not None)
    by_canon = defaultdict(set)
    for c, s, _ in spell:
        by_canon[c].add(s)
    expect = [(c, s, f, n) for (c, s, f), n in spell.items() if len(by_canon[c]) >= 2]
    got = [tuple(r) for r in feeds.symbol_variant_report(spark, small_dir).collect()]
    assert sorted(got) == sorted(expect)


def test_landing_lag_quantiles_within_rank_tolerance(spark, small_dir, log_ticks):
    lags = defaultdict(list)
    for t in log_ticks:
        log_time = t["log_time"].replace(tzinfo=None)
        if t["event_time"] <= log_time:
            lags[log_time.date()].append((log_time - t["event_time"]).total_seconds())
    got = {r["date"]: r for r in P.tick_landing_lag_quantiles(spark, small_dir).collect()}
    assert set(got) == set(lags)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        assert got[day]["n_ticks"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[day][col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (day, col)


def test_merge_upsert_keeps_the_last_line(spark, small_dir):
    last = {}
    for r in sorted((r for r in csv_rows(spark, small_dir) if r["line_no"] > 1),
                    key=lambda r: (r["source_file"].encode(), r["line_no"])):
        if r["symbol"] is not None and r["event_timestamp"] is not None:
            last[(r["symbol"], r["event_timestamp"])] = (r["open"], r["high"], r["low"], r["close"])
    expect = [(*k, *v) for k, v in last.items()]
    pyref.assert_same_rows([tuple(r) for r in bronze.bronze_merge_upsert(spark, small_dir).collect()], expect, 2)


def test_bar_moving_average(spark, small_dir):
    groups = defaultdict(list)
    for r in csv_rows(spark, small_dir):
        if r["line_no"] > 1 and None not in (r["symbol"], r["close"], r["event_timestamp"]):
            minute = r["event_timestamp"].replace(second=0, microsecond=0)
            for k in range(5):
                groups[(r["symbol"], minute - dt.timedelta(minutes=k))].append(r["close"])
    expect = [(s, w, w + dt.timedelta(minutes=5), sum(c) / len(c), len(c)) for (s, w), c in groups.items()]
    pyref.assert_same_rows([tuple(r) for r in bronze.bar_moving_average(spark, small_dir).collect()], expect, 2)


def test_published_and_republished_ticks(spark, small_dir, log_ticks):
    responses = [r.asDict() for r in landed.quote_responses(spark, small_dir).collect()]
    expect = sorted((r["ticker"], c, t) for r in responses for ok, c, t, _ in [pyref.quote(r["body"])] if ok)
    got = quotes.tick_publish(spark, small_dir).collect()
    assert sorted((r["symbol"], r["price"], r["timestamp"]) for r in got) == expect
    expect = {(t["symbol"], t["event_time"], t["price"]) for t in log_ticks}
    got = [(r["symbol"], r["event_time"], r["price"]) for r in P.tick_republish_clean(spark, small_dir).collect()]
    assert len(got) == len(expect) and set(got) == expect


def test_tick_flow_end_to_end(spark, small_dir):
    responses = [r.asDict() for r in landed.quote_responses(spark, small_dir).collect()]
    quotes_ = [(r["ticker"], c, t) for r in responses for ok, c, t, _ in [pyref.quote(r["body"])] if ok]
    newest = max(t for _, _, t in quotes_)
    groups = defaultdict(list)
    for s, c, t in quotes_:
        minute = pyref.EPOCH + dt.timedelta(seconds=t - t % 60)
        for k in range(5):
            groups[(s, minute - dt.timedelta(minutes=k))].append(c)
    cutoff = pyref.EPOCH + dt.timedelta(seconds=newest - 120)
    expect = [(s, w, w + dt.timedelta(minutes=5), sum(p) / len(p), len(p)) for (s, w), p in groups.items()
              if w + dt.timedelta(minutes=5) <= cutoff]
    pyref.assert_same_rows([tuple(r) for r in SQ.tick_end_to_end(spark, small_dir).collect()], expect, 2)


def test_feed_close_drift(spark, small_dir):
    csv_close, json_close = defaultdict(list), defaultdict(list)
    for r in csv_rows(spark, small_dir):
        if r["line_no"] > 1 and None not in (r["symbol"], r["event_timestamp"], r["close"]):
            csv_close[(r["symbol"], r["event_timestamp"].date())].append(r["close"])
    for r in json_records(spark, small_dir):
        if None not in (r["symbol"], r["date"], r["close"]):
            json_close[(r["symbol"], r["date"])].append(r["close"])
    expect = []
    for k in set(csv_close) & set(json_close):
        c, j = sum(csv_close[k]) / len(csv_close[k]), sum(json_close[k]) / len(json_close[k])
        expect.append((*k, c, j, len(csv_close[k]), len(json_close[k]), j - c, (j - c) / c if c else None))
    pyref.assert_same_rows([tuple(r) for r in feeds.feed_close_drift(spark, small_dir).collect()], expect, 2)


def test_quote_staleness_report(spark, small_dir):
    ages = defaultdict(list)
    for r in landed.quote_responses(spark, small_dir).collect():
        ok, _, t, _ = pyref.quote(r["body"])
        if ok and t > 0:
            asked = r["requested_at"].replace(tzinfo=None)
            ages[(r["ticker"], asked.date())].append((asked - pyref.EPOCH).total_seconds() - t)
    got = {(r[0], r[1]): r for r in quotes.quote_staleness_report(spark, small_dir).collect()}
    assert set(got) == set(ages)
    for k, values in ages.items():
        values.sort()
        row = got[k]
        assert row["n_quotes"] == len(values) and pyref.close(row["max_age_seconds"], values[-1], 1e-6)
        for q, col in ((0.5, "p50_age_seconds"), (0.95, "p95_age_seconds")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


def test_display_lines_over_the_log(spark, small_dir):
    from decimal import Decimal as _D
    lines = {r["msg_id"]: (r["route"], r["line"]) for r in P.tick_console(spark, small_dir).collect()}
    for r in landed.tick_log(spark, small_dir, topic=None).collect():
        if r["topic"] != "price_ticks":
            continue
        text, doc = pyref.decode(r["value"])
        is_tick = isinstance(doc, dict) and all(k in doc for k in ("symbol", "price", "timestamp"))
        route, line = lines[r["msg_id"]]
        if not is_tick:
            assert route == "raw" and line.startswith("Received: ")
            if text is not None:
                assert line == "Received: " + text
            continue
        s = doc["symbol"] if isinstance(doc["symbol"], str) else "None" if doc["symbol"] is None else str(doc["symbol"])
        p = repr(float(doc["price"])) if pyref.is_number(doc["price"]) else "None"
        t = doc["timestamp"]
        if pyref.is_number(t):
            t = format(_D(t), "f")
            t = t.rstrip("0").rstrip(".") if "." in t else t
        else:
            t = "None"
        assert (route, line) == ("tick", f"RECEIVED: {s} | ${p} | TS: {t}"), r["msg_id"]


def test_tick_bar_reconcile(spark, small_dir, log_ticks):
    groups = defaultdict(list)
    for t in log_ticks:
        groups[(t["symbol"], t["event_time"].replace(second=0, microsecond=0))].append(t)
    bars = {}
    for r in sorted(csv_rows(spark, small_dir), key=lambda r: (r["source_file"].encode(), r["line_no"])):
        if r["line_no"] > 1 and r["symbol"] is not None and r["event_timestamp"] is not None:
            bars[(r["symbol"], r["event_timestamp"])] = r
    expect = []
    for k, ts in groups.items():
        if k not in bars:
            continue
        first = min(ts, key=lambda t: (t["event_time"], t["msg_id"]))
        last = max(ts, key=lambda t: (t["event_time"], t["msg_id"]))
        prices = [t["price"] for t in ts]
        b = bars[k]
        expect.append((*k, len(ts), first["price"], max(prices), min(prices), last["price"],
                       b["open"], b["high"], b["low"], b["close"],
                       None if b["close"] is None else last["price"] - b["close"]))
    got = [tuple(r) for r in feeds.tick_bar_reconcile(spark, small_dir).collect()]
    pyref.assert_same_rows(got, expect, 2)

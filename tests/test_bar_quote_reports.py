"""Bar and quote reports over the landed tables against pure-Python brute force."""

import csv
import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tickbars.plans import bronze, landed, quotes as PQ

import pyref

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request):
    return request.getfixturevalue("small_dir" if request.param == "small" else "odd_dir")


def iso(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def price(text):
    return float(text) if text is not None and NUMBER.match(text) else None


def csv_rows(spark, data):
    out = []
    for r in landed.csv_lines(spark, data).collect():
        fields = next(csv.reader([r["line"]])) if r["line"] else []
        vals = fields + [None] * (6 - len(fields))
        vals = [None if v == "" else v for v in vals[:6]]
        out.append(dict(source_file=r["source_file"], line_no=r["line_no"], line=r["line"], n_fields=len(fields),
                        symbol=vals[0], event_timestamp=iso(vals[1]),
                        open=price(vals[2]), high=price(vals[3]), low=price(vals[4]), close=price(vals[5])))
    return out


def test_bronze_rollup_and_file_report(spark, data):
    rows = csv_rows(spark, data)
    body = [r for r in rows if r["line_no"] > 1]
    groups = defaultdict(list)
    for r in body:
        groups[(r["symbol"], r["event_timestamp"].date() if r["event_timestamp"] else None)].append(r)
    expect = []
    for k, rs in groups.items():
        closes = [r["close"] for r in rs if r["close"] is not None]
        highs = [r["high"] for r in rs if r["high"] is not None]
        lows = [r["low"] for r in rs if r["low"] is not None]
        expect.append((*k, sum(closes) / len(closes) if closes else None, max(highs, default=None),
                       min(lows, default=None), len(rs)))
    pyref.assert_same_rows([tuple(r) for r in bronze.bronze_daily_rollup(spark, data).collect()], expect, 2)
    files = defaultdict(list)
    for r in rows:
        files[r["source_file"]].append(r)
    expect = []
    for f, rs in files.items():
        head = [r for r in rs if r["line_no"] == 1][0]
        b = [r for r in rs if r["line_no"] > 1]
        expect.append((f, head["line"], len(b), sum(r["symbol"] is None for r in b),
                       sum(r["event_timestamp"] is None for r in b),
                       sum(any(r[c] is None for c in ("open", "high", "low", "close")) for r in b),
                       sum(r["n_fields"] > head["n_fields"] for r in b), sum(r["n_fields"] < 6 for r in b)))
    pyref.assert_same_rows([tuple(r) for r in bronze.csv_bar_file_report(spark, data).collect()], expect, 1)


def test_out_of_order_and_sanity(spark, data):
    rows = [r for r in csv_rows(spark, data) if r["line_no"] > 1]
    files = defaultdict(list)
    for r in rows:
        if r["event_timestamp"] is not None:
            files[r["source_file"]].append(r)
    expect = []
    for f, rs in files.items():
        latest, n_late, behind = None, 0, 0.0
        for r in sorted(rs, key=lambda r: r["line_no"]):
            if latest is not None and latest > r["event_timestamp"]:
                n_late += 1
                behind = max(behind, (latest - r["event_timestamp"]).total_seconds())
            latest = r["event_timestamp"] if latest is None else max(latest, r["event_timestamp"])
        expect.append((f, len(rs), n_late, behind))
    pyref.assert_same_rows([tuple(r) for r in bronze.csv_out_of_order_bars(spark, data).collect()], expect, 1)
    expect = []
    for r in rows:
        o, h, lo, c = r["open"], r["high"], r["low"], r["close"]
        if None in (o, h, lo, c):
            continue
        flags = sorted(n for n, bad in [("high_below_low", h < lo), ("open_outside", o > h or o < lo),
                                        ("close_outside", c > h or c < lo),
                                        ("negative", min(o, h, lo, c) < 0)] if bad)
        if flags:
            expect.append((r["source_file"], r["line_no"], flags))
    got = [(r["source_file"], r["line_no"], list(r["flags"])) for r in bronze.bar_sanity_check(spark, data).collect()]
    assert sorted(got) == sorted(expect)


def json_records(spark, data):
    out = []
    for r in landed.json_lines(spark, data).collect():
        line = r["line"]
        if not line.strip():
            continue
        try:
            doc = json.loads(line, parse_float=Decimal)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            doc = {}
        ts = doc.get("timestamp")
        num = lambda v: float(v) if pyref.is_number(v) else None
        out.append(dict(symbol=doc.get("symbol") if isinstance(doc.get("symbol"), str) else None,
                        date=(iso(ts).date() if isinstance(ts, str) and iso(ts) else None),
                        close=num(doc.get("close")), high=num(doc.get("high")), low=num(doc.get("low")),
                        volume=num(doc.get("volume"))))
    return out


def test_quote_reports(spark, data):
    responses = [r.asDict() for r in landed.quote_responses(spark, data).collect()]
    classified = [(r, *pyref.quote(r["body"])) for r in responses]
    expect = [(r["response_id"], r["ticker"], reason) for r, ok, _, _, reason in classified if not ok]
    got = [(r["response_id"], r["ticker"], r["reason"]) for r in PQ.quote_failures(spark, data).collect()]
    assert sorted(got) == sorted(expect)
    per = defaultdict(list)
    for r, ok, c, t, reason in classified:
        per[r["ticker"]].append((r, ok, c, t, reason))
    expect, repeats = [], []
    for ticker, rs in per.items():
        qs = sorted([x for x in rs if x[1]], key=lambda x: (x[0]["requested_at"], x[0]["response_id"]))
        expect.append((ticker, len(rs), len(qs), sum(x[2] == 0 for x in qs),
                       *[sum(x[4] == k for x in rs) for k in ("no_response", "not_json", "error", "missing_field")]))
        if qs:
            stale = sum(1 for a, b in zip(qs, qs[1:]) if (a[2], a[3]) == (b[2], b[3]))
            repeats.append((ticker, len(qs), stale, len({x[3] for x in qs})))
    pyref.assert_same_rows([tuple(r) for r in PQ.quote_failure_report(spark, data).collect()], expect, 1)
    pyref.assert_same_rows([tuple(r) for r in PQ.quote_repeat_report(spark, data).collect()], repeats, 1)

"""Reports on candles and trends where SQL does not say it all; prices are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from tickbars.plans import candles, ticks


def test_forecast_beats_the_last_close_and_sees_no_later_price(spark, small_dir):
    closes = candles.priced_candles(spark, small_dir).where("weekday(date) < 5").cache()
    rows = {(r.symbol, r.date): r for r in candles.forecast_closes(closes, "2025-03-24").collect()}
    assert len(rows) >= 50 and all(r.forecast > 0 for r in rows.values())
    error, naive = (np.mean([abs(r[c] - r.close) / r.close for r in rows.values()]) for c in ("forecast", "prev_close"))
    assert error < naive
    cut = dt.date(2025, 3, 26)
    changed = closes.selectExpr("symbol", "date", f"IF(date >= '{cut}', close * 3, close) AS close")
    again = {(r.symbol, r.date): r.forecast for r in candles.forecast_closes(changed, "2025-03-24").collect()}
    assert all(again[k] == pytest.approx(r.forecast, rel=1e-12) for k, r in rows.items() if k[1] <= cut)
    # With nothing to learn from, the last close is the forecast.
    first = closes.agg({"date": "min"}).first()[0]
    assert all(r.forecast == r.prev_close for r in candles.forecast_closes(closes, str(first)).collect())


@pytest.mark.parametrize("tile_symbols", [4, 512])
def test_partners_do_not_depend_on_the_tiles(spark, tile_symbols):
    rng = random.Random(2)
    changes = {s: {d: 1 + rng.gauss(0, 0.01) for d in range(1, 25) if rng.random() < 0.8} for s in (f"S{i}é" for i in range(30))}
    changes["FLAT"] = {d: 1.01 for d in range(1, 25)}
    changes["NEARLY"] = {d: 1.01 + (d == 5) * 1e-7 for d in range(1, 25)}
    changes["SHORT"] = {d: 1 + d / 100 for d in range(1, 8)}
    want = {}
    for a, own in changes.items():
        found = []
        for b, other in changes.items():
            x, y = ([side[d] for d in own if d in other] for side in (own, other))
            if a != b and len(x) >= 10 and len({*x}) > 1 and len({*y}) > 1:
                found.append((-np.corrcoef(x, y)[0, 1], b.encode(), len(x)))
        for rank, (r, b, n) in enumerate(sorted(found)[:5], 1):
            want[a, rank] = (b.decode(), pytest.approx(-r, abs=1e-6), n)
    rows = spark.createDataFrame([(s, d, c) for s, own in changes.items() for d, c in own.items()], "symbol string, day int, change double")
    got = {(r.symbol, r["rank"]): (r.other_symbol, r.correlation, r.n_days) for r in candles.closest_partners(rows, tile_symbols=tile_symbols).collect()}
    assert got == want


@pytest.mark.parametrize("report", [ticks.late_tick_audit])
def test_ordered_scans_shuffle_their_rows_once(spark, small_dir, report):
    result = report(spark, small_dir)
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()

"""Independent pure-Python readings of the feeds, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

EPOCH = dt.datetime(1970, 1, 1)


def is_number(v) -> bool:
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def decode(value):
    """(text, doc) for a payload: text is None for NULL/invalid UTF-8, doc None unless JSON."""
    if value is None:
        return None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    try:
        return text, json.loads(text, parse_float=Decimal)
    except ValueError:
        return text, None


def tick(value):
    """(is_tick, symbol, price, event_time) following the usable-tick rules."""
    _, doc = decode(value)
    if not isinstance(doc, dict) or not all(k in doc for k in ("symbol", "price", "timestamp")):
        return False, None, None, None
    symbol = doc["symbol"] if isinstance(doc["symbol"], str) else None
    price = float(doc["price"]) if is_number(doc["price"]) else None
    ts = doc["timestamp"]
    event = None
    if is_number(ts) and abs(Decimal(ts)) < 10 ** 12:
        micros = int((Decimal(ts) * 1_000_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        event = EPOCH + dt.timedelta(microseconds=micros)
    return True, symbol, price, event


def usable_ticks(log_rows):
    """Usable ticks of topic price_ticks as dicts."""
    out = []
    for r in log_rows:
        if r["topic"] != "price_ticks":
            continue
        is_tick, symbol, price, event = tick(r["value"])
        if is_tick and symbol is not None and price is not None and event is not None:
            out.append(dict(msg_id=r["msg_id"], symbol=symbol, price=price, event_time=event,
                            log_time=r["timestamp"], value=bytes(r["value"])))
    return out


def quote(body):
    """(is_quote, c, t, reason)."""
    if body is None:
        return False, None, None, "no_response"
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return False, None, None, "not_json"
    if is_number(doc.get("c")) and is_number(doc.get("t")):
        return True, float(doc["c"]), int(doc["t"]), None
    if "error" in doc:
        return False, None, None, "error"
    return False, None, None, "missing_field"


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got, expect, key_len):
    """Rows keyed by their first ``key_len`` fields must agree (floats within tolerance)."""
    g = {tuple(r[:key_len]): tuple(r[key_len:]) for r in got}
    e = {tuple(r[:key_len]): tuple(r[key_len:]) for r in expect}
    assert len(g) == len(got), "duplicate keys in result"
    missing, extra = set(e) - set(g), set(g) - set(e)
    assert not missing and not extra, (sorted(missing, key=str)[:5], sorted(extra, key=str)[:5])
    for k, v in e.items():
        assert len(v) == len(g[k]) and all(close(a, b) for a, b in zip(g[k], v)), (k, g[k], v)


def rows(df, *order):
    """Collect a DataFrame as a sorted list of plain tuples."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is not None, x) for x in t))

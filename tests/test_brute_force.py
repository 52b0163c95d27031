"""Operators without reference SQL, checked against plain-Python versions over whole test tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from paths import data_root
from test_decode_brute_force import parse_instant, decode_by_rules
from ticklake.operators import candles as C
from ticklake.operators import decode, encode, metrics, quality, spoofing
from ticklake.sources.tables import Tables

SECOND = 1_000_000


def us(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return round(ts.timestamp() * SECOND)


@pytest.fixture(scope="module")
def feed_rows():
    path = data_root() / "sf0.01" / "tick_feed.parquet"
    return pq.read_table(path).to_pylist()


@pytest.fixture(scope="module")
def decoded(feed_rows):
    out = []
    for r in feed_rows:
        f = decode_by_rules(r["value"])
        if f is not None:
            out.append({"seq": r["seq"], "batch_id": r["batch_id"], "received_at": r["received_at"],
                        "ts": f[0], "symbol": f[1], "price": f[3], "size": f[4], "order_type": f[5]})
    return out


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, str(data_root() / "sf0.01"))


def test_duplicate_messages(tables, feed_rows):
    groups = defaultdict(list)
    for r in feed_rows:
        groups[r["value"]].append(r)
    expected = {
        min(x["seq"] for x in rows): (
            max(x["seq"] for x in rows), len(rows), sum(bool(x["redelivered"]) for x in rows),
            len({x["batch_id"] for x in rows}), decode_by_rules(value) is not None,
        )
        for value, rows in groups.items() if len(rows) > 1
    }
    got = {r.first_seq: (r.last_seq, r.copies, r.redelivered_copies, r.batches, r.decodable)
           for r in quality.duplicate_messages(tables.feed()).collect()}
    assert got == expected and expected


def test_batch_metrics(tables, feed_rows, decoded):
    expected = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in feed_rows:
        expected[r["batch_id"]][0] += 1
    for t in decoded:
        e = expected[t["batch_id"]]
        e[1] += 1
        if t["order_type"] == "CANCEL":
            e[3] += 1
        else:
            e[4].add((us(t["ts"]) // SECOND, t["symbol"]))
    want = {b: (e[0], e[1], e[0] - e[1], e[3], len(e[4])) for b, e in expected.items()}
    got = {r.batch_id: (r.messages, r.accepted, r.rejected, r.cancels, r.candles)
           for r in metrics.batch_metrics(tables.feed()).collect()}
    assert got == want


def test_parse_event_time(tables, feed_rows):
    import json

    want = {}
    for r in feed_rows:
        try:
            obj, _ = json.JSONDecoder().raw_decode(r["value"].decode("utf-8").lstrip(" \t\r\n"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("ts"), str):
            inst = parse_instant(obj["ts"])
            want[r["seq"]] = (obj["ts"], None if inst is None else us(inst))
    got = {r.seq: (r.ts_text, None if r.ts is None else us(r.ts))
           for r in decode.parse_event_time(tables.feed()).collect()}
    assert got == want


def test_candle_upsert_rule_batch_by_batch(tables, decoded):
    state = {}
    for r in pq.read_table(data_root() / "sf0.01" / "candles_1s.parquet").to_pylist():
        state[(us(r["ts_bucket"]), r["symbol"])] = [r["open"], r["high"], r["low"], r["close"], r["volume"], r["tick_count"]]
    by_batch = defaultdict(list)
    for t in decoded:
        if t["order_type"] != "CANCEL":
            by_batch[t["batch_id"]].append(t)
    for b in sorted(by_batch):
        for t in sorted(by_batch[b], key=lambda t: (us(t["ts"]), t["seq"])):
            key = ((us(t["ts"]) // SECOND) * SECOND, t["symbol"])
            p = t["price"]
            if key not in state:
                state[key] = [p, p, p, p, t["size"], 1]
            else:
                s = state[key]
                state[key] = [s[0], max(s[1], p), min(s[2], p), p, s[4] + t["size"], s[5] + 1]
    got = {(us(r.ts_bucket), r.symbol): [r.open, r.high, r.low, r.close, r.volume, r.tick_count]
           for r in C.upsert_candles(tables.candles(), decode.decode_feed(tables.feed())).collect()}
    assert got == state


def test_encoded_text_is_the_wire_format(tables):
    rows = encode.encode_ticks(tables.ticks()).collect()
    ticks = {r["seq"]: r for r in pq.read_table(data_root() / "sf0.01" / "ticks.parquet").to_pylist()}
    import json

    for r in rows:
        t = ticks[r.seq]
        ts = t["ts"].astimezone(timezone.utc)
        want = (
            '{"ts":' + json.dumps(ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "0Z")
            + ',"symbol":' + json.dumps(t["symbol"], ensure_ascii=False)
            + ',"side":' + json.dumps(t["side"], ensure_ascii=False)
            + ',"price":' + str(t["price"].quantize(Decimal("0.0001")))
            + ',"size":' + str(t["size"])
            + ',"order_type":' + json.dumps(t["order_type"], ensure_ascii=False)
            + ',"order_id":' + json.dumps(t["order_id"], ensure_ascii=False) + "}"
        )
        assert r.value == want


def test_order_size_zscore(spark):
    tables = Tables(spark, str(data_root() / "sf0.001"))
    ticks = pq.read_table(data_root() / "sf0.001" / "ticks.parquet").to_pylist()
    per_second = defaultdict(list)
    for t in ticks:
        per_second[(t["symbol"], us(t["ts"]) // SECOND)].append(t["size"])
    got = {r.seq: r for r in spoofing.order_size_zscore(tables.ticks(), 300).collect()}
    for t in ticks:
        sec = us(t["ts"]) // SECOND
        sample = [v for s in range(sec - 300, sec) for v in per_second.get((t["symbol"], s), [])]
        r = got[t["seq"]]
        assert r.window_ticks == len(sample)
        if len(sample) >= 2:
            mean = sum(sample) / len(sample)
            std = math.sqrt(sum((v - mean) ** 2 for v in sample) / len(sample))
            if std > 0:
                assert r.zscore == pytest.approx((t["size"] - mean) / std, rel=1e-6, abs=1e-9)

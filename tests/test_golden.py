"""Golden cases on a nine-tick fixture and on single wire-format messages.

The ticks below are made up for the tests: late and out-of-order rows, a
bucket edge, a second symbol and cancel-only batches separate the three
candle orders and exercise every lookback edge.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticklake import schema
from ticklake.operators import candles as C
from ticklake.operators import decode, encode, lookback, snapshot, stats

D = Decimal


def t(sec: int, micros: int = 0) -> datetime:
    return datetime(2024, 1, 1, 0, 0, sec, micros, tzinfo=timezone.utc)


NINE = [
    (1, 0, t(0, 500000), "AAA", "BUY", D("100.1000"), 10, "LIMIT"),
    (2, 0, t(0, 200000), "AAA", "SELL", D("100.0500"), 20, "MARKET"),
    (3, 0, t(0, 700000), "AAA", "BUY", D("999.0000"), 400, "CANCEL"),
    (4, 0, t(0, 999999), "AAA", "BUY", D("100.2000"), 30, "LIMIT"),
    (5, 0, t(1), "AAA", "SELL", D("100.3000"), 5, "LIMIT"),
    (6, 0, t(0, 400000), "BBB", "BUY", D("50.0000"), 7, "LIMIT"),
    (7, 1, t(0, 100000), "AAA", "SELL", D("99.9000"), 40, "LIMIT"),
    (8, 1, t(1), "AAA", "BUY", D("100.4000"), 6, "MARKET"),
    (9, 2, t(2, 500000), "AAA", "SELL", D("100.0000"), 9, "CANCEL"),
]


@pytest.fixture(scope="module")
def nine(spark):
    rows = [(*r, f"O{r[0]:010d}") for r in NINE]
    return spark.createDataFrame(rows, schema.TICK)


def by_key(df):
    return {(r.ts_bucket, r.symbol): r for r in df.collect()}


def first_second(candles_by_key, symbol):
    return next(r for (b, s), r in candles_by_key.items() if s == symbol and b.second == 0)


@pytest.mark.parametrize(
    "order, open_, close",
    [("event_time", "99.9000", "100.2000"), ("batch", "100.0500", "99.9000"), ("arrival", "100.1000", "99.9000")],
)
def test_three_orders(nine, order, open_, close):
    got = by_key(C.candles(nine, 1, order))
    assert len(got) == 3
    a0 = first_second(got, "AAA")
    assert (a0.open, a0.high, a0.low, a0.close, a0.volume, a0.tick_count) == (
        D(open_), D("100.2000"), D("99.9000"), D(close), 100, 4
    )
    rows = sorted(got.values(), key=lambda r: (r.ts_bucket, r.symbol))
    b = [r for r in rows if r.symbol == "BBB"][0]
    assert (b.open, b.close, b.volume, b.tick_count) == (D("50.0000"), D("50.0000"), 7, 1)
    a1 = [r for r in rows if r.symbol == "AAA" and r.ts_bucket.second == 1][0]
    assert (a1.open, a1.high, a1.low, a1.close, a1.volume, a1.tick_count) == (
        D("100.3000"), D("100.4000"), D("100.3000"), D("100.4000"), 11, 2
    )


def test_cancels_never_reach_candles(nine):
    assert C.candles(nine).agg(F.sum("tick_count")).first()[0] == 7


@pytest.mark.parametrize("order", sorted(C.ORDER_KEYS))
def test_merging_any_split_equals_whole(nine, order):
    whole = by_key(C.candles(nine, 1, order))
    for cut in range(1, 9):
        first = nine.where(F.col("seq") <= cut)
        rest = nine.where(F.col("seq") > cut)
        merged = C.merge_candles(C.partial_candles(first, 1, order), C.partial_candles(rest, 1, order))
        assert by_key(merged.select(*schema.CANDLE_COLUMNS)) == whole


def test_upsert_per_batch_equals_batch_order(spark, nine):
    empty = spark.createDataFrame([], schema.CANDLE)
    state = C.upsert_candles(empty, nine.where("batch_id = 0"))
    state = C.upsert_candles(state, nine.where("batch_id = 1"))
    state = C.upsert_candles(state, nine.where("batch_id = 2"))
    assert by_key(state) == by_key(C.candles(nine, 1, "batch"))


def test_upsert_keeps_stored_open(spark, nine):
    stored_row = (t(0), "AAA", D("100.0000"), D("101.0000"), D("99.0000"), D("100.5000"), 1000, 9)
    stored = spark.createDataFrame([stored_row], schema.CANDLE)
    got = by_key(C.upsert_candles(stored, nine.where("batch_id = 1")))
    a0 = first_second(got, "AAA")
    assert (a0.open, a0.high, a0.low, a0.close, a0.volume, a0.tick_count) == (
        D("100.0000"), D("101.0000"), D("99.0000"), D("99.9000"), 1040, 10
    )
    assert len(got) == 2


def test_lookback_edges(nine):
    as_of = datetime(2024, 1, 1, 0, 1, 0, 500000, tzinfo=timezone.utc)
    series = lookback.candle_series(C.candles(nine), "AAA", 1, as_of).collect()
    assert [r.ts_bucket.second for r in series] == [1]
    s = stats.tick_stats(nine, "AAA", 1, as_of).first()
    assert (s.total_ticks, s.cancels, s.limits, s.markets) == (6, 2, 3, 1)
    assert s.avg_price == pytest.approx(250.0)
    r = stats.cancel_ratio(nine, "AAA", 1, as_of).first()
    assert r.cancel_ratio == pytest.approx(1 / 3) and r.cancel_pct == 33.3


def test_unknown_symbol_gives_zeros(nine):
    as_of = datetime(2024, 1, 1, 0, 1, tzinfo=timezone.utc)
    assert tuple(stats.tick_stats(nine, "ZZZ", 1, as_of).first()) == (0, 0, 0, 0, 0.0)
    snap = snapshot.market_snapshot(C.candles(nine), nine, "ZZZ", 1, as_of).first()
    assert snap.candle_rows == 0 and snap.last_close is None and snap.cancel_ratio == 0.0


@pytest.mark.parametrize("copies", [1, 2])
def test_snapshot_requests_equal_single_snapshots(spark, nine, copies):
    polls = [
        (1, 7, datetime(2024, 1, 1, 0, 1, 0, 500000, tzinfo=timezone.utc), "AAA", 1, 3),
        (2, 7, datetime(2024, 1, 1, 0, 1, 1, tzinfo=timezone.utc), "AAA", 1, 3),
        (3, 8, datetime(2024, 1, 1, 0, 1, tzinfo=timezone.utc), "aaa", 1, 3),
        (4, 8, datetime(2024, 1, 2, 0, 0, tzinfo=timezone.utc), "AAA", 5, 3),
    ]
    requests = spark.createDataFrame(polls, schema.SNAPSHOT_REQUEST)
    candles = C.candles(nine)
    for _ in range(copies - 1):
        # Repeated candle rows, as a candle table with copies of a key holds them.
        candles = candles.unionByName(C.candles(nine))
    got = {r.request_id: r for r in snapshot.answer_snapshot_requests(requests, candles, nine).collect()}
    for rid, _, at, sym, minutes, _ in polls:
        one = snapshot.market_snapshot(candles, nine, sym, minutes, at).first()
        g = got[rid]
        assert (g.candle_rows, g.last_close, g.total_ticks, g.cancels, g.limits, g.markets) == (
            one.candle_rows, one.last_close, one.total_ticks, one.cancels, one.limits, one.markets
        )
        assert g.avg_price == pytest.approx(one.avg_price) and g.cancel_ratio == pytest.approx(one.cancel_ratio)


VALID = '{"ts":"2024-01-01T00:00:00.9999999Z","symbol":"AAA","side":"BUY","price":100.0125,"size":42,"order_type":"LIMIT","order_id":"O0000000001"}'


def variant(**changes) -> str:
    body = VALID
    for key, raw in changes.items():
        import re

        body = re.sub(rf'"{key}":("[^"]*"|[^,}}]*)', f'"{key}":{raw}', body)
    return body


# Made-up message bodies: each changes the valid message in one way.
CASES = [
    (VALID, True),
    (VALID[:-1] + ',"note":"extra"}', True),
    (variant(ts='"2024-01-01T02:00:00.5+02:00"'), True),
    (variant(price="1"), True),
    (variant(price="100.00005"), True),
    (variant(order_type='"STOP"'), True),
    ("  \n" + VALID + "\n", True),
    (VALID + ' {"ts":"x"}', True),
    (variant(size="-5"), True),
    (VALID[:40], False),
    (VALID.replace('"', "'"), False),
    ("", False),
    ("   ", False),
    ("null", False),
    ("[]", False),
    ("42", False),
    ('"tick"', False),
    (variant(side="null"), False),
    (VALID.replace('"side":"BUY",', ""), False),
    (variant(ts='"bad"'), False),
    (variant(ts='"12:00:00"'), False),
    (variant(ts='"2024-01-01"'), False),
    (variant(ts='""'), False),
    (variant(price="100000000"), False),
    (variant(price='"100.0125"'), False),
    (variant(size="2.5"), False),
    (variant(size="2147483648"), False),
    (variant(symbol="42"), False),
]


def test_messages_are_routed(spark):
    rows = [(i, 0, t(0), False, body.encode()) for i, (body, _) in enumerate(CASES)]
    # A made-up body with bytes that are not UTF-8.
    rows.append((len(CASES), 0, t(0), False, b'{"ts":"2024-01-01T00:00:00Z","sy\xff\xfembol":"AAA"}'))
    feed = spark.createDataFrame(rows, schema.FEED)
    ok = {r.seq for r in decode.decode_feed(feed).collect()}
    rejected = {r.seq: r.reason for r in decode.rejected_messages(feed).collect()}
    for i, (body, valid) in enumerate(CASES):
        assert (i in ok) == valid, body
        assert (i in rejected) == (not valid), body
    assert len(CASES) in rejected
    assert all(rejected.values())


def test_decoded_values(spark):
    feed = spark.createDataFrame(
        [(0, 0, t(0), False, VALID.encode()), (1, 0, t(0), False, variant(price="100.00005", ts='"2024-01-01T02:00:00.5+02:00"').encode())],
        schema.FEED,
    )
    got = {r.seq: r for r in decode.decode_feed(feed).collect()}
    assert got[0].ts.replace(tzinfo=None) == datetime(2024, 1, 1, 0, 0, 0, 999999)
    assert got[0].price == D("100.0125") and got[0].size == 42
    assert got[1].price == D("100.0001")
    assert got[1].ts.replace(tzinfo=None) == datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_encode_then_decode_round_trips(spark, nine):
    messages = encode.encode_ticks(nine)
    first = messages.where("seq = 1").first().value
    assert first == '{"ts":"2024-01-01T00:00:00.5000000Z","symbol":"AAA","side":"BUY","price":100.1000,"size":10,"order_type":"LIMIT","order_id":"O0000000001"}'
    feed = messages.join(nine.select("seq", "batch_id"), "seq").select(
        "seq", "batch_id", F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(False).alias("redelivered"), F.col("value").cast("binary").alias("value"),
    )
    back = decode.decode_feed(feed)
    assert sorted(back.collect()) == sorted(nine.collect())


def test_parse_event_time_keeps_bad_text_as_null(spark):
    feed = spark.createDataFrame(
        [(0, 0, t(0), False, variant(ts='"2024-01-01T16:00:00+02:00"').encode()),
         (1, 0, t(0), False, variant(ts='"12:00:00"').encode()),
         (2, 0, t(0), False, b'{"ts":5}')],
        schema.FEED,
    )
    got = {r.seq: r for r in decode.parse_event_time(feed).collect()}
    assert set(got) == {0, 1}
    assert got[0].ts.replace(tzinfo=None) == datetime(2024, 1, 1, 14, 0)
    assert got[1].ts is None and got[1].ts_text == "12:00:00"

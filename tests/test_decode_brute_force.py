"""The decoder against an independent row-by-row implementation of the message rules.

The row-by-row version here uses Python's ``json`` module and ``decimal`` arithmetic
on every message of the test feeds; Spark's result must agree on which
messages are ticks and on every decoded value.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from paths import data_root
from ticklake.operators import decode
from ticklake.sources.tables import Tables

FIELDS = ["ts", "symbol", "side", "price", "size", "order_type", "order_id"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\Z")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_instant(text: str):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0")[:6])
    offset = timedelta(0) if zone == "Z" else (1 if zone[0] == "+" else -1) * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base + timedelta(microseconds=micros) - offset


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def decode_by_rules(value: bytes | None):
    """The tick fields of a valid message, or None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    stripped = text.lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(parse_float=Decimal, parse_int=int, parse_constant=_refuse).raw_decode(stripped)
    except (json.JSONDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    if any(obj.get(k) is None for k in FIELDS):
        return None
    ts, price, size = obj["ts"], obj["price"], obj["size"]
    if not isinstance(ts, str) or parse_instant(ts) is None:
        return None
    if isinstance(price, bool) or not isinstance(price, (int, Decimal)):
        return None
    try:
        p = Decimal(price).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(p) >= Decimal(10) ** 8:
        return None
    if isinstance(size, bool) or not isinstance(size, int) or not INT_MIN <= size <= INT_MAX:
        return None
    if not all(isinstance(obj[k], str) for k in ("symbol", "side", "order_type", "order_id")):
        return None
    return (parse_instant(ts), obj["symbol"], obj["side"], p, size, obj["order_type"], obj["order_id"])


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_row_by_row_version(spark, folder):
    tables_dir = str(data_root() / folder)
    raw = pq.read_table(f"{tables_dir}/tick_feed.parquet", columns=["seq", "value"]).to_pylist()
    expected = {}
    for row in raw:
        fields = decode_by_rules(row["value"])
        if fields is not None:
            expected[row["seq"]] = fields
    feed = Tables(spark, tables_dir).feed()
    got = {
        r.seq: (_utc(r.ts), r.symbol, r.side, r.price, r.size, r.order_type, r.order_id)
        for r in decode.decode_feed(feed).collect()
    }
    assert set(got) == set(expected)
    assert got == expected
    rejected = {r.seq for r in decode.rejected_messages(feed).collect()}
    assert rejected == {row["seq"] for row in raw} - set(expected)

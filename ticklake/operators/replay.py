"""Replaying stored ticks as new feed messages under another course of prices, to rehearse consumers and alarms."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from ticklake.operators.encode import encode_ticks
from ticklake.operators.ordering import in_order, numbered
from ticklake.schema import PRICE
from ticklake.session import written_once

#: The course of the market collapse of 2010-05-06: UTC hour and minute, and the price in thousandths of the opening one.
COLLAPSE = ((13, 30, 1000), (18, 32, 970), (18, 42, 960), (18, 47, 908), (19, 7, 965), (20, 0, 968))


def on_course(price: Column, ts: Column, course: Sequence[tuple[int, int, int]] = COLLAPSE) -> Column:
    """``price`` times the course's factor at the UTC time of day of ``ts``, rounded half up, 1 at least.

    The factor lies on straight lines between the course's points and stays
    constant before the first and after the last. Everything is computed in
    whole numbers, so that no binary fraction decides a rounding.
    """
    at = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    points = [((60 * hour + minute) * 60 * MICROS_PER_SECOND, factor) for hour, minute, factor in course]
    points = [(0, points[0][1]), *points, (MICROS_PER_DAY, points[-1][1])]
    units = (price.cast(PRICE) * F.lit(10_000)).cast("decimal(12,0)")
    result = F.lit(None).cast("long")
    for (start, factor), (end, next_factor) in pairwise(points):
        width = end - start
        weight = (F.lit(factor * width) + (at - F.lit(start)) * F.lit(next_factor - factor)).cast("decimal(18,0)")
        doubled = units * weight * F.lit(2) + F.lit(1000 * width).cast("decimal(18,0)")
        rounded = F.call_function("div", doubled, F.lit(2000 * width).cast("decimal(18,0)"))
        result = F.when((at >= start) & (at < end), rounded).otherwise(result)
    return (F.greatest(result, F.lit(10_000)).cast("decimal(12,0)") / F.lit(10_000)).cast(PRICE)


def replay_ticks(ticks: DataFrame, course: Sequence[tuple[int, int, int]] = COLLAPSE) -> DataFrame:
    """``(seq, value)``: one message per tick in order of time, numbered from 1 without gaps.

    Prices follow ``course``; order ids count up with ``seq``, as those of a
    single producer do. Ticks of one time keep the order of their old ``seq``.
    The sorted ticks are written once, as their numbers depend on how they are
    dealt to ranges.
    """
    placed = numbered(written_once(in_order(ticks, "ts", "seq"), "replay"), 1)
    return encode_ticks(placed.withColumns({
        "seq": F.col("number"),
        "price": on_course(F.col("price"), F.col("ts"), course),
        "order_id": F.concat(F.lit("O"), F.when(F.col("number") < 10**10, F.lpad(F.col("number").cast("string"), 10, "0")).otherwise(F.col("number").cast("string"))),
    }))

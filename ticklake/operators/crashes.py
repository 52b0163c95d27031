"""Sudden price crashes in the candle table, and the orders around them.

A candle is *falling* when its low lies at least 5% below the highest price of
the five minutes before it. Falling candles at most five minutes apart are one
crash. The candle table has one row per second and symbol, so a window over a
symbol's hour, or over its falling candles, is bounded by time, however busy
the symbol is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import floor_time, utc_date

#: Seconds before a candle in which its peak is sought; also the longest pause within a crash.
PEAK_SECONDS = 300
#: A fall of 5% leaves 19 twentieths of the peak.
LEFT, OF = 19, 20
#: Candles are looked at by the hour, each with the end of the hour before.
HOUR = 3600


def falling_candles(candles: DataFrame) -> DataFrame:
    """``(symbol, ts_bucket, low, peak)`` of every candle that is falling."""
    at = F.unix_micros("ts_bucket")
    hour = F.floor(at / F.lit(HOUR * 1_000_000)).cast("long")
    # The last minutes of an hour also belong to the next one, as its past.
    next_hour = F.floor((at + F.lit(PEAK_SECONDS * 1_000_000)) / F.lit(HOUR * 1_000_000)).cast("long")
    dealt = candles.select("symbol", "ts_bucket", "high", "low", at.alias("at"), hour.alias("own"), F.explode(F.array_distinct(F.array(hour, next_hour))).alias("hour"))
    before = Window.partitionBy("symbol", "hour").orderBy("at").rangeBetween(-PEAK_SECONDS * 1_000_000, -1)
    seen = dealt.withColumn("peak", F.max("high").over(before)).where("own = hour")
    return seen.where((F.col("peak") > 0) & (F.col("low") * OF <= F.col("peak") * LEFT)).select("symbol", "ts_bucket", "low", "peak")


def price_crashes(candles: DataFrame) -> DataFrame:
    """One row per crash: symbol, started_at, ended_at, peak, trough, trough_at, fall, recovered_at.

    ``trough`` is the lowest price, ``peak`` the highest one known until then,
    and ``fall`` the share of the peak that was lost. ``recovered_at`` is the
    first later candle that closes less than 5% below the peak, on any day;
    null if there is none. ``candles`` is read several times and should be a
    stored table with one row per key.
    """
    by_time = Window.partitionBy("symbol").orderBy("ts_bucket")
    pause = F.unix_micros("ts_bucket") - F.unix_micros(F.lag("ts_bucket").over(by_time))
    crash = F.sum(F.when(F.col("pause") <= PEAK_SECONDS * 1_000_000, 0).otherwise(1)).over(by_time)
    so_far = F.max("peak").over(Window.partitionBy("symbol", "crash").orderBy("ts_bucket"))
    lowest = F.struct("low", "ts_bucket")
    crashes = (
        falling_candles(candles).withColumn("pause", pause).withColumn("crash", crash).withColumn("so_far", so_far)
        .groupBy("symbol", "crash")
        .agg(F.min("ts_bucket").alias("started_at"), F.max("ts_bucket").alias("ended_at"), F.min_by("so_far", lowest).alias("peak"), F.min(lowest).alias("lowest"))
        .select("symbol", "started_at", "ended_at", "peak", F.col("lowest.low").alias("trough"), F.col("lowest.ts_bucket").alias("trough_at"))
    )

    # The recovery is on the trough's day or on the first later day that closes high enough; only these are searched.
    high_enough = F.col("close") * OF > F.col("peak") * LEFT
    key = ["symbol", "started_at"]
    asked = crashes.select(*key, "peak", "trough_at", utc_date(F.col("trough_at")).alias("trough_day"))
    closes = candles.select("symbol", "ts_bucket", "close", utc_date(F.col("ts_bucket")).alias("day"))
    later = closes.groupBy("symbol", "day").agg(F.max("close").alias("close")).join(asked, "symbol").where((F.col("day") > F.col("trough_day")) & high_enough)
    first_later = later.groupBy(*key, "peak", "trough_at").agg(F.min("day").alias("day"))
    days = asked.withColumnRenamed("trough_day", "day").unionByName(first_later)
    recovered = closes.join(days, ["symbol", "day"]).where((F.col("ts_bucket") > F.col("trough_at")) & high_enough)
    recovered = recovered.groupBy(*key).agg(F.min("ts_bucket").alias("recovered_at"))
    fall = ((F.col("peak") - F.col("trough")).cast("double") / F.col("peak").cast("double")).alias("fall")
    return crashes.join(recovered, key, "left").select(*key, "ended_at", "peak", "trough", "trough_at", fall, "recovered_at")


def crash_order_flow(crashes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Two rows per crash: the orders of its symbol in the five minutes before it, and during it.

    Ticks meet crashes by symbol and stretch of five minutes, so no tick is
    compared with crashes of other times. Phases without ticks have zeros.
    """
    second = lambda column, seconds: F.timestamp_micros(F.unix_micros(column) + F.lit(seconds * 1_000_000))
    phase = lambda name, begin, end: F.struct(F.lit(name).alias("phase"), begin.alias("begin"), end.alias("end"))
    before = phase("before", second("started_at", -PEAK_SECONDS), F.col("started_at"))
    during = phase("during", F.col("started_at"), second("ended_at", 1))
    phases = crashes.select("symbol", "started_at", F.inline(F.array(before, during)))

    stretch = lambda ts: floor_time(ts, PEAK_SECONDS)
    stretches = F.sequence(stretch(F.col("begin")), stretch(F.col("end")), F.expr(f"interval {PEAK_SECONDS} seconds"))
    met = (
        ticks.select("symbol", "ts", "side", "size", "order_type", stretch(F.col("ts")).alias("stretch"))
        .join(phases.withColumn("stretch", F.explode(stretches)), ["symbol", "stretch"])
        .where("ts >= begin and ts < end")
    )
    kind = lambda name: F.count_if(F.col("order_type") == name)
    volume = lambda side: F.sum(F.when((F.col("order_type") != "CANCEL") & (F.col("side") == side), F.col("size").cast("long")))
    counted = met.groupBy("symbol", "started_at", "phase").agg(
        F.count("*").alias("total_ticks"), kind("CANCEL").alias("cancels"), kind("LIMIT").alias("limits"), kind("MARKET").alias("markets"),
        volume("BUY").alias("buy_volume"), volume("SELL").alias("sell_volume"))
    or_zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    ratio = F.coalesce(F.col("cancels") / F.col("total_ticks"), F.lit(0.0)).alias("cancel_ratio")
    return phases.select("symbol", "started_at", "phase").join(counted, ["symbol", "started_at", "phase"], "left").select(
        "symbol", "started_at", "phase", *map(or_zero, ("total_ticks", "cancels", "limits", "markets")), ratio, *map(or_zero, ("buy_volume", "sell_volume")))

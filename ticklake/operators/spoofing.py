"""Spoofing signals: rolling cancel-to-fill ratio, order-size z-scores and alerts.

Rolling windows here are short (seconds to minutes) but a busy symbol trades
all session long, so a window partitioned by symbol alone would hand one task
a hot symbol's whole history. Ticks are first reduced to one row per
``(symbol, second)``; short windows then either fan each second out to the
few seconds whose window it belongs to, or run inside ``(symbol, day)``
partitions (at most 86,400 rows plus a carried-over tail of the previous day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from ticklake.operators.candles import is_cancel

DEFAULT_ZSCORE_WINDOW_S = 300
DEFAULT_ALERT_ZSCORE = 3.0
DEFAULT_ALERT_MIN_LARGE = 2
DEFAULT_ALERT_HORIZON_S = 5


def _second_us(ts):
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(MICROS_PER_SECOND))


def cancel_to_fill_ratio(ticks: DataFrame, window_s: int = 5) -> DataFrame:
    """Per ``(ts_bucket, symbol)`` with ticks: cancels and fills in ``[ts_bucket - (window_s - 1) s, ts_bucket + 1 s)``.

    Fills are all non-cancel ticks. ``ratio`` is cancels over fills, null
    without fills. Each second's counts are added to the ``window_s``
    seconds whose window contains it, then only seconds that have ticks of
    their own are kept.
    """
    per_second = ticks.groupBy("symbol", _second_us(F.col("ts")).alias("sec_us")).agg(
        F.count_if(is_cancel(F.col("order_type"))).alias("cancels"),
        F.count_if(~is_cancel(F.col("order_type"))).alias("fills"),
    )
    fanned = per_second.select(
        "symbol",
        F.explode(F.sequence(F.lit(0), F.lit(window_s - 1))).alias("_lag"),
        "sec_us",
        "cancels",
        "fills",
    ).select(
        "symbol",
        (F.col("sec_us") + F.col("_lag").cast("long") * F.lit(MICROS_PER_SECOND)).alias("target_us"),
        (F.col("_lag") == 0).alias("_own"),
        "cancels",
        "fills",
    )
    rolled = (
        fanned.groupBy("symbol", "target_us")
        .agg(F.sum("cancels").alias("cancels"), F.sum("fills").alias("fills"), F.max("_own").alias("_has_ticks"))
        .where(F.col("_has_ticks"))
    )
    return rolled.select(
        F.timestamp_micros(F.col("target_us")).alias("ts_bucket"),
        "symbol",
        F.col("cancels").cast("long").alias("cancels"),
        F.col("fills").cast("long").alias("fills"),
        F.try_divide(F.col("cancels").cast("double"), F.col("fills").cast("double")).alias("ratio"),
    )


def _day(us):
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def order_size_zscore(ticks: DataFrame, window_s: int = DEFAULT_ZSCORE_WINDOW_S) -> DataFrame:
    """Each tick's size scored against its symbol's sizes in the preceding ``window_s`` seconds.

    The comparison sample is every tick of the same exact symbol whose second
    lies in ``[s - window_s, s)`` for the tick's second ``s`` (earlier seconds
    only, so a burst does not dilute its own score). ``zscore`` is
    ``(size - mean) / stddev`` with the population standard deviation, null
    when the sample has fewer than two ticks or no spread.
    """
    per_second = (
        ticks.groupBy("symbol", _second_us(F.col("ts")).alias("sec_us"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("size").cast("double")).alias("s1"),
            F.sum(F.col("size").cast("double") * F.col("size").cast("double")).alias("s2"),
        )
        .withColumn("day", _day(F.col("sec_us")))
    )
    # A second also serves the windows of every later day that reach back to it.
    window_us = window_s * MICROS_PER_SECOND
    reach = F.sequence(F.lit(1), F.lit(-(-window_us // MICROS_PER_DAY)))
    tail = per_second.withColumn("day", F.explode(F.transform(reach, lambda d: F.col("day") + d))).where(
        F.col("sec_us") >= F.col("day") * F.lit(MICROS_PER_DAY) - F.lit(window_us)
    )
    frame = Window.partitionBy("symbol", "day").orderBy("sec_us").rangeBetween(-window_us, -1)
    rolling = (
        per_second.withColumn("_own", F.lit(True))
        .unionByName(tail.withColumn("_own", F.lit(False)))
        .select(
            "symbol",
            "sec_us",
            "_own",
            F.sum("n").over(frame).alias("w_n"),
            F.sum("s1").over(frame).alias("w_s1"),
            F.sum("s2").over(frame).alias("w_s2"),
        )
        .where(F.col("_own"))
        .drop("_own")
    )
    mean = F.col("w_s1") / F.col("w_n")
    var = F.greatest(F.col("w_s2") / F.col("w_n") - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    scored = ticks.withColumn("sec_us", _second_us(F.col("ts"))).join(rolling, ["symbol", "sec_us"], "left")
    return scored.select(
        "seq",
        "ts",
        "symbol",
        "order_type",
        "size",
        F.coalesce(F.col("w_n"), F.lit(0)).cast("long").alias("window_ticks"),
        mean.alias("mean_size"),
        std.alias("std_size"),
        F.when((F.col("w_n") >= 2) & (std > 0), (F.col("size") - mean) / std).alias("zscore"),
    )


def spoofing_alerts(ticks: DataFrame, zscore: float = DEFAULT_ALERT_ZSCORE, min_large: int = DEFAULT_ALERT_MIN_LARGE,
                    horizon_s: int = DEFAULT_ALERT_HORIZON_S, window_s: int = DEFAULT_ZSCORE_WINDOW_S) -> DataFrame:
    """Seconds in which a symbol saw a burst of large limit orders followed by rapid cancels.

    A large order is a LIMIT tick whose size z-score (see
    :func:`order_size_zscore`) is at least ``zscore``. An alert is raised for
    ``(symbol, alert_second)`` when that second holds at least ``min_large``
    large orders and at least as many of the symbol's cancels follow the last
    of them before ``alert_second + horizon_s``. Columns: ``symbol, alert_second,
    large_orders, large_volume, cancels_after, cancel_share``.
    """
    scored = order_size_zscore(ticks, window_s)
    large = scored.where(
        F.col("order_type").eqNullSafe(F.lit("LIMIT")) & (F.col("zscore") >= F.lit(zscore))
    )
    bursts = (
        large.groupBy("symbol", _second_us(F.col("ts")).alias("sec_us"))
        .agg(F.count(F.lit(1)).alias("large_orders"), F.sum(F.col("size").cast("long")).alias("large_volume"), F.max("ts").alias("last_large"))
        .where(F.col("large_orders") >= F.lit(min_large))
    )
    # Each cancel is offered to the horizon_s seconds that look ahead to it; few of them saw a burst.
    lead = F.sequence(F.lit(0).cast("long"), F.lit(horizon_s - 1).cast("long"))
    second = F.explode(F.transform(lead, lambda s: _second_us(F.col("ts")) - s * F.lit(MICROS_PER_SECOND)))
    cancels = ticks.where(is_cancel(F.col("order_type"))).select("symbol", F.col("ts").alias("cancelled"), second.alias("sec_us"))
    burst = ["symbol", "sec_us", "large_orders", "large_volume"]
    alerts = (
        bursts.join(cancels, ["symbol", "sec_us"])
        .where(F.col("cancelled") > F.col("last_large"))
        .groupBy(*burst).agg(F.count(F.lit(1)).alias("cancels_after"))
        .where(F.col("cancels_after") >= F.col("large_orders"))
    )
    return alerts.select(
        "symbol",
        F.timestamp_micros(F.col("sec_us")).alias("alert_second"),
        "large_orders",
        "large_volume",
        F.col("cancels_after").cast("long").alias("cancels_after"),
        (F.col("cancels_after") / (F.col("cancels_after") + F.col("large_orders"))).alias("cancel_share"),
    )


ALERTS = "symbol string, alert_second timestamp, large_orders long, large_volume long, cancels_after long, cancel_share double, run_id string, alert_date date"


def write_alerts(alerts: DataFrame, path: str, run_id: str) -> None:
    """Appends one run's alerts to a Parquet table partitioned by run and UTC date.

    Each run writes its own ``run_id`` partition, so rerunning the detection
    adds a new run rather than rewriting earlier ones; readers pick a run.
    """
    (
        alerts.withColumn("run_id", F.lit(run_id))
        .withColumn("alert_date", utc_date(F.col("alert_second")))
        .write.mode("append")
        .partitionBy("run_id", "alert_date")
        .parquet(path)
    )

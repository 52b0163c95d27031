"""Dashboard snapshots: the candle summary and order-flow statistics of a symbol.

:func:`market_snapshot` answers one refresh. :func:`answer_snapshot_requests`
answers a whole log of polls at once. Each poll counts every tick and candle
of its symbol at or after its own cutoff (``requested_at - lookback_min``,
no upper bound). Joining polls to ticks on that range would emit every
poll x tick pair of a busy symbol, so the batch version uses suffix sums
instead, split into levels of time units (day, second, millisecond,
microsecond) whose window partitions are all bounded by a constant; each
poll adds one part per level, and nothing is ever paired with individual
ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from ticklake.operators.candles import is_cancel
from ticklake.operators.lookback import DEFAULT_MINUTES, for_symbol, lookback
from ticklake.operators.stats import is_type, percent, ratio
from ticklake.schema import PRICE

SNAPSHOT_COLUMNS = [
    "candle_rows",
    "first_bucket",
    "last_bucket",
    "last_close",
    "total_ticks",
    "cancels",
    "limits",
    "markets",
    "avg_price",
    "cancel_ratio",
    "cancel_pct",
]


def market_snapshot(candles: DataFrame, ticks: DataFrame, symbol: str, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """One row: the candle series summary and tick statistics against one shared ``as_of``.

    Both halves are filtered at the scan, unioned and reduced by a single
    global aggregate, so there is no join. An unknown symbol gives 0, nulls,
    zeros and 0.0.
    """
    if as_of is None:
        from datetime import datetime, timezone

        as_of = datetime.now(timezone.utc)
    none_ts = F.lit(None).cast("timestamp")
    none_px = F.lit(None).cast(PRICE)
    candle_rows = lookback(for_symbol(candles, symbol), "ts_bucket", minutes, as_of).select(
        F.col("ts_bucket"), F.col("close"), F.lit(None).cast("string").alias("order_type"),
        none_px.alias("price"), F.lit(False).alias("is_tick"),
    )
    tick_rows = lookback(for_symbol(ticks, symbol), "ts", minutes, as_of).select(
        none_ts.alias("ts_bucket"), none_px.alias("close"), F.col("order_type"),
        F.col("price"), F.lit(True).alias("is_tick"),
    )
    total = F.count_if(F.col("is_tick"))
    stats = candle_rows.unionByName(tick_rows).agg(
        F.count_distinct("ts_bucket").alias("candle_rows"),
        F.min("ts_bucket").alias("first_bucket"),
        F.max("ts_bucket").alias("last_bucket"),
        F.max_by("close", "ts_bucket").alias("last_close"),
        total.alias("total_ticks"),
        F.count_if(is_type("CANCEL")).alias("cancels"),
        F.count_if(is_type("LIMIT")).alias("limits"),
        F.count_if(is_type("MARKET")).alias("markets"),
        F.coalesce(F.try_divide(F.sum("price").cast("double"), total), F.lit(0.0)).alias("avg_price"),
    )
    return (
        stats.withColumn("cancel_ratio", ratio(F.col("cancels"), F.col("total_ticks")))
        .withColumn("cancel_pct", percent(F.col("cancel_ratio")))
        .select(*SNAPSHOT_COLUMNS)
    )


_MEASURES = ["n", "cancels", "limits", "markets", "psum", "candles"]


def _floor_micros(us, unit: int):
    return us - F.pmod(us, F.lit(unit))


def _zero_measures():
    return [
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("cancels"),
        F.lit(0).cast("long").alias("limits"),
        F.lit(0).cast("long").alias("markets"),
        F.lit(None).cast(PRICE).alias("psum"),
        F.lit(0).cast("long").alias("candles"),
    ]


def _tick_measures():
    return [
        F.lit(1).cast("long").alias("n"),
        is_cancel(F.col("order_type")).cast("long").alias("cancels"),
        is_type("LIMIT").cast("long").alias("limits"),
        is_type("MARKET").cast("long").alias("markets"),
        F.col("price").alias("psum"),
        F.lit(0).cast("long").alias("candles"),
    ]


def _zeroed_lit(m: str):
    return F.lit(0).cast(PRICE) if m == "psum" else F.lit(0).cast("long")


def _zeroed(m: str):
    return F.coalesce(F.col(m), _zeroed_lit(m))


def _after(m: str, partition: Window, order: str):
    """Sum of ``m`` over the rows strictly after this one in ``order``.

    Written as the partition total minus the running sum, both linear in the
    partition size; a frame ending at UNBOUNDED FOLLOWING would be
    re-aggregated for every row.
    """
    running = partition.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(_zeroed(m)).over(partition) - F.sum(_zeroed(m)).over(running)


def _from_here(m: str, partition: Window, order: str):
    """Sum of ``m`` over this row and every row after it in ``order``."""
    before = partition.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.sum(_zeroed(m)).over(partition) - F.coalesce(F.sum(_zeroed(m)).over(before), _zeroed_lit(m))


# Time units of the suffix-sum levels, coarse to fine, in microseconds.
LEVEL_UNITS = (MICROS_PER_DAY, MICROS_PER_SECOND, 1_000, 1)


def _bucket(us, unit: int):
    return us if unit == 1 else _floor_micros(us, unit)


def _level_sums(rows, unit: int):
    """Sums per ``(symbol, bucket)``; a bucket holds at most one candle second below a day.

    ``probe`` marks buckets that hold a poll cutoff: only those rows are
    joined back to the polls once the window has used every row.
    """
    return rows.groupBy("symbol", _bucket(F.col("t_us"), unit).alias("b")).agg(
        *[F.sum(m).alias(m) for m in ["n", "cancels", "limits", "markets", "psum"]],
        F.max("candles").alias("candles"),
        F.max("probe").alias("probe"),
    )


def answer_snapshot_requests(requests: DataFrame, candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per poll: its candle summary and tick statistics.

    Each poll is evaluated as :func:`market_snapshot` with its own symbol
    (exact text), ``lookback_min`` and ``requested_at``. Columns:
    ``request_id, candle_rows, last_close, total_ticks, cancels, limits,
    markets, avg_price, cancel_ratio``.

    A poll's sums over ``t >= cutoff`` are split by time unit: the days after
    the cutoff's day, the seconds after its second within that day, the
    milliseconds after its millisecond within that second, and the
    microseconds from the cutoff on within that millisecond. Each level is
    pre-aggregated and windowed inside its parent bucket, so a window
    partition holds at most 86,400 (seconds), 1,000 (milliseconds) or 1,000
    (microseconds) rows, or one row per day of history, however busy a symbol is.
    """
    probes = requests.select(
        "request_id",
        "symbol",
        (F.unix_micros(F.col("requested_at")) - F.col("lookback_min").cast("long") * F.lit(60 * MICROS_PER_SECOND)).alias("c_us"),
    )
    tick_events = ticks.select("symbol", F.unix_micros(F.col("ts")).alias("t_us"), *_tick_measures())
    candle_events = candles.select(
        "symbol", F.unix_micros(F.col("ts_bucket")).alias("t_us"), *_zero_measures()[:5], F.lit(1).cast("long").alias("candles")
    )
    events = tick_events.unionByName(candle_events).withColumn("probe", F.lit(False))
    probe_points = probes.select("symbol", F.col("c_us").alias("t_us"), *_zero_measures(), F.lit(True).alias("probe"))

    # Seconds over the whole history; days are built from them so that a
    # candle second counts once however many copies the table holds.
    seconds = _level_sums(events.unionByName(probe_points), MICROS_PER_SECOND)
    days = seconds.groupBy("symbol", _bucket(F.col("b"), MICROS_PER_DAY).alias("b")).agg(
        *[F.sum(m).alias(m) for m in _MEASURES], F.max("probe").alias("probe")
    )
    levels = {MICROS_PER_DAY: days, MICROS_PER_SECOND: seconds}
    # Finer levels only inside the seconds and milliseconds that hold a cutoff.
    for unit, parent in ((1_000, MICROS_PER_SECOND), (1, 1_000)):
        wanted = probes.select("symbol", _bucket(F.col("c_us"), parent).alias("p")).distinct()
        inside = events.withColumn("p", _bucket(F.col("t_us"), parent)).join(wanted, ["symbol", "p"], "left_semi").drop("p")
        levels[unit] = _level_sums(inside.unionByName(probe_points), unit)

    joined = probes
    for i, unit in enumerate(LEVEL_UNITS):
        parent = LEVEL_UNITS[i - 1] if i else None
        rows = levels[unit]
        window = Window.partitionBy("symbol") if parent is None else Window.partitionBy("symbol", _bucket(F.col("b"), parent))
        # The finest level includes the cutoff's own microsecond; coarser
        # levels take only the buckets after the cutoff's bucket.
        part = _from_here if unit == 1 else _after
        suffix = rows.select(
            "symbol",
            "probe",
            F.col("b").alias(f"b{i}"),
            *[part(m, window, "b").alias(f"l{i}_{m}") for m in _MEASURES],
        ).where(F.col("probe")).drop("probe")
        joined = joined.withColumn(f"b{i}", _bucket(F.col("c_us"), unit)).join(suffix, ["symbol", f"b{i}"], "left")

    latest = candles.groupBy("symbol").agg(F.max_by("close", "ts_bucket").alias("latest_close"))
    joined = joined.join(latest, "symbol", "left")

    def total(m: str):
        out = _zeroed_lit(m)
        for i in range(len(LEVEL_UNITS)):
            out = out + F.coalesce(F.col(f"l{i}_{m}"), _zeroed_lit(m))
        return out

    candle_rows = total("candles")
    n = total("n")
    return joined.select(
        "request_id",
        candle_rows.cast("long").alias("candle_rows"),
        F.when(candle_rows > 0, F.col("latest_close")).cast(PRICE).alias("last_close"),
        n.alias("total_ticks"),
        total("cancels").alias("cancels"),
        total("limits").alias("limits"),
        total("markets").alias("markets"),
        F.coalesce(F.try_divide(total("psum").cast("double"), n), F.lit(0.0)).alias("avg_price"),
        ratio(total("cancels"), n).alias("cancel_ratio"),
    )

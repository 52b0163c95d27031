"""Order-flow statistics: counts by order type, mean price and cancel ratio.

Every statistic is a conditional count or sum inside one aggregate, so each
result is a single pass with map-side partial aggregation. The mean price is
the exact DECIMAL sum divided by the row count (cancels included), given as a
double; the cancel ratio's denominator is every tick, unknown types included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.time import floor_time, instant, utc_date
from ticklake.operators.candles import is_cancel, order_key
from ticklake.operators.lookback import DEFAULT_MINUTES, symbol_lookback

STATS_COLUMNS = ["total_ticks", "cancels", "limits", "markets", "avg_price"]


def is_type(name: str) -> Column:
    return F.col("order_type").eqNullSafe(F.lit(name))


def flow_aggs() -> list[Column]:
    """total_ticks, cancels, limits, markets and avg_price over the grouped rows."""
    total = F.count(F.lit(1))
    return [
        total.alias("total_ticks"),
        F.count_if(is_type("CANCEL")).alias("cancels"),
        F.count_if(is_type("LIMIT")).alias("limits"),
        F.count_if(is_type("MARKET")).alias("markets"),
        F.coalesce(F.try_divide(F.sum("price").cast("double"), total), F.lit(0.0)).alias("avg_price"),
    ]


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def percent(r: Column) -> Column:
    """A ratio as a percentage to one decimal, halves to even."""
    return F.bround(r * F.lit(100.0), 1)


def tick_stats(ticks: DataFrame, symbol: str, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Exactly one row of order-flow statistics for one symbol's lookback window.

    An empty window (or unknown symbol) gives 0, 0, 0, 0 and 0.0.
    """
    return symbol_lookback(ticks, symbol, minutes, as_of).agg(*flow_aggs())


def with_cancel_ratio(stats: DataFrame) -> DataFrame:
    """Adds ``cancel_ratio`` (cancels over all ticks, 0.0 without ticks) and ``cancel_pct``."""
    r = ratio(F.col("cancels"), F.col("total_ticks"))
    return stats.withColumn("cancel_ratio", r).withColumn("cancel_pct", percent(F.col("cancel_ratio")))


def cancel_ratio(ticks: DataFrame, symbol: str, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """One row: total_ticks, cancels, cancel_ratio and cancel_pct for one symbol's window."""
    return with_cancel_ratio(tick_stats(ticks, symbol, minutes, as_of)).select(
        "total_ticks", "cancels", "cancel_ratio", "cancel_pct"
    )


def tick_stats_by_symbol(ticks: DataFrame, start, end) -> DataFrame:
    """Statistics per exact symbol over ``start <= ts < end``."""
    window = ticks.where((F.col("ts") >= F.lit(instant(start))) & (F.col("ts") < F.lit(instant(end))))
    return (
        window.groupBy("symbol")
        .agg(*flow_aggs())
        .withColumn("cancel_ratio", ratio(F.col("cancels"), F.col("total_ticks")))
    )


def order_type_counts(ticks: DataFrame, width=60) -> DataFrame:
    """Ticks per ``(minute, symbol)`` by order type, with ``other_types`` and ``cancel_ratio``."""
    return (
        ticks.withColumn("minute", floor_time(F.col("ts"), width))
        .groupBy("minute", "symbol")
        .agg(
            F.count(F.lit(1)).alias("total_ticks"),
            F.count_if(is_type("CANCEL")).alias("cancels"),
            F.count_if(is_type("LIMIT")).alias("limits"),
            F.count_if(is_type("MARKET")).alias("markets"),
        )
        .withColumn(
            "other_types", F.col("total_ticks") - F.col("cancels") - F.col("limits") - F.col("markets")
        )
        .withColumn("cancel_ratio", ratio(F.col("cancels"), F.col("total_ticks")))
    )


def daily_ohlcv(ticks: DataFrame) -> DataFrame:
    """Per UTC trading day and exact symbol: OHLC and volume of trades, plus all ticks and cancels.

    Trades are the non-cancel ticks; open and close follow event time
    ``(ts, seq)``. A day of only cancels has null prices and zero volume.
    """
    trade = ~is_cancel(F.col("order_type"))
    key = F.when(trade, order_key("event_time"))
    trade_price = F.when(trade, F.col("price"))
    return (
        ticks.withColumn("trade_date", utc_date(F.col("ts")))
        .groupBy("trade_date", "symbol")
        .agg(
            F.min_by("price", key).alias("open"),
            F.max(trade_price).alias("high"),
            F.min(trade_price).alias("low"),
            F.max_by("price", key).alias("close"),
            F.coalesce(F.sum(F.when(trade, F.col("size").cast("long"))), F.lit(0).cast("long")).alias("volume"),
            F.count_if(trade).alias("trades"),
            F.count(F.lit(1)).alias("total_ticks"),
            F.count_if(is_cancel(F.col("order_type"))).alias("cancels"),
        )
    )


def table_counts(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Two rows, ``('ticks', n)`` and ``('candles_1s', n)``: every stored row counts."""
    return ticks.agg(F.lit("ticks").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        candles.agg(F.lit("candles_1s").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )

"""Ready-made jobs over a folder of tick tables.

Each job takes a SparkSession and the folder holding ``tick_feed``,
``ticks``, ``candles_1s`` and ``snapshot_requests`` (one Parquet table
each), reads what it needs with declared schemas and returns a lazy
DataFrame. Jobs that maintain stores or run streams write under the
session's checkpoint folder and return what they stored, read back.

The dashboard defaults -- symbol QXR, five minutes, and the instants below --
are only defaults; every operator takes them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import candles as candle_ops
from ticklake.operators import decode, encode, lateness, lookback, quality, snapshot, spoofing, stats
from ticklake.sources.tables import Tables

DEFAULT_SYMBOL = "QXR"
DEFAULT_MINUTES = 5
DEFAULT_AS_OF = "2026-03-10T18:00:00Z"
SESSION_START = "2026-03-10T13:30:00Z"
SESSION_END = "2026-03-10T20:00:00Z"
LIVE_AS_OF = "2026-03-11T19:00:00Z"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Candles and buckets


def tick_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored tick with the start of its one-second UTC bucket."""
    return candle_ops.tick_buckets(_t(spark, tables_dir).ticks())


def non_cancel_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks that can enter candles: everything but exactly CANCEL."""
    return candle_ops.exclude_cancels(_t(spark, tables_dir).ticks())


def candles_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second candles of the stored ticks, open and close by event time."""
    ticks = _t(spark, tables_dir).ticks()
    return candle_ops.candles(ticks, 1, "event_time")


def candles_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second candles with open and close by arrival order (seq)."""
    return candle_ops.candles(_t(spark, tables_dir).ticks(), 1, "arrival")


def candles_batch_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second candles as a per-batch consumer with upserts leaves them."""
    ticks = _t(spark, tables_dir).ticks()
    return candle_ops.candles(ticks, 1, "batch")


def candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles of the stored ticks, open and close by event time."""
    ticks = _t(spark, tables_dir).ticks()
    return candle_ops.candles(ticks, 60, "event_time")


def rollup_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored one-second candles rolled up into one-minute candles."""
    return candle_ops.rollup_candles(_t(spark, tables_dir).candles(), 60)


def candle_order_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles whose open or close depends on the order used."""
    ticks = _t(spark, tables_dir).ticks()
    return candle_ops.order_divergence(ticks, 1)


def upserted_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles merged with the feed's accepted ticks (one query, no store)."""
    t = _t(spark, tables_dir)
    return candle_ops.upsert_candles(t.candles(), decode.decode_feed(t.feed()))


# Lookback, statistics and snapshots


def symbol_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One symbol's ticks since the lookback cutoff (no upper bound)."""
    return lookback.symbol_lookback(_t(spark, tables_dir).ticks(), DEFAULT_SYMBOL, DEFAULT_MINUTES, DEFAULT_AS_OF)


def candle_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One symbol's candles since the cutoff, in time order, for the charts."""
    return lookback.candle_series(_t(spark, tables_dir).candles(), DEFAULT_SYMBOL, DEFAULT_MINUTES, DEFAULT_AS_OF)


def tick_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of order-flow statistics for one symbol's lookback window."""
    return stats.tick_stats(_t(spark, tables_dir).ticks(), DEFAULT_SYMBOL, DEFAULT_MINUTES, DEFAULT_AS_OF)


def cancel_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of one symbol's recent ticks that are cancels, ratio and percentage."""
    return stats.cancel_ratio(_t(spark, tables_dir).ticks(), DEFAULT_SYMBOL, DEFAULT_MINUTES, DEFAULT_AS_OF)


def market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard refresh: candle summary and statistics at one as_of."""
    t = _t(spark, tables_dir)
    return snapshot.market_snapshot(t.candles(), t.ticks(), DEFAULT_SYMBOL, DEFAULT_MINUTES, DEFAULT_AS_OF)


def answer_snapshot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged dashboard poll answered at once."""
    t = _t(spark, tables_dir)
    return snapshot.answer_snapshot_requests(t.snapshot_requests(), t.candles(), t.ticks())


def tick_stats_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-flow statistics per symbol over one trading session."""
    return stats.tick_stats_by_symbol(_t(spark, tables_dir).ticks(), SESSION_START, SESSION_END)


def order_type_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks per minute and symbol by order type."""
    return stats.order_type_counts(_t(spark, tables_dir).ticks(), 60)


def daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's trading day: OHLC, volume, trades, all ticks and cancels."""
    ticks = _t(spark, tables_dir).ticks()
    return stats.daily_ohlcv(ticks)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the tick and candle tables."""
    t = _t(spark, tables_dir)
    return stats.table_counts(t.ticks(), t.candles())


# Wire format


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages decoded into typed ticks; invalid messages left out."""
    return decode.decode_feed(_t(spark, tables_dir).feed())


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that cannot become ticks, with a reason."""
    return decode.rejected_messages(_t(spark, tables_dir).feed())


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's ts text and the UTC instant it names."""
    return decode.parse_event_time(_t(spark, tables_dir).feed())


def encode_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks as feed messages in the producer's JSON format."""
    return encode.encode_ticks(_t(spark, tables_dir).ticks())


# Data quality


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical message bodies: redeliveries and producer retries."""
    return quality.duplicate_messages(_t(spark, tables_dir).feed())


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks repeated in every column but seq and batch_id."""
    return quality.duplicate_ticks(_t(spark, tables_dir).ticks())


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that collide once trimmed and upper-cased."""
    return quality.symbol_variants(_t(spark, tables_dir).ticks())


def late_ticks_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, ticks stored after later-timed ticks of earlier batches."""
    return quality.late_ticks_by_symbol(_t(spark, tables_dir).ticks())


def ticks_candles_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and symbol, tick counts and volume against the candle table."""
    t = _t(spark, tables_dir)
    return quality.ticks_candles_reconciliation(t.ticks(), t.candles())


def candle_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles that break a candle law, with the rule."""
    return quality.candle_invariants(_t(spark, tables_dir).candles())


# Lateness and watermarks


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of arrival delay per symbol."""
    return lateness.lateness_quantiles(_t(spark, tables_dir).feed())


def watermark_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks a watermarked candle stream would drop, for several delays."""
    return lateness.watermark_loss(decode.decode_feed(_t(spark, tables_dir).feed()))


# Spoofing signals


def cancel_to_fill_ratio_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling five-second cancel-to-fill ratio per symbol and second."""
    return spoofing.cancel_to_fill_ratio(_t(spark, tables_dir).ticks(), 5)


def order_size_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's size scored against its symbol's recent sizes."""
    return spoofing.order_size_zscore(_t(spark, tables_dir).ticks())


def spoofing_alert_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds with a burst of large limit orders followed by rapid cancels."""
    return spoofing.spoofing_alerts(_t(spark, tables_dir).ticks())

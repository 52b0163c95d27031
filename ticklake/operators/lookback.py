"""Symbol and lookback filters, and the candle series behind the charts.

Both predicates are plain comparisons on stored columns, so Spark pushes
them into the Parquet scan (``PushedFilters``) and skips row groups whose
``symbol`` / time statistics cannot match. The lookback has an inclusive
lower bound and no upper bound.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.time import instant

DEFAULT_MINUTES = 5
SERIES_COLUMNS = ["ts_bucket", "open", "high", "low", "close", "volume", "tick_count"]


def cutoff(as_of, minutes=DEFAULT_MINUTES):
    """The UTC instant ``as_of`` minus ``minutes``."""
    return instant(as_of) - timedelta(minutes=minutes)


def for_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Rows whose ``symbol`` equals ``symbol`` exactly (case, blanks and Unicode matter)."""
    return df.where(F.col("symbol") == F.lit(symbol))


def lookback(df: DataFrame, time_col: str, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Rows with ``time_col >= as_of - minutes``; rows after ``as_of`` are kept.

    ``as_of`` defaults to the current instant. It is a literal, so the bound
    is constant-folded and pushed to the scan; a ``trade_date`` column, as
    the stores have, also gets the matching date bound for partition pruning.
    """
    if as_of is None:
        from datetime import datetime, timezone

        as_of = datetime.now(timezone.utc)
    bound = cutoff(as_of, minutes)
    rows = df.where(F.col(time_col) >= F.lit(bound))
    if "trade_date" in df.columns:
        # Stores partition by UTC date; Spark does not derive this from the time bound.
        rows = rows.where(F.col("trade_date") >= F.lit(bound.date()))
    return rows


def symbol_lookback(ticks: DataFrame, symbol: str, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """One symbol's ticks with ``ts`` in the lookback window, all columns unchanged."""
    return lookback(for_symbol(ticks, symbol), "ts", minutes, as_of)


def candle_series(candles: DataFrame, symbol: str, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """One symbol's candles whose bucket starts at or after the cutoff, in time order.

    The test is on the bucket start, so a cutoff inside a second drops that
    second. Copies of one stored key appear once.
    """
    rows = lookback(for_symbol(candles, symbol), "ts_bucket", minutes, as_of)
    return rows.select(*SERIES_COLUMNS).dropDuplicates(["ts_bucket"]).orderBy("ts_bucket")

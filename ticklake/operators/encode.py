"""Publishing stored ticks as feed messages in the producer's JSON wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.wire import encode_columns


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """``(seq, value)``: one compact JSON object per tick, keys in wire order.

    Decoding ``value`` gives back the seven tick fields exactly; equal ticks
    give equal text. A narrow projection, so it streams as well as it batches.
    """
    return ticks.select(
        "seq",
        encode_columns(
            F.col("ts"), F.col("symbol"), F.col("side"), F.col("price"),
            F.col("size"), F.col("order_type"), F.col("order_id"),
        ).alias("value"),
    )

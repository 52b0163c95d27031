"""Decoding queue messages into typed ticks, and quarantining the rest.

A message is a tick when its body is UTF-8 text that starts (after white
space) with a JSON object holding ``ts, symbol, side, price, size,
order_type, order_id``, none null, with ``ts`` a zoned ISO-8601 string,
``price`` a JSON number that fits DECIMAL(12,4) after rounding half up,
``size`` a JSON integer within INT and the other four JSON strings. Extra
keys and text after the object are ignored; values are kept exactly as sent.

Everything is one narrow projection per message: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import wire
from ticklake.functions.time import parse_instant
from ticklake.schema import TICK_COLUMNS

_TEXT = "_text"
_MSG = "_msg"


def _with_parsed(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds the body text and its one JSON parse as columns, computed once per row.

    The parse is emitted through a one-element ``explode``. Filters on the
    decoded fields then stay above it: Catalyst cannot push a predicate on a
    generator's output below the generator, so it cannot copy ``from_json``
    into every check of the filter and parse each body dozens of times.
    """
    spread = feed.repartition(partitions) if partitions else feed
    with_text = spread.withColumn(_TEXT, wire.body_text(F.col("value")))
    return with_text.select("*", F.explode(F.array(wire.parse_body(F.col(_TEXT)))).alias(_MSG))


def classify_feed(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every feed row with its typed tick fields and ``reason`` (null for a valid tick).

    ``partitions`` spreads a batch feed first, for a source of a few
    unsplittable files whose parsing would otherwise use as few cores.
    """
    parsed = _with_parsed(feed, partitions)
    msg = F.col(_MSG)
    fields = wire.tick_fields(msg)
    return parsed.select(
        *[c for c in feed.columns],
        *[fields[name].alias(name) for name in TICK_COLUMNS if name in fields],
        wire.rejection_reason(F.col("value"), F.col(_TEXT), msg).alias("reason"),
    )


def decode_feed(feed: DataFrame) -> DataFrame:
    """Valid messages as ticks ``(seq, batch_id, ts, symbol, side, price, size, order_type, order_id)``.

    Identical bodies under different ``seq`` stay separate ticks.
    """
    return ticks_of(classify_feed(feed))


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Messages that cannot become ticks, with the raw body and the first failed check."""
    return rejects_of(classify_feed(feed))


def split_malformed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ticks, rejects)`` from one classification of the messages.

    Both outputs read the same classified plan; persist ``feed`` (or the
    classified frame) when both are written, as the ingest job does.
    """
    classified = classify_feed(feed)
    return ticks_of(classified), rejects_of(classified)


def ticks_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*TICK_COLUMNS)


def rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "batch_id", "received_at", "value", "reason"
    )


def parse_event_time(feed: DataFrame) -> DataFrame:
    """``(seq, ts_text, ts)`` for every message that is a JSON object with a string ``ts``.

    ``ts`` is the UTC instant, truncated to microseconds, or null when the
    text is not a full zoned ISO-8601 date-time; other fields are not checked.
    """
    parsed = _with_parsed(feed)
    msg = F.col(_MSG)
    ts_field = msg.getField("ts")
    is_object = msg.isNotNull() & msg.getField(wire.CORRUPT).isNull()
    text = wire.as_string(ts_field)
    return (
        parsed.where(F.col(_TEXT).isNotNull() & is_object & wire.is_json_string(ts_field))
        .select("seq", text.alias("ts_text"))
        .withColumn("ts", parse_instant(F.col("ts_text")))
    )

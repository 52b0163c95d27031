"""Time expressions that never depend on the session time zone.

Buckets and calendar dates are computed from microseconds since the epoch,
so a job gives the same UTC buckets on any cluster, whatever
``spark.sql.session.timeZone`` says. All of these stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Zoned ISO-8601 date-time: date, 'T', time, an optional 1-9 digit fraction and
# either Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def width_micros(width) -> int:
    """Bucket width in microseconds from seconds (int/float) or a timedelta."""
    if isinstance(width, timedelta):
        micros = int(width / timedelta(microseconds=1))
    else:
        micros = int(round(float(width) * MICROS_PER_SECOND))
    if micros <= 0:
        raise ValueError(f"bucket width must be positive, got {width!r}")
    return micros


def floor_time(ts: Column, width=1) -> Column:
    """Start of the UTC bucket of ``width`` seconds holding ``ts``: [start, start + width)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros(width))))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_instant(text: Column) -> Column:
    """UTC instant named by a zoned ISO-8601 text, truncated to microseconds.

    Null unless the text has the full shape (date, time, optional fraction of
    one to nine digits, ``Z`` or an offset) and names a real instant. The
    offset is subtracted, so ``16:00:00+02:00`` is ``14:00:00`` UTC.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.fffffff'Z'`` in UTC with seven fraction digits.

    Built from epoch arithmetic, so the text is UTC whatever the session zone;
    the seventh digit is always 0 because Spark keeps microseconds.
    """
    us = F.unix_micros(ts)
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    days = ((us - of_day) / F.lit(MICROS_PER_DAY)).cast("int")
    secs = (of_day / F.lit(MICROS_PER_SECOND)).cast("long")
    frac = F.pmod(of_day, F.lit(MICROS_PER_SECOND))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit("T"),
        two((secs / 3600).cast("long")),
        F.lit(":"),
        two((F.pmod(secs, F.lit(3600)) / 60).cast("long")),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
        F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
        F.lit("0Z"),
    )


def instant(value) -> datetime:
    """A timezone-aware UTC ``datetime`` from ISO text or a datetime.

    Naive datetimes are taken as UTC. The result can be passed to ``F.lit``
    and means the same instant in any session time zone.
    """
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)

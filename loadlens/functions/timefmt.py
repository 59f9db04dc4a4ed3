"""Time arithmetic on zone-less timestamps.

Every expression here works on TIMESTAMP_NTZ values and never consults the
session time zone, so results do not depend on how the cluster is set up.
"""

from pyspark.sql import Column, functions as F

from loadlens.config import LOCAL_FORMAT



def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")

_LOCAL_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros(us: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", us, _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) seconds."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` width holding ``ts``."""
    width = seconds * 1_000_000
    return from_epoch_micros(F.floor(epoch_micros(ts) / F.lit(width)) * F.lit(width))


def to_utc(local: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` to UTC."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def to_local(utc: Column, zone: str) -> Column:
    """UTC to wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def parse_local(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; anything else (or an impossible date) is NULL."""
    shaped = text.rlike(_LOCAL_SHAPE)
    parsed = F.try_to_timestamp(text, F.lit(LOCAL_FORMAT))
    return F.when(shaped & parsed.isNotNull(), F.to_timestamp_ntz(text, F.lit(LOCAL_FORMAT)))


def parse_utc(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ssZ`` to a zone-less UTC time; anything else is NULL."""
    local = F.regexp_replace(text, "^([0-9-]{10})T([0-9:]{8})Z\\z", "$1 $2")
    return F.when(text.contains("T"), parse_local(local))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime, independent of both the
    driver's clock zone and the session zone (a plain ``lit`` would pass through them)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def compact_stamp(ts: Column) -> Column:
    """``yyyyMMdd_HHmmss`` of a whole-second timestamp, without any zone shift."""
    return F.translate(ts.cast("string"), " -:", "_")

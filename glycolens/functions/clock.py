"""Clock expressions computed from epoch values, so they are UTC whatever the
session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_minute(ts) -> Column:
    """Whole minutes since 1970-01-01 UTC (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_MINUTE)).cast("long")


def minute_ts(ts) -> Column:
    """``ts`` truncated to its UTC minute."""
    return F.timestamp_seconds(epoch_minute(ts) * 60)


def minute_to_ts(minute) -> Column:
    """Timestamp of an epoch minute."""
    return F.timestamp_seconds(_col(minute) * 60)


def epoch_day(ts) -> Column:
    """Whole days since 1970-01-01 UTC."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(epoch_day(ts))


def hour_fraction(ts, with_seconds: bool = True) -> Column:
    """UTC hour of day as a fraction: hour + minute/60 (+ second/3600)."""
    micros = F.unix_micros(_col(ts))
    sod = micros - F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    secs = F.floor(sod / F.lit(1_000_000))
    if with_seconds:
        return secs.cast("double") / F.lit(3600.0)
    return F.floor(secs / F.lit(60)).cast("double") / F.lit(60.0)


def weekday(ts) -> Column:
    """UTC weekday, Monday 0 to Sunday 6."""
    return F.pmod(epoch_day(ts) + F.lit(3), F.lit(7))


def is_weekend(ts) -> Column:
    return weekday(ts) >= 5


def iso_utc(ts) -> Column:
    """ISO 8601 text in UTC: ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``."""
    micros = F.unix_micros(_col(ts))
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    day = F.floor(secs / F.lit(86_400))
    sod = secs - day * F.lit(86_400)
    hh = F.floor(sod / 3600)
    mm = F.floor((sod - hh * 3600) / 60)
    ss = sod - hh * 3600 - mm * 60
    text = F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
         .otherwise(F.lit("")),
        F.lit("+00:00"))
    return F.when(_col(ts).isNotNull(), text)


# ISO 8601 date-time with a mandatory offset (Z or +HH:MM), optional fraction.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_iso_with_offset(text) -> Column:
    """Instant of an ISO 8601 text with an offset; null when it has none or
    does not parse."""
    t = _col(text)
    return F.when(t.rlike(ISO_WITH_OFFSET), t.try_cast("timestamp"))

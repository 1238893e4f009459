"""Epoch-second arithmetic in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# First and last second of years 1 to 9999, as seconds since 1970-01-01 00:00:00 UTC.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc_string(c: Column | str) -> Column:
    """``'yyyy-MM-dd HH:mm:ss'`` in UTC for epoch seconds; null outside years 1 to 9999.

    Built from the UTC day number (a DATE, which carries no zone) and the
    seconds within that day, so the session time zone never enters, not even
    through a daylight-saving gap: 86399 -> ``'1970-01-01 23:59:59'`` everywhere.
    """
    raw = _col(c).cast("bigint")
    # Out-of-range values become null before any arithmetic, so nothing can overflow.
    secs = F.when(raw.between(F.lit(MIN_EPOCH), F.lit(MAX_EPOCH)), raw)
    day = utc_day(secs)
    of_day = secs - day * F.lit(SECONDS_PER_DAY)

    def two_digits(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")).cast("string")
    clock = F.concat_ws(
        ":",
        two_digits(F.floor(of_day / F.lit(3600))),
        two_digits(F.floor(of_day / F.lit(60)) % F.lit(60)),
        two_digits(of_day % F.lit(60)),
    )
    return F.concat(date, F.lit(" "), clock)


def utc_day(c: Column | str) -> Column:
    """Day number since 1970-01-01 in UTC, ``floor(seconds / 86400)``, as a 64-bit integer.

    Divides in decimal arithmetic, so it stays exact for every 64-bit input.
    """
    secs = _col(c).cast("decimal(20,0)")
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def day_span(end: Column | str, start: Column | str) -> Column:
    """UTC calendar days crossed from ``start`` to ``end`` epoch seconds, as a 32-bit integer.

    Counts day boundaries, not elapsed time: start 86399, end 86400 gives 1;
    start 0, end 86399 gives 0. Negative when ``end`` comes first; null when
    either side is null or the result does not fit in 32 bits.
    """
    diff = utc_day(end) - utc_day(start)
    return F.when(diff.between(F.lit(INT32_MIN), F.lit(INT32_MAX)), diff.cast("int"))

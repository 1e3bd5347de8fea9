"""Column expressions shared by the operators.

Every function here returns a Spark ``Column`` built from built-in
expressions only, so it stays inside whole-stage code generation.

Time handling is explicit about zones and never depends on the session
time zone: raw files carry zone-less clock times (``timestamp_ntz``) and
the caller names the zone those clocks were read in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_micros(clock: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less clock time.

    Built from the calendar fields of the value, so no time zone (and no
    daylight-saving gap of the session zone) can shift it.
    """
    c = _col(clock)
    day_micros = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
    hm_micros = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * F.lit(MICROS_PER_SECOND)
    sec_micros = (F.extract(F.lit("SECOND"), c) * MICROS_PER_SECOND).cast("bigint")
    return day_micros + hm_micros + sec_micros


FIXED_UTC_ZONES = ("UTC", "Z", "GMT", "+00:00", "ETC/UTC", "ETC/GMT", "UCT", "ZULU")


def is_utc(zone: str | None) -> bool:
    """True for zone names that mean UTC."""
    return zone is not None and zone.upper() in FIXED_UTC_ZONES


def clock_to_instant(clock: Column | str, zone: str = "UTC", session_zone: str | None = None) -> Column:
    """Turn a zone-less clock time into an instant, reading the clock in ``zone``.

    When the session zone is UTC a plain cast is exact and cheap. Under any
    other session zone the cast would shift clock times that fall into a
    daylight-saving gap of that zone, so the instant is rebuilt from the
    calendar fields instead.
    """
    if is_utc(session_zone):
        instant_if_utc = _col(clock).cast("timestamp")
    else:
        instant_if_utc = F.timestamp_micros(clock_micros(clock))
    if is_utc(zone):
        return instant_if_utc
    return F.to_utc_timestamp(instant_if_utc, zone)


def clock_time(micros: Column) -> Column:
    """The zone-less clock time of :func:`clock_micros`, whatever the session zone."""
    day = F.floor(micros / F.lit(86_400_000_000))
    rem = micros - day * F.lit(86_400_000_000)
    d = F.date_from_unix_date(day.cast("int"))
    secs = ((rem % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.floor(rem / F.lit(3_600_000_000)).cast("int"),
                                F.floor((rem % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"), secs)


def local_micros(instant: Column | str, zone: str = "UTC") -> Column:
    """Microseconds since the epoch of the wall clock in ``zone`` at ``instant``."""
    ts = _col(instant)
    if not is_utc(zone):
        ts = F.from_utc_timestamp(ts, zone)
    return F.unix_micros(ts)


def local_date(instant: Column | str, zone: str = "UTC") -> Column:
    """Calendar day of ``instant`` in ``zone``, independent of the session zone."""
    return F.date_from_unix_date(F.floor(local_micros(instant, zone) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(instant: Column | str, zone: str = "UTC") -> Column:
    """Hour of day (0-23) of ``instant`` in ``zone``."""
    return F.floor(F.pmod(local_micros(instant, zone), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def whole_second_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` after cutting each to whole seconds.

    00:00:00.9 to 00:01:00.1 is one full minute: each end is truncated on its
    own, then subtracted. Negative when ``end`` is earlier; NULL when either is.
    """
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))).cast("double") / F.lit(60.0)


def positive_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when the denominator is above zero, else NULL."""
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den)


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round a double half-up at ``places`` decimals of its decimal value.

    The value is first taken as DECIMAL(38, 8), so binary noise such as
    1.00499999999999989 rounds like the decimal text 1.005. NaN, infinities
    and values too large for the decimal keep their double value.
    """
    x = _col(c)
    as_decimal = x.try_cast("decimal(38,8)")
    return F.coalesce(F.round(as_decimal, places).cast("double"), x)


def nan_to_null(c: Column | str) -> Column:
    """Floating-point NaN becomes NULL; other values are unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


# Blank text: empty, or only Unicode white space (which covers no-break space
# and line/paragraph separators) plus the information separators U+001C-U+001F.
BLANK_PATTERN = r"(?U)\A[\s\x{1c}-\x{1f}]*\z"


def is_blank(c: Column | str) -> Column:
    """True for empty or all-white-space text, NULL for NULL."""
    return _col(c).rlike(BLANK_PATTERN)

"""Epoch-time expressions computed with integer arithmetic.

Day, hour and window bounds are derived from epoch milliseconds directly, so results do not
depend on the session time zone. A zone other than UTC is applied by shifting the instant
by that zone's offset first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def local_millis(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted so that UTC arithmetic on them gives wall time in ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


DAYS_PER_CYCLE = 146_097  # the calendar repeats every 400 years


def _date_text(local: Column, separator: str) -> Column:
    """Year, month and day of an epoch-millisecond time, for any BIGINT."""
    days = F.floor(local / MS_PER_DAY)
    date = F.date_from_unix_date(F.pmod(days, F.lit(DAYS_PER_CYCLE)).cast("int"))
    year = (F.year(date) + 400 * F.floor(days / DAYS_PER_CYCLE)).cast("string")
    year = F.when(F.length(year) < 4, F.lpad(year, 4, "0")).otherwise(year)
    return F.concat_ws(separator, year, F.date_format(date, f"MM{separator}dd"))


def day_text(ms: Column, tz: str = "UTC") -> Column:
    """``yyyyMMdd`` of an epoch-millisecond time."""
    local = local_millis(ms, tz)
    return F.when(local.isNotNull(), _date_text(local, ""))


def hour_text(ms: Column, tz: str = "UTC") -> Column:
    """``HH`` (00 to 23) of an epoch-millisecond time."""
    local = local_millis(ms, tz)
    return F.lpad(F.pmod(F.floor(local / MS_PER_HOUR), 24).cast("string"), 2, "0")


def datetime_text(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch-millisecond time (milliseconds dropped)."""
    local = local_millis(ms, tz)
    date = F.when(local.isNotNull(), _date_text(local, "-"))
    secs = F.pmod(F.floor(local / MS_PER_SECOND), 86400)
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs, 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, 60).cast("string"), 2, "0")
    return F.concat(date, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)


def window_start(t: Column, size: int, offset: int = 0) -> Column:
    """Start of the tumbling window ``[s, s + size)`` holding ``t``, aligned to the epoch."""
    return (t - F.pmod(t - F.lit(offset), F.lit(size))).cast("bigint")


def sliding_window_starts(t: Column, size: int, slide: int) -> Column:
    """Starts of every sliding window ``[s, s + size)``, ``s`` a multiple of ``slide``, holding ``t``.

    The array holds ``ceil(size / slide)`` starts, newest last.
    """
    last = window_start(t, slide)
    n = -(-size // slide)
    return F.filter(
        F.transform(F.sequence(F.lit(n - 1), F.lit(0), F.lit(-1)), lambda i: last - i * F.lit(slide)),
        lambda s: t - s < F.lit(size),
    )


def yyyymmddhhmm_to_millis(col: Column) -> Column:
    """Epoch ms (UTC) of a number written ``yyyyMMddHHmm`` when it is a valid minute, else null."""
    t = col.cast("bigint")
    ymd = F.floor(t / 10_000)
    hh = F.pmod(F.floor(t / 100), 100)
    mi = F.pmod(t, 100)
    parsed = F.try_to_timestamp(ymd.cast("string"), F.lit("yyyyMMdd"))
    days = F.unix_date(F.to_date(parsed))
    ok = (t >= F.lit(100_001_010_000)) & (t <= F.lit(999_912_312_359)) & (hh < 24) & (mi < 60) & parsed.isNotNull()
    return F.when(ok, days.cast("bigint") * MS_PER_DAY + hh * MS_PER_HOUR + mi * 60_000).cast("bigint")

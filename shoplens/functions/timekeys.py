"""Day, hour and minute keys computed from epoch milliseconds.

The keys are computed with integer arithmetic on the epoch value, so they do
not depend on the session time zone and stay inside whole-stage codegen.
``tz`` sets the day boundaries: ``"UTC"``, a fixed offset such as ``"+08:00"``,
or a region such as ``"Europe/Berlin"``, whose days have 23 or 25 hours when its
clocks change.
"""

from __future__ import annotations

import datetime as _dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

_OFFSET = re.compile(r"^(?:UTC)?([+-])(\d{2}):?(\d{2})$")


def tz_offset_ms(tz: str = "UTC") -> int | None:
    """Milliseconds east of UTC for ``"UTC"`` or a fixed offset like ``"+08:00"``; None for a region."""
    if tz in ("UTC", "Z", "+00:00", "GMT"):
        return 0
    m = _OFFSET.match(tz)
    if not m:
        ZoneInfo(tz)  # fails for a name that is no region
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * MS_PER_HOUR + int(m.group(3)) * MS_PER_MINUTE)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)


def _local_ms(ms: Column, tz: str) -> Column:
    off = tz_offset_ms(tz)
    if off is None:
        return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))
    return ms + F.lit(off) if off else ms


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def day_text(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of an epoch-milliseconds column."""
    day_number = F.floor(_local_ms(ms, tz) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number).cast("string")


def hour_text(ms: Column, tz: str = "UTC") -> Column:
    """Zero-padded ``HH`` of an epoch-milliseconds column."""
    return _two_digits(F.floor(F.pmod(_local_ms(ms, tz), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)))


def minute_text(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm`` of an epoch-milliseconds column."""
    minute = F.floor(F.pmod(_local_ms(ms, tz), F.lit(MS_PER_HOUR)) / F.lit(MS_PER_MINUTE))
    return F.concat(day_text(ms, tz), F.lit(" "), hour_text(ms, tz), F.lit(":"), _two_digits(minute))


def day_bounds_ms(day: str, tz: str = "UTC") -> tuple[int, int]:
    """Epoch-millisecond range ``[start, end)`` of a ``yyyy-MM-dd`` day."""
    off = tz_offset_ms(tz)
    zone = ZoneInfo(tz) if off is None else _dt.timezone(_dt.timedelta(milliseconds=off))
    first = _dt.datetime.fromisoformat(day)
    start, end = (round((first + _dt.timedelta(days=n)).replace(tzinfo=zone).timestamp() * 1000) for n in (0, 1))
    return start, end


def utc_days(days: list[str], tz: str = "UTC") -> list[str]:
    """The UTC days that the given days of a zone touch."""
    bounds = (day_bounds_ms(day, tz) for day in days)
    numbers = {n for start, end in bounds for n in range(start // MS_PER_DAY, (end - 1) // MS_PER_DAY + 1)}
    return [(_dt.date(1970, 1, 1) + _dt.timedelta(days=n)).isoformat() for n in sorted(numbers)]


def received_on_days(received_at: Column, days: list[str], tz: str = "UTC",
                     slack_ms: int = 0) -> Column:
    """A predicate on a TIMESTAMP column that keeps rows of the given days.

    It compares the raw column against literal bounds, so Parquet row-group
    statistics prune the scan before any JSON is parsed.
    """
    cond = None
    for day in days:
        start, end = day_bounds_ms(day, tz)
        lo = F.lit(_dt.datetime.fromtimestamp((start - slack_ms) / 1000, _dt.timezone.utc))
        hi = F.lit(_dt.datetime.fromtimestamp((end + slack_ms) / 1000, _dt.timezone.utc))
        part = (received_at >= lo) & (received_at < hi)
        cond = part if cond is None else (cond | part)
    return cond


def previous_day(day: str) -> str:
    """The calendar day before ``day`` (``yyyy-MM-dd``)."""
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


def report_days(day: str | None = None) -> tuple[str, str]:
    """``(today, yesterday)`` for a report; ``day`` defaults to the current UTC date."""
    today = day or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    return today, previous_day(today)

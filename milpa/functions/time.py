"""Time expressions: UTC buckets, report and live-feed time parsing, request windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket origin: Monday 2000-01-03 00:00 UTC, so weekly buckets start on Mondays.
BUCKET_ORIGIN_MICROS = 946_857_600_000_000

BUCKET_WIDTHS = {
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}

# Report wall times are local time of the station network (UTC-6, no daylight saving).
REPORT_TIME_ZONE = "America/Guatemala"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(width: str, ts: Column | str) -> Column:
    """Start of the UTC bucket of ``width`` ('hour', 'day' or 'week') holding ``ts``.

    Computed on epoch microseconds, so the result does not depend on the
    session time zone; weeks are aligned to Monday 2000-01-03 00:00 UTC.
    """
    width_us = BUCKET_WIDTHS[width]
    micros = F.unix_micros(_col(ts))
    offset = F.pmod(micros - F.lit(BUCKET_ORIGIN_MICROS), F.lit(width_us))
    return F.timestamp_micros(micros - offset)


def utc_month(ts: Column | str) -> Column:
    """'yyyy-MM' of an instant's UTC date: the partition value of register tables."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def month_of(value) -> str:
    """'yyyy-MM' (UTC) of a Python bound given as text or datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc)
    return f"{value.year:04d}-{value.month:02d}"


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(86_400_000_000))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal of a datetime or ISO text; without a UTC offset it is read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def check_range(start, end) -> None:
    """Refuse a range whose start lies after its end (Python values only)."""
    def norm(v):
        if isinstance(v, str):
            v = dt.datetime.fromisoformat(v)
        if isinstance(v, dt.datetime) and v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v
    if isinstance(start, Column) or isinstance(end, Column):
        return
    if norm(start) > norm(end):
        raise ValueError(f"start {start} is after end {end}")


_ISO_REPORT = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})\z"
_DMY_REPORT = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{1,2})\z"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_report_time(text: Column | str, zone: str = REPORT_TIME_ZONE) -> Column:
    """Report wall time as a UTC instant, or null.

    Accepts 'yyyy-m-d h:m' (four-digit year) and then 'd/m/yy h:m', with
    unpadded fields allowed. Two-digit years 69-99 are 1969-1999 and 00-68
    are 2000-2068. The wall time is local to ``zone``. An impossible date,
    any other text, empty or null gives null.
    """
    t = _col(text)
    iso = F.try_make_timestamp(
        _part(t, _ISO_REPORT, 1), _part(t, _ISO_REPORT, 2), _part(t, _ISO_REPORT, 3),
        _part(t, _ISO_REPORT, 4), _part(t, _ISO_REPORT, 5), F.lit(0), F.lit(zone))
    yy = _part(t, _DMY_REPORT, 3)
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    dmy = F.try_make_timestamp(
        year, _part(t, _DMY_REPORT, 2), _part(t, _DMY_REPORT, 1),
        _part(t, _DMY_REPORT, 4), _part(t, _DMY_REPORT, 5), F.lit(0), F.lit(zone))
    return (F.when(t.rlike(_ISO_REPORT), iso)
            .when(t.rlike(_DMY_REPORT), dmy))


_LIVE_FECHA = r"^(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})\z"


def fecha_parts(fecha: Column | str) -> Column:
    """[day, month, hour, minute] of a live-feed 'dd-mm hh:mm' text, or null."""
    f = _col(fecha)
    return F.when(f.rlike(_LIVE_FECHA), F.split(f, "[- :]").cast("array<int>"))


def fecha_at_year(parts: Column | str, year: Column) -> Column:
    """Instant (UTC) of ``fecha_parts`` in ``year``; null if that day does not exist."""
    p = _col(parts)
    return F.try_make_timestamp(year, p[1], p[0], p[2], p[3], F.lit(0), F.lit("UTC"))


def received_year(received_at: Column | str) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_date(_col(received_at)))


def infer_year(parts: Column | str, received_at: Column | str) -> Column:
    """Instant of ``fecha_parts`` in UTC, with the year inferred from ``received_at``.

    The year is that of ``received_at`` (UTC); if the result would be later
    than ``received_at`` it is the year before. A day missing from a year
    tried (29 February) gives null, as do null parts.
    """
    rec = _col(received_at)
    year = received_year(rec)
    this_year = fecha_at_year(parts, year)
    return F.when(this_year > rec, fecha_at_year(parts, year - 1)).otherwise(this_year)


MAX_REQUEST_DAYS = 12
INCREMENTAL_LOOKBACK_DAYS = 10


def request_window(start_date=None, end_date=None, as_of=None) -> tuple[dt.date, dt.date]:
    """The date window of an imagery load.

    Either ``start_date`` and ``end_date`` (swapped if reversed) or ``as_of``
    for the incremental load, meaning ``as_of - 10 days`` to ``as_of``. A
    window whose end is more than 12 days after its start is refused.
    """
    def to_date(v):
        if isinstance(v, dt.datetime):
            return v.date()
        if isinstance(v, str):
            return dt.date.fromisoformat(v[:10])
        return v
    if as_of is not None:
        end = to_date(as_of)
        start = end - dt.timedelta(days=INCREMENTAL_LOOKBACK_DAYS)
    else:
        if start_date is None or end_date is None:
            raise ValueError("give start_date and end_date, or as_of")
        start, end = sorted([to_date(start_date), to_date(end_date)])
    if (end - start).days > MAX_REQUEST_DAYS:
        raise ValueError(f"window {start}..{end} spans more than {MAX_REQUEST_DAYS} days")
    return start, end

"""Time expressions: parsing export times, year bounds and local rendering.

Instants stay instants (``timestamp``). Every expression here names its zone
explicitly, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmix.config import DEFAULT_ZONE

# 'YYYY-MM-DDTHH:MM:SS' (or a space for 'T'), optionally followed by 'Z' or an
# offset '+HH:MM' / '-HH:MM'. Surrounding spaces make a text invalid.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"
OFFSETLESS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"

MICROS_PER_SECOND = 1_000_000


def parse_instant(text: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Instant for an ISO 8601 text, null when the text is not one.

    With 'Z' or an offset the text names that instant. Without, it is local
    time in ``zone``: a repeated autumn hour takes the earlier instant and a
    skipped spring time is read with the winter offset (03:30 in a gap that
    starts at 02:00 becomes 01:30 UTC), which is what ``make_timestamp`` does.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    tz = F.when(F.length(text) > 19, F.substring(text, 20, 6)).otherwise(F.lit(zone))
    seconds = F.substring(text, 18, 2).cast("decimal(8,6)")
    made = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, tz
    )
    return F.when(text.rlike(ISO_PATTERN), made)


def is_offsetless(text: Column) -> Column:
    return text.rlike(OFFSETLESS_PATTERN)


def year_bounds(year: int, zone: str = DEFAULT_ZONE) -> tuple[Column, Column]:
    """Local midnight of 1 January of ``year`` and of the next year, in ``zone``."""
    def new_year(y: int) -> Column:
        midnight = [F.lit(v) for v in (y, 1, 1, 0, 0, 0)]
        return F.make_timestamp(*midnight, F.lit(zone))

    return new_year(year), new_year(year + 1)


def in_year(ts: Column, year: int, zone: str = DEFAULT_ZONE) -> Column:
    """True when the instant falls in the calendar year as cut in ``zone``.

    A plain range predicate, so Parquet scans can skip row groups on it.
    """
    lo, hi = year_bounds(year, zone)
    return (ts >= lo) & (ts < hi)


def offset_seconds(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """UTC offset of ``zone`` at the instant, in seconds."""
    local = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return ((local - F.unix_micros(ts)) / MICROS_PER_SECOND).cast("int")


def render_local_iso(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+HH:MM' local time in ``zone`` with its offset.

    The wall clock is built from the local epoch micros as a zone-less
    timestamp, so formatting does not consult the session zone.
    """
    local_micros = F.unix_micros(F.from_utc_timestamp(ts, zone))
    day = F.floor(local_micros / (86_400 * MICROS_PER_SECOND)).cast("int")
    second_of_day = ((local_micros - day.cast("long") * 86_400 * MICROS_PER_SECOND)
                     / MICROS_PER_SECOND).cast("int")
    wall = F.date_from_unix_date(day).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), second_of_day.cast("decimal(18,6)")
    )
    off = offset_seconds(ts, zone)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad((F.abs(off) / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((F.abs(off) % 3600) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), sign, hh, F.lit(":"), mm)

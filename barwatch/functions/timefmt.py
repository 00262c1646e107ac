"""Time text: parsing ISO instants and rendering local wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: date, 'T' or space, time, optional fraction, optional zone.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def parse_instant(text: Column) -> Column:
    """ISO date-time text to a timestamp; text without a zone is UTC. NULL when unparseable.

    The pattern check keeps bare dates and other partial forms, which Spark's
    cast would accept, from passing as instants.
    """
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(text))


def local_time_with_offset(ts: Column, zone: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-clock time in ``zone`` followed by the offset then in force."""
    local = F.from_utc_timestamp(ts, zone)
    offset = F.unix_timestamp(local) - F.unix_timestamp(ts)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.floor(F.abs(offset) / 3600).cast("int")
    minutes = F.floor((F.abs(offset) % 3600) / 60).cast("int")
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.format_string("%s%02d:%02d", sign, hours, minutes))


def iso_seconds(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' in the session zone (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")

"""Time handling: UTC text and ingest stamps.

UTC days, hours and report text are computed from epoch seconds, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _unix_day(col: Column | str) -> Column:
    return F.floor(F.unix_seconds(_c(col)) / F.lit(SECONDS_PER_DAY))


def utc_day(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_unix_day(col).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """The timestamp cut down to its UTC hour."""
    secs = F.unix_seconds(_c(col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_text(col: Column | str) -> Column:
    """Timestamp as report text ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    secs = F.unix_seconds(_c(col))
    day = _unix_day(col)
    sod = secs - day * F.lit(SECONDS_PER_DAY)
    clock = [F.lpad(part.cast("int").cast("string"), 2, "0") for part in (sod / 3600, (sod % 3600) / 60, sod % 60)]
    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "), F.concat_ws(":", *clock))


def parse_timestamp(col: Column | str) -> Column:
    """ISO-8601 text (zone suffix honoured) to a timestamp; NULL when unparsable."""
    return _c(col).try_cast("timestamp")


def ingest_stamp(col: Column | str) -> Column:
    """Store time of a landed document: its fetch time cut to whole seconds."""
    return F.date_trunc("second", _c(col))

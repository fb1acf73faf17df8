"""Time helpers: ISO-8601 parsing, per-row time-zone conversion, calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, time with optional seconds and fraction, optional Z or offset.
ISO_TIME_PATTERN = (
    r"\A(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2})?)(?:\.(\d+))?"
    r"(?:Z|z|[+-]\d{2}(?::?\d{2})?)?\z"
)

# White space trimmed from lookup labels: space, tab, carriage return, line feed.
LABEL_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp_ntz(text: Column | str) -> Column:
    """ISO-8601 text to a zone-less timestamp, keeping the written wall-clock time.

    'T' or a space may separate date and time; the fraction is cut (not
    rounded) to microseconds; a trailing ``Z`` or ``+hh:mm`` offset is
    ignored rather than applied.  Text that is not a real calendar date and
    time gives NULL.
    """
    t = _col(text)
    date = F.regexp_extract(t, ISO_TIME_PATTERN, 1)
    clock = F.regexp_extract(t, ISO_TIME_PATTERN, 2)
    frac = F.substring(F.regexp_extract(t, ISO_TIME_PATTERN, 3), 1, 6)
    normal = F.concat(date, F.lit(" "), clock,
                      F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.when(t.rlike(ISO_TIME_PATTERN), normal.try_cast("timestamp_ntz"))


def local_time(utc_ntz: Column | str, zone: Column | str) -> Column:
    """Wall-clock time in a per-row IANA zone of a UTC time, with daylight saving.

    The session time zone plays no part; a NULL zone gives NULL.
    """
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(utc_ntz))


def day_name(ts: Column | str) -> Column:
    """Three-letter English weekday, Mon..Sun, of the timestamp as it stands."""
    return F.date_format(_col(ts), "EEE")


def hour_of_day(ts: Column | str) -> Column:
    """Hour field 0..23 of the timestamp as it stands."""
    return F.hour(_col(ts))


def load_timestamp() -> Column:
    """The load time cut to whole seconds; one value per query."""
    return F.date_trunc("second", F.current_timestamp())


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Seconds since the epoch of a zone-less time read as UTC, with microseconds."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts)) / F.lit(1_000_000.0)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts))


def trim_label(text: Column | str) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds; keep case."""
    return F.btrim(_col(text), F.lit(LABEL_SPACE))


def utc_instant(local: Column | str, zone: Column | str) -> Column:
    """The UTC time, zone-less, at which clocks in a per-row IANA zone show a local time.

    Where clocks show it twice, the first time counts.  Where they skip it, the
    result is the moment of the jump.
    """
    local, zone = _col(local), _col(zone)
    # For a skipped time this is as long after the jump as the skipped time lies beyond its start.
    found = F.convert_timezone(zone, F.lit("UTC"), local)
    skipped = F.timestamp_diff("MINUTE", local, local_time(found, zone))
    minutes = F.sequence(-skipped, F.lit(0).cast("bigint"))
    jump = F.get(F.filter(F.transform(minutes, lambda m: F.timestamp_add("MINUTE", m, found)),
                          lambda t: local_time(t, zone) >= local), F.lit(0))
    return F.when(skipped > 0, jump).otherwise(found)

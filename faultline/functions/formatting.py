"""Numeric, time and text conversions used by the loaders and the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with 'Z' or a numeric offset below 24:00, optional fraction.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"

# Layout of a UTC time in the text export: "2024-01-02 10:00:00 +0000 UTC".
EXPORT_TIME_ZONE = " +0000 UTC"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a 32-bit float; 0 when the divisor is not positive."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, (n.cast("double") / d).cast("float")).otherwise(F.lit(0.0).cast("float"))


def rfc3339_to_utc(text: str | Column) -> Column:
    """RFC 3339 text ('Z' or +hh:mm/-hh:mm) to a zone-less UTC timestamp in whole seconds.

    Independent of the session time zone: the wall-clock part is parsed as-is
    and the offset is subtracted.  Text that is not RFC 3339, or names a date or
    hour that does not exist, gives NULL.
    """
    t = F.trim(_col(text))
    valid = t.rlike(RFC3339_PATTERN)
    local = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)).try_cast("timestamp_ntz")
    zone = F.regexp_extract(t, r"([Zz]|[+-]\d{2}:\d{2})$", 1)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(
        F.upper(zone) == "Z", F.lit(0)
    ).otherwise(
        sign * (F.substring(zone, 2, 2).try_cast("int") * 3600 + F.substring(zone, 5, 2).try_cast("int") * 60)
    )
    return F.when(valid, F.timestamp_add("SECOND", -offset_seconds, local))


def float_text(value: str | Column) -> Column:
    """Shortest decimal text that reads back to the same 32-bit float.

    '1' for 1.0, '0.8' for 0.8, scientific ('3.3333333e-05') below 1e-4;
    NULL stays NULL.  Tries 1 to 9 significant digits and keeps the first that
    round-trips, then drops trailing zeros.
    """
    v = _col(value).cast("float")
    candidates = []
    for digits in range(1, 10):
        s = F.format_string(f"%.{digits}g", v)
        candidates.append(F.when(s.cast("float") == v, s))
    s = F.coalesce(*candidates)
    # Drop trailing zeros of the fraction (before an exponent, if any).
    s = F.regexp_replace(s, r"(\.\d*?)0+(e|$)", "$1$2")
    s = F.regexp_replace(s, r"\.(e|$)", "$1")
    return F.when(v.isNotNull(), s)


def export_time_text(ts: str | Column) -> Column:
    """A zone-less UTC timestamp in the export's text layout."""
    # Not by date_format, which reads the time in the session's zone.
    return F.concat(F.substring(_col(ts).cast("string"), 1, 19), F.lit(EXPORT_TIME_ZONE))


def text_or_empty(c: str | Column) -> Column:
    """NULL becomes the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less UTC timestamp (any session zone)."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("SECOND", epoch, _col(ts))

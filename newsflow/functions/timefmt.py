"""RFC 3339 timestamps as built-in column expressions.

Messages carry times such as ``2026-03-01T20:00:19.757669-04:00``: a full date
and time, an optional fraction of any length, and ``Z`` or a numeric offset.
Bare dates and other shapes are not RFC 3339 and do not parse. Parsed times are
instants rounded half up to the microsecond. Every step is independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an RFC 3339 date-time: upper-case T and Z, offsets of less than a day.
RFC3339 = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
           r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$")

# The same without what a cast reads differently: more than six fraction digits
# (cut off, not rounded) and offsets of 18 hours or more.
CASTABLE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
            r"(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9])$")

# Zero time of Go's time.Time, which the scraper writes for times never set.
ZERO_TIME = "0001-01-01T00:00:00Z"

# Output pattern: six fraction digits and an explicit offset, always UTC.
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def rfc3339_to_timestamp(s: Column) -> Column:
    """Parse an RFC 3339 string to TIMESTAMP, rounded half up to the microsecond.

    NULL when ``s`` is not an RFC 3339 date-time with valid fields. Nearly all times
    can be cast, which takes much less than reading them field by field.
    """
    return F.when(s.rlike(CASTABLE), s.try_cast("timestamp")).otherwise(_by_fields(s))


def _by_fields(s: Column) -> Column:
    """Any RFC 3339 string as a TIMESTAMP, from its fields."""
    # Impossible dates and times of day, such as hour 24, don't parse.
    local = F.try_to_timestamp(F.concat(F.left(s, F.lit(19)), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    # The seventh digit of the fraction decides how the sixth is rounded.
    fraction = F.rpad(F.regexp_extract(s, r"\.([0-9]{1,7})", 1), 7, "0").cast("long")
    offset = F.regexp_replace(F.regexp_extract(s, "[+-][0-9]{2}:[0-9]{2}$", 0), ":", "")
    minutes = F.when(offset == "", 0).otherwise((offset.cast("int") / 100).cast("int") * 60 + offset.cast("int") % 100)
    micros = F.unix_micros(local) + F.floor((fraction + 5) / 10) - minutes.cast("long") * 60_000_000
    return F.when(s.rlike(RFC3339), F.timestamp_micros(micros))


def rfc3339_valid(s: Column) -> Column:
    """True when ``s`` is an RFC 3339 date-time with valid field ranges."""
    return rfc3339_to_timestamp(s).isNotNull()


def zero_time() -> Column:
    return F.timestamp_micros(F.lit(-62135596800000000))

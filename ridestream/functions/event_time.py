"""Free-form event time text to UTC timestamps.

Accepted forms, after surrounding white space is removed:

* ``YYYY-MM-DD`` then ``T`` or one space, then ``HH:MM:SS``, an optional
  fraction of 1 to 9 digits, then ``Z``, ``+HH:MM``, ``-HH:MM`` or nothing
  (meaning UTC). Digits beyond microseconds are truncated.
* Digits only, however many: milliseconds since 1970-01-01T00:00:00Z; null
  beyond what a timestamp can hold.

Anything else, including impossible dates or times, gives null. The parse is
pure Spark SQL, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?$"
EPOCH_MILLIS_PATTERN = r"^\d+$"
# The last millisecond of the year 9999, where Spark's timestamps end.
LAST_MILLIS = 253_402_300_799_999
WHITE_SPACE = " \t\n\x0b\f\r"


def parse_event_time(text: str | Column) -> Column:
    """The instant named by ``text`` as a timestamp, or null.

    The text is checked by one regular expression and then cast: filters
    repeat this column wherever they use it, so it has to be cheap.
    """
    raw = F.col(text) if isinstance(text, str) else text
    s = F.btrim(raw, F.lit(WHITE_SPACE))
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    iso = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")
    number = s.try_cast("bigint")
    millis = F.timestamp_millis(F.when(number <= LAST_MILLIS, number))
    return (
        F.when(s.rlike(ISO_PATTERN), iso)
        .when(s.rlike(EPOCH_MILLIS_PATTERN), millis)
        .otherwise(F.lit(None).cast("timestamp"))
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

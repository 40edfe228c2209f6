"""Lenient casts from export text to typed values.

Exports carry numbers and dates as text. These casts never fail a job: text
that does not fit gives null, so one bad field never abandons its row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crash dates: month/day/year with a 12-hour clock and AM or PM.
CRASH_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Feed update times: date, 24-hour time, and an optional fraction of 1-6 digits.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# The zone whose wall-clock time the feed reports.
FEED_ZONE = "America/Chicago"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Text to int: trimmed plain decimals truncate toward zero; anything else,
    exponents and values beyond the int range give null.

    Each step rewrites the previous one's result, so the text is referenced
    once and a filter that inlines this expression copies its input once: a
    bare fraction gains a zero integer part, a plain decimal keeps its sign and
    integer part, and what is then not an optional sign and digits is null.
    """
    text = F.trim(_col(c))
    # "$10$2" is group 1, a literal zero, then group 2 (there is no group 10).
    with_whole = F.regexp_replace(text, r"^([+-]?)(\.[0-9]+)$", "$10$2")
    whole = F.regexp_replace(with_whole, r"^([+-]?[0-9]+)(\.[0-9]*)?$", "$1")
    return F.nullif(F.regexp_extract(whole, r"^([+-]?[0-9]+)$", 1), F.lit("")).try_cast("int")


def lenient_double(c) -> Column:
    """Text to double; text that is not a plain or exponential number gives null."""
    number = F.regexp_extract(_col(c), r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", 0)
    return F.nullif(number, F.lit("")).try_cast("double")


def crash_timestamp(c) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` as a wall-clock time without zone.

    Needs a UTC session (see ``session.prepare``) so that no wall time falls
    into a daylight-saving gap while parsing.
    """
    return F.try_to_timestamp(_col(c), F.lit(CRASH_DATE_FORMAT)).cast("timestamp_ntz")


def crash_year(c) -> Column:
    """Calendar year of a crash date text; null when it does not parse."""
    return F.year(crash_timestamp(c))


def feed_wall_time(c) -> Column:
    """Parse a feed update time into a wall-clock timestamp (session zone UTC)."""
    text = _col(c)
    seconds = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    fraction = F.regexp_extract(text, r"\.([0-9]{1,6})$", 1)
    micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(fraction, 6, "0").cast("long"))
    parsed = F.timestamp_micros(F.unix_micros(seconds) + micros)
    return F.when(text.rlike(FEED_TIME_PATTERN), parsed)


def feed_instant(c, zone: str = FEED_ZONE) -> Column:
    """Feed wall time in ``zone`` to a UTC instant. A wall time that occurs twice
    (autumn clock change) maps to the earlier instant; one that never occurs
    (spring gap) is read with the offset before the change."""
    return F.to_utc_timestamp(feed_wall_time(c), zone)


def local_hour(instant, zone: str = FEED_ZONE) -> Column:
    """Wall-clock hour of an instant in the city (needs a UTC session)."""
    return F.hour(F.from_utc_timestamp(_col(instant), zone))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)

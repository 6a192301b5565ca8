"""Time columns rendered and parsed in an explicit zone.

Nothing here depends on the session time zone: instants are built from epoch
numbers, converted to wall-clock time in the requested zone and rendered from
the wall-clock value's own text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of epoch milliseconds that render as years 0001 to 9999.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_epoch_millis(millis: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds to 'yyyy-MM-dd HH:mm:ss' in zone ``tz``, rounded down."""
    wall_utc = F.timestamp_add("MILLISECOND", _col(millis), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc)
    # The text of a wall-clock value carries no zone; its first 19 characters
    # are the second it falls in, which is rounding down.
    return F.left(wall.cast("string"), F.lit(19))


def format_epoch_seconds(seconds: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds to 'yyyy-MM-dd HH:mm:ss' in zone ``tz``."""
    return format_epoch_millis(_col(seconds) * F.lit(1000), tz)


def parse_datetime(text: Column | str, tz: str = "UTC") -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read in zone ``tz`` to a timestamp instant.

    Text that does not match the pattern exactly, or names an impossible
    date or time, gives null.
    """
    t = _col(text)
    shaped = t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" " + tz)), F.lit(DATETIME_PATTERN + " VV"))
    return F.when(shaped, parsed)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def is_epoch_millis_text(text: Column | str) -> Column:
    """True when text is ASCII digits with an optional sign, nothing else,
    and the number lies within the renderable range."""
    t = _col(text)
    number = t.try_cast("bigint")
    return (
        t.isNotNull()
        & t.rlike(r"\A[+-]?[0-9]+\z")
        & number.isNotNull()
        & number.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    )

"""Parse, format and bucket timestamps. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Bounds of the years 1 to 9999 in epoch microseconds, the range an ISO timestamp can represent.
_FIRST_MICROS = -62_135_596_800 * MICROS_PER_SECOND
_LAST_MICROS = 253_402_300_800 * MICROS_PER_SECOND - 1

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(\d{{4}}-\d\d-\d\d(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?))"
    rf"(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?\z"
)


def _from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        micros.between(_FIRST_MICROS, _LAST_MICROS), F.timestamp_micros(micros)
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[THH:MM[:SS[.fraction]][offset]]``, returning null for any other format.

    The offset defaults to UTC. A plain cast is unsuitable: it accepts a bare year or time of day as a
    timestamp, and rejects a time zone directly after the minutes.
    """
    local_datetime = F.overlay(
        F.lit("0000-00-00T00:00:00"),
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        1,
    )
    parsed_as_utc = F.concat(local_datetime, F.lit("Z")).try_cast("timestamp_ltz")
    offset = F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), F.lit(""))
    offset_minutes = F.coalesce(
        offset.cast("interval hour to minute").cast("bigint"), F.lit(0)
    )
    return _from_epoch_micros(
        F.unix_micros(parsed_as_utc) - offset_minutes * MICROS_PER_MINUTE
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp rounded to microseconds, or null if out of range."""
    return _from_epoch_micros(
        (seconds.try_cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")
    )


def _to_utc_ntz(instant: Column | str) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``, omitting the fraction when it is zero."""
    width = F.when(F.unix_micros(instant) % MICROS_PER_SECOND == 0, 19).otherwise(26)
    padded = F.rpad(_to_utc_ntz(instant).cast("string"), width, "0")
    return F.concat(F.replace(padded, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def utc_day(instant: Column | str) -> Column:
    return _to_utc_ntz(instant).cast("date")


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def floor_to_interval(instant: Column | str, step_micros: int) -> Column:
    """Round the timestamp down to the start of its fixed-length, epoch-aligned interval."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def add_micros(instant: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)

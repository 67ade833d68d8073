"""UTC timestamp, date and hour expressions that do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

_ISO_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Other input returns null.

    The regex is needed because Spark's cast also accepts a bare year, date or time of day.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIME), text_with_zone.try_cast("timestamp"))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert `instant` to a `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    return to_utc_ntz(instant).cast("date")


def date_from_epoch_day(epoch_day: int) -> Column:
    """Convert days since the Unix epoch to a date, even outside Python's supported date range."""
    return F.date_from_unix_date(F.lit(epoch_day))


def utc_hour(instant: Column | str) -> Column:
    return F.hour(to_utc_ntz(instant))


def iso_text(instant: Column | str) -> Column:
    """Format `instant` as a UTC ISO 8601 string with microseconds and no offset."""
    return F.date_format(to_utc_ntz(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def period_start(instant: Column | str, hours: int, start_hour: int) -> Column:
    """Floor `instant` to the start of its `hours`-long window, aligned to `start_hour` UTC."""
    micros = F.unix_micros(instant)
    elapsed = F.pmod(
        micros - start_hour * MICROS_PER_HOUR, F.lit(hours * MICROS_PER_HOUR)
    )
    return F.timestamp_micros(micros - elapsed)


def run_timestamp(now: dt.datetime | None) -> Column:
    """Return the timestamp literal for all rows of a run: `now` if given, else the current time."""
    return F.lit(now or dt.datetime.now(dt.UTC))

"""UTC date, hour and formatting expressions, independent of the session time zone.

Jobs group by `day` (a date) and `hour` (hours since the Unix epoch), which are cheap to derive
and shuffle, and format them as strings only after aggregating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_if_out_of_range(seconds: Column | str) -> Column:
    """Null out epoch seconds outside the years 1 to 9999, which a faulty clock can produce."""
    return F.when(
        _to_column(seconds).between(_FIRST_SECOND, _LAST_SECOND), _to_column(seconds)
    )


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_seconds(null_if_out_of_range(seconds))


def epoch_to_timestamp_sql(seconds: str) -> str:
    """Return `epoch_to_timestamp` as a SQL string, for declarations made before a session exists."""
    range_predicate = f"{seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}"
    return f"timestamp_seconds(CASE WHEN {range_predicate} THEN {seconds} END)"


def day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(_to_column(seconds) / SECONDS_PER_DAY).cast("int")
    )


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return day(F.unix_seconds(timestamp))


def day_start(date: Column | str) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY


def date_key(date: Column | str) -> Column:
    """Format a date as a date dimension key."""
    return F.date_format(date, "yyyyMMdd")


def hour(seconds: Column | str) -> Column:
    """Convert epoch seconds to epoch hours, rounding down."""
    return F.floor(_to_column(seconds) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(_to_column(epoch_hour) * SECONDS_PER_HOUR)


def epoch_hour_to_date(epoch_hour: Column | str) -> Column:
    """Convert an epoch hour to a UTC date."""
    return day(_to_column(epoch_hour) * SECONDS_PER_HOUR)


def hour_of_day(epoch_hour: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(_to_column(epoch_hour), F.lit(24)).cast("int")


def hour_keys(epoch_hour: Column | str) -> list[Column]:
    """Return the date and time dimension keys, `date_key_id` and `time_id`, for an epoch hour."""
    return [
        date_key(epoch_hour_to_date(epoch_hour)).alias("date_key_id"),
        (hour_of_day(epoch_hour) + 1).alias("time_id"),
    ]


def is_weekend(date: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def format_epoch(seconds: Column | str) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`, or null if out of range."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", null_if_out_of_range(seconds), epoch).cast(
        "string"
    )


def parse_date(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string into a date, or null if invalid."""
    return F.when(
        _to_column(text).rlike(_TIMESTAMP_PATTERN), _to_column(text)
    ).try_cast("date")


def parse_epoch_seconds(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string into epoch seconds, or null if invalid."""
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    return (
        day_start(parse_date(text)) + hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )

"""The date range covered by the fact tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

from skymart.functions.utc import SECONDS_PER_DAY

MAX_DAYS = 3660
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Calendar:
    """A UTC date range from `first_day` to `last_day`, inclusive.

    Station clocks can be decades off, so readings are filtered to this range. Its length is
    validated because it bounds the size of every per-day broadcast and every window over a
    city's hourly rows.
    """

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if not 1 <= self.days <= MAX_DAYS:
            raise ValueError(f"a calendar spans 1 to {MAX_DAYS} days, not {self.days}")

    def __str__(self) -> str:
        return f"{self.first_day} to {self.last_day}"

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, seconds: Column) -> Column:
        """Check whether epoch seconds are in range, in a form that allows predicate pushdown."""
        start = (self.first_day - _EPOCH).days * SECONDS_PER_DAY
        return (seconds >= start) & (seconds < start + self.days * SECONDS_PER_DAY)

    def covers_text(self, text: Column) -> Column:
        """Like `covers`, for `yyyy-MM-dd HH:mm:ss` strings, which sort chronologically."""
        return text.between(f"{self.first_day} 00:00:00", f"{self.last_day} 23:59:59")


DEFAULT_CALENDAR = Calendar(date(2023, 1, 1), date(2024, 12, 31))

"""Column expressions for UTC dates and times.

Conversions use epoch arithmetic. Spark's built-in date functions use the session time zone,
which would attribute costs to different days depending on who runs the job.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
YEAR_PATTERN = r"(?!0000)\d{4}"
_BILLING_TIME_PATTERN = (
    rf"\A{YEAR_PATTERN}-\d\d-\d\d(?: {TIME_PATTERN}|T{TIME_PATTERN}Z)\z"
)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A range with neither bound set is falsy and matches all rows."""

    first_date: datetime.date | None = None
    last_date: datetime.date | None = None

    def __post_init__(self) -> None:
        first, last = self.ends
        if first > last:
            raise ValueError(f"The first date, {first}, is after the last, {last}")

    def __bool__(self) -> bool:
        return bool(self.first_date or self.last_date)

    @property
    def ends(self) -> tuple[datetime.date, datetime.date]:
        """The lower and upper bounds, defaulting to ``date.min`` and ``date.max`` when unset."""
        return self.first_date or datetime.date.min, self.last_date or datetime.date.max

    def from_earlier(self, days: int) -> "DateRange":
        """Return a copy of the range with its start moved back by ``days``."""
        first = self.first_date and datetime.date.fromordinal(
            max(self.first_date.toordinal() - days, 1)
        )
        return DateRange(first, self.last_date)

    def holds(self, date: Column) -> Column:
        """Check whether a date is in the range."""
        return (
            date.between(*(F.lit(str(bound)).cast("date") for bound in self.ends))
            if self
            else F.lit(True)
        )

    def holds_second(self, seconds: Column) -> Column:
        """Check whether a time in epoch seconds is in the range. Supports predicate pushdown."""
        first, last = (
            (bound - datetime.date(1970, 1, 1)).days * SECONDS_PER_DAY
            for bound in self.ends
        )
        return (
            seconds.between(first, last + SECONDS_PER_DAY - 1) if self else F.lit(True)
        )

    def holds_billing_time(self, text: Column) -> Column:
        """Check whether a :func:`billing_date` is in the range. Also compares the raw string for predicate pushdown."""
        first, last = self.ends
        return (
            text.between(str(first), f"{last}~") & self.holds(billing_date(text))
            if self
            else F.lit(True)
        )


def billing_date(text: Column) -> Column:
    """The date of ``2025-01-07 13:00:00`` or ``2025-01-07T13:00:00Z``; null for any other text."""
    return F.when(
        text.rlike(_BILLING_TIME_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def billing_hour(text: Column) -> Column:
    """Extract the hour from a billing timestamp string; null if :func:`billing_date` cannot parse it."""
    return F.when(
        billing_date(text).isNotNull(), F.substring(text, 12, 2).try_cast("int")
    )


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside the years 1 to 9999."""
    return F.when(
        seconds.between(*_EPOCH_SECONDS_RANGE),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int")),
    )


def epoch_hour(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds; null if :func:`epoch_date` is null."""
    return F.when(
        seconds.between(*_EPOCH_SECONDS_RANGE),
        (F.pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int"),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(F.unix_seconds(timestamp))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def start_timestamp(date: Column, hour: Column | int = 0) -> Column:
    """Return the timestamp at the start of the given UTC date and hour."""
    return F.timestamp_seconds(
        F.unix_date(date).cast("long") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)
    time_parts = [
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    padded = [F.lpad(part.cast("string"), 2, "0") for part in time_parts]
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit(" "), F.concat_ws(":", *padded)
    )

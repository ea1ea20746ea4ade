"""Date and time helpers. Timestamps are timezone-naive UTC; nothing here depends on the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)

# Start and end dates of the reporting period.
CALENDAR_SETTING = "spark.tallyhouse.calendar"
DEFAULT_CALENDAR = "2023-01-01/2025-12-31"


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting date range, inclusive at both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before it begins on {self.first}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> "Calendar":
        """Read the calendar from the session configuration."""
        start_date, _, end_date = spark.conf.get(
            CALENDAR_SETTING, DEFAULT_CALENDAR
        ).partition("/")
        return cls(date.fromisoformat(start_date), date.fromisoformat(end_date))

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Check whether a date or timestamp is within the calendar range; false for null."""
        return F.isnotnull(timestamp) & day_of(timestamp).between(self.first, self.last)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return to_column(timestamp).cast("date")


def week_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole weeks from the Unix epoch to a date or timestamp."""
    return F.floor(F.unix_date(day_of(timestamp)) / 7)


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def day_of_week(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def is_weekend(weekday: ColumnOrName) -> Column:
    """Check whether a ``day_of_week`` value is Sunday or Saturday."""
    return to_column(weekday).isin(0, 6)


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing a timestamp. Drops rows with a null timestamp."""
    return F.window(timestamp, f"{duration // timedelta(seconds=1)} seconds").start


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")
